"""Copies of database tables: whole-table daily snapshots and split query imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_rows(table: DataFrame, day: str) -> DataFrame:
    """Every row of a table, columns unchanged, stamped with ``event_day``."""
    return table.withColumn("event_day", F.lit(day))


def snapshot_table(spark: SparkSession, url: str, table: str, day: str, properties: dict | None = None,
                   partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                   num_partitions: int = 8) -> DataFrame:
    """Read a whole database table for one day; a numeric split column reads it in parallel."""
    props = dict(properties or {})
    if partition_column and bounds:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
                             numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return snapshot_rows(df, day)


def import_query(spark: SparkSession, url: str, query: str, predicates: list[str] | None = None,
                 properties: dict | None = None) -> DataFrame:
    """Import a query's result. ``predicates`` split the read into parallel ranges, which also
    works for text split columns (one ``WHERE`` clause per partition)."""
    props = dict(properties or {})
    source = f"({query}) q"
    if predicates:
        return spark.read.jdbc(url, source, predicates=predicates, properties=props)
    return spark.read.jdbc(url, source, properties=props)
