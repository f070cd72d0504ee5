"""A keyed table that takes upserts: one current row per key.

Rows lie in buckets by the hash of their key. A merge rewrites only the buckets that its updates fall
into, beside the old ones, and one commit makes all of them current, so an interrupted merge changes
nothing. The row that stays is chosen by an aggregate over the stored and the new rows: merging the
same updates again, or in another order, ends in the same table. Merges of one table run one at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.session import cut_lineage
from marquee.sources import warehouse

#: Buckets of a new table. Keys are spread evenly, so a bucket's size is the table's by this number.
BUCKETS = 64

#: Reduces rows to one for each value of the given key columns.
Keep = Callable[[DataFrame, list[str]], DataFrame]


def latest(order: Column) -> Keep:
    """Keep the row with the largest ``order``, an expression over the table's columns."""
    def keep(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), order).alias("_w")).select("_w.*")

    return keep


def merge(updates: DataFrame, root: str, table: str, keys: list[str], keep: Keep, buckets: int = BUCKETS) -> list[str]:
    """Upsert ``updates`` into a table under ``root``; returns the buckets that were rewritten.

    Null is a key value like any other. ``buckets`` stays the same for the life of a table.
    """
    spark, suffix = updates.sparkSession, f"of{buckets}"
    if any(name == table and not bucket.endswith(suffix) for name, bucket, _ in warehouse.committed(spark, root)):
        raise ValueError(f"{table} was written with another number of buckets than {buckets}")
    bucket = F.concat(F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string"), F.lit(suffix))
    fresh = cut_lineage(keep(updates.withColumn("bucket", bucket), ["bucket", *keys]))
    touched = sorted(r[0] for r in fresh.select("bucket").distinct().collect())
    if touched:
        stored = warehouse.read_table(spark, root, table, fresh.schema, level="bucket", stamps=touched)
        # One shuffle brings each bucket together, for choosing its rows and for writing it as one file.
        rows = keep(stored.unionByName(fresh).repartition("bucket"), ["bucket", *keys])
        warehouse.commit(spark, root, warehouse.write_run(rows, root, table, touched, level="bucket", inner=()))
    return touched


def read(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """The current rows of a table; one that was never merged into is empty."""
    return warehouse.read_table(spark, root, table, schema, level="bucket")
