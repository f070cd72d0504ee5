"""Writing tables: partitioned snapshots, rerun-safe replacement and catalog publishing.

Crawl tables live under ``<path>/dt=<yyyyMMdd>/product=<site>/``. A monthly job replaces each
month it writes *whole*, so a product missing from a rerun disappears and other months stay
untouched; back-fills replace only the ``(dt, product)`` partitions they write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.session import scratch_path
from marquee.sources.tables import filesystem


def replace_partitions(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ("dt", "product")) -> None:
    """Replace exactly the partitions present in ``df`` and leave every other one as it is."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def replace_snapshot(df: DataFrame, path: str, level: str = "dt", inner: tuple[str, ...] = ("product",)) -> list[str]:
    """Replace every ``level`` partition that ``df`` holds, whole, including its stale inner
    partitions; other ``level`` partitions stay byte for byte. Returns the replaced values.

    A table that does not exist yet has nothing to replace and is written in one pass. Otherwise
    the new rows are computed once into a staging table, and only when that is complete are the old
    partitions replaced by it, so a job that fails leaves them as they were.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        df.write.partitionBy(level, *inner).parquet(path)
        return partition_values(spark, path, level)
    staging = scratch_path(spark, "staging")
    df.write.partitionBy(level, *inner).parquet(staging)
    values = partition_values(spark, staging, level)
    if values:
        staged = read_partitioned(spark, staging)
    for v in values:
        part = staged.where(F.col(level) == v).drop(level)
        part.write.mode("overwrite").partitionBy(*inner).parquet(f"{path}/{level}={v}")
    return values


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return fs.exists(p)


def partition_values(spark: SparkSession, path: str, level: str) -> list[str]:
    """The values of the top partition folders ``<level>=<value>`` under ``path``."""
    fs, p = filesystem(spark, path)
    prefix = f"{level}="
    return sorted(st.getPath().getName()[len(prefix):] for st in fs.listStatus(p)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a partitioned table back with partition values as strings (``dt=20170301`` is text)."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
        return reader.parquet(path)
    prior = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        out = reader.parquet(path)
        out.schema  # resolve the file listing while inference is off
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", prior)
    return out


def publish_table(spark: SparkSession, table: str, path: str, schema: StructType, partition_cols: list[str]) -> None:
    """Register a partitioned Parquet folder under ``table`` and add every partition on disk.

    Creating is idempotent and discovering partitions again adds nothing new, so the step can be
    repeated after every run.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet PARTITIONED BY ({parts}) "
              f"LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def listed_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The partitions the catalog lists for ``table`` (``dt``, ``product``) with their row counts."""
    listed = spark.sql(f"SHOW PARTITIONS {table}")
    parts = listed.select(
        F.regexp_extract("partition", r"dt=([^/]*)", 1).alias("dt"),
        F.regexp_extract("partition", r"product=([^/]*)", 1).alias("product"),
    )
    counts = spark.table(table).groupBy("dt", "product").agg(F.count(F.lit(1)).alias("rows"))
    return parts.join(counts, ["dt", "product"], "left").select(
        "dt", "product", F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )
