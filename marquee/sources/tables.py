"""Finding stored files, and loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; columns are pruned and filters pushed into the scan."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def spread_for_parallelism(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has task slots.

    Parsing and cleaning crawl lines is row-local but CPU-heavy, so it should run on every core.
    A large input already scans as many partitions (one per file split) and is returned as it is,
    with no shuffle; only an input stored as a few large row groups, which a scan cannot split, is
    dealt round-robin over the task slots before the row-local work.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)
