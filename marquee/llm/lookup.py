"""Looking rows up in a table of groups when a few groups may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group with more than this part of all rows is crowded; there are fewer such groups than that.
CROWDED = 1000


def look_up(rows: DataFrame, key: Column, groups: DataFrame, size: str, spread: Column) -> DataFrame:
    """``rows`` with ``found``, the struct of the other columns of the group whose ``key`` they have, or null.

    ``groups`` has one row per ``key``, and in ``size`` how many rows have it. Rows of crowded groups meet
    a broadcast table of at most ``CROWDED`` groups and are then dealt out by ``spread``, a text that
    differs between rows; only the others are joined by their key.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    crowded = F.col(size) * CROWDED > F.lit(total)
    value = F.struct(*[c for c in groups.columns if c not in ("key", size)])
    hot = groups.where(crowded).select(F.col("key").alias("_hot_key"), value.alias("_hot"))
    rest = groups.where(~crowded).select(F.col("key").alias("_rest_key"), value.alias("_rest"))
    met = rows.withColumn("_key", key).join(F.broadcast(hot), F.col("_key") == F.col("_hot_key"), "left")
    left = F.when(F.col("_hot_key").isNull(), F.col("_key")).otherwise(F.concat(F.lit("found "), spread))
    return met.withColumn("_key", left).join(rest, F.col("_key") == F.col("_rest_key"), "left").select(
        *rows.columns, F.coalesce("_hot", "_rest").alias("found"))
