"""Numbering rows inside groups without sending a group to one task.

``top_k_within`` suits many small groups: a ``row_number`` window limited to ``k`` is planned as a
group limit that runs before and after the shuffle, so even a huge group ships at most ``k`` rows
per task. ``rank_within`` numbers *every* row of a few large groups (a month's ranking): rows are
range-partitioned and sorted across all tasks, each task numbers its own run, and a small table of
per-task counts turns those local numbers into group-wide ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage

_LOCAL_BITS = 33


def top_k_within(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Row number of each row within its group by ``order`` (which must break all ties)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + order
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ids = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {"_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
         "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))}
    )
    # The counts below and the rows they number must come from one and the same dealing.
    ids = cut_lineage(ids)
    # One row per (task, group) run: how many rows it holds and where it starts.
    runs = ids.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_start"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    r = runs.select(F.col("_pid").alias("_rpid"), *[F.col(g).alias(f"_r_{g}") for g in group], "_offset", "_start")
    cond = F.col("_pid") == F.col("_rpid")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_r_{g}"))
    joined = ids.join(r, cond, "inner").drop("_rpid", *[f"_r_{g}" for g in group])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_start") + 1).cast("int")).drop(
        "_mid", "_pid", "_local", "_offset", "_start"
    )
