"""Removing duplicates: whole-row distinct and keyed survivors.

Survivors are chosen with an aggregate over a sort key (``min`` of a struct) rather than a window:
the aggregate combines map-side, so a key that holds a third of all rows is reduced inside each
task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame) -> DataFrame:
    """Whole-row distinct (run it after cleaning, so ``1万`` and ``10,000`` meet)."""
    return df.distinct()


def nulls_last_key(cols: list[str]) -> list[Column]:
    """Sort-key fields that order each column ascending with nulls last inside a struct."""
    out = []
    for c in cols:
        out.append(F.col(c).isNull().alias(f"_n_{c}"))
        out.append(F.col(c).alias(f"_v_{c}"))
    return out


def pick_survivor(df: DataFrame, keys: list[str], rank: list[Column], payload: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``rank`` struct, returned whole.

    The key columns come from the grouping itself, so a filter on them reaches the scan."""
    order = F.struct(*rank, *nulls_last_key(payload))
    # A streaming aggregation cannot hand its keys on under their own names; its rows carry them.
    outside = [] if df.isStreaming else keys
    row = F.struct(*[F.col(c) for c in df.columns if c not in outside])
    agg = df.groupBy(*keys).agg(F.min_by(row, order).alias("_w"))
    return agg.select(*[F.col(c) if c in outside else F.col("_w")[c].alias(c) for c in df.columns])


def score_of(cols: list[str]) -> Column:
    """Sum of the columns with null as 0, in 64 bits."""
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint"))
    return total


def keep_most_complete(df: DataFrame, keys: list[str], score_cols: list[str]) -> DataFrame:
    """Per key (nulls grouping together), the row with the largest score; ties go to the row that
    is smallest on the other columns in schema order, ascending, nulls last."""
    others = [c for c in df.columns if c not in keys]
    scored = df.withColumn("_neg_score", -score_of(score_cols))
    rank = [F.col("_neg_score").alias("s")]
    out = pick_survivor(scored, keys, rank, others)
    return out.drop("_neg_score")


def merge_vendor_listings(
    df: DataFrame,
    keys: list[str],
    preferred: str,
    site_col: str = "site_name",
    merged_site: str = "yongle_damai",
    merged_product: str = "yongledamai",
) -> DataFrame:
    """Per key, keep one listing: the preferred vendor's row wins, other ties go to the smallest
    row on the remaining columns. When both vendors list it, the survivor is relabelled.
    Rows with a null key part pass through unmerged; identical rows collapse."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    others = [c for c in df.columns if c not in keys and c != "product"]
    order = F.struct(
        (F.col(site_col) != preferred).alias("_not_pref"),
        *nulls_last_key(others),
    )
    row = F.struct(*[F.col(c) for c in df.columns])
    # A row with a null key part is grouped by all of its values, so only identical rows meet.
    agg = df.withColumn("_loose", F.when(~complete, row)).groupBy(*keys, "_loose").agg(
        F.min_by(row, order).alias("_w"),
        F.min(F.col(site_col)).alias("_lo"),
        F.max(F.col(site_col)).alias("_hi"),
    )
    both = F.col("_lo") != F.col("_hi")
    return agg.select(
        *[
            (F.col(c) if c in keys
             else F.when(both, F.lit(merged_site)).otherwise(F.col(f"_w.{c}")) if c == site_col
             else F.when(both, F.lit(merged_product)).otherwise(F.col("_w.product")) if c == "product"
             else F.col(f"_w.{c}")).alias(c)
            for c in df.columns
        ]
    )
