"""Cheap monitoring of the published tables: sketches instead of exact distinct counts, quantiles
and frequent names.

Each estimate is a mergeable aggregate (HyperLogLog++ registers, quantile summaries, counters),
computed partially in every task and combined after a shuffle of one small buffer per group, so a
hot site, month or name never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import java_trim, scrub_name
from marquee.session import cut_lineage

PERSON_KEYS = ["artist_name", "stars_name", "find_name", "host"]
PERSON_LIST_KEYS = ["performer", "primary_stars", "masterstar"]


def approx_distinct_names(*tables: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lower-cased artist names per product and month, over several tables."""
    rows = None
    for t in tables:
        part = t.select("product", "dt", F.lower("artist_name").alias("name"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("product", "dt").agg(F.approx_count_distinct("name", rsd).alias("names"))


def approx_play_quantiles(videos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of video plays per product and month."""
    rows = videos.where(F.col("play_counts").isNotNull())
    q = F.percentile_approx("play_counts", [0.5, 0.99], accuracy)
    return rows.groupBy("product", "dt").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "product", "dt", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")
    )


def person_values(parsed: DataFrame) -> DataFrame:
    """Every person value of well-formed crawl records: single-name fields and the comma entries
    of list fields, scrubbed by the name rule and lower-cased, blanks dropped."""
    cols = parsed.columns
    singles = [F.array(scrub_name(F.col(k))) for k in PERSON_KEYS if k in cols]
    # A missing list must be an empty array, not null: flatten of an array holding null is null.
    lists = [F.coalesce(F.split(scrub_name(F.col(k)), ","), F.array().cast("array<string>"))
             for k in PERSON_LIST_KEYS if k in cols]
    every = F.flatten(F.array(*singles, *lists))
    names = parsed.select(F.explode(every).alias("raw"))
    clean = F.lower(java_trim(F.col("raw")))
    return names.select(clean.alias("name_key")).where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))


def heavy_hitters(values: DataFrame, share: float = 0.01) -> DataFrame:
    """Names holding at least ``share`` of all values, with their counts.

    Counts are exact: the per-name count is a partial aggregate that combines inside each task, so
    a name with a third of all values is one row per task before the shuffle. They are stored once;
    the total that sets the threshold is their sum.
    """
    counts = cut_lineage(values.groupBy("name_key").agg(F.count(F.lit(1)).alias("approx_count")))
    total = counts.agg(F.sum("approx_count")).first()[0] or 0
    return counts.where(F.col("approx_count") >= F.lit(share * total))
