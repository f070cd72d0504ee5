"""The most complete episode record per key, kept current as episode lines stream in.

Episode lines are cleaned row by row as in the batch job. The survivor of each key
``(dt, site_name, show_name, host, guest)`` is held in streaming state by the same ``min_by``
aggregate the batch job uses, so every batch emits the current winner of each key it touched
whatever the arrival order. No watermark is set: a late line still competes. Winners are merged into
a bucketed table, of which a batch rewrites only the buckets it touches; a batch replayed after a
failure merges the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.operators.dedupe import keep_most_complete
from marquee.plans import specs
from marquee.plans import tables as jobs
from marquee.sources import keyed
from marquee.streaming.source import run_available

SCORE_COLUMNS = ["comment_counts", "fav_counts", "step_counts"]
TABLE = "best_episodes"


def read_best_episodes(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current table."""
    return keyed.read(spark, root, TABLE, schema)


def most_complete(rows: DataFrame, keys: list[str]) -> DataFrame:
    return keep_most_complete(rows, keys, SCORE_COLUMNS)


def best_episode_query(lines: DataFrame, root: str, checkpoint: str):
    """Start (and run until caught up) the stateful best-episode stream over a line stream."""
    rows = jobs.episodes(lines).drop("line_id")
    best = most_complete(rows, jobs.EPISODE_KEYS)
    ordered = best.select(*[c for c, _, _ in specs.EPISODES.columns], "product", "dt")
    writer = ordered.writeStream.outputMode("update").foreachBatch(
        lambda winners, _: keyed.merge(winners, root, TABLE, jobs.EPISODE_KEYS, most_complete)
    )
    return run_available(writer, checkpoint)
