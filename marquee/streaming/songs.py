"""The songs table kept current from a stream of crawl lines.

The batch songs job is row-local (parse, route, conform, resolve against the small alias index),
so the very same plan runs on a stream: each batch's song rows are appended to the table,
partitioned by month and site, and unparseable lines to a quarantine table. File sinks commit each
batch once, so a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.plans import specs
from marquee.plans import tables as jobs
from marquee.streaming.source import run_available


def song_ingest_queries(lines: DataFrame, aliases: DataFrame, table: str, quarantine: str, checkpoints: str):
    """Start (and run until caught up) the songs and songs-quarantine sinks for a line stream."""
    songs = jobs.songs(lines, aliases)
    bad = jobs.table_quarantine(lines, specs.SONGS)
    q1 = run_available(songs.writeStream.format("parquet").option("path", table).partitionBy("dt", "product"),
                       f"{checkpoints}/songs")
    q2 = run_available(bad.writeStream.format("parquet").option("path", quarantine), f"{checkpoints}/quarantine")
    return q1, q2
