"""Crawl intake as a stream: every arriving line is parsed, its status and routing recorded, and
lines that are not one well-formed JSON object go to a quarantine table with their text.

Both outputs are file sinks with their own checkpoints, so each line lands in each table exactly
once however often the queries are stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.audits import crawl_intake
from marquee.sources.crawl import OK
from marquee.streaming.source import run_available

INTAKE_COLUMNS = ["line_id", "folder", "dt", "status", "site", "routed"]


def intake_queries(lines: DataFrame, table: str, quarantine: str, checkpoints: str):
    """Start (and run until caught up) the intake and quarantine sinks for a line stream."""
    parsed = crawl_intake(lines, keep_line=True)
    rows = parsed.select(*INTAKE_COLUMNS)
    bad = parsed.where(F.col("status") != OK).select(
        "line_id", "folder", "dt", "fetched_at", F.col("status").alias("reason"), "line"
    )
    q1 = run_available(rows.writeStream.format("parquet").option("path", table).partitionBy("dt"),
                       f"{checkpoints}/intake")
    q2 = run_available(bad.writeStream.format("parquet").option("path", quarantine),
                       f"{checkpoints}/quarantine")
    return q1, q2
