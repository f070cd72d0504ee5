"""Crawl lines as a stream of arriving Parquet files, and running a stream until it has caught up.

The crawl lands as Parquet files of ``line_id, folder, dt, fetched_at, line``. A file stream reads
each file once, in any order and batching; its offsets live in the query's checkpoint folder, so a
restarted query carries on where it stopped. Sinks keep their own commit logs, so a batch that is
replayed after a failure is not written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

CRAWL_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("folder", StringType()),
    StructField("dt", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("line", StringType()),
])


#: Bytes of stored files that one batch takes, so that its work far outweighs its fixed costs.
BATCH_BYTES = 4 << 30


def crawl_stream(spark: SparkSession, files: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Stream the crawl line files matched by ``files`` (a folder or a glob), in batches of up to
    ``BATCH_BYTES`` or, if given, of ``max_files_per_batch`` files."""
    reader = spark.readStream.schema(CRAWL_SCHEMA)
    if max_files_per_batch:
        return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(files)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(files)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now in bounded batches, then stop; a rerun resumes."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
