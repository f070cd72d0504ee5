"""Assigning rows to shards with jump consistent hashing, in native column expressions.

A row's key walks upwards through shard numbers in random jumps and stays on the last number below
the shard count. The jumps depend on the key alone, so raising the count by one either leaves a row
where it is or moves it into the new shard; no ring table is stored and nothing is looked up.

Positions inside a shard are gapless. Numbering a whole shard in one task would not scale, so the
rows of a shard are cut into slices by a second hash. A small table of row counts per slice gives
each slice its first position, and rows are numbered within their slice.

Defined cases: a null text has size 8; rows with a null key share one shard; equal rows get
different, adjacent positions; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.text import whole

MAX_JUMPS = 64
_UNIT = float(1 << 53)


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key.

    Jump ``i`` from shard ``b`` leads to ``floor((b + 1) / u)`` with ``u`` uniform in (0, 1], drawn
    from the key and ``i``. About ``ln(shards)`` jumps are needed; a walk that has left the range
    stays put. Ending every walk after ``MAX_JUMPS`` keeps the law, since the jumps themselves do
    not depend on the shard count.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, i: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, i), 11) + F.lit(1)) / F.lit(_UNIT)
        to = F.floor((at + 1) / drawn)
        return F.struct(F.when(to < shards, to).otherwise(at).alias("at"), (to < shards).alias("on"))

    # No walk visits more numbers than there are shards.
    steps = F.sequence(F.lit(1), F.lit(min(MAX_JUMPS, shards)))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(True).alias("on"))
    return F.aggregate(steps, start, lambda s, i: F.when(s.on, jump(s.at, i)).otherwise(s), lambda s: s.at.cast("int"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  slices: int = 256) -> DataFrame:
    """Every row's shard and its gapless position there.

    Returns ``<key>, size, text_crc32, shard, slot, grown_shard``: ``size`` is the text's UTF-8
    bytes plus 8, ``grown_shard`` the shard if there were one more. Only these few numbers are
    shuffled, never the text. ``slices`` per shard bound how many rows one task numbers.
    """
    content = whole(F.col(text))
    rows = docs.select(
        F.col(key), (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
    )
    placed = rows.withColumns({"shard": jump_hash(F.col(key), shards), "grown_shard": jump_hash(F.col(key), shards + 1)})
    # The checksum and size also spread rows whose key repeats.
    sliced = placed.withColumn("_slice", F.pmod(F.xxhash64(F.lit("slice"), key, "text_crc32", "size"), F.lit(slices)))
    counts = sliced.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_slice").orderBy(key, "text_crc32", "size")
    return sliced.withColumn("_i", F.row_number().over(within)).join(starts, ["shard", "_slice"]).select(
        key, "size", "text_crc32", "shard", (F.col("_start") + F.col("_i") - 1).cast("long").alias("slot"), "grown_shard",
    )


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", folder: str = "shard") -> None:
    """Write whole rows to one folder per shard, ``<path>/<folder>=<n>``; the path must not exist yet."""
    docs.withColumn(folder, jump_hash(F.col(key), shards)).write.partitionBy(folder).parquet(path)
