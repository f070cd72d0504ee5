"""The operators of this package applied to the stored tables, each as a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import archives, licenses, mixing, near_dedup, neighbours, pieces, quality, sharding, toxicity
from marquee.session import scratch_path
from marquee.sources.tables import load_table


def id_remainder(folds: int) -> Column:
    """The fold of a document: the checksum of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose four-word shingles agree to 80 percent."""
    return near_dedup.near_duplicates(load_table(spark, folder, "documents"), width=4).drop("text_hash")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece numbers of every document with the vocabulary in ``TOKENIZER_DIR``, and the text read back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(load_table(spark, folder, "documents"), model)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores learned from four fifths of the labelled documents."""
    return toxicity.score_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"),
                                    id_remainder(5) != 0)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(load_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with their coverage and span."""
    return licenses.scan_licenses(load_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(load_table(spark, folder, "documents")).drop("clean_text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, decided by its id and the shard count alone."""
    placed = sharding.assign_shards(load_table(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight and draw in a mix flattened over sources, languages and topics."""
    return mixing.mix_documents(load_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and listed again from the records read back."""
    packages = archives.write_packages(load_table(spark, folder, "pages"), scratch_path(spark, "archives"))
    return archives.read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
