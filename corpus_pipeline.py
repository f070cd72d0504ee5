"""The corpus pipeline: from raw documents to tokenized training texts in five stages.

Each stage is a function of ``(spark, docs, folder)`` that works on all its predecessor kept. ``run``
writes every stage's result to the run's shared folder and reads it back, so a lost executor never
reaches further back than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.mixing import mixed_rows
from marquee.llm.near_dedup import distinct_documents, stored
from marquee.llm.pieces import encode_documents
from marquee.llm.quality import clean_documents
from marquee.llm.toxicity import toxicity_scorer
from marquee.sources.tables import load_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut failing lines and drop documents that fail or lose too much text."""
    return clean_documents(docs, length="n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic, learning from the labelled ones among them."""
    score = toxicity_scorer(docs, load_table(spark, folder, "labels"))
    # The score is drawn into the row first, so each text is read once.
    return docs.withColumn("_toxicity", score(F.col("text"))).where(F.col("_toxicity") < 0.5).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (five-word shingles, similarity 0.8)."""
    return distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target shares."""
    return mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into piece numbers, with the text they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
