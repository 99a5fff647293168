"""From raw documents to packed training windows.

Each stage takes the documents that the one before it kept, decides on every
one of them, and its result is written out before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import exact_dedup, near_dedup, packing, quality_rules, secret_scan, tables
from tidepool.llm.bpe import VOCABULARY, vocabulary_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unusual for their language and source, or repeat themselves."""
    return quality_rules.drop_poor(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose runs of five words are 80 % the same."""
    return near_dedup.drop_near_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    return secret_scan.redact(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the texts' tokens into training windows."""
    return packing.pack(docs, vocabulary_path(None, VOCABULARY))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.saved(stage(spark, docs, sf_dir), name)
    return docs
