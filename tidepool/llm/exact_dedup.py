"""Exact duplicates of whole texts, found by a Bloom filter over text digests.

The first pass builds a filter of the digests that may occur more than once.
The second sends only the rows that it passes through a shuffle; all others
are unique and stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bloom, tables


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.small_batches(batches):
        # bytes.lower() changes A-Z only.
        sums = [hashlib.sha256(t.as_buffer().to_pybytes().lower()).hexdigest() for t in batch.column("text")]
        keys = [int(s[:16], 16) - (1 << 63) for s in sums]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "row": batch.column("row"),
                                          "text_sha256": sums, "digest_key": pa.array(keys, pa.int64())})


def _unique_and_repeated(docs: DataFrame, id_col: str, text_col: str, row: Column) -> tuple[DataFrame, DataFrame]:
    """(doc_id, row, text_sha256) for texts that certainly occur once, and for the others."""
    texts = tables.id_and_text(docs, id_col, text_col, row.alias("row")).withColumn("doc_id", F.col("doc_id").cast("long"))
    digests = tables.saved(texts.mapInArrow(
        _digests, "doc_id long, row long, text_sha256 string, digest_key long"), "digests")
    maybe = bloom.may_hold(digests, bloom.build(digests, "digest_key", repeated=True), digests["digest_key"])
    return digests.filter(~maybe).drop("digest_key"), digests.filter(maybe).drop("digest_key")


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``, with the row of its group of equal texts that stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty, and empty texts form a group. The largest id stays; rows that share
    that id all do. Rows without an id stay only where their group has no id.
    Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    unique, rest = _unique_and_repeated(docs, id_col, text_col, F.lit(None).cast("long"))
    groups = rest.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = tables.join_groups(rest, groups, "text_sha256", "group_size")
    return unique.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}).unionByName(
        grouped).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, that stay when each group of equal texts keeps exactly one.

    That is the row with the largest id; of rows that share it, or have none,
    any one. Other texts under the same id are not affected.
    """
    docs, row = tables.numbered(docs)
    _, rest = _unique_and_repeated(docs, id_col, text_col, F.col(row))
    last = rest.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("last")).select("last.row")
    return bloom.without(docs, row, rest.select("row").join(last, "row", "left_anti")).drop(row)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return group_copies(tables.documents(spark, folder))
