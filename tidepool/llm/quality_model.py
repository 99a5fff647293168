"""Text quality by logistic regression over hashed word n-grams.

The weights are learned with follow-the-regularised-leader updates, which keep
most of them at zero. A text's score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import tables
from tidepool.llm.words import hash_windows, hash_words, text_bytes

SIZE = 1 << 20
REPEAT = 1  # the feature of a word that follows itself; 0 is the constant
ALPHA, BETA, L1, L2, ROUNDS = 0.5, 0.1, 0.02, 0.001, 3
#: Letters and digits by kind; other bytes stand for themselves.
KIND = np.arange(256, dtype=np.uint8)
KIND[65:91], KIND[97:123], KIND[48:58], KIND[128:] = 65, 97, 48, 97


def features(column: pa.Array) -> list[np.ndarray]:
    """Hashed features of each text: its words and pairs of words, as written and by the kinds of their characters."""
    data, starts = text_bytes(column)
    kinds = pa.Array.from_buffers(pa.large_string(), len(column), [
        None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(KIND[data])])
    words, first = hash_words(column)
    shapes, _ = hash_words(kinds, fold_case=False)
    place = lambda h: (h % np.uint64(SIZE - 2)).astype(np.int64) + 2
    ones = np.stack([place(words), place(shapes)])
    pairs = np.stack([np.where(words[1:] == words[:-1], REPEAT, place(hash_windows(words, 2))),
                      place(hash_windows(shapes, 2))])
    return [np.concatenate([ones[:, a:b].ravel(), pairs[:, a:max(b - 1, a)].ravel()])
            for a, b in zip(first[:-1], first[1:], strict=True)]


class Learner:
    """Follow-the-regularised-leader updates of a logistic model, one text at a time."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(SIZE), np.zeros(SIZE)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, found: np.ndarray, label: int) -> None:
        at, x = np.unique(found, return_counts=True)
        at, x = np.append(at, 0), np.append(x / np.sqrt(len(found) or 1), 1.0)
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / ALPHA * w
        self.n[at] += g * g


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, labels = [], []
    for batch in tables.small_batches(batches):
        found += [f.astype(np.int32) for f in features(batch.column("text"))]
        labels += batch.column("label").to_pylist()
    learner, order = Learner(), np.random.default_rng(0)
    for _ in range(ROUNDS):
        for i in order.permutation(len(found)):
            learner.learn(found[i], labels[i])
    yield pa.RecordBatch.from_pydict({"weights": [learner.weights(slice(None)).astype(np.float32).tobytes()]})


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, label 0 or 1) and the texts of ``docs`` (doc_id, text).

    With more than ``most_rows`` labels, those whose ids have the smallest
    hashes are used, so one task can hold them. Without labels all weights are
    zero.
    """
    some = (labels.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
            .withColumnRenamed("doc_id", "labelled"))
    sample = tables.saved(docs.join(F.broadcast(some), docs["doc_id"] == some["labelled"]).select(
        "doc_id", "text", F.col("label").cast("int").alias("label")), "labelled")
    rows = sample.repartition(1).sortWithinPartitions("doc_id", "text").mapInArrow(_train, "weights binary").collect()
    return np.frombuffer(rows[0]["weights"], np.float32) if rows else np.zeros(SIZE, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for ``docs`` (doc_id, text): from 0 to 1; a text without words gets the constant's score."""
    sent = docs.sparkSession.sparkContext.broadcast(weights.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = np.frombuffer(sent.value, np.float32)
        for batch in tables.small_batches(batches):
            sums = [float(w[f].sum(dtype=np.float64) / np.sqrt(len(f) or 1) + w[0]) for f in
                    features(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(
                1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())})

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from four fifths of its labels."""
    docs = tables.id_and_text(tables.documents(spark, folder), "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out).select(
        "doc_id", F.col("quality").alias("label"))
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
