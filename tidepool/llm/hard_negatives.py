"""Hard negatives for training embeddings: rows of other labels that score almost as high as a positive.

All rows lie in blocks along a Hilbert curve, so those of a block are near
each other. A block's zone map, the least and greatest value of each
dimension, bounds the score of everything in it; an anchor reads only blocks
whose bounds meet one of its score windows. What is read is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm import tables
from tidepool.llm.hilbert import positions

BLOCK_ROWS = 1024
CURVE_BITS = 4  # of each dimension
#: Anchors that are sent to all tasks at once, and compared with a block at once.
SENT, TOGETHER = 1 << 15, 1 << 10
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

BLOCK = {"block": "long", "ids": "binary", "labels": "binary", "vectors": "binary", "low": "binary", "high": "binary",
         "low_label": "long", "high_label": "long"}


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; short ones end in zeros."""
    at, out = column.offsets.to_numpy().astype(np.int64), np.zeros((len(column), width), np.int64)
    size = np.diff(at)
    row = np.repeat(np.arange(len(column)), size)
    out[row, np.arange(len(row)) - np.repeat(at[:-1] - at[0], size)] = column.flatten().to_numpy()
    return out


def in_blocks(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` (vec_id, label, vector of whole numbers) by label and place on the curve, BLOCK_ROWS to a block.

    Blocks are written out; each has a zone map of its vectors and labels.
    Vectors shorter than ``width`` are filled up with zeros.
    """
    added = "sum(aggregate(vector, 0D, (sum, x) -> sum + {}))"
    n, total, squares = rows.selectExpr("sum(size(vector))", added.format("x"), added.format("double(x) * x")).first()
    middle = (total or 0.0) / (n or 1)
    spread = 3 * max((squares or 0.0) / (n or 1) - middle * middle, 0.0) ** 0.5 or 1.0
    cells = 1 << CURVE_BITS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            cell = np.clip(((vectors - middle) / spread + 1) / 2 * cells, 0, cells - 1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "vector": pa.array(map(bytes, vectors), pa.binary()),
                "place": pa.array(map(bytes, positions(cell.astype(np.uint32), CURVE_BITS)), pa.binary())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, []

        def packed() -> pa.RecordBatch:
            nonlocal block
            part = pa.Table.from_batches(held).slice(0, BLOCK_ROWS).combine_chunks()
            ids, labels = (part.column(c).to_numpy().astype(np.int64) for c in ("vec_id", "label"))
            vectors = np.frombuffer(b"".join(part.column("vector").to_pylist()), np.int64).reshape(len(ids), width)
            row = (block, ids.tobytes(), labels.tobytes(), vectors.tobytes(), vectors.min(0).tobytes(),
                   vectors.max(0).tobytes(), int(labels.min()), int(labels.max()))
            block += 1
            return pa.RecordBatch.from_pylist([dict(zip(BLOCK, row, strict=True))])

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= BLOCK_ROWS:
                yield packed()
                held = pa.Table.from_batches(held).slice(BLOCK_ROWS).to_batches()
        if any(b.num_rows for b in held):
            yield packed()

    order = ["label", "place", "vec_id"]
    placed = rows.mapInArrow(place, "vec_id long, label long, vector binary, place binary")
    blocks = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, ", ".join(f"{c} {t}" for c, t in BLOCK.items()))
    return tables.saved(blocks, "blocks")


class Anchors(NamedTuple):
    """Vectors to search for, with score windows: between ``low`` and ``high``, one column for each window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each vector can have with any within a zone map, in floating point."""
    up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
    return up @ low + down @ high, up @ high + down @ low


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; beyond 64 bits they wrap around."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def best(question: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The first ``most`` of each question: higher scores first, then smaller ids."""
    order = np.lexsort((ids, ~score, question))
    question, score, ids = question[order], score[order], ids[order]
    first = np.flatnonzero(np.diff(question, prepend=-1))
    kept = np.arange(len(question)) - np.repeat(first, np.diff(first, append=len(question))) < most
    return question[kept], score[kept], ids[kept]


class Search:
    """The best rows of one task's blocks for every anchor and window; question ``i`` is window ``i % windows``."""

    def __init__(self, anchors: Anchors, same_label: bool, most: int):
        self.anchors, self.same_label, self.most = anchors, same_label, most
        self.limit = anchors.low.copy()  # what a score has to reach to count
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))

    def reached(self, low: np.ndarray, high: np.ndarray, low_label: int, high_label: int) -> np.ndarray:
        """The anchors that a block with these bounds may hold something for."""
        labels = self.anchors.labels
        open_to = (low_label <= labels) & (labels <= high_label) if self.same_label else (
            (labels != low_label) | (labels != high_label))
        at = np.flatnonzero(open_to)
        least, greatest = bounds(self.anchors.vectors[at], low.astype(float), high.astype(float))
        slack = 1 + 1e-9 * np.maximum(np.abs(least), np.abs(greatest))  # for rounding
        meets = ((greatest + slack)[:, None] >= self.limit[at]) & ((least - slack)[:, None] <= self.anchors.high[at])
        return at[meets.any(axis=1)]

    def read(self, at: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compare some anchors with all rows of a block."""
        for at in np.array_split(at, -(-len(at) // TOGETHER) or 1):
            score = scores(self.anchors.vectors[at], vectors)
            same = self.anchors.labels[at, None] == labels
            counts = same & (self.anchors.ids[at, None] != ids) if self.same_label else ~same
            for w in range(self.limit.shape[1]):
                self._add(at, w, score, counts, ids)

    def _add(self, at: np.ndarray, w: int, score: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        fits = counts & (score >= self.limit[at, w, None]) & (score <= self.anchors.high[at, w, None])
        if score.shape[1] > self.most:
            # Among equal scores the smallest ids count, so all scores as high as the last place stay.
            fits &= score >= np.partition(np.where(fits, score, LEAST), -self.most, axis=1)[:, -self.most, None]
        row, column = np.nonzero(fits)
        if len(row):
            windows = self.limit.shape[1]
            new = at[row] * windows + w, score[row, column], ids[column]
            self.found = best(*map(np.concatenate, zip(self.found, new, strict=True)), self.most)
            question, last = self.found[0], np.flatnonzero(np.diff(self.found[0], append=-1))
            full = last[np.diff(last, prepend=-1) == self.most]
            self.limit.ravel()[question[full]] = self.found[1][full]


def _ranges(files: list[int]) -> list[tuple[int, int]]:
    """Sorted numbers as first and last of each run of consecutive ones."""
    out: list[tuple[int, int]] = []
    for f in files:
        out[-1:] = [(out[-1][0], f)] if out and out[-1][1] == f - 1 else [*out[-1:], (f, f)]
    return out


def nearest(blocks: DataFrame, anchors: Anchors, same_label: bool, most: int) -> DataFrame:
    """(anchor_id, window, vec_id, score, rank): the best ``most`` rows per anchor and window.

    They have the anchor's label, or with ``same_label`` false any other. Zone
    maps are read first, and then only the files with a block that may hold
    something.
    """
    sent, windows = blocks.sparkSession.sparkContext.broadcast(anchors), anchors.low.shape[1]

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(sent.value, same_label, most)
        for batch in batches:
            files = {row["block"] >> 32 for row in batch.to_pylist() if len(search.reached(
                np.frombuffer(row["low"], np.int64), np.frombuffer(row["high"], np.int64), row["low_label"],
                row["high_label"]))}
            yield pa.RecordBatch.from_pydict({"file": pa.array(files, pa.int64())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(sent.value, same_label, most)
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, vectors, low, high = (np.frombuffer(row[c], np.int64) for c in list(BLOCK)[1:6])
                if len(at := search.reached(low, high, row["low_label"], row["high_label"])):
                    search.read(at, ids, labels, vectors.reshape(len(ids), -1))
        question, score, ids = search.found
        row, window = np.divmod(question, windows)
        yield pa.RecordBatch.from_pydict({"anchor_id": sent.value.ids[row], "window": window, "vec_id": ids,
                                          "score": score})

    zones = blocks.select("block", "low", "high", "low_label", "high_label")
    files = sorted(r["file"] for r in zones.mapInArrow(reach, "file long").distinct().collect())
    wanted = F.lit(False)
    for first, last in _ranges(files):
        wanted |= F.col("block").between(first << 32, ((last + 1) << 32) - 1)
    found = blocks.filter(wanted).mapInArrow(compare, "anchor_id long, window long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= most)


def mine(rows: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``rows`` has vec_id, label, vector (an array of whole numbers) and anchor
    (whether to search for the row). The score of two rows is their inner
    product; a shorter vector counts as if it ended in zeros. An anchor's
    positives are the best rows of its label, its negatives for a positive the
    best rows of other labels that score at least ``least_percent`` of the
    positive's score and at most that score. Equal scores go by smaller id.
    Rows without an id, label or vector take no part; of rows that share an id
    the one with the smallest label and vector does.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Anchors are sent to all tasks SENT at a time.
    """
    first = F.min(F.struct(F.col("label").cast("long").alias("label"), "vector", "anchor")).alias("row")
    whole = tables.saved(rows.dropna(subset=["vec_id", "label", "vector"]).groupBy("vec_id").agg(first).select(
        "vec_id", "row.*"), "vectors")
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks, chosen = in_blocks(whole.drop("anchor"), width), whole.filter("anchor")
    turns = -(-chosen.count() // SENT) or 1
    found = []
    for turn in range(turns):
        now = F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn
        sent = chosen.filter(now).select("vec_id", "label", "vector").toArrow()
        ids, labels = (sent.column(c).to_numpy() for c in ("vec_id", "label"))
        vectors = _matrix(sent.column("vector").combine_chunks(), width)
        whole_range = np.full((len(ids), 1), LEAST), np.full((len(ids), 1), MOST)
        same_label = nearest(blocks, Anchors(ids, labels, vectors, *whole_range), True, positives)
        best_of_label = tables.saved(same_label.select(
            F.col("anchor_id").alias("of_anchor"), (F.col("rank") - 1).alias("of_window"),
            F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        low, high = np.full((len(ids), positives), MOST), np.full((len(ids), positives), LEAST)
        row = {vec_id: i for i, vec_id in enumerate(ids.tolist())}
        for p in best_of_label.toLocalIterator():
            at = row[p["of_anchor"]], p["of_window"]
            low[at], high[at] = -(-least_percent * p["positive_score"] // 100), p["positive_score"]
        near = nearest(blocks, Anchors(ids, labels, vectors, low, high), False, negatives)
        found.append(tables.saved(near.join(
            best_of_label, (F.col("anchor_id") == F.col("of_anchor")) & (F.col("window") == F.col("of_window"))).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth row of the ``embeddings`` table.

    Components are rounded down to 256ths. Every seventh row moves to the next
    of ten labels, so that near copies with different labels occur. Rows with a
    null or non-finite component take no part.
    """
    usable = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return mine(spark.read.parquet(f"{folder}/embeddings.parquet").filter(usable).selectExpr(
        "vec_id", "if(vec_id % 7 = 0, (label + 1) % 10, label) as label",
        "transform(embedding, x -> floor(256 * double(x))) as vector", "vec_id % 100 = 0 as anchor"))
