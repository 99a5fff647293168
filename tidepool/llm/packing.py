"""Packing tokenised documents into training windows of several sizes.

A document's ids are cut at the longest window. What is left over is routed
by its length to the shortest window that holds it. Windows are filled from
the longest tier down; a gap takes the longest shorter piece that fits, and
only when none fits a piece is cut. So every window is full, apart from a few
short ones at the end of a task's documents, whose lengths are powers of two.
Windows of one size form steps with the same number of tokens.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import tables
from tidepool.llm.bpe import VOCABULARY, sent_file, vocabulary_path
from tidepool.llm.word_table import WordTable

END_OF_TEXT = 2
WINDOWS = (512, 1024, 2048, 4096)
STEP_TOKENS = 1 << 16
#: Tokens of short pieces that wait for a window; more give better fits.
WAITING = 1 << 20

COLUMNS = {"start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long", "sequence_id": "long",
           "offset": "long", "window": "int", "step_id": "long"}


class Piece(NamedTuple):
    """A run of a document's ids; pieces sort by length, then by arrival."""

    length: int
    order: int
    start: int
    doc: tuple  # id, all ids as bytes

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(length=length), self._replace(length=self.length - length, start=self.start + length)


class Packer:
    """Fills windows with the documents of one task; ids of windows and steps start at ``first``."""

    def __init__(self, first: int):
        self.waiting: list[Piece] = []
        self.tokens, self.order, self.sequence, self.step = 0, 0, first, first
        self.steps: dict[int, list[int]] = defaultdict(lambda: [0, STEP_TOKENS])  # by size: open step, its tokens
        self.rows: list[tuple] = []

    def add(self, doc_id: object, ids: bytes) -> None:
        self.order += 1
        rest = Piece(len(ids) // 4, self.order, 0, (doc_id, ids))
        while rest.length >= WINDOWS[-1]:
            full, rest = rest.cut(WINDOWS[-1])
            self._emit([full])
        if rest.length:
            self._wait(rest)
        if self.tokens >= WAITING:
            self.pack()

    def _wait(self, piece: Piece) -> None:
        insort(self.waiting, piece)
        self.tokens += piece.length

    def _take(self, i: int) -> Piece:
        piece = self.waiting.pop(i)
        self.tokens -= piece.length
        return piece

    def pack(self) -> None:
        """Fill windows for as long as there are enough tokens for the longest waiting piece's tier."""
        while self.waiting:
            size = next(w for w in WINDOWS if w >= self.waiting[-1].length)
            if self.tokens < size:
                break
            window = [self._take(-1)]
            gap = size - window[0].length
            while gap:
                fits = bisect_right(self.waiting, gap, key=lambda p: p.length)
                piece = self._take(max(fits - 1, 0))
                if piece.length > gap:
                    piece, rest = piece.cut(gap)
                    self._wait(rest)
                window.append(piece)
                gap -= piece.length
            self._emit(window)

    def finish(self) -> None:
        self.pack()
        while self.tokens:
            gap, window = 1 << (self.tokens.bit_length() - 1), []
            while gap:
                piece = self._take(-1)
                if piece.length > gap:
                    piece, rest = piece.cut(gap)
                    self._wait(rest)
                window.append(piece)
                gap -= piece.length
            self._emit(window)

    def _emit(self, window: list[Piece]) -> None:
        size, offset = sum(p.length for p in window), 0
        step = self.steps[size]
        if step[1] >= STEP_TOKENS:
            step[:] = self.step, 0
            self.step += 1
        step[1] += size
        for p in window:
            doc_id, ids = p.doc
            crc = zlib.crc32(memoryview(ids)[4 * p.start:4 * (p.start + p.length)])
            self.rows.append((doc_id, p.start, p.length, crc, len(ids) // 4, self.sequence, offset, size, step[0]))
            offset += p.length
        self.sequence += 1


@cache
def loaded(name: str) -> WordTable:
    """The table of a vocabulary file sent to the executors; made once per worker process."""
    return WordTable(SparkFiles.get(name))


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a window.

    Each text is encoded and closed with END_OF_TEXT, so null and empty texts
    are one token. Every id lies in exactly one piece. Returns doc_id, start
    and length of the piece in its document, the CRC-32 of its ids as
    little-endian 32-bit numbers, the document's tokens, the window
    (sequence_id, and window for its size), the offset there, and the step.
    """
    name = sent_file(docs.sparkSession, vocabulary)
    texts = tables.id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    end = END_OF_TEXT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = loaded(name)
        packer = Packer(TaskContext.get().partitionId() << 33)

        def packed() -> pa.RecordBatch:
            columns = zip(*packer.rows, strict=True)
            ids = pa.array(next(columns), doc_type)
            out = {"doc_id": ids} | {c: pa.array(v, pa.int32() if COLUMNS[c] == "int" else pa.int64())
                                     for c, v in zip(COLUMNS, columns, strict=True)}
            packer.rows = []
            return pa.RecordBatch.from_pydict(out)

        doc_type = pa.int64()
        for batch in tables.small_batches(batches):
            doc_type = batch.column("doc_id").type
            ids, n = table.encode(batch.column("text"))
            for doc_id, stop, size in zip(batch.column("doc_id").to_pylist(), n.cumsum(), n, strict=True):
                packer.add(doc_id, ids[stop - size:stop].tobytes() + end)
            if packer.rows:
                yield packed()
        packer.finish()
        if packer.rows:
            yield packed()

    return texts.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))


def document_packing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Windows of up to 4096 tokens over the whole ``documents`` table."""
    return pack(tables.documents(spark, folder), vocabulary_path(tokenizers, VOCABULARY))
