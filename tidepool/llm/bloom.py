"""Bloom filters of a bounded size over 64-bit values, built by Spark tasks and sent to every task.

A filter only ever spares work: rows that it passes are still compared
exactly, so a filter that fills up costs time and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.words import mix

SLICE = 4096  # 64-bit words of a filter that travel in one row


def _places(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each value the filter word it falls in and its four bits there."""
    h = mix(values)
    bits = np.zeros(len(h), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return (h >> np.uint64(32)).astype(np.int64) % size, bits


def _filled(values: np.ndarray, size: int) -> np.ndarray:
    at, bits = _places(values, size)
    out = np.zeros(size, np.uint64)
    np.bitwise_or.at(out, at, bits)
    return out


def build(df: DataFrame, value: str, repeated: bool = False, bits_per_row: int = 16, most_bits: int = 1 << 28,
          most_parts: int = 256) -> np.ndarray:
    """The filter of a bigint column: of its values, or with ``repeated`` of those that occur twice or more.

    The filter has ``bits_per_row`` bits for each row, and ``most_bits`` at
    most (32 MB); beyond that more values pass by chance. Nulls are left out.
    At most ``most_parts`` partial filters are made and merged, each slice of
    them on its own.
    """
    rows = df.select(F.col(value).alias("value")).dropna()
    size = int(min(max(rows.count() * bits_per_row, SLICE * 64), most_bits)) // 64
    size += -size % SLICE

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, twice = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        for batch in batches:
            values, n = np.unique(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), return_counts=True)
            new = _filled(values, size)
            if repeated:
                twice |= (seen & new) | _filled(values[n > 1], size)
            seen |= new
        held = np.flatnonzero(seen.reshape(-1, SLICE).any(axis=1))
        for k in held:
            at = slice(k * SLICE, (k + 1) * SLICE)
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "seen": [seen[at].tobytes()],
                                              "twice": [twice[at].tobytes()]})

    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        seen, twice = np.zeros(SLICE, np.uint64), np.zeros(SLICE, np.uint64)
        for a, b in zip(parts["seen"], parts["twice"], strict=True):
            new = np.frombuffer(a, np.uint64)
            twice |= np.frombuffer(b, np.uint64) | (seen & new)
            seen |= new
        return pd.DataFrame({"slice": [key[0]], "bits": [(twice if repeated else seen).tobytes()]})

    merged = (rows.coalesce(most_parts).mapInArrow(part, "slice int, seen binary, twice binary")
              .groupBy("slice").applyInPandas(merge, "slice int, bits binary"))
    out = np.zeros(size, np.uint64)
    for row in merged.toLocalIterator():
        out[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.frombuffer(row["bits"], np.uint64)
    return out


def holds(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether a filter may hold each of ``values`` (64-bit, unsigned)."""
    at, mask = _places(values, len(bits))
    return (bits[at] & mask) == mask


def may_hold(df: DataFrame, bits: np.ndarray, value: Column) -> Column:
    """Whether a filter may hold ``value``: never false for a value it was built from; false for null."""
    sent = df.sparkSession.sparkContext.broadcast(bits.tobytes())

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        held = np.frombuffer(sent.value, np.uint64)
        return pd.Series(holds(held, values.fillna(0).to_numpy(np.int64).view(np.uint64))) & values.notna()

    return test(value)


def without(docs: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose bigint id is in ``dropped`` (one column of ids).

    Rows that the filter of dropped ids rules out pass straight through;
    only the others are shuffled for the exact comparison.
    """
    gone = dropped.toDF("dropped_id").dropna()
    flagged = may_hold(docs, build(gone, "dropped_id"), docs[id_col].cast("long"))
    rest = docs.filter(flagged)
    return docs.filter(~flagged).unionByName(rest.join(gone, rest[id_col] == gone["dropped_id"], "left_anti"))
