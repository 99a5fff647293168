"""Hashes of the words of whole Arrow text columns, without a Python object per word.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SPACES = np.array([9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit values that spreads every input bit over the output."""
    x = np.asarray(x, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[SPACES] = 0
    return values


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


VALUES = {fold: _byte_values(fold) for fold in (False, True)}
POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts without nulls, and where each text starts, with the end."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    if at[0] == at[-1]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8, at[-1] - at[0], at[0]), at - at[0]


def hash_words(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the index of each text's first word, with the end.

    ``fold_case`` treats A-Z as a-z. The words of text ``i`` are
    ``hashes[first[i]:first[i + 1]]``. Memory is 8 bytes a word plus a fixed
    block, however long a text or a word is.
    """
    data, texts = text_bytes(column)
    values = VALUES[fold_case]
    hashes, starts = [], []
    open_at = None  # start of the word that the previous block cut, if any
    for low in range(0, len(data), BLOCK):
        v = values[data[low:low + BLOCK]]
        word = v != 0
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        begins[0] &= open_at is None
        new = texts[np.searchsorted(texts, low):np.searchsorted(texts, low + len(v))] - low
        begins[new] = word[new]
        at = np.flatnonzero(begins)
        v *= POWERS[:len(v)]
        if open_at is not None and (first := at[0] if len(at) else len(v)):
            rest = int(v[:first].sum(dtype=np.uint64))
            hashes[-1][-1:] += np.uint64(rest * pow(BASE, low - open_at, 1 << 64) % (1 << 64))
        if len(at):
            hashes.append(np.add.reduceat(v, at) * INVERSES[at])
            starts.append(at + low)
        if not word[-1]:
            open_at = None
        elif len(at):
            open_at = low + int(at[-1])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), texts)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive words, in order; the caller drops windows that leave a text."""
    n = max(len(words) - size + 1, 0)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ words[k:k + n]) * np.uint64(BASE)
        out ^= out >> np.uint64(29)
    return mix(out)
