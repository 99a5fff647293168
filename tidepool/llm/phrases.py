"""Phrases whose words occur together more often than apart, counted in quotient filters.

Texts become runs of word numbers. A phrase is its word numbers side by side,
permuted by an invertible function; the first word's part is then the
quotient, the others' the remainder. A filter holds sorted quotients, full
remainders and counts, so counts are exact, and the filters of all tasks are
merged range by range of the quotient.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm import bloom, tables
from tidepool.llm.words import mix, text_bytes

UNKNOWN = "und"
#: A-Z as a-z, a tab as a space, and every character that ends a piece as a line feed.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[9] = 32
PLAIN[np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)] = 10

#: Entries that a task holds before it sends them on, and that a merge gets from the average task.
HELD = 1 << 22
#: Words are numbered within so many groups, which takes no order over all of them.
GROUPS = 256

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]  # quotients, remainders, counts


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column of texts without nulls, and the number of the piece that each lies in."""
    data, at = text_bytes(texts)
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(at.astype(np.int64)),
                                                                  pa.py_buffer(PLAIN[data])])
    words = pc.split_pattern(pc.list_flatten(pc.split_pattern(plain, "\n")), " ")
    piece, words = pc.list_parent_indices(words), pc.list_flatten(words)
    filled = pc.not_equal(words, "")
    return words.filter(filled), piece.filter(filled).to_numpy(zero_copy_only=False)


def _number_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of texts of one language a row for each word, with a code, and one with the texts as codes."""
    block = count(TaskContext.get().partitionId() << 33)
    for batch in tables.small_batches(batches):
        for lang in pc.unique(batch.column("lang")):
            words, piece = cut_words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
            coded = words.dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int32) + 1
            n = len(coded.dictionary)
            run = np.insert(codes, np.flatnonzero(np.diff(piece)) + 1, 0)
            yield pa.RecordBatch.from_pydict({
                "block": pa.repeat(next(block), n + 1), "lang": pa.repeat(lang, n + 1),
                "word": pa.concat_arrays([coded.dictionary.cast(pa.string()), pa.nulls(1, pa.string())]),
                "code": pa.array(np.arange(1, n + 2), pa.int32()),
                "n": pa.array(np.bincount(codes, minlength=n + 2)[1:], pa.int64()),
                "run": pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array([run.tobytes()], pa.binary())])})


def _narrow(values: np.ndarray, width: int) -> bytes:
    """Numbers in ``width`` bytes each."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _wide(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def _renumber(runs: DataFrame, numbers: DataFrame, width: int) -> DataFrame:
    """(run): runs of a block's codes as runs of word numbers; a code without a number becomes 0."""

    def replace(run: pa.Table, known: pa.Table) -> pa.Table:
        codes = [np.frombuffer(r.as_buffer(), np.int32) for r in run.column("run")]
        number = np.zeros(max((int(c.max(initial=0)) for c in codes), default=0) + 1, np.uint64)
        number[known.column("code").to_numpy()] = known.column("number").to_numpy()
        return pa.table({"run": pa.array([_narrow(number[c], width) for c in codes], pa.binary())})

    return runs.groupBy("block").cogroup(numbers.groupBy("of_block")).applyInArrow(replace, "run binary")


def permute(first: np.ndarray, rest: np.ndarray, bits: int, more: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotient of ``bits`` bits and remainder of ``more`` bits; no two pairs of such numbers give the same."""
    rest = rest ^ (mix(first) >> np.uint64(64 - more))
    return first ^ (mix(rest) >> np.uint64(64 - bits)), rest


def restore(quotient: np.ndarray, remainder: np.ndarray, bits: int, more: int) -> tuple[np.ndarray, np.ndarray]:
    """The pair that ``permute`` got."""
    first = quotient ^ (mix(remainder) >> np.uint64(64 - bits))
    return first, remainder ^ (mix(first) >> np.uint64(64 - more))


def merge(parts: Iterable[Entries]) -> Entries:
    """One sorted list of entries; equal ones are added up."""
    quotient, remainder, n = map(np.concatenate, zip(*parts, strict=True))
    order = np.lexsort((remainder, quotient))
    quotient, remainder, n = quotient[order], remainder[order], n[order]
    new = np.flatnonzero(np.append(True, (np.diff(quotient) != 0) | (np.diff(remainder) != 0))[:len(n)])
    return quotient[new], remainder[new], np.add.reduceat(n, new) if len(n) else n


def _side_by_side(words: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Every ``length`` consecutive words as one number."""
    out = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for k in range(length):
        out = (out << np.uint64(bits)) | words[k:k + len(out)]
    return out


def count_phrases(runs: DataFrame, length: int, bits: int, least: int, parts: int,
                  shorter: np.ndarray | None = None) -> DataFrame:
    """(words, a): phrases of ``length`` words, as arrays of word numbers, that occur ``least`` times or more.

    ``runs`` has word numbers of ``bits`` bits; no phrase contains a 0.
    ``shorter`` is a Bloom filter of the frequent phrases with one word less:
    a phrase with a part that it rules out is not counted. Entries are merged
    in ``parts`` ranges of the quotient, which the permutation fills evenly.
    """
    more, width = bits * (length - 1), -(-bits // 8)
    if bits > 32 or more > 64:
        raise ValueError(f"phrases of {length} words out of 2^{bits} do not fit in a filter")
    rest_width = -(-more // 8)
    sent = None if shorter is None else runs.sparkSession.sparkContext.broadcast(shorter.tobytes())

    def entries(run: bytes) -> Entries:
        words = _wide(run, width)
        known = words != 0
        whole = np.ones(max(len(words) - length + 1, 0), bool)
        for k in range(length):
            whole &= known[k:k + len(whole)]
        rest = _side_by_side(words, length - 1, bits)
        if sent is not None:
            frequent = bloom.holds(np.frombuffer(sent.value, np.uint64), rest)
            whole &= frequent[:len(whole)] & frequent[1:][:len(whole)]
        at = np.flatnonzero(whole)
        return merge([(*permute(words[at], rest[at + 1], bits, more), np.ones(len(at), np.uint64))])

    def packed(held: list[Entries]) -> pa.RecordBatch:
        quotient, remainder, n = merge(held)
        part = (quotient * np.uint64(parts)) >> np.uint64(bits)
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(part) != 0)[:len(part)]), len(part))
        rows = []
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            slots, filled = np.unique(quotient[i:j], return_counts=True)
            rows.append((int(part[i]), _narrow(slots, width), _narrow(filled, 4), _narrow(remainder[i:j], rest_width),
                         _narrow(n[i:j], 8)))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(columns)],
                                          ["part", "slots", "filled", "remainders", "counts"])

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for run in batch.column("run"):
                held.append(entries(run.as_buffer()))
                n += len(held[-1][0])
                if n >= HELD:
                    yield packed(held)
                    held, n = [], 0
        if held:
            yield packed(held)

    def total(part: pa.Table) -> pa.Table:
        rows = zip(*(part.column(c).to_pylist() for c in ("slots", "filled", "remainders", "counts")), strict=True)
        quotient, remainder, n = merge((np.repeat(_wide(slots, width), _wide(filled, 4).astype(np.int64)),
                                        _wide(remainders, rest_width), _wide(counts, 8))
                                       for slots, filled, remainders, counts in rows)
        some = n >= least
        first, rest = restore(quotient[some], remainder[some], bits, more)
        later = [(rest >> np.uint64(bits * k)) & np.uint64((1 << bits) - 1) for k in reversed(range(length - 1))]
        flat = np.stack([first, *later], axis=1).ravel().astype(np.int64)
        starts = pa.array(np.arange(0, len(flat) + 1, length), pa.int32())
        return pa.table({"words": pa.ListArray.from_arrays(starts, flat), "a": pa.array(n[some].astype(np.int64))})

    return (runs.mapInArrow(filters, "part long, slots binary, filled binary, remainders binary, counts binary")
            .groupBy("part").applyInArrow(total, "words array<long>, a long"))


def _scored(counts: DataFrame) -> DataFrame:
    """(words, a, l, r, score) for every phrase of two words or more in ``counts``: its lowest score over all cuts."""
    cuts = counts.filter("size(words) > 1").select(
        "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).selectExpr(
        "words", "a", "k", "slice(words, 1, k) as first", "slice(words, k + 1, size(words)) as rest")
    both = cuts.join(counts.selectExpr("words as first", "a as l"), "first").join(
        counts.selectExpr("words as rest", "a as r"), "rest")
    exact = "cast({} as decimal(16, 0))"
    score = "1000000 * {0} * {0} div ({1} * {2})".format(*map(exact.format, "alr"))
    least = F.min(F.struct(F.expr(score).alias("score"), "k", "l", "r")).alias("cut")
    return both.groupBy("words", "a").agg(least).select("words", "a", "cut.l", "cut.r", "cut.score")


def _not_covered(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` less the phrases that mostly, by ``percent``, occur inside one longer phrase."""
    inside = scored.filter("size(words) > 2").select("a", F.explode(F.expr("""
        flatten(transform(sequence(2, size(words) - 1), n ->
            transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))""")).alias("words"))
    longest = inside.groupBy("words").agg(F.max("a").alias("longer"))
    return scored.join(longest, "words", "left").filter(
        f"longer is null or 100 * longer < {percent} * a").drop("longer")


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A-Z count as a-z. Phrases have 2 to ``most_words`` words, cross no
    punctuation or line end, and occur ``least`` times or more: a times. Cut
    in two, the parts occur l and r times. The score is a million times
    a * a / (l * r), rounded down, for the cut where it is lowest (the first
    of equal ones). A phrase goes if a longer one covers ``covered_percent`` of
    its occurrences. Ties in score go by a, then by the phrase's bytes. n is
    the number of words in the language. A null language counts as UNKNOWN, a
    null text as empty; repeated rows count each time.
    """
    texts = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
    blocks = tables.saved(texts.mapInArrow(
        _number_in_blocks, "block long, lang string, word string, code int, n long, run binary"), "blocks")
    coded = blocks.filter("run is null")
    found = tables.saved(coded.groupBy("lang", "word").agg(F.sum("n").alias("a")), "words")
    group = F.pmod(F.xxhash64("lang", "word"), F.lit(GROUPS))
    words = tables.saved(found.filter(F.col("a") >= least).withColumn("group", group).withColumn(
        "number", F.row_number().over(Window.partitionBy("group").orderBy("lang", "word")) * GROUPS + F.col("group")),
        "numbers").drop("group")
    highest, total = words.agg(F.max("number"), F.sum("a")).first()
    bits, parts = int(highest or 1).bit_length(), -(-(total or 0) // HELD) or 1

    numbers = coded.join(words, ["lang", "word"]).selectExpr("block as of_block", "code", "number")
    coded_runs = blocks.filter("run is not null").select("block", "run")
    runs = tables.saved(_renumber(coded_runs, numbers, -(-bits // 8)), "runs")
    counts, shorter = words.select(F.array("number").alias("words"), "a"), None
    for length in range(2, most_words + 1):
        longer = tables.saved(count_phrases(runs, length, bits, least, parts, shorter), "phrases")
        counts = counts.unionByName(longer)
        if length < most_words:
            packed = F.aggregate("words", F.lit(0).cast("long"), lambda sum, x: F.shiftleft(sum, bits).bitwiseOR(x))
            shorter = bloom.build(longer.select(packed.alias("phrase")), "phrase")

    kept = _not_covered(tables.saved(_scored(counts), "scored"), covered_percent)
    spelled = kept.select("*", F.posexplode("words").alias("at", "number")).join(
        words.select("lang", "word", "number"), "number").groupBy("words", "lang", "a", "l", "r", "score").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
        .alias("phrase"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each language's best are first sought in parts, so that no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = spelled.withColumn("share", share).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    sizes = found.groupBy("lang").agg(F.sum("a").alias("n"))
    return ranked.filter(F.col("rank") <= top).join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the ``documents`` table."""
    return collocations(tables.documents(spark, folder))
