"""Rule-based quality filter whose thresholds come from the corpus itself.

Every text gets counts (words, symbols, repeated lines, repeated runs of
words, capitals). Per language and source, mergeable quantile sketches of
each measure give its usual range there; a text outside that range fails. The
language and the whole corpus bound that range, so a source that is mostly
poor does not pass by its own standard, and small sources follow them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bloom, tables
from tidepool.llm.words import SPACES, hash_windows, hash_words, mix, text_bytes

WINDOW = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
#: How far texts may lie above the middle one, in steps from there to the upper quartile.
REACH = 10
#: So many marks, or repeated lines, are never unusual in a text of middling length.
FEW = 5
#: A source or language counts as if it had so many more texts that are usual in the wider group.
SHARED = 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_letters", "n_marks")


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[np.frombuffer(characters, np.uint8)] = True
    return out


SYMBOL = _table(b"#*$%&|<>")
CAPITAL = _table(bytes(range(65, 91)))
LETTER = _table(bytes([*range(65, 91), *range(97, 123)]))
MARK = _table(b"!?;:")
#: First bytes of UTF-8 characters other than white space.
WORD_CHAR = np.array([b & 0xC0 != 0x80 and b not in SPACES for b in range(256)])

#: What is counted, and what it is measured against.
MEASURES = {
    "symbols": ("n_symbols", "n_words"),
    "dup_lines": ("n_dup_lines", "n_words"),
    "capitals": ("n_capitals", "n_letters"),
    "marks": ("n_marks", "n_words"),
}


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set in each text; ``starts`` has where the texts begin, and the end."""
    out = np.zeros(len(starts) - 1, np.int64)
    some = np.flatnonzero(np.diff(starts))
    if len(some):
        out[some] = np.add.reduceat(flags, starts[some], dtype=np.int64)
    return out


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of WINDOW words found there twice or more."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    windows = hash_windows(words, WINDOW)
    inside = np.flatnonzero(text[:len(windows)] == text[WINDOW - 1:][:len(windows)])
    keys = windows[inside] ^ mix(text[inside].astype(np.uint64))
    _, which, n = np.unique(keys, return_inverse=True, return_counts=True)
    again, covered = inside[n[which] > 1], np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[again + k] = True
    return _per_text(covered, first)


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.small_batches(batches):
        column = batch.column("text")
        data, starts = text_bytes(column)
        words, first = hash_words(column, fold_case=False)
        lines = [_repeated_lines(data[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        counts = (np.diff(first), _per_text(WORD_CHAR[data], starts), _per_text(SYMBOL[data], starts), lines,
                  _repeated_words(words, first), _per_text(CAPITAL[data], starts), _per_text(LETTER[data], starts),
                  _per_text(MARK[data], starts))
        yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("doc_id", "lang", "source")}
                                         | {c: pa.array(n, pa.int64()) for c, n in zip(COUNTS, counts, strict=True)})


def _limits(rows: DataFrame) -> DataFrame:
    """The highest usual value of each measure per language and source: of_lang, of_source, limits (an array).

    All limits come from quantiles: the middle value, REACH times its distance
    from the upper quartile, and what FEW marks make in a text of middling
    length. A group's limits are averaged with those of its language, and a
    language's with those of the corpus, by numbers of texts; they never lie
    above these.
    """
    def quantile(value: str, at: float) -> Column:
        return F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double(F.expr(value)), F.lit(at))

    own = [quantile(m, 0.5) + REACH * (quantile(m, 0.75) - quantile(m, 0.5))
           + FEW / F.greatest(quantile(f"double({base})", 0.5), F.lit(1.0)) for m, (_, base) in MEASURES.items()]
    levels = tables.saved(rows.rollup("lang", "source").agg(
        F.grouping_id().alias("level"), F.count("*").alias("n"), F.array(*own).alias("own")), "levels")

    def within(wider: str) -> Column:
        return F.zip_with("own", wider, lambda x, y: (F.col("n") * F.least(x, y) + SHARED * y) / (F.col("n") + SHARED))

    corpus = levels.filter("level = 3").select(F.col("own").alias("of_all"))
    langs = levels.filter("level = 1").join(F.broadcast(corpus)).select(
        F.col("lang").alias("of_lang"), within("of_all").alias("of_language"))
    groups = levels.filter("level = 0").join(langs, F.col("lang").eqNullSafe(F.col("of_lang")))
    return groups.select("of_lang", F.col("source").alias("of_source"), within("of_language").alias("limits"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """Counts and verdict for every row of ``docs``: doc_id, the counts in COUNTS, base_failed and kept.

    ``base_failed``: fewer than 10 words, or over 20 % of the words lie in a
    run of five that occurs twice or more. ``kept`` is false if that holds or a
    measure is unusual for the text's language and source. Nulls count as a
    language or source of their own, a null text as empty. The sketches of a
    group are built in parts and merged, so a source of any size costs no task
    more than its share; they leave out texts that already failed.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), docs[lang_col].cast("string").alias("lang"),
                        docs[source_col].cast("string").alias("source"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
    kinds = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang string, source string"
    counts = tables.saved(texts.mapInArrow(_count, f"{kinds}, {', '.join(f'{c} long' for c in COUNTS)}"), "counts")
    failed = F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")
    rows = counts.withColumns({"base_failed": failed} | {
        m: F.expr(f"{count} / greatest({base}, 1)") for m, (count, base) in MEASURES.items()})
    limits = tables.saved(_limits(rows.filter("not base_failed")), "limits")
    placed = rows.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                       & F.col("source").eqNullSafe(F.col("of_source")), "left")
    unusual = F.lit(False)
    for i, measure in enumerate(MEASURES):
        unusual |= F.coalesce(F.col(measure) > F.col("limits")[i], F.lit(False))
    return placed.select("doc_id", *COUNTS, "base_failed", (~(F.col("base_failed") | unusual)).alias("kept"))


def drop_poor(docs: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that the rules keep; each row is judged, whatever its id."""
    docs, row = tables.numbered(docs)
    verdicts = tables.saved(judge(docs, row, **columns), "verdicts")
    return bloom.without(docs, row, verdicts.filter("not kept").select("doc_id")).drop(row)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts for the whole ``documents`` table."""
    return judge(tables.documents(spark, folder)).select("doc_id", *COUNTS[:5], "base_failed", "kept")
