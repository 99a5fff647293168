"""Word counts over text lines, and over word ids drawn from a lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.joins import broadcast_if_small
from tidepool.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan
from tidepool.sources.tables import read_table


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: (line_id, pos, word), splitting at every single space.

    Case, punctuation, tabs and empty tokens are kept, so the number of
    tokens of a line is its number of spaces plus one.
    """
    return (lines.select("line_id", F.posexplode(F.split(F.col("value"), " ", -1)).alias("p", "word"))
            .select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "word"))


def word_count_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Final count per distinct token over all lines (partial counts before the shuffle)."""
    return tokens(read_table(spark, sf_dir, "text_lines")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_top_k(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties by word in code-point order.

    An ordered limit keeps only k rows per partition before merging, so
    the vocabulary never meets in one task; only the k winners are ranked.
    """
    top = word_count_batch(spark, sf_dir).orderBy(F.desc("n"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rnk"), "word", "n")


def running_word_counts(lines: DataFrame, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per token, how often its word has occurred up to and including it, in (line_id, pos) order.

    Frequent words are hot keys; the chunked scan slices them by line_id.
    """
    t = tokens(lines)
    return ordered_scan(t, ["word"], ["line_id", "pos"], [Running("n", "count", F.lit(1))],
                        time_col="line_id", rows_per_chunk=rows_per_chunk)


def word_count_to_files_rows(spark: SparkSession, sf_dir: str,
                             rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The running word count emitted after every token."""
    return running_word_counts(read_table(spark, sf_dir, "text_lines"), rows_per_chunk).select(
        "line_id", "pos", "word", "n")


def word_count_generated(spark: SparkSession, sf_dir: str,
                         rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Generated word ids mapped through the lexicon, with a running count per word.

    The lexicon is a fixed dictionary of a few rows and is broadcast; an id
    it lacks, or a null id, gives a null word, and null words count together.
    """
    picks = read_table(spark, sf_dir, "word_picks")
    lexicon = broadcast_if_small(read_table(spark, sf_dir, "lexicon"))
    words = picks.join(lexicon, "word_id", "left").select("seq", "word")
    out = ordered_scan(words, ["word"], ["seq"], [Running("n", "count", F.lit(1))], time_col="seq",
                       rows_per_chunk=rows_per_chunk)
    return out.select("seq", "word", "n")


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ------------------------

_TOKENS_SQL = """WITH t AS (SELECT line_id, unnest(string_split(value, ' ')) AS word,
  generate_subscripts(string_split(value, ' '), 1) AS pos FROM text_lines)
"""

WORD_COUNT_BATCH_SQL = _TOKENS_SQL + "SELECT word, count(*) AS n FROM t GROUP BY word"

WORD_TOP_K_SQL = _TOKENS_SQL + """, c AS (SELECT word, count(*) AS n FROM t GROUP BY word)
SELECT rnk, word, n FROM (SELECT row_number() OVER (ORDER BY n DESC, word COLLATE "binary") AS rnk, word, n FROM c)
WHERE rnk <= 20"""

WORD_COUNT_TO_FILES_ROWS_SQL = _TOKENS_SQL + """SELECT line_id, pos, word, count(*) OVER (PARTITION BY word
  ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS n FROM t"""

WORD_COUNT_GENERATED_SQL = """WITH w AS (SELECT p.seq, l.word FROM word_picks p LEFT JOIN lexicon l ON p.word_id = l.word_id)
SELECT seq, word, count(*) OVER (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n FROM w"""
