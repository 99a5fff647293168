"""Stages that drop rows, and the whole chain, on rows made up for the test."""

import os
import random

import pytest

from tidepool.llm import exact_dedup, near_dedup, quality_rules

KINDS = "doc_id long, text string, lang string, source string, n_chars long, row int"
WORDS = [f"{a}{b}{c}" for a in "thern" for b in "aeiou" for c in "lmnst"]


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 7) for i, t in rows], KINDS).repartition(3)


def left(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)


def test_poor_rows_go_and_others_under_their_id_stay(spark):
    good = [(i, prose(i)) for i in range(40)]
    docs = frame(spark, [*good, (1, "junk"), (None, "junk"), (None, prose(50)), (None, None)])
    kept = quality_rules.drop_poor(docs)
    assert kept.schema == docs.schema
    assert left(kept) == sorted([*good, (None, prose(50))], key=repr)


def test_one_row_of_equal_texts_stays(spark):
    docs = frame(spark, [(1, "same"), (2, "Same"), (2, "same"), (1, "other"), (None, "none"), (None, "none"),
                         (3, None), (4, ""), (5, "once"), (5, "again"), (5, "again")])
    rows = exact_dedup.drop_copies(docs)
    assert rows.schema == docs.schema
    assert [(i, (t or "").lower()) for i, t in left(rows)] == [
        (1, "other"), (2, "same"), (4, ""), (5, "again"), (5, "once"), (None, "none")]


def test_one_row_of_near_copies_stays(spark):
    text, other = prose(1, 200), prose(2, 200)
    docs = frame(spark, [(7, text), (7, text + " end"), (None, text), (None, other), (None, other + " end"), (7, ""), (7, "")])
    kept = left(near_dedup.drop_near_copies(docs))
    assert len(kept) == 4 and (7, "") in kept
    assert sorted(t[:9] for _, t in kept if t) == sorted([text[:9], other[:9]])


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the vocabulary files in TOKENIZER_DIR")
def test_whole_chain(spark, tmp_path):
    import corpus_pipeline

    secret = prose(3) + " password = Zx81kQ0pLm44vT end"  # made up for the test
    rows = [*[(i, prose(i)) for i in range(10, 50)], (1, secret), (2, prose(10)), (3, prose(11) + " end"), (4, "junk")]
    docs = frame(spark, rows).drop("row")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {p.doc_id for p in pieces}
    assert len(ids) == 41 and 4 not in ids and 1 in ids
    assert len(ids & {2, 10}) == 1 and len(ids & {3, 11}) == 1
    none = tmp_path / "none"
    docs.limit(0).write.parquet(f"{none}/documents.parquet")
    assert corpus_pipeline.run(spark, str(none)).count() == 0
