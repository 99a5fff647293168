"""Copies and near copies against plain comparisons of all pairs."""

import hashlib
import random

import numpy as np
import pytest

from tidepool.llm import exact_dedup, near_dedup

KINDS = "doc_id long, text string, kept string, component_id int"


def frame(spark, texts):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], KINDS)


def ascii_lower(text):
    return (text or "").encode().lower()


def made_up_texts():
    """Random words, with copies, edited copies and odd rows, all made up for the test."""
    r = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "two words", "É a b c", "é a b c", "x" * 50_000]
    for _ in range(25):
        base = r.choices(words, k=r.choice([5, 12, 60, 200]))
        texts.append(" ".join(base))
        for _ in range(r.randrange(4)):
            edited = list(base)
            for _ in range(r.randrange(4)):
                edited[r.randrange(len(edited))] = r.choice(words)
            texts.append(r.choice([" ", "\t"]).join(edited).upper())
    return list(enumerate(texts))


def test_copies_match_grouping_by_text(spark):
    texts = [*made_up_texts(), (3, "one"), (None, "only without id"), (None, "one")]
    groups = {}
    for i, t in texts:
        groups.setdefault(ascii_lower(t), []).append(i)
    rows = exact_dedup.group_copies(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    known = {hashlib.sha256(t).hexdigest(): ids for t, ids in groups.items()}
    for row in rows:
        ids = known[row.text_sha256]
        largest = max((i for i in ids if i is not None), default=None)
        assert (row.keep_id, row.group_size, row.kept) == (largest, len(ids), row.doc_id == largest)


def brute_components(texts, size, percent):
    sets = {}
    for i, t in texts:
        words = ascii_lower(t).split()
        runs = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
        sets[i] = runs
    component = {i: i for i in sets}
    moved = True
    while moved:
        moved = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * shared >= percent * len(sets[a] | sets[b]):
                    low = min(component[a], component[b])
                    moved |= component[a] != component[b]
                    component[a] = component[b] = low
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


@pytest.mark.parametrize("size", [4, 5])
def test_near_copies_match_all_pairs(spark, size):
    texts = made_up_texts()
    rows = near_dedup.group_near_copies(frame(spark, texts), words=size).collect()
    assert {r.doc_id: tuple(r[1:]) for r in rows} == brute_components(texts, size, 80)


def test_near_copies_within_a_crowd_of_similar_texts_are_found(spark):
    # Made-up words: all texts share a template and many buckets, but few are near copies of another.
    r = random.Random(6)

    def edited(words):
        at = r.sample(range(0, 200, 5), 5)
        return [f"x{r.random()}" if i in at else w for i, w in enumerate(words)]

    crowd = [edited([f"w{i}" for i in range(200)]) for _ in range(400)]
    texts = [(i, " ".join(words)) for i, words in enumerate([*crowd, *map(edited, crowd[200:204])])]
    component = {x.doc_id: x.component_id for x in near_dedup.group_near_copies(frame(spark, texts), words=4).collect()}
    assert [component[400 + i] for i in range(4)] == [component[200 + i] for i in range(4)]


def test_empty_tables(spark):
    none = frame(spark, [])
    assert exact_dedup.group_copies(none).count() == 0
    assert near_dedup.group_near_copies(none).count() == 0


def test_dropping_copies_leaves_other_columns(spark):
    docs = frame(spark, [(1, "a b c d e f"), (2, "A b c d e f"), (3, "other words than those of the rest")])
    kept = exact_dedup.drop_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert sorted(r.doc_id for r in near_dedup.drop_near_copies(docs).collect()) == [1, 3]


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    r = np.random.default_rng(3)
    for size in (1, 50, 3000):
        one = np.unique(r.integers(0, 1 << 63, size, np.uint64))
        two = np.unique(np.concatenate([one[size // 5:], r.integers(0, 1 << 63, size // 4, np.uint64)]))
        x, y = near_dedup.sketches([one, two]).view(np.uint64)
        assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(one, two))
