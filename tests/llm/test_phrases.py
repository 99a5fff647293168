"""Counted phrases against plain counting in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidepool.llm import phrases

KINDS = "lang string, text string, word string, n int"


def brute(rows, most_words, least, percent, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, most_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(a for p, a in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            inside = (b for q, b in found.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if all(100 * b < percent * a for b in inside):
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def made_up_texts(n):
    """Random words with repeated phrases and odd characters, all made up for the test."""
    r = random.Random(n)
    words = ["a", "b", "B", "the", "É", "é", "\x1c", "x\x00y", "new", "york", "city", "#"]
    rows = [("en", None), (None, "a b"), ("und", "A b a b"), ("en", ""), ("de", " \t\n"), ("de", "the the the the the")]
    for _ in range(n):
        text = "".join(r.choice(words) + r.choice([" ", " ", " ", "\t", "  ", ". ", "\r\n", ","]) for _ in range(60))
        rows.append((r.choice(["en", "en", "de", None]), text + "in new York City today"))
    return rows


@pytest.mark.parametrize("most_words, top", [(3, 2000), (4, 15)])
def test_phrases_match_plain_counting(spark, most_words, top):
    rows = made_up_texts(60)
    docs = spark.createDataFrame([(*row, "w", 1) for row in rows], KINDS).repartition(5)
    found = phrases.collocations(docs, most_words, 4, 50, top).collect()
    assert sorted(map(tuple, found)) == brute(rows, most_words, 4, 50, top)


def test_long_text(spark):
    text = "one two three. " * 200_000
    found = phrases.collocations(spark.createDataFrame([("en", text, "", 1)], KINDS)).collect()
    assert [tuple(r)[2:] for r in found] == [("one two three", 200_000, 200_000, 200_000, 600_000, 10**6)]


def test_tables_without_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], KINDS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "one two", "", 1)], KINDS)).count() == 0


@pytest.mark.parametrize("bits, more", [(1, 1), (3, 5), (4, 8), (9, 3)])
def test_permutation_keeps_all_pairs_apart(bits, more):
    first, rest = (x.ravel().astype(np.uint64) for x in np.meshgrid(np.arange(1 << bits), np.arange(1 << more)))
    quotient, remainder = phrases.permute(first, rest, bits, more)
    assert len(set(zip(quotient.tolist(), remainder.tolist(), strict=True))) == 1 << (bits + more)
    assert int(quotient.max()) < 1 << bits and int(remainder.max()) < 1 << more
    assert all((a == b).all() for a, b in zip(phrases.restore(quotient, remainder, bits, more), (first, rest), strict=True))
