"""Verdicts on web addresses against a plain reading of the rules, and on addresses kept from the model."""

import random

import pytest

from tidepool.llm import url_filter
from tidepool.llm.url_filter import Rule

KINDS = "page_id long, url string, host string, score int"

# Addresses made up for the test.
ODD = [
    None, "", "no address", "://", "http://", "HTTP://Example.COM", "http://example.com/", "http://example.com/en/",
    "http://www.example.com/en/x?q=/en/", "http://m.www.example.com/en/", "http://notexample.com/en/",
    "http://a.net/es/?a=b", "http://a.net/es", "http://a.net?x=/es/", "http://a.net#/es/", "ftp://ÄB.net/fr/é#x",
    "http://a.net/fr/http://b.com/", "http://com/", "http://x.org/en/\nfr", "http://a.net/es/" + "x1/" * 30_000,
    "http://example.com/en/", "http://user@a.com:80/en/",
]


def read_plainly(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = rest[:cut].encode().lower().decode()
    path = rest[cut:].split("?")[0].split("#")[0]
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule and ("block" if rule.blocks else "allow")


def test_rules_match_a_plain_reading(spark):
    urls = list(enumerate([*ODD, *ODD]))
    rows = url_filter.judge(spark.createDataFrame([(i, u, "h", 1) for i, u in urls], KINDS)).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule, verdict = read_plainly(urls[row.page_id][1], url_filter.RULES)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or ("block" if row.score >= 0.5 else "allow"))
        assert 0 <= row.score <= 1


def test_of_equally_long_rules_the_first_decides(spark):
    rules = (Rule("b.com", "/", True), Rule("com", "/ab", False), Rule("b.com", "/", False))
    pages = spark.createDataFrame([(1, "http://b.com/ab", "", 1)], KINDS)
    assert url_filter.judge(pages, rules).first().verdict == "block"


@pytest.mark.parametrize("blocks, verdict", [(True, "block"), (False, "allow")])
def test_labels_of_one_kind_decide_for_all(spark, blocks, verdict):
    pages = spark.createDataFrame([(1, "http://a.com/", "", 1), (2, None, "", 1)], KINDS)
    rows = url_filter.judge(pages, (Rule("com", "/", blocks),)).collect()
    assert [r.verdict for r in rows] == [verdict] * 2


def test_empty_table(spark):
    assert url_filter.judge(spark.createDataFrame([], KINDS)).count() == 0


def test_model_knows_addresses_like_those_that_rules_block(spark):
    # Made-up addresses: blocked hosts use long numbers and many parameters; no rule names the last third.
    r = random.Random(3)
    urls = []
    for i in range(1200):
        bad, known = i % 2 == 0, i % 3 > 0
        host = f"w{r.randrange(400)}.{('bad' if bad else 'good') if known else 'new'}.org"
        tail = f"{r.randrange(10**12)}?a=1&b={r.randrange(10**6)}&c=3" if bad else f"{r.choice(['news', 'tea'])}/page"
        urls.append((i, f"http://{host}/{tail}", "", 1))
    rules = (Rule("bad.org", "/", True), Rule("good.org", "/", False))
    rows = url_filter.judge(spark.createDataFrame(urls, KINDS), rules)
    held_out = [(x.verdict == "block") == (x.page_id % 2 == 0) for x in rows.collect() if x.rule is None]
    assert len(held_out) == 400 and sum(held_out) >= 0.98 * len(held_out)
