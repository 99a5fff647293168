"""Personal data, secrets and quality rules against plain Python over texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tidepool.llm import personal_data, quality_model, quality_rules, secret_scan


def luhn(text):
    total = 0
    for i, c in enumerate(reversed(re.sub("[^0-9]", "", text))):
        twice = int(c) * (1 + i % 2)
        total += twice - 9 * (twice > 9)
    return total % 10 == 0


def n_digits(text):
    return len(re.sub("[^0-9]", "", text))


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= n_digits(m[0]) <= 19 and luhn(m[0])),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= n_digits(m[0]) <= 15),
]
SECRET = [
    ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
     lambda m: len(m[2]) >= 12),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
]


def digest(text, kinds):
    found = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "")
                   if ok(m))
    return hashlib.sha256(",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in found).encode()).hexdigest()


def made_up_texts(parts, n=150):
    r = random.Random(2)
    return [None, "", "1" * 3000, "a@b.c " * 700, *["".join(r.choices(parts, k=r.randrange(1, 25))) for _ in range(n)]]


def test_personal_data_matches_plain_patterns(spark):
    parts = ["a", "b.c", "@", "é", " ", "-", ".", "1", "23", "255", "4111 1111 1111 1111", "+", "(", ")", "+1 (436) 555-8670",
             "_", "10.0.0.1", "x@y.zz"]
    texts = made_up_texts(parts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    base = personal_data.F.filter("found", lambda x: x["rank"] < 4)
    rows = personal_data.find_personal_data(docs).withColumn("base", personal_data._listed(base)).collect()
    assert {r.doc_id: hashlib.sha256(r.base.encode()).hexdigest() for r in rows} == {
        i: digest(t, PERSONAL) for i, t in enumerate(texts)}


@pytest.mark.parametrize(("text", "kinds"), [
    ("iban DE89 3704 0044 0532 0130 00", {"iban"}), ("DE89370400440532013000 Bitte zahlen", {"iban"}),
    ("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", {"iban"}), ("DE89 3704 0044 0532 0130 00 2025", {"iban"}), ("iban DE88 3704 0044 0532 0130 00", set()),
    ("call 415 555 1234", {"local_phone"}), ("take 415 555 1234", set())])
def test_checksums_and_context_decide(spark, text, kinds):
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert {personal_data.KINDS[x["rank"]] for x in row.found} - {"card"} == kinds


def test_secrets_match_plain_patterns_and_are_redacted(spark):
    # Keys and passwords here are made up.
    parts = ["password=", "token = \"", "SECRET: ", "api_key'", "=", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef", "a1b2",
             " ", "K", "\"", "ſecret=", "word ", "b7db7aa4a5fcc78305"]
    texts = made_up_texts(parts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = secret_scan.scan(docs).collect()
    assert {r.doc_id: r.base_sha256 for r in rows} == {i: digest(t, SECRET) for i, t in enumerate(texts)}
    clean = secret_scan.redact(docs)
    assert clean.schema == docs.schema
    for row in clean.collect():
        assert (row.text is None) == (texts[row.doc_id] is None)
        assert "b7db7aa4a5fcc78305" not in (row.text or "")


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    repeated = {k for i, run in enumerate(runs) if seen[run] > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_counts_match_plain_python_and_unusual_texts_fail(spark):
    r = random.Random(3)
    plain = lambda n: " ".join(r.choices([f"w{chr(97 + i)}{chr(97 + j)}" for i in range(26) for j in range(26)], k=n))
    texts = [plain(40) for _ in range(60)] + ["\n".join(["a b", "a b", " ", " ", "é *", "a b "]), None, "", "a a a a a a a"]
    marked = plain(40).replace(" ", "### ")
    docs = spark.createDataFrame([(i, t, None if i % 2 else "en", "s", 1) for i, t in enumerate([*texts, marked])],
                                 "doc_id long, text string, lang string, source string, kept int")
    rows = {x.doc_id: x for x in quality_rules.judge(docs).collect()}
    assert {i: tuple(x[1:6]) for i, x in rows.items()} == {i: counts(t) for i, t in enumerate([*texts, marked])}
    assert all(rows[i].kept for i in range(60))
    assert not any(rows[i].kept for i in range(60, 65))
    assert not rows[64].base_failed
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_poor_and_rare_sources_do_not_raise_their_own_limit(spark):
    # Made-up words; the symbols between them stand for poor texts.
    r = random.Random(7)
    plain = lambda: " ".join(f"w{r.random()}" for _ in range(30))
    poor = lambda: plain().replace(" ", " # ")
    texts = [(plain(), "good") for _ in range(300)] + [(plain(), "mixed") for _ in range(70)]
    texts += [(poor(), "mixed") for _ in range(50)] + [(poor(), "rare") for _ in range(3)]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    assert {x.doc_id for x in quality_rules.judge(docs).collect() if x.kept} == set(range(370))


def test_sources_with_other_habits_get_other_limits(spark):
    # Made-up words; one source uses symbols in every text, the other only in five.
    r = random.Random(8)
    plain = lambda: [f"w{r.random()}" for _ in range(40)]
    marked = lambda: " ".join(w + "#" * (i % 2) for i, w in enumerate(plain()))
    texts = [(marked(), "code") for _ in range(400)] + [(" ".join(plain()), "prose") for _ in range(600)]
    texts += [(marked(), "prose") for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    assert {x.doc_id for x in quality_rules.judge(docs).collect() if not x.kept} == set(range(1000, 1005))


def test_quality_model_separates_held_out_texts(spark):
    r = random.Random(4)
    words = [f"{a}{b}{c}" for a in "thern" for b in "aeiou" for c in "lmnst"]
    texts = []
    for i in range(300):
        some = r.choices(words, k=r.randrange(5, 60))
        texts.append((i, " ".join(w + "$$$" if i % 3 == 0 else w for w in some), int(i % 3 != 0)))
    docs = spark.createDataFrame([*texts, (999, "", None)], "doc_id long, text string, label int")
    weights = quality_model.train(docs.select("doc_id", "text"), docs.filter("doc_id < 200").select("doc_id", "label"))
    scores = {x.doc_id: x.score for x in quality_model.score(docs.select("doc_id", "text"), weights).collect()}
    assert all((scores[i] >= 0.3) == bool(label) for i, _, label in texts[200:])
    assert 0 <= scores[999] <= 1
    none = quality_model.train(docs.select("doc_id", "text"), docs.limit(0).select("doc_id", "label"))
    assert not none.any()
