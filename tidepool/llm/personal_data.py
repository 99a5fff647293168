"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust a score.

Everything is a DataFrame expression. Patterns are written so that each text
is scanned once: a run of characters is tried from its start only, and
repeats are possessive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import tables

#: In order of rank. Spans of the first four kinds stay whatever their score.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
BASE_KINDS = KINDS[:4]

#: Countries by the length of their IBANs, so that a number ends where it should, whatever follows it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}"
                for n, countries in IBAN_COUNTRIES.items())

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+)(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: A text without a match of this cannot hold the kind.
HINTS = {"email": "@", "phone": "+"}
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Words shortly before a span that speak for it.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|contact|write to|courriel|correo)\b",
    "ip": r"(?i)\b(ip|host|server|address|login from)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|telefon|appelez|llame)\b",
    "iban": r"(?i)\b(iban|account|bank|konto|compte|cuenta)\b",
    "local_phone": r"(?i)\b(phone|tel|call|mobile|fax|telefon|appelez|llame)\b",
}
#: Score of a span by its pattern and checksum alone, and what a context word adds.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT_SCORE, CONTEXT_CHARS, LEAST_SCORE = 0.3, 40, 0.5
STEP = 256


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _mod_97(hit: Column) -> Column:
    """The remainder that is 1 for a valid IBAN: country and check digits go last, letters count from 10."""
    plain = F.regexp_replace(hit, " ", "")
    values = F.transform(F.split(F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4)), "(?!$)"),
                         lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97)


def _confirmed(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return hit.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(hit)).between(14, 19) & F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(10, 15)
    if kind == "iban":
        return _mod_97(hit) == 1
    return F.lit(True)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _starts(parts: Column) -> Column:
    """Where each hit starts, from the lengths of the hits and of what stands between them.

    Sums over blocks of STEP hits keep a text with very many hits from costing the square of their number.
    """
    def start(lengths: Column, blocks: Column) -> Column:
        return F.transform(parts, lambda p, i: _sum(F.slice(blocks, F.lit(1), F.floor(i / STEP).cast("int")))
                           + _sum(F.slice(lengths, F.floor(i / STEP).cast("int") * STEP + 1, i % STEP)) + p["gap"])

    return _let(F.transform(parts, lambda p: p["gap"] + p["n"]), lambda lengths: _let(
        F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / STEP).cast("int")),
                    lambda k: _sum(F.slice(lengths, k * STEP + 1, F.lit(STEP)))),
        lambda blocks: start(lengths, blocks)))


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of a kind, as (start, rank, end, score); offsets count code points."""
    pattern = PATTERNS[kind]
    # split() gives one part more than there are hits: what follows the last.
    parts = F.filter(F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("n"), hit.alias("hit"),
                                  F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"))), lambda p: p["hit"].isNotNull())
    found = _let(parts, lambda parts: F.zip_with(parts, _starts(parts), lambda part, start: F.struct(
        part.alias("part"), start.alias("start"))))
    score = lambda p: F.lit(SCORES[kind]) + F.when(p["before"].rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
    spans = F.transform(F.filter(found, lambda x: _confirmed(kind, x["part"]["hit"])), lambda x: F.struct(
        x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (x["start"] + x["part"]["n"]).alias("end"),
        score(x["part"]).alias("score")))
    if kind not in BASE_KINDS:
        spans = F.filter(spans, lambda x: x["score"] >= LEAST_SCORE)
    hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike("[0-9]")
    return F.when(hint & text.rlike(pattern), spans).otherwise(F.array().cast(
        "array<struct<start:int,rank:int,end:int,score:double>>"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, found): one row per row of ``docs`` with its spans of personal data by start, then kind.

    ``found`` is an array of (start, rank, end, score); ``rank`` indexes
    ``KINDS``. Null and empty texts have none.
    """
    texts = tables.id_and_text(docs, id_col, text_col)
    each = texts.select("doc_id", *[_spans(F.col("text"), kind).alias(kind) for kind in KINDS])
    return each.select("doc_id", F.array_sort(F.concat(*KINDS)).alias("found"))


def _listed(found: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(
        ":", F.element_at(names, x["rank"] + 1), x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every text of the ``documents`` table."""
    found = find_personal_data(tables.documents(spark, folder))
    count = lambda rank: F.size(F.filter("found", lambda x: x["rank"] == rank)).cast("long")
    base = F.filter("found", lambda x: x["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
