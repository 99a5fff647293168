"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for those without one.

The field tags tokens as outside, begin or inside of a secret, from their
shape, the words around them and what the text looks like. Only runs of eight
or more characters with a digit, and what joins them, may be tagged; all other
tokens are outside by rule, so the best tags of a text are those of the short
stretches around such runs, each decoded on its own.

There are no tagged texts to learn from. Matches of the patterns that are
certain serve as examples; the field then finds secrets in similar places and
of similar shape that no pattern names.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import tables

BASE_KINDS = ("assign", "access", "hex")
TAGGED = "tagged"
KEYWORDS = ("passw", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")

DIGIT = re.compile("[0-9]")
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_-]*+")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^\sA-Za-z0-9+/_-]")
JOINTS = set(".=~:")
LEAST_RUN, AROUND = 8, 60
OUTSIDE, BEGIN, INSIDE = range(3)
RATE, DECAY, ROUNDS = 0.3, 1e-4, 4


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank in BASE_KINDS, end) of the pattern matches of a text, in code points."""
    out = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    out += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return sorted(out)


def stretches(text: str) -> Iterator[list[re.Match]]:
    """The tokens around runs that may be secret; stretches that overlap are one."""
    if not DIGIT.search(text):
        return
    start = end = None
    for run in RUN.finditer(text):
        if run.end() - run.start() < LEAST_RUN:
            continue
        low, high = max(run.start() - AROUND, 0), run.end() + AROUND
        if end is not None and low <= end:
            end = high
            continue
        if end is not None:
            yield list(TOKEN.finditer(text, start, end))
        start, end = low, high
    if end is not None:
        yield list(TOKEN.finditer(text, start, end))


def may_be_secret(tokens: list[re.Match]) -> list[bool]:
    """Whether each token may be tagged: long runs with a digit, and single characters that join to one before."""
    out: list[bool] = []
    for i, t in enumerate(tokens):
        long_run = len(t[0]) >= LEAST_RUN and DIGIT.search(t[0]) is not None
        joint = t[0] in JOINTS and i > 0 and out[-1] and tokens[i - 1].end() == t.start()
        out.append(long_run or joint)
    return out


def shape(token: str) -> str:
    """Length, alphabet and evenness of a token, coarsely."""
    digits = sum(c.isdigit() for c in token)
    kinds = "".join(k for k, p in (("A", "[A-Z]"), ("a", "[g-z]"), ("h", "[a-f]"), ("0", "[0-9]"), ("_", "[+/_-]"))
                    if re.search(p, token))
    spread = -sum(n / len(token) * math.log2(n / len(token)) for n in Counter(token).values())
    return f"{kinds}:{min(len(token) // 4, 10)}:{round(4 * digits / len(token))}:{round(spread)}"


def switches(token: str) -> int:
    """How often a token changes between letters and digits."""
    return len(re.findall("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]", token))


def features(tokens: list[re.Match], i: int, look: str) -> list[str]:
    word = lambda k: tokens[k][0].lower()[:12] if 0 <= k < len(tokens) else "-"
    own = tokens[i][0]
    near = {w for k in range(max(i - 5, 0), i) for w in KEYWORDS if w in tokens[k][0].lower()}
    return ["bias", f"shape={shape(own)}", f"switches={min(switches(own), 4)}", f"long={len(own) >= 16}",
            f"before={word(i - 1)}", f"before2={word(i - 2)}", f"after={word(i + 1)}", f"look={look}",
            *(f"near={w}" for w in near)]


def looks(text: str) -> str:
    """What the whole text looks like: its share of code-like characters."""
    return str(min(int(200 * sum(map(text.count, "{};=<>")) / (len(text) or 1)), 5))


class Field:
    """Weights of features by tag, and of neighbouring tags."""

    def __init__(self, weights: dict[str, list[float]] | None = None, steps: list[list[float]] | None = None):
        self.weights = defaultdict(lambda: np.zeros(3), {k: np.array(v) for k, v in (weights or {}).items()})
        self.steps = np.zeros((3, 3)) if steps is None else np.array(steps)

    def scores(self, found: list[list[str]], allowed: list[bool]) -> np.ndarray:
        none = np.zeros(3)
        out = np.array([sum((self.weights.get(f, none) for f in fs), none) for fs in found]).reshape(-1, 3)
        out[~np.array(allowed, bool), BEGIN:] = -np.inf
        return out

    def _steps(self) -> np.ndarray:
        steps = self.steps.copy()
        steps[OUTSIDE, INSIDE] = -np.inf
        return steps

    def learn(self, found: list[list[str]], allowed: list[bool], tags: list[int], rate: float) -> None:
        """One step up the gradient of the log-likelihood of ``tags``."""
        at, steps = self.scores(found, allowed), self._steps()
        at[0, INSIDE] = -np.inf
        n = len(at)
        left, right = at.copy(), np.zeros_like(at)
        for i in range(1, n):
            left[i] += np.logaddexp.reduce(left[i - 1][:, None] + steps, axis=0)
        for i in range(n - 2, -1, -1):
            right[i] = np.logaddexp.reduce(steps + at[i + 1] + right[i + 1], axis=1)
        total = np.logaddexp.reduce(left[-1])
        chance = np.exp(left + right - total)
        for i in range(n):
            if allowed[i]:
                change = -chance[i]
                change[tags[i]] += 1
                for f in found[i]:
                    self.weights[f] += rate * (change - DECAY * self.weights[f])
            if i:
                self.steps -= rate * np.exp(left[i - 1][:, None] + steps + at[i] + right[i] - total)
                self.steps[tags[i - 1], tags[i]] += rate

    def best(self, found: list[list[str]], allowed: list[bool]) -> list[int]:
        """The most likely tags (Viterbi)."""
        at, steps, came = self.scores(found, allowed), self._steps(), []
        at[0, INSIDE] = -np.inf
        now = at[0]
        for row in at[1:]:
            ways = now[:, None] + steps
            came.append(ways.argmax(axis=0))
            now = ways.max(axis=0) + row
        tags = [int(now.argmax())]
        for back in reversed(came):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]


def _examples(text: str) -> Iterator[tuple[list[list[str]], list[bool], list[int]]]:
    """Stretches with tags from certain matches; those where only an uncertain pattern matches are left out."""
    spans = base_spans(text)
    sure = [(a, b) for a, k, b in spans if k < 2 or b - a >= 32]
    unsure = [(a, b) for a, k, b in spans if k == 2 and b - a < 32 and not text[a:b].isdigit()]
    look = looks(text)
    for tokens in stretches(text):
        allowed, tags = may_be_secret(tokens), []
        for t, may in zip(tokens, allowed, strict=True):
            inside = may and any(a <= t.start() < b for a, b in sure)
            tags.append((INSIDE if tags and tags[-1] != OUTSIDE else BEGIN) if inside else OUTSIDE)
        if not any(a < t.end() and t.start() < b for t, tag in zip(tokens, tags, strict=True) if tag == OUTSIDE
                   for a, b in unsure):
            yield [features(tokens, i, look) if may else [] for i, may in enumerate(allowed)], allowed, tags


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [x for batch in tables.small_batches(batches) for t in batch.column("text").to_pylist()
                for x in _examples(t)]
    field, order = Field(), np.random.default_rng(0)
    for turn in range(ROUNDS):
        for i in order.permutation(len(examples)):
            field.learn(*examples[i], RATE / (1 + turn))
    yield pa.RecordBatch.from_pydict({"field": [json.dumps(
        [{k: v.tolist() for k, v in field.weights.items()}, field.steps.tolist()])]})


def train(texts: DataFrame, most_rows: int = 2000) -> str | None:
    """A field learned from the ``most_rows`` different texts with a long run and a digit whose hashes are smallest."""
    some = texts.filter(F.col("text").rlike("[0-9]") & F.col("text").rlike("[A-Za-z0-9+/_-]{8}")).select(
        "text", F.xxhash64("text").alias("order"))
    # Only hashes are compared across tasks; then just the chosen texts move.
    last = some.select("order").distinct().orderBy("order").limit(most_rows).agg(F.max("order")).first()[0]
    if last is None:
        return None
    chosen = some.filter(F.col("order") <= last).dropDuplicates(["order"])
    rows = chosen.repartition(1).sortWithinPartitions("order").select("text").mapInArrow(_train, "field string").collect()
    return rows[0]["field"]


def spans(text: str, field: Field) -> list[tuple[int, int, int]]:
    """Pattern matches, and tagged stretches that none of them touches (rank 3), by start and rank."""
    base, added, look = base_spans(text), [], None
    for tokens in stretches(text):
        allowed = may_be_secret(tokens)
        look = look or looks(text)
        tags = field.best([features(tokens, i, look) if may else [] for i, may in enumerate(allowed)], allowed)
        for t, tag in zip(tokens, tags, strict=True):
            if tag == BEGIN:
                added.append([t.start(), t.end()])
            elif tag == INSIDE:
                added[-1][1] = t.end()
    return sorted(base + [(a, 3, b) for a, b in added if not any(a < y and x < b for x, _, y in base)])


def written(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{(*BASE_KINDS, TAGGED)[k]}:{a}:{b}" for a, k, b in found)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every row of ``docs``.

    ``spans`` lists all findings as kind:start:end; the digest is of those of
    the patterns. Null and empty texts have none.
    """
    texts = tables.id_and_text(docs, id_col, text_col)
    field = docs.sparkSession.sparkContext.broadcast(train(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Field(*json.loads(field.value)) if field.value else Field()
        for batch in tables.small_batches(batches):
            found = [spans(t, model) for t in batch.column("text").to_pylist()]
            base = [[s for s in f if s[1] < 3] for f in found]
            counts = {f"n_{kind}": pa.array([sum(s[1] == k for s in f) for f in base], pa.int64())
                      for k, kind in enumerate(BASE_KINDS)}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | counts | {
                "base_sha256": pa.array([hashlib.sha256(written(f).encode()).hexdigest() for f in base], pa.string()),
                "spans": pa.array(map(written, found), pa.string())})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, "
                                 "spans string")


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mark``; a null text stays null."""
    field = docs.sparkSession.sparkContext.broadcast(
        train(docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"))))

    def clean(text: str, model: Field) -> str:
        out, at = [], 0
        for start, _, end in spans(text, model):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Field(*json.loads(field.value)) if field.value else Field()
        for batch in tables.small_batches(batches, text_col):
            at = batch.schema.get_field_index(text_col)
            texts = [None if t is None else clean(t, model) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of the ``documents`` table."""
    return scan(tables.documents(spark, folder))
