"""Allowing and blocking web addresses by rules, and by a model where no rule fits.

Addresses that a rule decides are the labelled examples from which
gradient-boosted trees learn how blocked addresses look: their length, depth,
digits, entropy and parameters, and how often others with the same host suffix
or first folder are blocked. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import tables

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Decides on a host and all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    blocks: bool


RULES = (
    Rule("com", "/", False),
    Rule("example.com", "/en/", True),
    Rule("www.example.com", "/en/", False),
    Rule("net", "/es/", True),
    Rule("net", "/fr/", True),
)

#: What a rare suffix or folder starts with: this many addresses, half of them blocked.
USUAL = 10

#: The measures of an address, as SQL over url, host and path.
MEASURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "labels": "length(host) - length(replace(host, '.'))",
    "depth": "length(path) - length(replace(path, '/'))",
    "digits": "length(regexp_replace(url, '[^0-9]', '')) / greatest(length(url), 1)",
    "marks": "length(regexp_replace(url, '[^-_%]', '')) / greatest(length(url), 1)",
    "parameters": "length(regexp_replace(url, '[^?&]', ''))",
    "entropy": """aggregate(transform(array_distinct(split(url, '')), c -> length(url) - length(replace(url, c))), 0D,
                  (sum, n) -> sum - if(n = 0, 0D, n / length(url) * log2(n / length(url))))""",
}
#: Parts of an address whose share of blocked addresses is a measure too.
PARTS = {"suffix": "substring_index(host, '.', -2)", "folder": "regexp_extract(path, '^/([^/]*)/', 1)"}


def split_address(url: Column) -> tuple[Column, Column]:
    """Host and path: what follows the first ``://``, cut at the first slash, up to a question mark or hash sign.

    A-Z in the host become a-z. Both are empty for null and without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, CAPITALS.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def decide(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and whether it blocks; both null if none fits. Meant for short lists."""
    text, blocks = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    # The rule that is tried first is put on last.
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        blocks = F.when(fits, F.lit(rule.blocks)).otherwise(blocks)
    return text, blocks


class Model(NamedTuple):
    """What was learned: per part of an address the share of blocked ones, and the trees over all measures.

    Without trees, every address scores ``usual``.
    """

    usual: float
    shares: dict[str, DataFrame]
    trees: object | None

    def measured(self, pages: DataFrame) -> DataFrame:
        for part, shares in self.shares.items():
            # One short row for each value in the labelled sample, so the broadcast is bounded by the sample.
            pages = pages.withColumn(part, F.xxhash64(part)).join(F.broadcast(shares), part, "left").drop(part)
        kept = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.5 if c.endswith("_share") else 0.0))
                for c in [*MEASURES, *[f"{p}_{x}" for p in PARTS for x in ("share", "seen")]]}
        return VectorAssembler(inputCols=list(kept), outputCol="measures").transform(pages.withColumns(kept))

    def scored(self, pages: DataFrame) -> DataFrame:
        """``pages`` with ``score``, how likely an address is one to block, from 0 to 1."""
        if self.trees is None:
            return pages.withColumn("score", F.lit(self.usual))
        return self.trees.transform(self.measured(pages)).withColumn("score", vector_to_array("probability")[1])


def learn(labelled: DataFrame, most_rows: int = 20_000, trees: int = 20, depth: int = 4) -> Model:
    """Learn from addresses with ``blocks`` true or false, at most ``most_rows`` of each kind, chosen by hash.

    Both kinds weigh the same: how many addresses the rules block says nothing
    of the others. If all labels agree, or there are none, every address gets
    the same answer: that of the labels, or to allow it.
    """
    chosen = [labelled.filter(F.col("blocks") == kind).orderBy(F.xxhash64("url"), "url").limit(most_rows)
              for kind in (False, True)]
    sample = tables.saved(chosen[0].unionByName(chosen[1]).withColumn("label", F.col("blocks").cast("double")),
                          "labelled-urls")
    blocked = sample.agg(F.avg("label")).first()[0] or 0.0
    if blocked in (0.0, 1.0):
        return Model(blocked, {}, None)
    sample = sample.withColumn("weight", F.when(F.col("blocks"), 0.5 / blocked).otherwise(0.5 / (1 - blocked)))
    shares = {part: tables.saved(sample.groupBy(F.xxhash64(part).alias(part)).agg(
        ((F.sum(F.col("label") * F.col("weight")) + USUAL / 2) / (F.sum("weight") + USUAL)).alias(f"{part}_share"),
        F.log1p(F.count("*")).alias(f"{part}_seen")), f"{part}-shares") for part in PARTS}
    model = Model(blocked, shares, None)
    boosted = GBTClassifier(featuresCol="measures", labelCol="label", weightCol="weight", maxIter=trees,
                            maxDepth=depth, seed=1)
    return model._replace(trees=boosted.fit(model.measured(sample)))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url",
          **learning: int) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict (allow or block) and score.

    The longest rule that fits an address decides; of equally long ones the
    first. The trees decide on all others, null and malformed addresses
    included, by a score of at least a half. ``learning`` goes to ``learn``.
    """
    urls = pages.select(pages[id_col].alias("page_id"), F.coalesce(pages[url_col], F.lit("")).alias("url"))
    host, path = split_address(F.col("url"))
    rule, blocks = decide(F.col("host"), F.col("path"), rules)
    parts = urls.withColumns({"host": host, "path": path}).withColumns(
        {"rule": rule, "blocks": blocks} | {part: F.expr(sql) for part, sql in PARTS.items()})
    measured = parts.withColumns({m: F.expr(sql) for m, sql in MEASURES.items()})
    model = learn(measured.filter("blocks is not null").drop("page_id"), **learning)
    blocked = F.coalesce("blocks", F.col("score") >= 0.5)
    return model.scored(measured).select("page_id", "host", "path", "rule",
                                         F.when(blocked, "block").otherwise("allow").alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on every address of the ``pages`` table."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
