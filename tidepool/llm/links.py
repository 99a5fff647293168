"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import tables


def _stars(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and itself, to the smallest node around it."""
    if larger:
        pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = pairs.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        moved = pairs.join(least, "a").select("a", "b", "least").select(
            F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("x")).select(
            F.col("x.b").alias("a"), F.col("x.least").alias("b"))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of the same kind).

    The component is its smallest node. Links are redirected to the smallest
    nodes around them, in turn among larger and smaller neighbours, until
    nothing moves; that takes about the logarithm of the longest path. Each
    turn is written out, and no step gathers a component in one place.
    """
    a, b = links.columns
    pairs = tables.saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b")
                         .distinct(), "links")
    state = None
    while True:
        now = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a")))
                    .first())
        if now == state:
            break
        state = now
        pairs = tables.saved(_stars(_stars(pairs, True), False), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
