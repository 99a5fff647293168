"""Generated rows: sequences and seeded random fields, in batch or as a rate stream.

A field is either a sequence (the row number plus a start) or a random
integer in [min, max]. Random values are a hash of (row number, field,
seed), so every run, retry and partitioning gives the same rows, and the
same values can be recomputed anywhere from the row number alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "sequence" or "random"
    start: int = 0
    low: int = 0
    high: int = 0


def _value(field: Field, n: Column, seed: int) -> Column:
    if field.kind == "sequence":
        return (n + F.lit(field.start)).alias(field.name)
    span = field.high - field.low + 1
    h = F.xxhash64(n, F.lit(field.name), F.lit(seed))
    return (F.lit(field.low) + F.pmod(h, F.lit(span))).cast("int").alias(field.name)


def generated(spark: SparkSession, rows: int, fields: list[Field], seed: int = 42,
              partitions: int | None = None) -> DataFrame:
    """``rows`` generated rows, produced in parallel by ``spark.range``."""
    base = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    return base.select(*[_value(f, F.col("id"), seed) for f in fields])


def generated_stream(spark: SparkSession, rows_per_second: int, fields: list[Field], seed: int = 42) -> DataFrame:
    """The same fields as an endless stream at a set rate (the rate source's ``value`` is the row number)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(F.col("timestamp"), *[_value(f, F.col("value"), seed) for f in fields])
