"""Per-student score aggregates, including a user aggregate usable from SQL."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.udfs import Accumulator, aggregate_with, register_sql_aggregate
from tidepool.sources.tables import read_table


class PlainMean(Accumulator):
    """Mean of the non-null scores, ignoring the weight.

    This is what a weighted-average aggregate that never reads its weight
    computes; it is kept as its own named aggregate next to the true one.
    """

    def create(self) -> Any:
        return (0, 0)

    def add(self, acc: Any, score: Any, weight: Any = None) -> Any:
        return acc if score is None else (acc[0] + int(score), acc[1] + 1)

    def merge(self, a: Any, b: Any) -> Any:
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc: Any) -> Any:
        return None if acc[1] == 0 else acc[0] / acc[1]


class WeightedMean(Accumulator):
    """sum(score * weight) / sum(weight) over rows where both are present."""

    def create(self) -> Any:
        return (0, 0)

    def add(self, acc: Any, score: Any, weight: Any) -> Any:
        if score is None or weight is None:
            return acc
        return (acc[0] + int(score) * int(weight), acc[1] + int(weight))

    def merge(self, a: Any, b: Any) -> Any:
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc: Any) -> Any:
        return None if acc[1] == 0 else acc[0] / acc[1]


def weighted_avg_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per student: plain mean score, true weighted mean and number of scored rows.

    The weighted mean is registered as the SQL aggregate ``weighted_avg`` so
    queries can call it by name. The job itself states both means with
    built-in aggregates, which aggregate partially before the shuffle and so
    stay cheap for a student with a very large number of rows.
    """
    register_sql_aggregate(spark, "weighted_avg", WeightedMean(), T.DoubleType(), arity=2)
    read_table(spark, sf_dir, "score_rows").createOrReplaceTempView("score_rows")
    return spark.sql("""
        SELECT student,
               avg(score) AS avg_score,
               try_divide(CAST(sum(CASE WHEN weight IS NOT NULL THEN score * weight END) AS DOUBLE),
                          sum(CASE WHEN score IS NOT NULL THEN weight END)) AS weighted_avg,
               count(score) AS n_scored
        FROM score_rows GROUP BY student""")


def udaf_accumulator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per student, both means through user aggregates with create, add, merge and result.

    Each aggregate adds rows into per-task partial accumulators and merges
    them per student; the weighted mean is also registered for SQL.
    """
    scores = read_table(spark, sf_dir, "score_rows")
    register_sql_aggregate(spark, "weighted_avg", WeightedMean(), T.DoubleType(), arity=2)
    plain = aggregate_with(scores, ["student"], PlainMean(), ["score"], T.DoubleType(), "avg_score")
    weighted = aggregate_with(scores, ["student"], WeightedMean(), ["score", "weight"], T.DoubleType(),
                              "weighted_avg")
    return plain.join(weighted, "student", "full")


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ------------------------

WEIGHTED_AVG_SCORES_SQL = """SELECT student, avg(score) AS avg_score,
  CASE WHEN sum(weight) FILTER (score IS NOT NULL AND weight IS NOT NULL) <> 0 THEN
    (sum(score * weight) FILTER (score IS NOT NULL AND weight IS NOT NULL))::DOUBLE
    / sum(weight) FILTER (score IS NOT NULL AND weight IS NOT NULL) END AS weighted_avg,
  count(score) AS n_scored FROM score_rows GROUP BY student"""

UDAF_ACCUMULATOR_SQL = """SELECT student, avg(score) AS avg_score,
  CASE WHEN sum(weight) FILTER (score IS NOT NULL AND weight IS NOT NULL) <> 0 THEN
    (sum(score * weight) FILTER (score IS NOT NULL AND weight IS NOT NULL))::DOUBLE
    / sum(weight) FILTER (score IS NOT NULL AND weight IS NOT NULL) END AS weighted_avg
FROM score_rows GROUP BY student"""
