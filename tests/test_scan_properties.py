"""The chunked ordered scan and the chunked fold against a plain loop over sorted rows."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators import scan
from tidepool.operators.scan import Running, chunk_plan, ordered_scan
from tidepool.operators.udfs import keyed_fold

SCHEMA = "seq bigint, arrival timestamp, k string, v int"
T0 = dt.datetime(2025, 3, 10)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.integers(0, 500),
              st.one_of(st.none(), st.integers(-20, 20))),
    min_size=0, max_size=60)


def _table(spark, items):
    rows = [(i, T0 + dt.timedelta(seconds=t), k, v) for i, (k, t, v) in enumerate(items)]
    return spark.createDataFrame(rows, SCHEMA), rows


def _expected(rows):
    out = {}
    by_key = {}
    for seq, arrival, k, v in sorted(rows, key=lambda r: (r[1], r[0])):
        prev = by_key.setdefault(k, [])
        vals = [x for x in prev if x is not None]
        incl = vals + ([v] if v is not None else [])
        out[seq] = (sum(incl) if incl else None, len(prev) + 1, min(incl) if incl else None,
                    max(vals) if vals else None, vals[-1] if vals else None, prev[0] if prev else v)
        prev.append(v)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(items=rows_strategy, chunk=st.sampled_from([1, 3, 10_000]))
def test_ordered_scan_matches_loop(spark, items, chunk):
    df, rows = _table(spark, items)
    specs = [Running("s", "sum", F.col("v")), Running("c", "count", F.lit(1)), Running("mn", "min", F.col("v")),
             Running("mx_before", "max", F.col("v"), inclusive=False),
             Running("last_before", "last", F.col("v"), inclusive=False),
             Running("first", "first", F.struct(F.col("v").alias("v")))]
    got = {r["seq"]: (r["s"], r["c"], r["mn"], r["mx_before"], r["last_before"], r["first"]["v"])
           for r in ordered_scan(df, ["k"], ["arrival", "seq"], specs, rows_per_chunk=chunk).collect()}
    assert got == _expected(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(items=rows_strategy, chunk=st.sampled_from([1, 4, 10_000]))
def test_chunked_fold_matches_loop(spark, items, chunk):
    df, rows = _table(spark, [(k, t, v if v is not None else 0) for k, t, v in items])

    def step(acc, rec):
        return sorted([*acc, int(rec["v"])], reverse=True)[:2]

    def merge(a, b):
        return sorted([*list(a), *list(b)], reverse=True)[:2]

    out = keyed_fold(df, ["k"], ["arrival", "seq"], list, step, T.ArrayType(T.IntegerType()), merge=merge,
                     rows_per_chunk=chunk)
    got = {r["seq"]: list(r["acc"]) for r in out.collect()}
    expected, seen = {}, {}
    for seq, arrival, k, v in sorted(rows, key=lambda r: (r[1], r[0])):
        seen.setdefault(k, []).append(v)
        expected[seq] = sorted(seen[k], reverse=True)[:2]
    assert got == expected


def test_rows_of_one_task_do_not_grow_with_the_table():
    for keyed in (True, False):
        most = [max(chunk_plan(n, 12, keyed, None)) for n in (10**8, 10**9, 10**10)]
        assert most == [most[0]] * 3 and most[0] <= 2_000_000


@pytest.mark.parametrize("chunk", [None, 50])
def test_tasks_are_not_merged_until_each_core_has_one(spark, monkeypatch, chunk):
    monkeypatch.setattr(scan, "PARTITION_ROWS", 250)
    rows = spark.range(2000).select(F.col("id").alias("seq"), F.timestamp_seconds("id").alias("arrival"),
                                    F.when(F.col("id") % 10 < 1, 0).otherwise(F.col("id") % 97).alias("k"))
    once = ordered_scan(rows, ["k"], ["arrival", "seq"], [Running("n", "count", F.lit(1))], dedup=["seq"],
                        rows_per_chunk=chunk, keep_chunks=True)
    twice = ordered_scan(once, ["k"], ["arrival", "seq"], [Running("m", "count", F.lit(1))])
    for df in (once, twice):
        sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 2000 and max(sizes) <= 1000
    assert twice.filter("n <> m").count() == 0
