"""Library pieces used by several jobs: generated rows, JDBC upserts, parsers on odd text."""

import uuid

from pyspark.sql import functions as F

from tidepool.functions.parsing import valid_rows, with_sensor_fields, with_trade_fields
from tidepool.sources.generate import Field, generated

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_generated_rows_repeat_and_stay_in_range(spark):
    fields = [Field("id", "random", low=1, high=10), Field("ts", "sequence", start=1),
              Field("vc", "random", low=1, high=100)]
    a = generated(spark, 1000, fields, partitions=3).collect()
    b = generated(spark, 1000, fields, partitions=7).collect()
    assert sorted(a) == sorted(b)
    assert all(1 <= r["id"] <= 10 and 1 <= r["vc"] <= 100 for r in a)
    assert sorted(r["ts"] for r in a) == list(range(1, 1001))


def test_sensor_line_parser_on_odd_text(spark):
    # Lines made up for the test, covering each way a line can fail to parse.
    rows = [("s1,5,10",), (" S2 , -3 ,+7\r",), ("id,vc,ts",), ("",), ("s3,12.5,1",), ("s4,n/a,1",),
            ("s5,1",), ("s6,1,2,3",), (" ,1,2",), ("s7,99999999999,1",), (None,)]
    df = valid_rows(with_sensor_fields(spark.createDataFrame(rows, "value string")))
    assert sorted((r["id"], r["vc"], r["ts"]) for r in df.collect()) == [("S2", -3, 7), ("s1", 5, 10)]


def test_trade_parser_on_odd_text(spark):
    # Messages made up for the test.
    rows = [('{"symbol": "A", "volume": 5}',), ('{"volume": "-6", "symbol": "B", "venue": "X"}',),
            ('{"symbol": "C", "volume": 12.0}',), ('{"symbol": "D", "volume": null}',), ('{"symbol": "E"}',),
            ('{"symbol": 7, "volume": 1}',), ('{"symbol": "F", "volume": 99999999999999999999}',),
            ('{"symbol": "G", "volume": 1',), ("ping",), ('{"symbol": "h", "volume": "+8"}',),
            ('{"symbol": "I", "volume": 1e3}',)]
    df = valid_rows(with_trade_fields(spark.createDataFrame(rows, "value string")))
    assert sorted((r["symbol"], r["volume"]) for r in df.collect()) == [("A", 5), ("B", -6), ("h", 8)]


def test_registered_aggregate_is_callable_from_sql(spark, small_dir):
    from tidepool.plans import scores

    expected = {r["student"]: r["weighted_avg"] for r in scores.weighted_avg_scores(spark, small_dir).collect()}
    got = {r["student"]: r["w"] for r in spark.sql(
        "SELECT student, weighted_avg(score, weight) AS w FROM score_rows GROUP BY student").collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert (v is None and got[k] is None) or abs(v - got[k]) < 1e-9


def test_time_text_and_labels(spark):
    from tidepool.functions.parsing import millis_text, seconds_to_millis
    from tidepool.sinks.console import labelled

    df = spark.createDataFrame([(1741564800,)], "ts bigint")
    row = df.select(millis_text(seconds_to_millis(F.col("ts"))).alias("t")).first()
    assert row["t"] == "2025-03-10 00:00:00"
    assert labelled(df, "main").columns == ["label", "ts"]


def test_integers_with_a_trailing_line_break_are_not_accepted(spark):
    from tidepool.functions.parsing import with_stock_fields, with_trade_fields

    lines = spark.createDataFrame([("1,a,100\r",), ("1,a,100",)], "value string")
    assert [r.vol for r in with_stock_fields(lines).collect()] == [None, 100]
    trades = spark.createDataFrame([('{"symbol":"A","volume":"12\\n"}',), ('{"symbol":"A","volume":"12"}',)], "value string")
    assert [r.volume for r in with_trade_fields(trades).collect()] == [None, 12]


def test_null_numeric_keys_are_one_key(spark):
    from tidepool.operators.udfs import key_of

    assert key_of({"a": float("nan"), "b": 1}, ["a", "b"]) == (None, 1)


def test_text_lines_lie_in_the_hour_in_which_they_are_written(spark, tmp_path):
    from tidepool.sinks.files import write_hourly_text

    lines = spark.range(0, 6, 1, 2).select(F.concat(F.lit("é "), "id").alias("value"))
    hour = F.when(F.col("value") < "é 2", "2025-03-10--23").otherwise("2025-03-11--00")
    write_hourly_text(lines, str(tmp_path), "wc-", ".log", "7", hour)
    found = {p.name: sorted("".join(f.read_text() for f in p.glob("wc-*.log")).splitlines()) for p in tmp_path.glob("2*")}
    assert found == {"2025-03-10--23": ["é 0", "é 1"], "2025-03-11--00": ["é 2", "é 3", "é 4", "é 5"]}
    write_hourly_text(lines, str(tmp_path / "now"), "wc-", ".log", "0")
    assert len(spark.read.text(str(tmp_path / "now" / "2*--*")).collect()) == 6


def test_user_aggregate_with_more_keys_than_a_task_holds(spark):
    from pyspark.sql import types as T

    from tidepool.operators.udfs import Accumulator, aggregate_with

    class Total(Accumulator):
        def create(self):
            return 0

        def add(self, acc, value):
            return acc + value

        def merge(self, a, b):
            return a + b

        def result(self, acc):
            return acc

    rows = spark.range(0, 600, 1, 2).select((F.col("id") % 50).alias("k"), "id")
    got = aggregate_with(rows, ["k"], Total(), ["id"], T.LongType(), most_keys=7).collect()
    assert {r.k: r.result for r in got} == {k: sum(range(k, 600, 50)) for k in range(50)} and len(got) == 50


def test_groups_reach_user_code_as_arrays_whole_across_batches(spark):
    import numpy as np

    from tidepool.operators.udfs import sorted_groups

    rows = [(k, t, k * 100 + i) for k, n in ((1, 9), (2, 1), (3, 4)) for t in ("a", None) for i in range(n)]
    rows += [(None, "a", 7), (None, "a", 8)]
    df = spark.createDataFrame(rows, "k int, t string, v int")

    def listed(key, group):
        assert isinstance(group["v"], np.ndarray)
        yield (*key, len(group["v"]), int(group["v"].sum()))

    expected = {}
    for k, t, v in rows:
        n, total = expected.get((k, t), (0, 0))
        expected[k, t] = (n + 1, total + v)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        for most in (1, 3, 1000):
            spark.conf.set(size, most)
            got = sorted_groups(df, ["k", "t"], listed, "k int, t string, n bigint, total bigint", ["v"]).collect()
            assert len(got) == len(expected) and {(r.k, r.t): (r.n, r.total) for r in got} == expected
    finally:
        spark.conf.set(size, before)
