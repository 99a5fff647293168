"""Jobs whose result SQL cannot state: JSON messages, the custom source, per-task code."""

import json
import os

import duckdb
import pytest

from tidepool.plans import userfns
from tidepool.sources.tables import table_path


def test_custom_source_reads_every_row_once(spark, odd_dir):
    df = userfns.source_custom(spark, odd_dir)
    got = sorted((r["offset"], r["value"]) for r in df.collect())
    want = sorted(duckdb.connect().execute(
        f"SELECT \"offset\", value FROM read_parquet('{table_path(odd_dir, 'sensor_lines')}')").fetchall())
    assert got == want
    assert df.select("position").distinct().count() == len(want)


def test_lifecycle_task_index_and_parse(spark, odd_dir):
    df = userfns.udf_rich_lifecycle(spark, odd_dir)
    n_parts = df.rdd.getNumPartitions()
    rows = df.collect()
    assert all(0 <= r["task"] < max(n_parts, 1) for r in rows)
    for r in rows:
        sid = r["sensor_id"]
        if sid and sid.startswith("ws") and "-" in sid and sid[2:].replace("-", "").isdigit():
            assert r["sensor_no"] == int(sid.split("-")[1])
        else:
            assert r["sensor_no"] is None


def test_manifest_sink_ignores_uncommitted(tmp_path):
    from tidepool.sinks.custom import committed_files

    (tmp_path / "stray.jsonl").write_text("{}\n")
    assert committed_files(str(tmp_path)) == []
    assert os.path.exists(tmp_path / "stray.jsonl")


def test_manifest_sink_commits_whole_writes_only(spark, tmp_path):
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F

    from tidepool.sinks.custom import committed_files, register

    register(spark)
    save = lambda df: df.write.format("manifest_jsonl").option("path", f"file://{tmp_path}").mode("append").save()
    save(spark.range(0, 10, 1, 3))
    save(spark.range(10, 12, 1, 1))
    with pytest.raises(PySparkException):  # the last task fails after others have written
        save(spark.range(20, 30, 1, 3).select(F.when(F.col("id") < 29, F.col("id")).otherwise(
            F.raise_error(F.lit("made up for the test"))).alias("id")))
    files = committed_files(f"file://{tmp_path}")
    assert len(files) == 4
    assert sorted(r.id for r in spark.read.schema("id long").json(files).collect()) == list(range(12))


def test_keyed_messages_keep_a_key_in_one_partition(spark, small_dir, tmp_path):
    from tidepool.plans.readings import keyed_messages, readings
    from tidepool.sinks.files import read_topic, write_topic

    write_topic(keyed_messages(readings(spark, small_dir)), str(tmp_path), "key", "value", 4, record_id="seq")
    from pyspark.sql import functions as F

    per_key = read_topic(spark, str(tmp_path)).groupBy("key").agg(F.countDistinct("partition").alias("n")).collect()
    assert per_key and all(r["n"] == 1 for r in per_key)
