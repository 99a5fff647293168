"""Streaming forms of topic jobs equal their batch forms on the same landed tables."""

import os

import pytest
from helpers import at

from tidepool.plans import lines
from tidepool.sources.tables import SCHEMAS, read_table
from tidepool.streaming.jobs import file_stream, run_available, watch
from tidepool.streaming.sensors import SensorStates
from tidepool.streaming.tables import KeyedTable
from tidepool.streaming.topics import running_sum_stream, stock_volume_stream, trade_totals_stream
from tidepool.testing import diff, spark_rows


def _glob(d, name):
    return os.path.join(d, f"{name}*.parquet")


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_stock_stream_equals_batch(spark, tmp_path, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    stream = file_stream(spark, _glob(d, "stock_lines"), SCHEMAS["stock_lines"])
    got = spark_rows(stock_volume_stream(stream, str(tmp_path)))
    want = spark_rows(lines.stock_window_volume(spark, d))
    assert got == want, diff(got, want)
    bad = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert bad > 0


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_trade_stream_equals_batch(spark, tmp_path, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    stream = file_stream(spark, _glob(d, "trade_messages"), SCHEMAS["trade_messages"])
    got = spark_rows(trade_totals_stream(stream, str(tmp_path)))
    want = spark_rows(lines.trade_running_volume(spark, d))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_replication_stream_equals_batch_and_replays(spark, tmp_path, which):
    from tidepool.plans import changes
    from tidepool.streaming.changes import STATE_SCHEMA, apply_batch, current_table, replica, replicate_stream

    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = replicate_stream(spark, _glob(d, "profiles"), _glob(d, "binlog_entries"), str(tmp_path))
    want = spark_rows(changes.cdc_replicate_table(spark, d))
    first = spark_rows(got)
    assert first == want, diff(first, want)
    # Replaying the batch with its own events leaves the table unchanged.
    events = spark.read.schema(STATE_SCHEMA).json(str(tmp_path / "changes" / "batch=0"))
    apply_batch(events, 0, replica(str(tmp_path)), str(tmp_path / "changes-replay"))
    assert spark_rows(current_table(spark, replica(str(tmp_path)))) == want


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_late_windows_stream_equals_batch_across_restart(spark, tmp_path, which):
    from pyspark.sql import functions as F

    from tidepool.plans import eventtime
    from tidepool.sources.tables import read_table
    from tidepool.streaming.lateness import LateWindows, run_late_windows

    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    lines_df = read_table(spark, d, "sensor_lines")
    cuts = lines_df.select(F.unix_micros("arrival").alias("t")).approxQuantile("t", [1 / 3, 2 / 3], 0.0)
    bounds = [None, *cuts, None]
    # Land the lines as three files in arrival order; copies share arrival, so they share a file.
    for i in range(3):
        part = lines_df
        if bounds[i] is not None:
            part = part.filter(F.unix_micros("arrival") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.unix_micros("arrival") <= bounds[i + 1])
        part.coalesce(1).write.parquet(str(tmp_path / "source" / f"part-{i}"))
    job = LateWindows(str(tmp_path / "job"))
    stream = file_stream(spark, str(tmp_path / "source" / "*"), SCHEMAS["sensor_lines"], max_files_per_trigger=1)
    assert run_late_windows(stream, job, max_batches=1) == 1
    run_late_windows(stream, job)
    job.flush(spark)
    got = spark_rows(job.firings(spark))
    want = spark_rows(eventtime.late_window_report(spark, d))
    assert got == want, diff(got, want)
    late = spark_rows(job.late_lines(spark))
    want_late = spark_rows(eventtime.late_rows_side_output(spark, d))
    assert late == want_late, diff(late, want_late)


def test_sql_filter_runs_on_a_stream(spark, tmp_path):
    from tidepool.plans import readings
    from tidepool.streaming.jobs import batch_folder_sink, run_available

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    stream = file_stream(spark, _glob(d, "water_readings"), SCHEMAS["water_readings"])
    unique = stream.withWatermark("arrival", "1 minute").dropDuplicates(["seq", "arrival"])
    out = readings.filter_by_sql(unique, 1741600000, view="readings_stream")
    assert out.isStreaming
    run_available(out, str(tmp_path / "ck"), batch_folder_sink(str(tmp_path / "out")))
    got = spark_rows(spark.read.schema("seq bigint, id string, ts bigint, vc int").parquet(str(tmp_path / "out"))
                     .select("seq", "id", "ts", "vc"))
    want = spark_rows(readings.sql_stream_filter(spark, d))
    assert got == want, diff(got, want)



@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_topic_streams_resume_across_three_files(spark, tmp_path, which):
    from helpers import land_in_thirds

    from tidepool.sources.tables import read_table

    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    trades = land_in_thirds(read_table(spark, d, "trade_messages"), str(tmp_path / "trades"))
    stocks = land_in_thirds(read_table(spark, d, "stock_lines"), str(tmp_path / "stocks"))
    for name, glob, schema, job, want in [
        ("trades", trades, SCHEMAS["trade_messages"], trade_totals_stream, lines.trade_running_volume),
        ("stocks", stocks, SCHEMAS["stock_lines"], stock_volume_stream, lines.stock_window_volume),
    ]:
        base = str(tmp_path / f"{name}-job")
        stream = file_stream(spark, glob, schema, max_files_per_trigger=1)
        job(stream, base, max_batches=1)
        got = spark_rows(job(stream, base))
        expected = spark_rows(want(spark, d))
        assert got == expected, (name, diff(got, expected))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_windowed_top_n_streams_equal_batch(spark, tmp_path, which):
    from helpers import land_in_thirds

    from tidepool.plans import eventtime
    from tidepool.sources.tables import read_table
    from tidepool.streaming.topn import WindowTopN, run_top_n

    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    glob = land_in_thirds(read_table(spark, d, "water_readings"), str(tmp_path / "readings"))
    cases = [
        (WindowTopN(str(tmp_path / "sensors"), "sensor_id", "string"), eventtime.keyed_topn_busiest_sensors),
        (WindowTopN(str(tmp_path / "levels"), "vc", "int", by_first_seen=True, required=("ts", "vc")),
         eventtime.window_top_values),
    ]
    for job, batch_job in cases:
        stream = file_stream(spark, glob, SCHEMAS["water_readings"], max_files_per_trigger=1)
        run_top_n(stream, job, max_batches=1)
        run_top_n(stream, job)
        job.flush(spark)
        got = spark_rows(job.results(spark))
        want = spark_rows(batch_job(spark, d))
        assert got == want, diff(got, want)


def land(spark, folder, name, *files):
    """Write rows as files that arrive one after another; returns them as a stream, a file to a batch."""
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/part-{i}")
    return file_stream(spark, f"{folder}/*", SCHEMAS[name], max_files_per_trigger=1)


def test_copies_in_later_files_count_once_and_late_messages_count(spark, tmp_path):
    trade = lambda offset, seconds, n: (offset, at(seconds), f'{{"symbol": "A", "volume": {n}}}')
    stream = land(spark, str(tmp_path / "in"), "trade_messages", [trade(1, 0, 1), trade(2, 9000, 10)],
                  [trade(2, 9000, 10), trade(3, 9001, 100)], [trade(4, 3600, 1000), trade(1, 0, 1)])
    trade_totals_stream(stream, str(tmp_path / "job"), max_batches=1)
    rows = trade_totals_stream(stream, str(tmp_path / "job")).collect()
    assert sorted((r.offset, r.total_volume) for r in rows) == [(1, 1), (2, 11), (3, 111), (4, 1111)]


def test_running_sums_count_a_reading_once_across_a_restart(spark, tmp_path):
    row = lambda seq, sensor, vc: (seq, at(seq), sensor, vc, 0, 1)
    stream = land(spark, str(tmp_path / "in"), "water_readings", [row(1, "a", 5), row(2, "a", 7), row(3, None, None)],
                  [row(2, "a", 7), row(4, "a", None), row(5, None, 3)], [row(6, "a", 1), row(2, "a", 7)])
    assert running_sum_stream(stream, str(tmp_path / "job"), max_batches=1).count() == 3
    rows = running_sum_stream(stream, str(tmp_path / "job")).collect()
    assert sorted((r.seq, r.vc_sum) for r in rows) == [(1, 5), (2, 12), (3, None), (4, 12), (5, 3), (6, 13)]


@pytest.mark.parametrize("n_files", [2, 5])
def test_sensor_states_do_not_depend_on_the_split_into_batches(spark, tmp_path, n_files):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = sorted(read_table(spark, d, "water_readings").filter("sensor_id is null or hash(sensor_id) % 9 = 0").collect(),
                  key=lambda r: (r.arrival, r.seq))
    size = -(-len(rows) // n_files)
    files = [rows[i:i + size] for i in range(0, len(rows), size)]
    files[-1] = files[-1] + files[0][:20]  # delivered again
    whole, parts = SensorStates(str(tmp_path / "whole")), SensorStates(str(tmp_path / "parts"))
    run_available(land(spark, str(tmp_path / "a"), "water_readings", rows), str(tmp_path / "ck-a"), whole.handle)
    stream = land(spark, str(tmp_path / "b"), "water_readings", *files)
    assert run_available(stream, str(tmp_path / "ck-b"), parts.handle, max_batches=1) == 1
    assert run_available(stream, str(tmp_path / "ck-b"), parts.handle) == n_files - 1
    want = spark_rows(whole.table(spark))
    got = spark_rows(parts.table(spark))
    assert len(want) > 3 and got == want, diff(got, want)


def test_a_change_rewrites_only_its_bucket(spark, tmp_path):
    table = KeyedTable(str(tmp_path), "id bigint, n bigint", ["id"], buckets=8)
    newest = lambda old, new: old.join(new, "id", "left_anti").unionByName(new)
    table.update(spark.range(100).selectExpr("id", "id as n"), 0, newest)
    for _ in range(2):  # a replay changes nothing
        table.update(spark.sql("select 7L as id, -1L as n"), 1, newest)
        assert sorted(table.written_by(spark).values()) == [0] * 7 + [1]
        assert {r.id: r.n for r in table.read(spark).collect()} == {i: -1 if i == 7 else i for i in range(100)}
    table.update(spark.sql("select 7L as id, 0L as n"), 2, lambda old, new: old.join(new, "id", "left_anti"))
    assert table.read(spark).count() == 99 and table.read(spark, before=2).count() == 100


def test_watch_takes_files_that_arrive_while_it_runs(spark, tmp_path):
    folder, seen = tmp_path / "in", []
    folder.mkdir()

    def arrive(name, text):
        (tmp_path / name).write_text(text)
        (tmp_path / name).rename(folder / name)

    lines = file_stream(spark, str(folder), "value string", fmt="text")
    take = lambda batch, _: seen.extend(r.value for r in batch.collect())
    arrive("1", "a\n\n")
    for later in ("2", "3"):
        query = watch(lines, str(tmp_path / "checkpoint"), take, poll_seconds=0.1)
        query.processAllAvailable()
        arrive(later, f"{later}\n")
        query.processAllAvailable()
        query.stop()
    assert sorted(seen) == ["", "2", "3", "a"]
