"""Small hand-checked cases: rolling state, routing, windows, lateness, changes and joins."""

import datetime

import pytest

from helpers import at, readings_rows, write_tables
from tidepool.plans import changes, eventtime, joins, readings, rolling, scores, words

SENSORS = [("s1", 1, 1), ("s1", 11, 11), ("s2", 22, 2), ("s3", 32, 3), ("s1", 10, 10), ("s2", 2, 2), ("s3", 3, 3)]


@pytest.fixture()
def sensors(spark, tmp_path):
    return write_tables(spark, str(tmp_path), water_readings=readings_rows(SENSORS))


def by_seq(df, col):
    return [r[col] for r in sorted(df.collect(), key=lambda r: r["seq"])]


def test_rolling_family(spark, sensors):
    assert by_seq(rolling.rolling_reduce(spark, sensors), "vc_sum") == [1, 12, 22, 32, 22, 24, 35]
    assert by_seq(rolling.rolling_min(spark, sensors), "vc_min") == [1, 1, 22, 32, 1, 2, 3]
    assert by_seq(rolling.rolling_max(spark, sensors), "vc_max") == [1, 11, 22, 32, 11, 22, 32]
    assert by_seq(rolling.rolling_max_by(spark, sensors), "best_seq") == [1, 2, 3, 4, 2, 3, 4]
    means = by_seq(rolling.running_avg(spark, sensors), "avg_vc")
    assert [round(m, 2) for m in means] == [1.0, 6.0, 22.0, 32.0, 7.33, 12.0, 17.5]
    tops = by_seq(rolling.topk_running(spark, sensors), "top3")
    assert tops == [[1], [11, 1], [22], [32], [11, 10, 1], [22, 2], [32, 3]]


@pytest.mark.parametrize("chunk", [1_000_000, 1])
def test_jump_alert_starts_from_zero(spark, sensors, chunk):
    alerts = rolling.jump_alert(spark, sensors, rows_per_chunk=chunk)
    assert sorted(r["seq"] for r in alerts.collect()) == [3, 4, 6, 7]


def test_routes(spark, sensors):
    routed = readings.sensor_route_side_outputs(spark, sensors, a="s1", b="s2")
    got = {r["seq"]: r["route"] for r in routed.collect()}
    assert got == {1: "s1", 2: "s1", 5: "s1", 3: "s2", 6: "s2", 4: "main", 7: "main"}
    warned = readings.threshold_warning_output(spark, sensors)
    assert sorted(r["seq"] for r in warned.collect() if r["route"] == "warning") == [2, 3, 4]


def test_count_windows(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), water_readings=readings_rows([("s", v, v) for v in range(1, 13)]))
    tumbling = sorted(r["vc_sum"] for r in rolling.count_window_tumbling(spark, d).collect())
    assert tumbling == [15, 40]
    sliding = sorted(rolling.count_window_sliding(spark, d).collect(), key=lambda r: r["upto"])
    assert [r["vc_sum"] for r in sliding] == [3, 10, 20, 30, 40, 50]


def test_sessions(spark, tmp_path):
    rows = [(i + 1, at(t), "s", 1, 0, 1) for i, t in enumerate([0, 5, 11])]
    d = write_tables(spark, str(tmp_path / "a"), water_readings=rows)
    got = sorted((r["session_start"], r["n"]) for r in readings.session_window_processing(spark, d).collect())
    assert got == [(at(0), 2), (at(11), 1)]
    rows = [(i + 1, at(t), "s", 1, 0, g) for i, (t, g) in enumerate([(0, 10), (2, 1), (8, 1), (12, 1)])]
    d = write_tables(spark, str(tmp_path / "b"), water_readings=rows)
    got = sorted((r["session_start"], r["session_end"], r["n"])
                 for r in readings.session_window_dynamic(spark, d).collect())
    assert got == [(at(0), at(10), 3), (at(12), at(13), 1)]


def test_ttl_state(spark, tmp_path):
    rows = [(i + 1, at(t), "s", v, 0, 1) for i, (t, v) in enumerate([(0, 20), (8, 1), (16, 2), (26, 30), (27, 3)])]
    d = write_tables(spark, str(tmp_path), water_readings=rows)
    assert by_seq(rolling.ttl_last_value(spark, d), "prior") == [None, 20, 20, None, 30]


def test_changelog(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), water_readings=readings_rows([("s", 1, 1), ("s", 11, 2)]))
    got = sorted((r["seq"], r["op"], r["vc_sum"]) for r in rolling.changelog_aggregate(spark, d).collect())
    assert got == [(1, "+I", 1), (2, "+U", 12), (2, "-U", 1)]


def test_late_data_classes(spark, tmp_path):
    times = [1, 12, 5, 13, 6, 15, 7]
    rows = [(i + 1, at(i), f"s,{t},{t}") for i, t in enumerate(times)]
    d = write_tables(spark, str(tmp_path), sensor_lines=rows)
    epoch = datetime.datetime(1970, 1, 1)
    fired = sorted((r["window_start"], r["firing"], r["n_lines"]) for r in eventtime.late_window_report(spark, d).collect())
    assert fired == [(epoch, 1, 2), (epoch, 2, 3), (epoch + datetime.timedelta(seconds=10), 1, 3)]
    late = eventtime.late_rows_side_output(spark, d).collect()
    assert [(r["ts"], r["offset"]) for r in late] == [(7, 7)]


def test_replication(spark, tmp_path):
    def change(pos, et, before, after):
        return (pos, at(pos), "ROWDATA", "shop", "profiles", et, [{"before": before, "after": after}])

    def img(i, n):
        return {"id": str(i), "name": n, "city": "x", "level": "1"}

    entries = [change(1, 1, None, img(1, "a")), change(2, 1, None, img(2, "b")),
               change(3, 2, img(1, "a"), img(1, "c")), change(4, 3, img(2, "b"), None),
               (5, at(5), "TRANSACTIONEND", "", "", None, None)]
    d = write_tables(spark, str(tmp_path), profiles=[], binlog_entries=entries)
    assert [(r["id"], r["name"]) for r in changes.cdc_replicate_table(spark, d).collect()] == [(1, "c")]
    stmts = {r["log_pos"]: r["stmt"] for r in changes.binlog_to_statements(spark, d).collect()}
    assert stmts[1] == "INSERT INTO shop.profiles (city, id, level, name) VALUES ('x', '1', '1', 'a')"
    assert stmts[4] == "DELETE FROM shop.profiles WHERE city = 'x' AND id = '2' AND level = '1' AND name = 'b'"


def test_tokens_keep_empty(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), text_lines=[(1, "f", "a  b ")])
    got = sorted((r["word"], r["n"]) for r in words.word_count_batch(spark, d).collect())
    assert got == [("", 2), ("a", 1), ("b", 1)]


def test_weighted_mean(spark, tmp_path):
    rows = [(i, s, "c", sc, w) for i, (s, sc, w) in enumerate(
        [("zs", 80, 3), ("zs", 90, 4), ("zs", 95, 4), ("ls", 75, 4), ("ls", 65, 4), ("ls", 85, 4)])]
    d = write_tables(spark, str(tmp_path), score_rows=rows)
    got = {r["student"]: (round(r["avg_score"], 4), round(r["weighted_avg"], 4))
           for r in scores.weighted_avg_scores(spark, d).collect()}
    assert got == {"zs": (88.3333, 89.0909), "ls": (75.0, 75.0)}


def test_latest_match_join(spark, tmp_path):
    left = [(1, "a1"), (1, "a2"), (2, "b"), (3, "c")]
    right = [(1, 1), (1, 2), (2, 1), (3, 1)]
    rrows = [(10 + i, at(2 * i), f"k{k}", 0, 0, 1) for i, (k, _) in enumerate(left)]
    crows = [(100 + i, at(2 * i + 1), f"k{k}", "open", n) for i, (k, n) in enumerate(right)]
    d = write_tables(spark, str(tmp_path), water_readings=rrows, valve_commands=crows)
    got = sorted((r["seq"], r["cmd_id"]) for r in joins.stream_join_latest(spark, d).collect())
    assert got == [(10, 100), (11, 100), (11, 101), (12, 102), (13, 103)]
