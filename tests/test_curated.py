"""Curated tables whose rules are easier to check than to state in SQL."""

import datetime as dt
import os

import pytest

from tidepool.plans import changes, curated, lines
from tidepool.sources.tables import from_rows, read_table
from tidepool.testing import spark_rows


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_feed_health_counts_every_message(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = curated.feed_health(spark, folder).collect()
    for feed in "sensor_lines", "stock_lines", "trade_messages":
        own = [r for r in rows if r["feed"] == feed]
        hours = sorted(r["hour_start"] for r in own)
        assert sum(r["n"] + r["n_copies"] for r in own) == read_table(spark, folder, feed).count()
        assert all(b - a == dt.timedelta(hours=1) for a, b in zip(hours, hours[1:], strict=False))
        assert len(hours) * 3 == len(rows)
    rejected = lines.ingest_sensor_lines(spark, folder).filter("not ok").count()
    assert sum(r["n_invalid"] for r in rows if r["feed"] == "sensor_lines") == rejected > 0


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("chunk", [None, 5])
def test_open_versions_are_the_replicated_table(spark, which, chunk):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    history = curated.profile_history(spark, folder, rows_per_chunk=chunk)
    still = history.filter("valid_to is null").select("id", "name", "city", "level")
    assert spark_rows(still) == spark_rows(changes.cdc_replicate_table(spark, folder))
    per_id = history.groupBy("id").agg({"version": "max", "*": "count"})
    assert per_id.filter("`max(version)` <> `count(1)`").isEmpty()


def test_profile_versions_close_and_open(spark, tmp_path):
    day = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

    def entry(pos, kind, before, after):
        return pos, day + dt.timedelta(hours=pos), "ROWDATA", "shop", "profiles", kind, [(before, after)]

    ann, bo = {"id": "1", "name": "ann"}, {"id": "2", "name": "bo"}  # made up for this test
    from_rows(spark, "profiles", [(1, "ann", None, None)]).write.parquet(f"{tmp_path}/profiles.parquet")
    from_rows(spark, "binlog_entries", [entry(1, 2, ann, ann), entry(2, 2, ann, bo), entry(3, 3, ann, None),
                                        entry(4, 3, bo, None), entry(5, 1, None, bo)]).write.parquet(
        f"{tmp_path}/binlog_entries.parquet")
    rows = curated.profile_history(spark, str(tmp_path)).selectExpr(
        "id", "version", "name", "hour(valid_from)", "hour(valid_to)").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, "ann", None, 1), (1, 2, "ann", 1, 2), (2, 1, "bo", 2, 4),
                                        (2, 2, "bo", 5, None)]


def test_a_day_loaded_again_replaces_itself(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    totals = curated.insert_daily_totals(spark, folder)
    before, day = spark_rows(totals), totals.first()["day"]
    table = next(t.name for t in spark.catalog.listTables() if t.name.startswith("daily_totals")
                 and spark_rows(spark.table(t.name).select(totals.columns)) == before)
    curated.load_day(read_table(spark, folder, "water_readings"), table, day)
    assert spark_rows(spark.table(table).select(totals.columns)) == before
