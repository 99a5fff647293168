"""Jobs that read their topic as a stream and keep progress and state from run to run.

Each takes everything that has landed so far, in micro-batches, and returns
the result as it then stands. Called with the same ``base`` folder again, a
job goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans.changes import CDC_REPLICATE_TABLE_SQL
from tidepool.plans.eventtime import KEYED_TOPN_BUSIEST_SENSORS_SQL, LATE_WINDOW_REPORT_SQL
from tidepool.plans.lines import STOCK_WINDOW_VOLUME_SQL, TRADE_RUNNING_VOLUME_SQL
from tidepool.session import work_dir
from tidepool.sources.tables import SCHEMAS, table_path
from tidepool.streaming.changes import replicate_stream
from tidepool.streaming.jobs import file_stream, run_available
from tidepool.streaming.lateness import LateWindows, run_late_windows
from tidepool.streaming.sensors import SensorStates
from tidepool.streaming.topics import stock_volume_stream, trade_totals_stream
from tidepool.streaming.topn import WindowTopN, run_top_n

__all__ = ["CDC_REPLICATE_TABLE_SQL", "KEYED_TOPN_BUSIEST_SENSORS_SQL", "LATE_WINDOW_REPORT_SQL",
           "STOCK_WINDOW_VOLUME_SQL", "TRADE_RUNNING_VOLUME_SQL"]


def topic(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A landed table as a stream, with its declared schema."""
    return file_stream(spark, f"{table_path(sf_dir, name)}*", SCHEMAS[name])


def late_window_report(spark: SparkSession, sf_dir: str, base: str | None = None) -> DataFrame:
    """Lines per sensor in 10 s event-time windows, fired again for lines up to 2 s late.

    Lines that do not parse and lines that come later still lie in side
    outputs below ``base``. The end of the landed lines counts as the end of
    the topic, so open windows fire too.
    """
    job = LateWindows(base or work_dir(spark, "late-windows"))
    run_late_windows(topic(spark, sf_dir, "sensor_lines"), job)
    job.flush(spark)
    return job.firings(spark)


def keyed_topn_busiest_sensors(spark: SparkSession, sf_dir: str, base: str | None = None, n: int = 2) -> DataFrame:
    """The ``n`` sensors with the most readings in each 10 s event-time window sliding by 5 s."""
    job = WindowTopN(base or work_dir(spark, "busiest-sensors"), "sensor_id", "string", n)
    run_top_n(topic(spark, sf_dir, "water_readings"), job)
    job.flush(spark)
    return job.results(spark)


def stock_window_volume(spark: SparkSession, sf_dir: str, base: str | None = None) -> DataFrame:
    """Volume per stock code in 5 s windows of arrival, with the latest name; bad lines are quarantined."""
    return stock_volume_stream(topic(spark, sf_dir, "stock_lines"), base or work_dir(spark, "stock-volume"))


def trade_running_volume(spark: SparkSession, sf_dir: str, base: str | None = None) -> DataFrame:
    """For each valid trade message the total volume of its symbol so far; bad messages are quarantined."""
    return trade_totals_stream(topic(spark, sf_dir, "trade_messages"), base or work_dir(spark, "trade-totals"))


def cdc_replicate_table(spark: SparkSession, sf_dir: str, base: str | None = None) -> DataFrame:
    """shop.profiles kept up to date from its snapshot and change log; changes also go to a second sink."""
    return replicate_stream(spark, f"{table_path(sf_dir, 'profiles')}*", f"{table_path(sf_dir, 'binlog_entries')}*",
                            base or work_dir(spark, "replica"))


def sensor_current_state(spark: SparkSession, sf_dir: str, base: str | None = None) -> DataFrame:
    """One row per sensor: latest, previous, mean and most frequent level, and the high level still held."""
    base = base or work_dir(spark, "sensor-states")
    job = SensorStates(base)
    run_available(topic(spark, sf_dir, "water_readings"), f"{base}/checkpoint", job.handle)
    return job.table(spark)


SENSOR_CURRENT_STATE_SQL = """WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings),
x AS (SELECT *, coalesce(sensor_id, '') || CASE WHEN sensor_id IS NULL THEN '-' ELSE '+' END AS k, (arrival, seq) AS p,
  arrival - lag(arrival) OVER (PARTITION BY sensor_id ORDER BY arrival, seq) >= INTERVAL 10 SECOND AS gap FROM r),
a AS (SELECT k, any_value(sensor_id) AS sensor_id, arg_max(seq, p) AS last_seq, count(*) AS n,
  avg(vc) AS vc_avg, max(p) FILTER (gap) AS last_gap, max(p) FILTER (vc > 10) AS high,
  arg_max(vc, p) FILTER (vc > 10) AS high_vc FROM x GROUP BY k),
l AS (SELECT k, vc, row_number() OVER (PARTITION BY k ORDER BY arrival DESC, seq DESC) AS i FROM x WHERE vc IS NOT NULL),
t AS (SELECT k, vc, count(*) AS times, min(p) AS first FROM x WHERE vc IS NOT NULL GROUP BY k, vc),
m AS (SELECT k, vc, times, row_number() OVER (PARTITION BY k ORDER BY times DESC, first) AS i FROM t)
SELECT a.sensor_id, last_seq, n, l1.vc, CASE WHEN l1.vc IS NOT NULL THEN coalesce(l2.vc, 0) END AS prev_vc, vc_avg,
  m.vc AS top_vc, m.times AS top_n, CASE WHEN last_gap IS NULL OR last_gap <= high THEN high_vc END AS held_vc
FROM a LEFT JOIN l l1 ON l1.k = a.k AND l1.i = 1 LEFT JOIN l l2 ON l2.k = a.k AND l2.i = 2
LEFT JOIN m ON m.k = a.k AND m.i = 1"""
