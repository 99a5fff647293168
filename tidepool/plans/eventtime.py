"""Event-time jobs over water readings and sensor lines: windows under a
watermark, late data, windowed top-N and event-time timers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.parsing import pmod2_parity, valid_rows, with_sensor_fields
from tidepool.operators.scan import DEFAULT_ROWS_PER_CHUNK
from tidepool.operators.watermark import (
    MAX_BEFORE,
    closed_at,
    event_windows,
    watermark_ts,
    with_watermark_column,
)
from tidepool.sources.tables import read_table


def _timed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "water_readings").filter(F.col("ts").isNotNull())


def watermark_trace(spark: SparkSession, sf_dir: str, delay_seconds: int = 3,
                    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """For each reading, the watermark in force when it arrived and whether it is behind it."""
    wm = with_watermark_column(read_table(spark, sf_dir, "water_readings"), rows_per_chunk=rows_per_chunk)
    mark = watermark_ts(delay_seconds)
    return wm.select("seq", "sensor_id", "ts", mark.alias("watermark"),
                     (F.col("ts") * 1000 <= F.unix_millis(mark)).alias("is_late"))


def late_rate_by_sensor(spark: SparkSession, sf_dir: str, delay_seconds: int = 3,
                        rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor and UTC hour of arrival, the share of readings that arrive behind the watermark.

    A reading is behind when its event time is at or below the watermark it
    meets on arrival (largest earlier event time minus the disorder minus
    1 ms). The share tells how much disorder a window job should allow.
    """
    wm = with_watermark_column(read_table(spark, sf_dir, "water_readings"), rows_per_chunk=rows_per_chunk)
    mark_ms = F.col(MAX_BEFORE) * 1000 - (delay_seconds * 1000 + 1)
    behind = F.coalesce(F.col("ts") * 1000 <= mark_ms, F.lit(False))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("arrival") / 3_600_000_000).cast("long") * 3600)
    return (wm.filter(F.col("ts").isNotNull()).groupBy("sensor_id", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(behind).alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n")))


def counted_windows(readings: DataFrame, size: int, slide: int, delay_seconds: int,
                    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One row per (reading, window holding it) that the window still accepted on arrival.

    A window stops accepting once the watermark has reached its end - 1 ms.
    """
    wm = with_watermark_column(readings, rows_per_chunk=rows_per_chunk)
    starts = wm.withColumn("_start", F.explode(event_windows(F.col("ts"), size, slide)))
    return (starts.filter(~closed_at(F.col("_start") + size, delay_seconds))
            .withColumn("window_start", F.timestamp_seconds("_start"))
            .withColumn("window_end", F.timestamp_seconds(F.col("_start") + size))
            .drop("_start", MAX_BEFORE))


def window_sliding_event(spark: SparkSession, sf_dir: str, size: int = 10, slide: int = 5,
                         delay_seconds: int = 3, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor, count and sum levels in sliding event-time windows under a watermark."""
    counted = counted_windows(_timed(spark, sf_dir), size, slide, delay_seconds, rows_per_chunk)
    return (counted.groupBy("sensor_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("vc").alias("vc_sum")))


def window_all_counts(spark: SparkSession, sf_dir: str, size: int = 10, delay_seconds: int = 3,
                      rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Without a key: readings, distinct sensors and level sum per event-time window."""
    counted = counted_windows(_timed(spark, sf_dir), size, size, delay_seconds, rows_per_chunk)
    return (counted.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("sensor_id").alias("n_sensors"),
                 F.sum("vc").alias("vc_sum")))


def monotonic_event_windows(spark: SparkSession, sf_dir: str, size: int = 10,
                            rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor tumbling event-time windows under a watermark that assumes ordered time."""
    counted = counted_windows(_timed(spark, sf_dir), size, size, 0, rows_per_chunk)
    return (counted.groupBy("sensor_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("vc").alias("vc_sum")))


def idle_input_windows(spark: SparkSession, sf_dir: str, size: int = 10,
                       rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Odd and even level counts per window over two inputs (the hot sensor and the rest).

    The inputs are unioned before one watermark is taken, so the watermark is
    the maximum over both and a silent input cannot hold it back.
    """
    readings = _timed(spark, sf_dir).filter(F.col("vc").isNotNull())
    hot = readings.filter(F.col("sensor_id") == "ws000-00001")
    rest = readings.filter(~(F.col("sensor_id") == "ws000-00001") | F.col("sensor_id").isNull())
    merged = hot.unionByName(rest)
    counted = counted_windows(merged, size, size, 0, rows_per_chunk)
    return (counted.withColumn("parity", pmod2_parity(F.col("vc")))
            .groupBy("parity", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n")))


def _top_n(counts: DataFrame, n: int, order: list) -> DataFrame:
    w = Window.partitionBy("window_start").orderBy(*order)
    return counts.withColumn("rnk", F.row_number().over(w)).filter(F.col("rnk") <= n)


def keyed_topn_busiest_sensors(spark: SparkSession, sf_dir: str, n: int = 2, size: int = 10,
                               slide: int = 5, delay_seconds: int = 3,
                               rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sliding window, the ``n`` sensors with the most readings (ties: smaller id).

    Two stages, as a keyed stream job does it: an incremental count per
    (window, sensor), then a rank per window. The rank filter becomes a
    per-window group limit, so only the top rows per window are kept.
    """
    counted = counted_windows(_timed(spark, sf_dir), size, slide, delay_seconds, rows_per_chunk)
    counts = counted.groupBy("window_start", "window_end", "sensor_id").agg(F.count(F.lit(1)).alias("n"))
    top = _top_n(counts, n, [F.desc("n"), F.asc_nulls_last("sensor_id")])
    return top.select("window_start", "window_end", F.col("rnk").cast("int"), "sensor_id", "n")


def window_top_values(spark: SparkSession, sf_dir: str, n: int = 2, size: int = 10, slide: int = 5,
                      delay_seconds: int = 3, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sliding window over all sensors, the ``n`` most frequent levels (ties: seen first)."""
    readings = _timed(spark, sf_dir).filter(F.col("vc").isNotNull())
    counted = counted_windows(readings, size, slide, delay_seconds, rows_per_chunk)
    counts = (counted.groupBy("window_start", "window_end", "vc")
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("arrival", "seq")).alias("first")))
    top = _top_n(counts, n, [F.desc("n"), F.asc("first")])
    return top.select("window_start", "window_end", F.col("rnk").cast("int"), "vc", "n")


def timer_event_time(spark: SparkSession, sf_dir: str, delay_seconds: int = 5) -> DataFrame:
    """Event-time timers at ts + 5 s per sensor; equal timers are one, and all fire by the end.

    Registering a timer per reading and firing each distinct one once gives,
    over the whole input, one row per distinct (sensor, time) with the
    number of readings that registered it.
    """
    readings = read_table(spark, sf_dir, "water_readings").filter(F.col("ts").isNotNull()).dropDuplicates(["seq"])
    return (readings.groupBy("sensor_id", F.timestamp_seconds(F.col("ts") + delay_seconds).alias("timer_time"))
            .agg(F.count(F.lit(1)).alias("n_registrations")))


def timer_processing_time(spark: SparkSession, sf_dir: str, delay_seconds: int = 5) -> DataFrame:
    """Processing-time timers at arrival (whole ms) + 5 s per sensor, each firing once."""
    readings = read_table(spark, sf_dir, "water_readings").dropDuplicates(["seq"])
    clock = F.timestamp_millis(F.unix_millis("arrival") + delay_seconds * 1000)
    return (readings.groupBy("sensor_id", clock.alias("timer_time"))
            .agg(F.count(F.lit(1)).alias("n_registrations")))


# ---- late data over raw sensor lines ---------------------------------------------------------

def classified_lines(spark: SparkSession, sf_dir: str, size: int = 10, delay_seconds: int = 3,
                     lateness_seconds: int = 2, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Parsed sensor lines with their window and class: on_time, accepted (late but
    within the allowed lateness) or dropped (its window already closed)."""
    lines = read_table(spark, sf_dir, "sensor_lines").select("offset", "arrival", "value")
    parsed = valid_rows(with_sensor_fields(lines)).select("offset", "arrival", "id", "vc", "ts")
    wm = with_watermark_column(parsed, order=("arrival", "offset"), dedup=("offset",),
                               rows_per_chunk=rows_per_chunk)
    start = F.floor(F.col("ts") / size).cast("long") * size
    end = start + size
    klass = (F.when(closed_at(end, delay_seconds, lateness_seconds), F.lit("dropped"))
             .when(closed_at(end, delay_seconds), F.lit("accepted"))
             .otherwise(F.lit("on_time")))
    return wm.select("offset", "arrival", "id", "vc", "ts",
                     F.timestamp_seconds(start).alias("window_start"),
                     F.timestamp_seconds(end).alias("window_end"),
                     watermark_ts(delay_seconds).alias("watermark"), klass.alias("class"))


def late_window_report(spark: SparkSession, sf_dir: str, size: int = 10, delay_seconds: int = 3,
                       lateness_seconds: int = 2, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Window firings per sensor with allowed lateness.

    A window's first firing holds its on-time lines (when the watermark
    passes its end, or at end of input). Each accepted late line fires it
    again with itself included; dropped lines count nowhere.

    The watermark never decreases, so all on-time lines of a window arrive
    before its accepted late lines. One pass over each (sensor, window) in
    arrival order therefore gives both: the last on-time line carries the
    first firing, and each accepted line the running totals of its refiring.
    """
    lines = classified_lines(spark, sf_dir, size, delay_seconds, lateness_seconds, rows_per_chunk)
    keys = ["id", "window_start", "window_end"]
    kept = lines.filter(F.col("class") != "dropped")
    whole = Window.partitionBy(*keys)
    running = whole.orderBy("arrival", "offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_time = F.col("class") == "on_time"
    counted = kept.select(*keys, "class", F.count_if(on_time).over(whole).alias("n0"),
                          F.count(F.lit(1)).over(running).alias("n_lines"),
                          F.sum("vc").over(running).cast("long").alias("vc_sum"))
    firing = (F.when(on_time, F.lit(1))
              .otherwise(F.col("n_lines") - F.col("n0") + F.when(F.col("n0") > 0, 1).otherwise(0)))
    fired = counted.filter((on_time & (F.col("n_lines") == F.col("n0"))) | ~on_time)
    return fired.select(*keys, firing.cast("int").alias("firing"), "n_lines", "vc_sum")


def late_rows_side_output(spark: SparkSession, sf_dir: str, size: int = 10, delay_seconds: int = 3,
                          lateness_seconds: int = 2, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Parsed lines that arrived after their window closed, with the watermark they met."""
    lines = classified_lines(spark, sf_dir, size, delay_seconds, lateness_seconds, rows_per_chunk)
    return (lines.filter(F.col("class") == "dropped")
            .select("offset", "id", "vc", "ts", "window_end", "watermark"))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ------------------------

def _wm_sql(where: str = "") -> str:
    return f"""WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings {where}),
w AS (SELECT *, max(ts) OVER (ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM r)
"""


def _windows_sql(size: int, slide: int, delay: int, where: str) -> str:
    k = -(-size // slide)
    return _wm_sql(where) + f""", x AS (SELECT w.*, (floor(ts / {slide}.0)::BIGINT - k.i) * {slide} AS s
  FROM w, range({k}) k(i))
, c AS (SELECT *, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + {size}) * 1000000) AS window_end
  FROM x WHERE ts < s + {size} AND (m IS NULL OR m - {delay} < s + {size}))
"""


WATERMARK_TRACE_SQL = _wm_sql() + """SELECT seq, sensor_id, ts, make_timestamp((m * 1000 - 3001) * 1000) AS watermark,
  ts * 1000 <= m * 1000 - 3001 AS is_late FROM w"""

WINDOW_SLIDING_EVENT_SQL = _windows_sql(10, 5, 3, "WHERE ts IS NOT NULL") + """SELECT sensor_id, window_start,
  window_end, count(*) AS n, sum(vc) AS vc_sum FROM c GROUP BY ALL"""

WINDOW_ALL_COUNTS_SQL = _windows_sql(10, 10, 3, "WHERE ts IS NOT NULL") + """SELECT window_start, window_end,
  count(*) AS n, count(DISTINCT sensor_id) AS n_sensors, sum(vc) AS vc_sum FROM c GROUP BY ALL"""

MONOTONIC_EVENT_WINDOWS_SQL = _windows_sql(10, 10, 0, "WHERE ts IS NOT NULL") + """SELECT sensor_id, window_start,
  window_end, count(*) AS n, sum(vc) AS vc_sum FROM c GROUP BY ALL"""

IDLE_INPUT_WINDOWS_SQL = _windows_sql(10, 10, 0, "WHERE ts IS NOT NULL AND vc IS NOT NULL") + """SELECT
  CASE WHEN ((vc % 2) + 2) % 2 = 0 THEN 'even' ELSE 'odd' END AS parity, window_start, window_end, count(*) AS n
  FROM c GROUP BY ALL"""

KEYED_TOPN_BUSIEST_SENSORS_SQL = _windows_sql(10, 5, 3, "WHERE ts IS NOT NULL") + """, n AS (SELECT window_start,
  window_end, sensor_id, count(*) AS n FROM c GROUP BY ALL)
SELECT window_start, window_end, rnk, sensor_id, n FROM (SELECT *, row_number() OVER (PARTITION BY window_start
  ORDER BY n DESC, sensor_id) AS rnk FROM n) WHERE rnk <= 2"""

WINDOW_TOP_VALUES_SQL = _windows_sql(10, 5, 3, "WHERE ts IS NOT NULL AND vc IS NOT NULL") + """, n AS (SELECT
  window_start, window_end, vc, count(*) AS n, min((arrival, seq)) AS f FROM c GROUP BY ALL)
SELECT window_start, window_end, rnk, vc, n FROM (SELECT *, row_number() OVER (PARTITION BY window_start
  ORDER BY n DESC, f) AS rnk FROM n) WHERE rnk <= 2"""

TIMER_EVENT_TIME_SQL = """SELECT sensor_id, make_timestamp((ts + 5) * 1000000) AS timer_time, count(*) AS n_registrations
FROM (SELECT DISTINCT ON (seq) * FROM water_readings) WHERE ts IS NOT NULL GROUP BY ALL"""

TIMER_PROCESSING_TIME_SQL = """SELECT sensor_id, make_timestamp((epoch_us(arrival) // 1000 + 5000) * 1000) AS timer_time,
  count(*) AS n_registrations FROM (SELECT DISTINCT ON (seq) * FROM water_readings) GROUP BY ALL"""

# Sensor line parsing in SQL: three comma fields, trimmed, integer vc and ts.
PARSED_LINES_SQL = r"""WITH l AS (SELECT DISTINCT ON ("offset") * FROM sensor_lines),
s AS (SELECT *, string_split(value, ',') AS f FROM l),
t AS (SELECT "offset", arrival, trim(f[1], E' \t\n\r\f\x0b') AS id, trim(f[2], E' \t\n\r\f\x0b') AS v,
        trim(f[3], E' \t\n\r\f\x0b') AS t FROM s WHERE len(f) = 3),
p AS (SELECT "offset", arrival, id, TRY_CAST(v AS INTEGER) AS vc, TRY_CAST(t AS BIGINT) AS ts FROM t
      WHERE id <> '' AND regexp_full_match(v, '[+-]?[0-9]+') AND regexp_full_match(t, '[+-]?[0-9]+'))
"""

_CLASSIFIED_SQL = PARSED_LINES_SQL + """, q AS (SELECT * FROM p WHERE vc IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT *, max(ts) OVER (ORDER BY arrival, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
        floor(ts / 10.0)::BIGINT * 10 AS s FROM q),
k AS (SELECT *, CASE WHEN m - 3 >= s + 12 THEN 'dropped' WHEN m - 3 >= s + 10 THEN 'accepted' ELSE 'on_time' END
        AS cls FROM w)
"""

LATE_ROWS_SIDE_OUTPUT_SQL = _CLASSIFIED_SQL + """SELECT "offset", id, vc, ts, make_timestamp((s + 10) * 1000000)
  AS window_end, make_timestamp((m * 1000 - 3001) * 1000) AS watermark FROM k WHERE cls = 'dropped'"""

LATE_WINDOW_REPORT_SQL = _CLASSIFIED_SQL + """, b AS (SELECT id, s, count(*) AS n0, sum(vc) AS s0 FROM k
  WHERE cls = 'on_time' GROUP BY ALL),
a AS (SELECT id, s, count(*) OVER x AS i, sum(vc) OVER x AS sv FROM k WHERE cls = 'accepted'
  WINDOW x AS (PARTITION BY id, s ORDER BY arrival, "offset" ROWS UNBOUNDED PRECEDING))
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 10) * 1000000) AS window_end, 1 AS firing,
  n0 AS n_lines, s0 AS vc_sum FROM b
UNION ALL
SELECT a.id, make_timestamp(a.s * 1000000), make_timestamp((a.s + 10) * 1000000),
  a.i + CASE WHEN b.n0 IS NULL THEN 0 ELSE 1 END, coalesce(b.n0, 0) + a.i, coalesce(b.s0, 0) + a.sv
FROM a LEFT JOIN b ON a.id = b.id AND a.s = b.s"""

LATE_RATE_BY_SENSOR_SQL = _wm_sql() + """SELECT sensor_id,
  make_timestamp(epoch_us(arrival) // 3600000000 * 3600000000) AS hour_start, count(*) AS n,
  count(*) FILTER (ts * 1000 <= m * 1000 - 3001) AS n_late,
  (count(*) FILTER (ts * 1000 <= m * 1000 - 3001))::DOUBLE / count(*) AS late_share
FROM w WHERE ts IS NOT NULL GROUP BY ALL"""
