"""Stateless and grouped jobs over water readings: projections, filters,
routing to outputs, per-sensor aggregates, processing-time windows and
sessions.

Every job first collapses repeated deliveries (rows with equal ``seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import int_text
from tidepool.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan
from tidepool.session import work_dir
from tidepool.sources.tables import read_table, read_unique

HOT_SENSOR = "ws000-00001"


def readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_unique(spark, sf_dir, "water_readings")


# ---- one row in, zero or more out ------------------------------------------------------------

def project_readings(df: DataFrame) -> DataFrame:
    """ts + 1 and vc * 2 under their own names, so fields never swap places."""
    return df.select("seq", "sensor_id", (F.col("ts") + 1).alias("ts1"),
                     (F.col("vc").cast("long") * 2).alias("vc2"))


def map_project(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add one to the event time and double the level of each reading."""
    return project_readings(readings(spark, sf_dir))


def unique_where(spark: SparkSession, sf_dir: str, condition) -> DataFrame:
    """Readings matching ``condition``, repeated deliveries collapsed.

    Copies of a message are equal in every column, so filtering before the
    de-duplication keeps the same rows, and the filter reaches the Parquet
    scan instead of waiting above the aggregate.
    """
    return read_table(spark, sf_dir, "water_readings").filter(condition).dropDuplicates(["seq"])


def filter_rows(spark: SparkSession, sf_dir: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """Keep the readings of one sensor, compared exactly."""
    return unique_where(spark, sf_dir, F.col("sensor_id") == sensor).select("seq", "sensor_id", "vc", "ts")


def split_even_odd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two independent filters, even and odd level; the branches are tagged and unioned.

    Both branches read one shared scan; parity uses the non-negative
    remainder, so -3 is odd. A null level passes neither filter.
    """
    r = readings(spark, sf_dir).select("seq", "vc")
    even = r.filter(F.pmod("vc", F.lit(2)) == 0).select("seq", F.lit("even").alias("branch"), "vc")
    odd = r.filter(F.pmod("vc", F.lit(2)) == 1).select("seq", F.lit("odd").alias("branch"), "vc")
    return even.unionByName(odd)


def flat_map_conditional(spark: SparkSession, sf_dir: str, a: str = HOT_SENSOR,
                         b: str = "ws000-00003") -> DataFrame:
    """Sensor a gives (1, vc); sensor b gives (1, vc) and (2, ts); others give nothing."""
    vc = F.col("vc").cast("long")
    values = (F.when(F.col("sensor_id") == a, F.array(vc))
              .when(F.col("sensor_id") == b, F.array(vc, F.col("ts"))))
    return (unique_where(spark, sf_dir, F.col("sensor_id").isin(a, b))
            .select("seq", F.posexplode(values).alias("p", "value"))
            .select("seq", (F.col("p") + 1).cast("int").alias("pos"), "value"))


def route_by_sensor(df: DataFrame, a: str, b: str) -> DataFrame:
    """Side-output routing: the first matching rule wins, else 'main'."""
    return df.withColumn("route", F.when(F.col("sensor_id") == a, F.lit(a))
                         .when(F.col("sensor_id") == b, F.lit(b)).otherwise(F.lit("main")))


def write_routes(routed: DataFrame, path: str) -> DataFrame:
    """Write each route to its own output folder in one pass, and read all of them back.

    One scan feeds every output: rows are tagged with their route and the
    writer splits them into one folder per route.
    """
    routed.hint("rebalance", "route").write.mode("overwrite").partitionBy("route").parquet(path)
    return routed.sparkSession.read.schema(routed.schema).parquet(path)


def sensor_route_side_outputs(spark: SparkSession, sf_dir: str, a: str = HOT_SENSOR,
                              b: str = "ws000-00002") -> DataFrame:
    """Route each reading to sensor a's output, sensor b's output, or main; each route its own output."""
    routed = route_by_sensor(readings(spark, sf_dir), a, b).select("seq", "sensor_id", "route")
    return write_routes(routed, work_dir(spark, "sensor-routes")).select("seq", "sensor_id", "route")


def route_by_threshold(df: DataFrame, threshold: int) -> DataFrame:
    return df.withColumn("route", F.when(F.col("vc") > threshold, F.lit("warning")).otherwise(F.lit("main")))


def threshold_warning_output(spark: SparkSession, sf_dir: str, threshold: int = 10) -> DataFrame:
    """Readings above the threshold go to the warning output instead of main; each route its own output."""
    routed = route_by_threshold(readings(spark, sf_dir), threshold).select("seq", "sensor_id", "vc", "route")
    return write_routes(routed, work_dir(spark, "warning-routes")).select("seq", "sensor_id", "vc", "route")


# ---- grouped results ---------------------------------------------------------------------------

def group_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per sensor: count (null levels included), sum, mean, minimum and maximum level."""
    return (readings(spark, sf_dir).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("vc").alias("vc_sum"),
                 F.avg("vc").alias("vc_avg"), F.min("vc").alias("vc_min"), F.max("vc").alias("vc_max")))


def sql_view_query(spark: SparkSession, sf_dir: str, m: int = 7, view: str = "totals") -> DataFrame:
    """Name a SQL result as a view, then query the view again with a further filter."""
    readings(spark, sf_dir).createOrReplaceTempView("readings")
    spark.sql("""SELECT sensor_id AS id, sum(ts) AS sum_ts, sum(vc) AS sum_vc
                 FROM readings WHERE vc > 5 GROUP BY sensor_id""").createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, sum_ts, sum_vc FROM {view} WHERE sum_vc > :m", args={"m": m})


def filter_by_sql(df: DataFrame, t: int, view: str = "readings_named") -> DataFrame:
    """Name the readings' columns, register them as a view and filter with SQL.

    ``df`` may be a table or a stream; on a stream the result is an append
    stream, since a filter keeps or drops each row on its own.
    """
    named = df.select("seq", F.col("sensor_id").alias("id"), "ts", "vc")
    named.createOrReplaceTempView(view)
    return df.sparkSession.sql(f"SELECT seq, id, ts, vc FROM {view} WHERE ts > :t", args={"t": t})


def sql_stream_filter(spark: SparkSession, sf_dir: str, t: int = 1741600000) -> DataFrame:
    """Readings with event time after ``t``, selected by SQL over the named readings.

    The SQL filter runs over the landed rows and repeated deliveries are
    collapsed after it (copies are equal, so the result is the same), which
    lets the filter reach the Parquet scan.
    """
    return filter_by_sql(read_table(spark, sf_dir, "water_readings"), t).dropDuplicates(["seq"])


def _utc_day(ts_col) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / 86_400_000_000).cast("int"))


def sensor_daily_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per sensor and arrival day: readings, and how many were null, faulty, spiking, late or ahead."""
    r = readings(spark, sf_dir)
    arrival_s = F.floor(F.unix_micros("arrival") / 1_000_000)
    return (r.groupBy("sensor_id", _utc_day(F.col("arrival")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("vc").isNull()).alias("n_null_vc"),
                 F.count_if(F.col("vc") == -1).alias("n_fault"),
                 F.count_if(F.col("vc") == 9999).alias("n_spike"),
                 F.count_if(F.col("ts").isNull()).alias("n_no_ts"),
                 F.count_if(F.col("ts") < arrival_s - 60).alias("n_late"),
                 F.count_if(F.col("ts") * 1_000_000 > F.unix_micros("arrival")).alias("n_ahead")))


# ---- processing-time windows -------------------------------------------------------------------

def _arrival_window(size: str, slide: str | None = None):
    w = F.window("arrival", size, slide) if slide else F.window("arrival", size)
    return w.alias("w")


def window_aggregate(spark: SparkSession, sf_dir: str, size: str = "10 seconds") -> DataFrame:
    """Per sensor tumbling arrival-time windows: count, sum and mean of levels, with bounds."""
    return (readings(spark, sf_dir).groupBy("sensor_id", _arrival_window(size))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("vc").alias("vc_sum"), F.avg("vc").alias("vc_avg"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n", "vc_sum", "vc_avg"))


def window_reduce_processing(spark: SparkSession, sf_dir: str, size: str = "10 seconds") -> DataFrame:
    """Per sensor tumbling arrival-time windows reduced to the level sum and the last arrival's ts."""
    return (readings(spark, sf_dir).groupBy("sensor_id", _arrival_window(size))
            .agg(F.sum("vc").alias("vc_sum"), F.max_by("ts", F.struct("arrival", "seq")).alias("last_ts"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "vc_sum", "last_ts"))


def window_sliding_processing(spark: SparkSession, sf_dir: str, size: str = "10 seconds",
                              slide: str = "2 seconds") -> DataFrame:
    """Per sensor readings counted in sliding arrival-time windows."""
    return (readings(spark, sf_dir).groupBy("sensor_id", _arrival_window(size, slide))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def window_process_records(spark: SparkSession, sf_dir: str, size: str = "10 seconds") -> DataFrame:
    """Per sensor tumbling windows listing key, bounds, count and every reading (by seq).

    A 10 s window of one sensor is small even for the hot sensor, so the
    list per group is bounded by the sensor's report rate.
    """
    rec = F.struct(F.col("seq"), F.col("vc"), F.col("ts"))
    return (readings(spark, sf_dir).groupBy("sensor_id", _arrival_window(size))
            .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(rec)).alias("readings"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n", "readings"))


# ---- sessions ------------------------------------------------------------------------------------

def sessions(df: DataFrame, gap_us, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor sessions on arrival time; each reading spans [arrival, arrival + gap).

    Overlapping or touching spans merge. In arrival order a reading opens a
    session exactly when it starts after every earlier span has ended, so
    the session start is the last such reading's arrival. Both steps are
    running aggregates, computed with the chunked scan, and the sessions are
    then ordinary groups; no sensor is ever gathered into one task.
    """
    start = F.unix_micros("arrival")
    spans = df.select("sensor_id", "arrival", "seq", "vc", start.alias("_start"), (start + gap_us).alias("_end"))
    ends = ordered_scan(spans, ["sensor_id"], ["arrival", "seq"],
                        [Running("_reach", "max", F.col("_end"), inclusive=False)],
                        dedup=["seq"], rows_per_chunk=rows_per_chunk, keep_chunks=True)
    opens = F.col("_reach").isNull() | (F.col("_start") > F.col("_reach"))
    starts = ordered_scan(ends, ["sensor_id"], ["arrival", "seq"],
                          [Running("_session", "last", F.when(opens, F.col("_start")))],
                          rows_per_chunk=rows_per_chunk)
    return (starts.groupBy("sensor_id", "_session")
            .agg(F.max("_end").alias("_send"), F.count(F.lit(1)).alias("n"), F.sum("vc").alias("vc_sum"))
            .select("sensor_id", F.timestamp_micros("_session").alias("session_start"),
                    F.timestamp_micros("_send").alias("session_end"), "n", "vc_sum"))


def session_window_processing(spark: SparkSession, sf_dir: str, gap_seconds: int = 5,
                              rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor sessions of arrival time that end after ``gap`` seconds without a reading."""
    return sessions(read_table(spark, sf_dir, "water_readings"), F.lit(gap_seconds * 1_000_000), rows_per_chunk)


def session_window_dynamic(spark: SparkSession, sf_dir: str,
                           rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor sessions where each reading's gap is its own report interval."""
    r = read_table(spark, sf_dir, "water_readings").filter(F.col("interval_s") > 0)
    return sessions(r, F.col("interval_s").cast("long") * 1_000_000, rows_per_chunk)


# ---- loads into text columns ---------------------------------------------------------------------

def olap_rows(df: DataFrame) -> DataFrame:
    """Readings as text columns for an analytical table: seq, id, ts, vc."""
    return df.select("seq", F.col("sensor_id").alias("id"), int_text(F.col("ts")).alias("ts"),
                     int_text(F.col("vc")).alias("vc"))


def keyed_messages(df: DataFrame) -> DataFrame:
    """Readings as keyed text messages ``sensor_id,vc,ts`` (empty field for a null)."""
    value = F.concat_ws(",", F.coalesce(F.col("sensor_id"), F.lit("")),
                        F.coalesce(int_text(F.col("vc")), F.lit("")), F.coalesce(int_text(F.col("ts")), F.lit("")))
    return df.select("seq", F.col("sensor_id").alias("key"), value.alias("value"))



# ---- the same results stated in SQL (DuckDB dialect), used by the tests ------------------------

_R = "WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings)\n"

MAP_PROJECT_SQL = _R + "SELECT seq, sensor_id, ts + 1 AS ts1, vc::BIGINT * 2 AS vc2 FROM r"
FILTER_ROWS_SQL = _R + "SELECT seq, sensor_id, vc, ts FROM r WHERE sensor_id = 'ws000-00001'"
SPLIT_EVEN_ODD_SQL = _R + """SELECT seq, 'even' AS branch, vc FROM r WHERE ((vc % 2) + 2) % 2 = 0
UNION ALL SELECT seq, 'odd', vc FROM r WHERE ((vc % 2) + 2) % 2 = 1"""
FLAT_MAP_CONDITIONAL_SQL = _R + """SELECT seq, 1 AS pos, vc::BIGINT AS value FROM r
  WHERE sensor_id IN ('ws000-00001', 'ws000-00003')
UNION ALL SELECT seq, 2, ts FROM r WHERE sensor_id = 'ws000-00003'"""
SENSOR_ROUTE_SIDE_OUTPUTS_SQL = _R + """SELECT seq, sensor_id, CASE WHEN sensor_id = 'ws000-00001' THEN sensor_id
  WHEN sensor_id = 'ws000-00002' THEN sensor_id ELSE 'main' END AS route FROM r"""
THRESHOLD_WARNING_OUTPUT_SQL = _R + """SELECT seq, sensor_id, vc,
  CASE WHEN vc > 10 THEN 'warning' ELSE 'main' END AS route FROM r"""
GROUP_AGGREGATES_SQL = _R + """SELECT sensor_id, count(*) AS n, sum(vc) AS vc_sum, avg(vc) AS vc_avg,
  min(vc) AS vc_min, max(vc) AS vc_max FROM r GROUP BY sensor_id"""
SQL_VIEW_QUERY_SQL = _R + """, totals AS (SELECT sensor_id AS id, sum(ts) AS sum_ts, sum(vc) AS sum_vc FROM r
  WHERE vc > 5 GROUP BY sensor_id) SELECT id, sum_ts, sum_vc FROM totals WHERE sum_vc > 7"""
SQL_STREAM_FILTER_SQL = _R + "SELECT seq, sensor_id AS id, ts, vc FROM r WHERE ts > 1741600000"
SENSOR_DAILY_QUALITY_SQL = _R + """SELECT sensor_id, (arrival AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n,
  count(*) FILTER (vc IS NULL) AS n_null_vc, count(*) FILTER (vc = -1) AS n_fault,
  count(*) FILTER (vc = 9999) AS n_spike, count(*) FILTER (ts IS NULL) AS n_no_ts,
  count(*) FILTER (ts < epoch_us(arrival) // 1000000 - 60) AS n_late,
  count(*) FILTER (ts * 1000000 > epoch_us(arrival)) AS n_ahead FROM r GROUP BY ALL"""


def _arrival_windows_sql(size: int, slide: int) -> str:
    k = size // slide
    return _R + f""", x AS (SELECT r.*, (epoch_us(arrival) // {slide * 1000000} - k.i) * {slide * 1000000} AS s
  FROM r, range({k}) k(i))
, c AS (SELECT *, make_timestamp(s) AS window_start, make_timestamp(s + {size * 1000000}) AS window_end FROM x)
"""


WINDOW_AGGREGATE_SQL = _arrival_windows_sql(10, 10) + """SELECT sensor_id, window_start, window_end, count(*) AS n,
  sum(vc) AS vc_sum, avg(vc) AS vc_avg FROM c GROUP BY ALL"""
WINDOW_REDUCE_PROCESSING_SQL = _arrival_windows_sql(10, 10) + """SELECT sensor_id, window_start, window_end,
  sum(vc) AS vc_sum, arg_max_null(ts, (arrival, seq)) AS last_ts FROM c GROUP BY ALL"""
WINDOW_SLIDING_PROCESSING_SQL = _arrival_windows_sql(10, 2) + """SELECT sensor_id, window_start, window_end,
  count(*) AS n FROM c GROUP BY ALL"""
WINDOW_PROCESS_RECORDS_SQL = _arrival_windows_sql(10, 10) + """SELECT sensor_id, window_start, window_end,
  count(*) AS n, list([seq, vc::BIGINT, ts] ORDER BY seq) AS readings FROM c GROUP BY ALL"""


def _sessions_sql(gap: str, where: str = "") -> str:
    return f"""WITH r AS (SELECT DISTINCT ON (seq) *, epoch_us(arrival) AS a, epoch_us(arrival) + {gap} AS e
  FROM water_readings {where}),
o AS (SELECT *, max(e) OVER (PARTITION BY sensor_id ORDER BY arrival, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM r),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR a > reach THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id
        ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT sensor_id, make_timestamp(min(a)) AS session_start, make_timestamp(max(e)) AS session_end, count(*) AS n,
  sum(vc) AS vc_sum FROM g GROUP BY sensor_id, sid"""


SESSION_WINDOW_PROCESSING_SQL = _sessions_sql("5000000")
SESSION_WINDOW_DYNAMIC_SQL = _sessions_sql("interval_s::BIGINT * 1000000", "WHERE interval_s > 0")
