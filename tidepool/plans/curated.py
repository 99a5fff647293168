"""Tables that reports start from: clean readings, gapless series, daily totals, row history and feed health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.parsing import with_sensor_fields, with_stock_fields, with_trade_fields
from tidepool.operators.joins import broadcast_if_small, latest_before
from tidepool.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan
from tidepool.plans.changes import profile_changes, profile_events
from tidepool.session import work_dir
from tidepool.sources.tables import read_table, read_unique

FAULT, SPIKE = -1, 9999
DAY_US = 86_400_000_000


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _whole(ts: Column, seconds: int) -> Column:
    """The start of the ``seconds`` long span of UTC time that ``ts`` lies in."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / (seconds * 1_000_000)).cast("long") * seconds)


def curate_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per real reading, with the number of its deliveries and its station's site.

    Faults, spikes and readings without sensor, level or time are unusable.
    Readings equal in all but arrival are deliveries of one, which the first
    stands for. Both kinds of rejected rows go, with the reason, to a
    quarantine table beside the clean one.
    """
    work = work_dir(spark, "curated")
    usable = F.coalesce(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & ~F.col("vc").isin(FAULT, SPIKE),
                        F.lit(False))
    readings = read_unique(spark, sf_dir, "water_readings")
    kept = (readings.filter(usable).groupBy("sensor_id", "ts", "vc", "interval_s")
            .agg(F.min(F.struct("arrival", "seq")).alias("first"), F.count("*").alias("n_deliveries")))
    sites = broadcast_if_small(read_table(spark, sf_dir, "stations").select("sensor_id", "site"))
    clean = _written(kept.join(sites, "sensor_id", "left").select(
        "first.seq", "sensor_id", F.timestamp_seconds("ts").alias("event_time"), "first.arrival", "vc",
        "n_deliveries", "site"), f"{work}/clean")
    rejected = readings.join(clean.select("seq"), "seq", "left_anti")
    rejected.withColumn("reason", F.when(usable, "redelivered").otherwise("unusable")).write.parquet(
        f"{work}/quarantine")
    return clean


def level_by_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A gapless one-minute level series per sensor; silences carry the last level on.

    Unusable readings and those whose own time is over a day off their
    arrival are left out.
    """
    off = F.abs(F.col("ts") * 1_000_000 - F.unix_micros("arrival"))
    readings = read_unique(spark, sf_dir, "water_readings").filter(
        F.col("sensor_id").isNotNull() & ~F.col("vc").isin(FAULT, SPIKE) & (off <= DAY_US))
    minutes = readings.groupBy("sensor_id", F.floor(F.col("ts") / 60).cast("long").alias("minute")).agg(
        F.count("*").alias("n"), F.max_by("vc", F.struct("ts", "arrival", "seq")).alias("vc"))
    following = F.lead("minute").over(Window.partitionBy("sensor_id").orderBy("minute"))
    filled = minutes.withColumn("until", F.coalesce(following - 1, "minute")).select(
        "sensor_id", "minute", "n", "vc", F.explode(F.sequence("minute", "until")).alias("at"))
    return filled.select("sensor_id", F.timestamp_seconds(F.col("at") * 60).alias("minute_start"),
                         F.when(F.col("at") == F.col("minute"), F.col("n")).otherwise(0).alias("n"), "vc")


def load_day(readings: DataFrame, table: str, day: dt.date) -> None:
    """Fill one day of a totals table from that day's readings, replacing what it held of the day."""
    start = (day - dt.date(1970, 1, 1)).days * 86_400
    # Copies of a reading share their arrival, so the day is cut out in the scan, before they are dropped.
    today = readings.filter(f"arrival >= timestamp_seconds({start}) AND arrival < timestamp_seconds({start + 86_400})")
    readings.sparkSession.sql(f"""INSERT OVERWRITE TABLE {table} PARTITION (day = DATE'{day}')
        SELECT sensor_id, count(*), sum(ts), sum(vc) FROM {{today}} GROUP BY sensor_id""",
                              today=today.dropDuplicates(["seq"]))


def insert_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each sensor's totals per UTC day of arrival, in a declared table that is filled day by day."""
    path = work_dir(spark, "daily-totals")
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"""CREATE TABLE {table} (id STRING, n BIGINT, sum_ts BIGINT, sum_vc BIGINT, day DATE)
        USING parquet PARTITIONED BY (day) LOCATION '{path}'""")
    readings = read_table(spark, sf_dir, "water_readings")
    day = F.floor(F.unix_micros("arrival") / DAY_US).cast("int")
    for row in readings.select(day.alias("day")).distinct().collect():
        load_day(readings, table, dt.date(1970, 1, 1) + dt.timedelta(days=row["day"]))
    return spark.table(table).select("day", "id", "n", "sum_ts", "sum_vc")


def feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages, invalid messages and repeated deliveries per raw feed and hour, silent hours included."""
    parsers = {"sensor_lines": with_sensor_fields, "stock_lines": with_stock_fields,
               "trade_messages": with_trade_fields}
    messages = arrivals = None
    for feed, parse in parsers.items():
        rows = read_table(spark, sf_dir, feed)
        parsed = parse(rows).select(F.lit(feed).alias("feed"), "offset", "arrival", "ok")
        messages = messages.unionByName(parsed) if messages else parsed
        arrivals = arrivals.unionByName(rows.select("arrival")) if arrivals else rows.select("arrival")
    hour = _whole(F.col("arrival"), 3600).alias("hour_start")
    once = messages.groupBy("feed", "offset", hour).agg(F.max("ok").alias("ok"), F.count("*").alias("copies"))
    counts = once.groupBy("feed", "hour_start").agg(
        F.count("*").alias("n"), F.count_if(~F.col("ok")).alias("n_invalid"), F.sum(F.col("copies") - 1).alias("more"))
    span = arrivals.agg(F.min("arrival").alias("low"), F.max("arrival").alias("high"))
    hours = span.select(F.explode(F.sequence(_whole(F.col("low"), 3600), _whole(F.col("high"), 3600),
                                             F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    every = hours.select(F.explode(F.array(*map(F.lit, parsers))).alias("feed"), "hour_start")
    return every.join(counts, ["feed", "hour_start"], "left").select(
        "feed", "hour_start", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_invalid", F.lit(0)).alias("n_invalid"),
        F.coalesce("more", F.lit(0)).alias("n_copies"))


def valve_response(spark: SparkSession, sf_dir: str,
                   rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per valve command, the readings up to the sensor's next command, and whether they neared the setpoint."""
    readings = read_table(spark, sf_dir, "water_readings").filter("vc is not null").select(
        "seq", "arrival", "sensor_id", "vc")
    commands = read_table(spark, sf_dir, "valve_commands").select("cmd_id", "issued", "sensor_id", "setpoint")
    merged = latest_before(readings, commands, "sensor_id", "arrival", "issued", "seq", "cmd_id", both_ways=True,
                           dedup=True, rows_per_chunk=rows_per_chunk)
    before = merged.filter("_side = 0").select("_r.cmd_id", F.col("_last_l.vc").alias("vc_before"))
    # How far each level is from the setpoint is counted per distance, so a busy command is reduced before the join.
    distance = F.abs(F.col("_l.vc").cast("long") - F.col("_last_r.setpoint"))
    levels = merged.filter("_side = 1 and _last_r is not null").groupBy(
        F.col("_last_r.cmd_id").alias("cmd_id"), distance.alias("distance")).agg(
        F.count("*").alias("n"), F.min(F.struct("_l.arrival", "_l.seq", "_l.vc")).alias("first"))
    asked = commands.join(before, "cmd_id", "left").withColumn(
        "was", F.abs(F.col("vc_before").cast("long") - F.col("setpoint")))
    toward = (F.col("distance") == 0) | (F.col("distance") < F.col("was"))
    known = F.col("was").isNotNull()
    out = asked.join(levels, "cmd_id", "left").groupBy("cmd_id", "sensor_id", "vc_before", "was").agg(
        F.min("first").alias("first"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_after"),
        F.coalesce(F.sum(F.when(toward, F.col("n"))), F.lit(0)).alias("n_toward"),
        F.min_by(toward, "first").alias("moved"))
    return out.select("cmd_id", "sensor_id", "vc_before", F.col("first.seq").alias("first_seq"),
                      F.col("first.vc").alias("vc_first"), "n_after", F.when(known, F.col("n_toward")).alias("n_toward"),
                      F.when(known, F.col("moved")).alias("moved"))


def profile_history(spark: SparkSession, sf_dir: str,
                    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every version of each profile with the times it was valid, kept in a history table.

    A version is written by the change that closes it, which knows the event
    before; versions still open are the last event of their id.
    """
    changes = profile_changes(spark, sf_dir)
    times = changes.select(F.col("log_pos").alias("p"), F.col("exec_time").alias("at")).distinct()
    events = profile_events(read_table(spark, sf_dir, "profiles"), changes).select(
        "id", "pos.p", "pos.i", "pos.s", "row", "alive").join(times, "p", "left")
    opened = F.when(F.col("alive"), F.lit(1))
    state = F.struct("alive", "row", "at")
    closed = ordered_scan(events, ["id"], ["p", "i", "s"], [
        Running("last", "last", state, inclusive=False), Running("version", "count", opened, inclusive=False)],
        time_col="p", rows_per_chunk=rows_per_chunk).filter("last.alive").select(
        "id", "version", "last", F.col("at").alias("valid_to"))
    still = events.groupBy("id").agg(F.count(opened).alias("version"),
                                     F.max_by(state, F.struct("p", "i", "s")).alias("last")).filter("last.alive")
    versions = closed.unionByName(still.withColumn("valid_to", F.lit(None).cast("timestamp")))
    return _written(versions.select(
        "id", F.col("version").cast("int"), "last.row.name", "last.row.city", "last.row.level",
        F.col("last.at").alias("valid_from"), "valid_to"), f"{work_dir(spark, 'profile-history')}/versions")


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ------------------------

_R = "WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings)\n"

CURATE_READINGS_SQL = _R + """, k AS (SELECT *, count(*) OVER w AS n, row_number() OVER (w ORDER BY arrival, seq) AS i
  FROM r WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc NOT IN (-1, 9999)
  WINDOW w AS (PARTITION BY sensor_id, ts, vc, interval_s))
SELECT seq, k.sensor_id, make_timestamp(ts * 1000000) AS event_time, arrival, vc, n AS n_deliveries, site
FROM k LEFT JOIN stations s ON s.sensor_id = k.sensor_id WHERE i = 1"""

LEVEL_BY_MINUTE_SQL = _R + """, k AS (SELECT *, ts // 60 AS m FROM r WHERE sensor_id IS NOT NULL
  AND vc NOT IN (-1, 9999) AND abs(ts * 1000000 - epoch_us(arrival)) <= 86400000000),
g AS (SELECT sensor_id, unnest(range(min(m), max(m) + 1)) AS m FROM k GROUP BY sensor_id),
c AS (SELECT sensor_id, m, count(*) AS n, arg_max(vc, (ts, arrival, seq)) AS vc FROM k GROUP BY ALL)
SELECT g.sensor_id, make_timestamp(g.m * 60000000) AS minute_start, coalesce(n, 0) AS n,
  last(vc IGNORE NULLS) OVER (PARTITION BY g.sensor_id ORDER BY g.m) AS vc
FROM g LEFT JOIN c ON c.sensor_id = g.sensor_id AND c.m = g.m"""

INSERT_DAILY_TOTALS_SQL = _R + """SELECT (arrival AT TIME ZONE 'UTC')::DATE AS day, sensor_id AS id, count(*) AS n,
  sum(ts) AS sum_ts, sum(vc) AS sum_vc FROM r GROUP BY ALL"""

VALVE_RESPONSE_SQL = """WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings WHERE vc IS NOT NULL),
c AS (SELECT *, lead(issued) OVER (PARTITION BY sensor_id ORDER BY issued, cmd_id) AS until FROM valve_commands),
b AS (SELECT c.cmd_id, arg_max(r.vc, (r.arrival, r.seq)) AS vc_before FROM c JOIN r ON r.sensor_id = c.sensor_id
  AND r.arrival < c.issued GROUP BY ALL),
a AS (SELECT c.*, b.vc_before, r.seq, r.vc, r.arrival, r.vc = setpoint OR abs(r.vc - setpoint) < abs(vc_before - setpoint)
  AS toward FROM c LEFT JOIN b ON b.cmd_id = c.cmd_id LEFT JOIN r ON r.sensor_id = c.sensor_id
  AND r.arrival >= c.issued AND (until IS NULL OR r.arrival < until))
SELECT cmd_id, sensor_id, vc_before, arg_min(seq, (arrival, seq)) AS first_seq, arg_min(vc, (arrival, seq)) AS vc_first,
  count(seq) AS n_after, CASE WHEN setpoint + vc_before IS NOT NULL THEN count(*) FILTER (toward) END AS n_toward,
  CASE WHEN setpoint + vc_before IS NOT NULL THEN arg_min(toward, (arrival, seq)) FILTER (seq IS NOT NULL) END AS moved
FROM a GROUP BY cmd_id, sensor_id, vc_before, setpoint"""
