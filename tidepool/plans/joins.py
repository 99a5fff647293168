"""Jobs that combine readings with valve commands, stations or parsed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import valid_rows, with_sensor_fields
from tidepool.operators.joins import broadcast_if_small, interval_join, latest_before
from tidepool.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan
from tidepool.plans.rolling import jump_alerts
from tidepool.sources.tables import read_table, read_unique


def _readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_unique(spark, sf_dir, "water_readings")


def _commands(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "valve_commands")


def _stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "stations")


def stream_join_latest(spark: SparkSession, sf_dir: str,
                       rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Pair each reading and each command with the other stream's latest earlier record.

    The two streams merge in time order (readings at arrival, commands at
    issued; a command first at equal times). A reading pairs with the latest
    earlier command of its sensor, a command with the latest earlier reading.
    """
    readings = read_table(spark, sf_dir, "water_readings").select("seq", "arrival", "sensor_id")
    commands = _commands(spark, sf_dir).select("cmd_id", "issued", "sensor_id")
    u = latest_before(readings, commands, "sensor_id", "arrival", "issued", "seq", "cmd_id",
                      both_ways=True, dedup=True, rows_per_chunk=rows_per_chunk)
    reading = F.col("_side") == 1
    paired = F.when(reading, F.col("_last_r").isNotNull()).otherwise(F.col("_last_l").isNotNull())
    return u.filter(paired).select(
        "sensor_id", F.when(reading, F.col("_l.seq")).otherwise(F.col("_last_l.seq")).alias("seq"),
        F.when(reading, F.col("_last_r.cmd_id")).otherwise(F.col("_r.cmd_id")).alias("cmd_id"),
        F.when(reading, "reading").otherwise("command").alias("by"))


def join_broadcast_rules(spark: SparkSession, sf_dir: str,
                         rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each reading with the latest command of its sensor issued at or before its arrival."""
    readings = read_table(spark, sf_dir, "water_readings").select("seq", "arrival", "sensor_id", "vc")
    commands = _commands(spark, sf_dir).select("cmd_id", "issued", "sensor_id", "command", "setpoint")
    u = latest_before(readings, commands, "sensor_id", "arrival", "issued", "seq", "cmd_id",
                      dedup=True, rows_per_chunk=rows_per_chunk)
    matched = (u.filter(F.col("_side") == 1)
               .select(F.col("_l.seq").alias("seq"), "sensor_id", F.col("_l.vc").alias("vc"),
                       F.col("_last_r.cmd_id").alias("cmd_id"), F.col("_last_r.command").alias("command"),
                       F.col("_last_r.setpoint").alias("setpoint")))
    # Readings without a sensor id cannot match a rule but are still reported.
    unkeyed = (read_table(spark, sf_dir, "water_readings").filter(F.col("sensor_id").isNull()).dropDuplicates(["seq"])
               .select("seq", "sensor_id", "vc", F.lit(None).cast("bigint").alias("cmd_id"),
                       F.lit(None).cast("string").alias("command"), F.lit(None).cast("int").alias("setpoint")))
    return matched.unionByName(unkeyed)


def join_all_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every reading paired with every command of the same sensor.

    An inner equi-join; the hot sensor's partition is split at run time by
    adaptive skew-join handling, which copies the few matching commands.
    """
    r = _readings(spark, sf_dir).select("seq", "sensor_id")
    c = _commands(spark, sf_dir).select("cmd_id", "sensor_id")
    return r.join(c, "sensor_id", "inner").select("seq", "cmd_id", "sensor_id")


def connect_co_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two differently shaped streams mapped to one shape, each by its own rule, then merged."""
    r = _readings(spark, sf_dir).select(F.lit("reading").alias("side"), F.col("seq").alias("ref"), "sensor_id",
                                        F.col("arrival").alias("at"), F.col("vc").alias("amount"),
                                        F.lit(None).cast("string").alias("label"))
    c = _commands(spark, sf_dir).select(F.lit("command").alias("side"), F.col("cmd_id").alias("ref"), "sensor_id",
                                        F.col("issued").alias("at"), F.col("setpoint").alias("amount"),
                                        F.col("command").alias("label"))
    return r.unionByName(c)


def station_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per station: readings, highest level and readings over the station's maximum (0 when none).

    Readings are joined to the (size-checked, broadcast) stations and
    aggregated per sensor before the small result meets the stations again
    in a left join, so every station appears.
    """
    st = _stations(spark, sf_dir)
    joined = _readings(spark, sf_dir).select("sensor_id", "vc").join(
        broadcast_if_small(st.select("sensor_id", "max_level")), "sensor_id", "inner")
    per = (joined.groupBy("sensor_id")
           .agg(F.count(F.lit(1)).alias("n_readings"), F.max("vc").alias("vc_max"),
                F.count_if(F.col("vc") > F.col("max_level")).alias("over_max")))
    return (st.select("sensor_id", "site").join(per, "sensor_id", "left")
            .select("sensor_id", "site", F.coalesce("n_readings", F.lit(0)).alias("n_readings"), "vc_max",
                    F.coalesce("over_max", F.lit(0)).alias("over_max")))


def join_co_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per sensor in either stream, a summary of both sides.

    Each side is reduced per sensor first (partial aggregation, so the hot
    sensor never gathers), then the two summaries meet in a full outer join.
    """
    r = (_readings(spark, sf_dir).groupBy("sensor_id")
         .agg(F.count(F.lit(1)).alias("n_readings"), F.min("arrival").alias("first_arrival")))
    c = (_commands(spark, sf_dir).groupBy("sensor_id")
         .agg(F.count(F.lit(1)).alias("n_commands"),
              F.max_by("command", F.struct("issued", "cmd_id")).alias("last_command")))
    return (r.join(c, r["sensor_id"].eqNullSafe(c["sensor_id"]), "full")
            .select(F.coalesce(r["sensor_id"], c["sensor_id"]).alias("sensor_id"),
                    F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
                    F.coalesce("n_commands", F.lit(0)).alias("n_commands"), "first_arrival", "last_command"))


def join_interval(spark: SparkSession, sf_dir: str, lo_seconds: int = 0, hi_seconds: int = 60) -> DataFrame:
    """Each command with its sensor's readings arriving between issued + lo and issued + hi."""
    c = _commands(spark, sf_dir).select("cmd_id", "issued", "sensor_id")
    r = _readings(spark, sf_dir).select("seq", "arrival", F.col("sensor_id").alias("r_sensor"))
    pairs = interval_join(c, r.withColumnRenamed("r_sensor", "sensor_id"), "sensor_id", "issued", "arrival",
                          lo_seconds, hi_seconds)
    delay = F.floor((F.unix_micros(r["arrival"]) - F.unix_micros(c["issued"])) / 1000).cast("long")
    return pairs.select(c["cmd_id"], r["seq"], c["sensor_id"], delay.alias("delay_ms"))


def join_broadcast_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings enriched with their station's site and kind from the broadcast stations table."""
    st = broadcast_if_small(_stations(spark, sf_dir).select("sensor_id", "site", "kind", "max_level"))
    return (_readings(spark, sf_dir).join(st, "sensor_id", "inner")
            .select("seq", "sensor_id", "site", "kind", "vc", (F.col("vc") > F.col("max_level")).alias("over_max")))


def parsed_sensor_lines(spark: SparkSession, sf_dir: str, unique: bool = True) -> DataFrame:
    """Sensor text lines that parse, as (offset, arrival, id, vc, ts)."""
    lines = read_unique(spark, sf_dir, "sensor_lines") if unique else read_table(spark, sf_dir, "sensor_lines")
    parsed = with_sensor_fields(lines.select("offset", "arrival", "value"))
    return valid_rows(parsed).select("offset", "arrival", "id", "vc", "ts")


def union_all_streams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed readings and parsed sensor lines merged into one stream, every row kept."""
    r = read_table(spark, sf_dir, "water_readings").select(
        F.lit("readings").alias("source"), F.col("seq").alias("ref"), "sensor_id", "vc", "ts")
    lines = parsed_sensor_lines(spark, sf_dir, unique=False).select(
        F.lit("lines").alias("source"), F.col("offset").alias("ref"), F.col("id").alias("sensor_id"), "vc", "ts")
    return r.unionByName(lines)


def site_hourly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per site and event-time hour: readings, sensors, mean and top level, readings over maximum."""
    st = broadcast_if_small(_stations(spark, sf_dir).select("sensor_id", "site", "max_level"))
    r = (read_table(spark, sf_dir, "water_readings").filter(F.col("ts").isNotNull()).dropDuplicates(["seq"])
         .join(st, "sensor_id", "inner"))
    hour = F.timestamp_seconds(F.floor(F.col("ts") / 3600).cast("long") * 3600)
    return (r.groupBy("site", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("sensor_id").alias("n_sensors"),
                 F.avg("vc").alias("vc_avg"), F.max("vc").alias("vc_max"),
                 F.count_if(F.col("vc") > F.col("max_level")).alias("n_over")))


def site_daily_alerts(spark: SparkSession, sf_dir: str,
                      rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Jump alerts counted per site and UTC day of arrival (site null without a station)."""
    alerts = jump_alerts(read_table(spark, sf_dir, "water_readings"), rows_per_chunk=rows_per_chunk)
    st = broadcast_if_small(_stations(spark, sf_dir).select("sensor_id", "site"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrival") / 86_400_000_000).cast("int"))
    return (alerts.join(st, "sensor_id", "left")
            .groupBy("site", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n_alerts"), F.countDistinct("sensor_id").alias("n_sensors")))


def station_level_exceedance(spark: SparkSession, sf_dir: str,
                             rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per station and UTC day, how long its level stayed above the station's maximum.

    Readings with a level are taken per sensor in (arrival, seq) order; the
    span from one reading to the next counts as above when the earlier
    level exceeds max_level, and belongs to the day the span starts. One
    row per station and day with a reading: sensor_id, site, day, n (readings
    that day), n_above (those above max_level) and seconds_above.
    """
    st = broadcast_if_small(_stations(spark, sf_dir).select("sensor_id", "site", "max_level"))
    r = (read_table(spark, sf_dir, "water_readings").filter(F.col("vc").isNotNull())
         .select("seq", "arrival", "sensor_id", "vc").join(st, "sensor_id", "inner"))
    prev = F.struct(F.col("arrival").alias("at"), F.col("vc").alias("vc"))
    scanned = ordered_scan(r, ["sensor_id"], ["arrival", "seq"], [Running("prev", "last", prev, inclusive=False)],
                           dedup=["seq"], rows_per_chunk=rows_per_chunk)

    def day(ts):
        return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))

    above_span = (F.unix_micros("arrival") - F.unix_micros("prev.at")) / 1_000_000
    spans = (scanned.filter(F.col("prev.vc") > F.col("max_level"))
             .select("sensor_id", "site", day(F.col("prev.at")).alias("day"), above_span.alias("secs")))
    per_day = (scanned.groupBy("sensor_id", "site", day(F.col("arrival")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("vc") > F.col("max_level")).alias("n_above")))
    span_sum = spans.groupBy("sensor_id", "site", "day").agg(F.sum("secs").alias("seconds_above"))
    return (per_day.join(span_sum, ["sensor_id", "site", "day"], "left")
            .select("sensor_id", "site", "day", "n", "n_above",
                    F.coalesce("seconds_above", F.lit(0.0)).alias("seconds_above")))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ------------------------

_R = "WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings)\n"

STREAM_JOIN_LATEST_SQL = _R + """, u AS (
  SELECT sensor_id, arrival AS t, 1 AS side, seq AS id, seq, NULL::BIGINT AS cmd_id FROM r WHERE sensor_id IS NOT NULL
  UNION ALL SELECT sensor_id, issued, 0, cmd_id, NULL, cmd_id FROM valve_commands),
x AS (SELECT *, last(cmd_id IGNORE NULLS) OVER w AS lc, last(seq IGNORE NULLS) OVER w AS lr FROM u
  WINDOW w AS (PARTITION BY sensor_id ORDER BY t, side, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT sensor_id, seq, lc AS cmd_id, 'reading' AS by FROM x WHERE side = 1 AND lc IS NOT NULL
UNION ALL SELECT sensor_id, lr, cmd_id, 'command' FROM x WHERE side = 0 AND lr IS NOT NULL"""

JOIN_BROADCAST_RULES_SQL = _R + """SELECT r.seq, r.sensor_id, r.vc, c.cmd_id, c.command, c.setpoint FROM r
LEFT JOIN LATERAL (SELECT * FROM valve_commands v WHERE v.sensor_id = r.sensor_id AND v.issued <= r.arrival
  ORDER BY v.issued DESC, v.cmd_id DESC LIMIT 1) c ON true"""

JOIN_ALL_MATCHES_SQL = _R + "SELECT seq, cmd_id, r.sensor_id FROM r JOIN valve_commands c ON r.sensor_id = c.sensor_id"

CONNECT_CO_MAP_SQL = _R + """SELECT 'reading' AS side, seq AS ref, sensor_id, arrival AS at, vc AS amount,
  NULL::VARCHAR AS label FROM r
UNION ALL SELECT 'command', cmd_id, sensor_id, issued, setpoint, command FROM valve_commands"""

STATION_ACTIVITY_SQL = _R + """SELECT s.sensor_id, s.site, count(r.seq) AS n_readings, max(r.vc) AS vc_max,
  count(*) FILTER (r.vc > s.max_level) AS over_max
FROM stations s LEFT JOIN r ON r.sensor_id = s.sensor_id GROUP BY s.sensor_id, s.site"""

JOIN_CO_GROUP_SQL = _R + """, a AS (SELECT sensor_id, count(*) AS n, min(arrival) AS f FROM r GROUP BY ALL),
b AS (SELECT sensor_id, count(*) AS n, arg_max(command, (issued, cmd_id)) AS lc FROM valve_commands GROUP BY ALL)
SELECT coalesce(a.sensor_id, b.sensor_id) AS sensor_id, coalesce(a.n, 0) AS n_readings, coalesce(b.n, 0)
  AS n_commands, a.f AS first_arrival, b.lc AS last_command
FROM a FULL JOIN b ON a.sensor_id IS NOT DISTINCT FROM b.sensor_id"""

JOIN_INTERVAL_SQL = _R + """SELECT c.cmd_id, r.seq, c.sensor_id, (epoch_us(r.arrival) - epoch_us(c.issued)) // 1000
  AS delay_ms FROM valve_commands c JOIN r ON r.sensor_id = c.sensor_id
WHERE r.arrival >= c.issued AND r.arrival <= c.issued + INTERVAL 60 SECOND"""

JOIN_BROADCAST_STATIONS_SQL = _R + """SELECT seq, r.sensor_id, site, kind, vc, vc > max_level AS over_max
FROM r JOIN stations s ON r.sensor_id = s.sensor_id"""

UNION_ALL_STREAMS_SQL = """SELECT 'readings' AS source, seq AS ref, sensor_id, vc, ts FROM water_readings
UNION ALL SELECT 'lines', "offset", id, vc, ts FROM (
  SELECT "offset", trim(f[1], E' \\t\\n\\r\\f\\x0b') AS id, TRY_CAST(trim(f[2], E' \\t\\n\\r\\f\\x0b') AS INTEGER) AS vc,
         TRY_CAST(trim(f[3], E' \\t\\n\\r\\f\\x0b') AS BIGINT) AS ts,
         regexp_full_match(trim(f[2], E' \\t\\n\\r\\f\\x0b'), '[+-]?[0-9]+')
           AND regexp_full_match(trim(f[3], E' \\t\\n\\r\\f\\x0b'), '[+-]?[0-9]+') AS digits
  FROM (SELECT "offset", string_split(value, ',') AS f FROM sensor_lines) WHERE len(f) = 3)
WHERE id <> '' AND digits AND vc IS NOT NULL AND ts IS NOT NULL"""

SITE_HOURLY_SUMMARY_SQL = _R + """SELECT site, make_timestamp((ts // 3600) * 3600 * 1000000) AS hour_start,
  count(*) AS n, count(DISTINCT r.sensor_id) AS n_sensors, avg(vc) AS vc_avg, max(vc) AS vc_max,
  count(*) FILTER (vc > max_level) AS n_over
FROM r JOIN stations s ON r.sensor_id = s.sensor_id WHERE ts IS NOT NULL GROUP BY ALL"""

SITE_DAILY_ALERTS_SQL = """WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings WHERE vc IS NOT NULL),
p AS (SELECT *, coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY arrival, seq), 0) AS prev_vc FROM r),
a AS (SELECT * FROM p WHERE abs(vc - prev_vc) > 10)
SELECT s.site, (a.arrival AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_alerts,
  count(DISTINCT a.sensor_id) AS n_sensors
FROM a LEFT JOIN stations s ON a.sensor_id = s.sensor_id GROUP BY ALL"""

STATION_LEVEL_EXCEEDANCE_SQL = """WITH r AS (SELECT DISTINCT ON (seq) w.seq, w.arrival, w.sensor_id, w.vc, s.site,
  s.max_level FROM water_readings w JOIN stations s ON w.sensor_id = s.sensor_id WHERE w.vc IS NOT NULL),
p AS (SELECT *, lag(arrival) OVER o AS pa, lag(vc) OVER o AS pv FROM r
  WINDOW o AS (PARTITION BY sensor_id ORDER BY arrival, seq)),
d AS (SELECT sensor_id, site, (arrival AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n,
  count(*) FILTER (vc > max_level) AS n_above FROM r GROUP BY ALL),
a AS (SELECT sensor_id, site, (pa AT TIME ZONE 'UTC')::DATE AS day,
  sum((epoch_us(arrival) - epoch_us(pa)) / 1000000.0) AS secs FROM p WHERE pv > max_level GROUP BY ALL)
SELECT d.sensor_id, d.site, d.day, d.n, d.n_above, coalesce(a.secs, 0.0) AS seconds_above
FROM d LEFT JOIN a ON d.sensor_id = a.sensor_id AND d.site = a.site AND d.day = a.day"""
