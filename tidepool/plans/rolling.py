"""Per-sensor running results over water readings, one output row per reading.

A keyed stream job emits after every record; here the same values come
from ``ordered_scan`` over the readings table in (arrival, seq) order, so
the hot sensor is split across tasks instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan
from tidepool.sources.tables import read_table

ORDER = ["arrival", "seq"]
KEY = ["sensor_id"]


def _pos() -> Column:
    """Position of a reading in (arrival, seq) order, comparable as a struct."""
    return F.struct(F.col("arrival"), F.col("seq"))


def _levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings with a level; rows without one are skipped by these jobs."""
    return read_table(spark, sf_dir, "water_readings").filter(F.col("vc").isNotNull())


def jump_levels(readings: DataFrame, threshold: int = 10,
                rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every reading with the sensor's previous level (0 before the first)."""
    scanned = ordered_scan(readings.filter(F.col("vc").isNotNull()), KEY, ORDER,
                           [Running("prev", "last", F.col("vc"), inclusive=False)],
                           dedup=["seq"], rows_per_chunk=rows_per_chunk)
    return scanned.withColumn("prev_vc", F.coalesce(F.col("prev"), F.lit(0)))


def jump_alerts(readings: DataFrame, threshold: int = 10,
                rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Readings whose level differs from the sensor's previous one by more than ``threshold``."""
    return (jump_levels(readings, threshold, rows_per_chunk)
            .filter(F.abs(F.col("vc").cast("long") - F.col("prev_vc")) > threshold)
            .select("seq", "sensor_id", "vc", "prev_vc", "arrival"))


def jump_alert(spark: SparkSession, sf_dir: str, threshold: int = 10,
               rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Alert when a level jumps by more than 10 from the sensor's previous level."""
    return jump_alerts(read_table(spark, sf_dir, "water_readings"), threshold,
                       rows_per_chunk).drop("arrival")


def value_histogram(spark: SparkSession, sf_dir: str,
                    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """After each reading, how many times its sensor has now seen this level.

    The per-sensor map state of a stream job is a running count keyed by
    (sensor, level); a level that dominates a hot sensor is chunked too.
    """
    out = ordered_scan(_levels(spark, sf_dir), ["sensor_id", "vc"], ORDER,
                       [Running("times_seen", "count", F.lit(1))],
                       dedup=["seq"], rows_per_chunk=rows_per_chunk)
    return out.select("seq", "sensor_id", "vc", "times_seen")


def running_avg(spark: SparkSession, sf_dir: str,
                rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """After each reading, the sensor's mean level so far (sum and count state)."""
    out = ordered_scan(_levels(spark, sf_dir), KEY, ORDER,
                       [Running("s", "sum", F.col("vc").cast("long")), Running("c", "count", F.col("vc"))],
                       dedup=["seq"], rows_per_chunk=rows_per_chunk)
    return out.select("seq", "sensor_id", "vc", (F.col("s") / F.col("c")).cast("double").alias("avg_vc"))


def _rolling_extreme(spark: SparkSession, sf_dir: str, kind: str, name: str,
                     rows_per_chunk: int) -> DataFrame:
    first = F.struct(F.col("ts"), F.col("interval_s"))
    out = ordered_scan(_levels(spark, sf_dir), KEY, ORDER,
                       [Running(name, kind, F.col("vc")), Running("first", "first", first)],
                       dedup=["seq"], rows_per_chunk=rows_per_chunk)
    return out.select("seq", "sensor_id", name, F.col("first.ts").alias("ts"),
                      F.col("first.interval_s").alias("interval_s"))


def rolling_min(spark: SparkSession, sf_dir: str, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Running minimum level; other fields stay those of the sensor's first reading."""
    return _rolling_extreme(spark, sf_dir, "min", "vc_min", rows_per_chunk)


def rolling_max(spark: SparkSession, sf_dir: str, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Running maximum level; other fields stay those of the sensor's first reading."""
    return _rolling_extreme(spark, sf_dir, "max", "vc_max", rows_per_chunk)


def rolling_max_by(spark: SparkSession, sf_dir: str,
                   rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The whole reading holding the sensor's highest level so far; the earlier wins ties.

    The maximum of a struct compares field by field, so (vc, -arrival, -seq)
    first picks the highest level and then the earliest reading.
    """
    best = F.struct(
        F.col("vc"),
        (-F.unix_micros("arrival")).alias("na"),
        (-F.col("seq")).alias("ns"),
        F.col("seq").alias("best_seq"),
        F.col("ts"),
        F.col("interval_s"),
    )
    out = ordered_scan(_levels(spark, sf_dir), KEY, ORDER, [Running("best", "max", best)],
                       dedup=["seq"], rows_per_chunk=rows_per_chunk)
    return out.select("seq", F.col("best.best_seq").alias("best_seq"), "sensor_id",
                      F.col("best.vc").alias("vc"), F.col("best.ts").alias("ts"),
                      F.col("best.interval_s").alias("interval_s"))


def rolling_reduce(spark: SparkSession, sf_dir: str,
                   rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """A running fold that sums the level and keeps the latest event time."""
    out = ordered_scan(_levels(spark, sf_dir), KEY, ORDER,
                       [Running("vc_sum", "sum", F.col("vc").cast("long"))],
                       dedup=["seq"], rows_per_chunk=rows_per_chunk)
    return out.select("seq", "sensor_id", "vc_sum", "ts")


def changelog_aggregate(spark: SparkSession, sf_dir: str,
                        rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The per-sensor running sum as a changelog: +I first, then -U old / +U new."""
    out = ordered_scan(_levels(spark, sf_dir), KEY, ORDER,
                       [Running("new", "sum", F.col("vc").cast("long")),
                        Running("old", "sum", F.col("vc").cast("long"), inclusive=False)],
                       dedup=["seq"], rows_per_chunk=rows_per_chunk)
    changes = F.when(
        F.col("old").isNull(),
        F.array(F.struct(F.lit("+I").alias("op"), F.col("new").alias("vc_sum"))),
    ).otherwise(F.array(
        F.struct(F.lit("-U").alias("op"), F.col("old").alias("vc_sum")),
        F.struct(F.lit("+U").alias("op"), F.col("new").alias("vc_sum")),
    ))
    return (out.select("seq", "sensor_id", F.explode(changes).alias("c"))
            .select("seq", F.col("c.op").alias("op"), "sensor_id", F.col("c.vc_sum").alias("vc_sum")))


def ttl_last_value(spark: SparkSession, sf_dir: str, ttl_seconds: int = 10, threshold: int = 10,
                   rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Read the stored level (expiring ``ttl`` after its last access), then store vc if above 10.

    Every reading reads the state, and a read refreshes its access time, so
    the state only expires across a gap of ``ttl`` or more between two
    readings of a sensor. A reading therefore sees the last earlier stored
    level unless such a gap lies between that write and itself.
    """
    readings = read_table(spark, sf_dir, "water_readings").select("seq", "arrival", "sensor_id", "vc")
    write = F.when(F.col("vc") > threshold, F.struct(_pos().alias("pos"), F.col("vc").alias("vc")))
    first = ordered_scan(readings, KEY, ORDER,
                         [Running("prev_arrival", "last", F.col("arrival"), inclusive=False),
                          Running("last_write", "last", write, inclusive=False)],
                         dedup=["seq"], rows_per_chunk=rows_per_chunk, keep_chunks=True)
    gap = F.unix_micros("arrival") - F.unix_micros("prev_arrival")
    expired_before = F.col("prev_arrival").isNull() | (gap >= ttl_seconds * 1_000_000)
    second = ordered_scan(first, KEY, ORDER,
                          [Running("run_start", "last", F.when(expired_before, _pos()))],
                          rows_per_chunk=rows_per_chunk)
    alive = F.col("last_write.pos") >= F.col("run_start")
    return second.select("seq", "sensor_id", "vc",
                         F.when(alive, F.col("last_write.vc")).alias("prior"))


def sensor_silence_report(spark: SparkSession, sf_dir: str, gap_seconds: int = 60,
                          rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor, every silence: consecutive arrivals more than ``gap_seconds`` apart.

    One row per gap: sensor_id, gap_start (the earlier arrival), gap_end
    (the later one) and its length in seconds. The previous arrival comes
    from the chunked scan, so the hot sensor is split across tasks.
    """
    out = ordered_scan(read_table(spark, sf_dir, "water_readings"), KEY, ORDER,
                       [Running("gap_start", "last", F.col("arrival"), inclusive=False)],
                       dedup=["seq"], rows_per_chunk=rows_per_chunk)
    length_us = F.unix_micros("arrival") - F.unix_micros("gap_start")
    return (out.filter(length_us > gap_seconds * 1_000_000)
            .select("sensor_id", "gap_start", F.col("arrival").alias("gap_end"),
                    (length_us / 1_000_000).alias("gap_seconds")))


def count_ranked(readings: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Readings with a level, ranked 1, 2, ... per sensor in (arrival, seq) order."""
    return ordered_scan(readings.filter(F.col("vc").isNotNull()), KEY, ORDER,
                        [Running("r", "count", F.lit(1))], dedup=["seq"], rows_per_chunk=rows_per_chunk)


def count_window_tumbling(spark: SparkSession, sf_dir: str, size: int = 5,
                          rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Sum of every ``size`` consecutive levels of a sensor; an unfinished tail gives nothing."""
    ranked = count_ranked(read_table(spark, sf_dir, "water_readings"), rows_per_chunk)
    return (ranked.withColumn("window_no", F.floor((F.col("r") - 1) / size).cast("long") + 1)
            .groupBy("sensor_id", "window_no")
            .agg(F.count(F.lit(1)).alias("n"), F.min_by("seq", "r").alias("first_seq"),
                 F.max_by("seq", "r").alias("last_seq"), F.sum("vc").alias("vc_sum"))
            .filter(F.col("n") == size).drop("n"))


def count_window_sliding(spark: SparkSession, sf_dir: str, size: int = 5, slide: int = 2,
                         rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the sum of its last ``size`` levels.

    Each reading of rank q belongs to the firings at ranks r = q .. q+size-1
    that are multiples of ``slide``; it is copied to each (at most
    ceil(size / slide) copies) and the copies are grouped by (sensor, r).
    A firing exists only if rank r itself exists, which is when its group's
    highest rank is r.
    """
    ranked = count_ranked(read_table(spark, sf_dir, "water_readings"), rows_per_chunk)
    q = F.col("r")
    first_fire = F.ceil(q / slide).cast("long") * slide
    fires = F.sequence(first_fire, q + size - 1, F.lit(slide).cast("long"))
    return (ranked.withColumn("upto", F.explode(F.when(first_fire <= q + size - 1, fires)
                                                .otherwise(F.array().cast("array<bigint>"))))
            .groupBy("sensor_id", "upto")
            .agg(F.max("r").alias("top"), F.min_by("seq", "r").alias("first_seq"),
                 F.max_by("seq", "r").alias("last_seq"), F.count(F.lit(1)).alias("n"),
                 F.sum("vc").alias("vc_sum"))
            .filter(F.col("top") == F.col("upto")).drop("top"))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ------------------------

_LEVELS = "WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings WHERE vc IS NOT NULL)\n"

JUMP_ALERT_SQL = _LEVELS + """, p AS (SELECT seq, sensor_id, vc,
   coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY arrival, seq), 0) AS prev_vc FROM r)
SELECT seq, sensor_id, vc, prev_vc FROM p WHERE abs(vc - prev_vc) > 10"""

VALUE_HISTOGRAM_SQL = _LEVELS + """SELECT seq, sensor_id, vc,
  count(*) OVER (PARTITION BY sensor_id, vc ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING) AS times_seen FROM r"""

RUNNING_AVG_SQL = _LEVELS + """SELECT seq, sensor_id, vc,
  avg(vc) OVER (PARTITION BY sensor_id ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING) AS avg_vc FROM r"""

ROLLING_MIN_SQL = _LEVELS + """SELECT seq, sensor_id,
  min(vc) OVER (PARTITION BY sensor_id ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING) AS vc_min,
  first(ts) OVER (PARTITION BY sensor_id ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING) AS ts,
  first(interval_s) OVER (PARTITION BY sensor_id ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING) AS interval_s
FROM r"""

ROLLING_MAX_SQL = ROLLING_MIN_SQL.replace("min(vc)", "max(vc)").replace("vc_min", "vc_max")

ROLLING_MAX_BY_SQL = _LEVELS + """, k AS (SELECT *, max(vc) OVER (PARTITION BY sensor_id ORDER BY arrival, seq
     ROWS UNBOUNDED PRECEDING) AS m FROM r),
b AS (SELECT k.seq, arg_min(p.seq, (p.arrival, p.seq)) AS best_seq FROM k JOIN r p
      ON p.sensor_id IS NOT DISTINCT FROM k.sensor_id AND p.vc = k.m AND (p.arrival, p.seq) <= (k.arrival, k.seq) GROUP BY k.seq)
SELECT b.seq, b.best_seq, x.sensor_id, x.vc, x.ts, x.interval_s FROM b JOIN r x ON x.seq = b.best_seq"""

ROLLING_REDUCE_SQL = _LEVELS + """SELECT seq, sensor_id,
  sum(vc) OVER (PARTITION BY sensor_id ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING) AS vc_sum, ts FROM r"""

CHANGELOG_AGGREGATE_SQL = _LEVELS + """, s AS (SELECT seq, sensor_id,
  sum(vc) OVER (PARTITION BY sensor_id ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING) AS new,
  sum(vc) OVER (PARTITION BY sensor_id ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old
  FROM r)
SELECT seq, '+I' AS op, sensor_id, new AS vc_sum FROM s WHERE old IS NULL
UNION ALL SELECT seq, '-U', sensor_id, old FROM s WHERE old IS NOT NULL
UNION ALL SELECT seq, '+U', sensor_id, new FROM s WHERE old IS NOT NULL"""

TTL_LAST_VALUE_SQL = """WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings),
g AS (SELECT *, CASE WHEN lag(arrival) OVER w IS NULL
                       OR epoch_us(arrival) - epoch_us(lag(arrival) OVER w) >= 10000000 THEN 1 ELSE 0 END AS brk
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival, seq)),
u AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT seq, sensor_id, vc, last(CASE WHEN vc > 10 THEN vc END IGNORE NULLS) OVER (PARTITION BY sensor_id, run
  ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM u"""

COUNT_WINDOW_TUMBLING_SQL = _LEVELS + """, k AS (SELECT *, row_number() OVER (PARTITION BY sensor_id
   ORDER BY arrival, seq) AS rn FROM r)
SELECT sensor_id, (rn - 1) // 5 + 1 AS window_no, arg_min(seq, rn) AS first_seq, arg_max(seq, rn) AS last_seq,
       sum(vc) AS vc_sum FROM k GROUP BY sensor_id, (rn - 1) // 5 + 1 HAVING count(*) = 5"""

COUNT_WINDOW_SLIDING_SQL = _LEVELS + """, k AS (SELECT *, row_number() OVER (PARTITION BY sensor_id
   ORDER BY arrival, seq) AS rn FROM r)
SELECT a.sensor_id, a.rn AS upto, arg_min(b.seq, b.rn) AS first_seq, arg_max(b.seq, b.rn) AS last_seq,
       count(*) AS n, sum(b.vc) AS vc_sum
FROM k a JOIN k b ON a.sensor_id IS NOT DISTINCT FROM b.sensor_id AND b.rn BETWEEN a.rn - 4 AND a.rn
WHERE a.rn % 2 = 0 GROUP BY a.sensor_id, a.rn"""


# ---- running top-k as chained running maxima ----------------------------------------------------

def topk_running(spark: SparkSession, sf_dir: str, k: int = 3,
                 rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """After each reading, the sensor's ``k`` largest levels so far, descending, repeats kept.

    The largest level is a running maximum. A new level either takes that
    place or not; the smaller of the two is displaced, and the running maximum
    of displaced levels is the second largest, and so on. So each place is one
    more scan over the same partitions, and hot sensors stay split.
    """
    rows = _levels(spark, sf_dir).dropDuplicates(["seq"]).select("seq", "arrival", "sensor_id", F.col("vc").alias("_x"))
    places = [f"_place{i}" for i in range(k)]
    for place in places:
        rows = ordered_scan(rows, KEY, ORDER, [Running("_before", "max", F.col("_x"), inclusive=False)],
                            rows_per_chunk=rows_per_chunk, keep_chunks=place != places[-1])
        displaced = F.when(F.col("_before").isNotNull(), F.least("_before", "_x"))
        rows = rows.withColumns({place: F.greatest("_before", "_x"), "_x": displaced}).drop("_before")
    return rows.select("seq", "sensor_id", F.array_compact(F.array(*places)).alias("top3"))


TOPK_RUNNING_SQL = _LEVELS + """, k AS (SELECT *, list(vc) OVER (PARTITION BY sensor_id ORDER BY arrival, seq
  ROWS UNBOUNDED PRECEDING) AS l FROM r)
SELECT seq, sensor_id, list_slice(list_reverse_sort(l), 1, 3) AS top3 FROM k"""

SENSOR_SILENCE_REPORT_SQL = """WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings),
g AS (SELECT sensor_id, lag(arrival) OVER (PARTITION BY sensor_id ORDER BY arrival, seq) AS gap_start,
  arrival AS gap_end FROM r)
SELECT sensor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 60000000"""
