"""Jobs built on user-written Python: scalar functions and predicates, a table
function, keyed folds, per-task lifecycles, window functions, a global
window with a trigger, and a custom source and sink.

User code runs vectorized over Arrow batches (pandas UDFs, ``mapInPandas``,
``applyInPandas``) wherever the function allows it; row-at-a-time Python is
limited to the table function, which by design is called once per input row.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.process import KeyedProcessor, keyed_process
from tidepool.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan
from tidepool.operators.udfs import keyed_fold, map_partitions_with_lifecycle, sorted_groups
from tidepool.plans.readings import readings
from tidepool.session import work_dir
from tidepool.sinks import custom as custom_sink
from tidepool.sources import custom as custom_source
from tidepool.sources.tables import read_table, table_path

# ---- scalar map and predicate, registered for SQL ----------------------------------------------


@F.pandas_udf(T.StringType())
def level_band(vc: pd.Series) -> pd.Series:
    """Classify a water level: fault (-1), spike (9999), low (< 20), normal (< 80) or high."""
    out = pd.Series(pd.NA, index=vc.index, dtype="object")
    known = vc.notna()
    v = vc[known].astype("int64")
    out[known] = ["fault" if x == -1 else "spike" if x == 9999 else "low" if x < 20
                  else "normal" if x < 80 else "high" for x in v]
    return out


@F.pandas_udf(T.BooleanType())
def plausible_level(vc: pd.Series) -> pd.Series:
    """A level a sensor can really report: between 0 and 1000 inclusive."""
    return vc.between(0, 1000).fillna(False).astype(bool)


def udf_scalar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings with plausible levels, each labelled by a user-written band function, through SQL."""
    spark.udf.register("level_band", level_band)
    spark.udf.register("plausible_level", plausible_level)
    readings(spark, sf_dir).createOrReplaceTempView("readings_udf")
    return spark.sql("""SELECT seq, sensor_id, vc, level_band(vc) AS band
                        FROM readings_udf WHERE plausible_level(vc)""")


UDF_SCALAR_SQL = """SELECT seq, sensor_id, vc, CASE WHEN vc = -1 THEN 'fault' WHEN vc = 9999 THEN 'spike'
  WHEN vc < 20 THEN 'low' WHEN vc < 80 THEN 'normal' ELSE 'high' END AS band
FROM (SELECT DISTINCT ON (seq) * FROM water_readings) WHERE vc BETWEEN 0 AND 1000"""


# ---- table function -----------------------------------------------------------------------------

@F.udtf(returnType="pos: int, token: string, n_chars: int", useArrow=True)
class NonEmptyTokens:
    """Zero or more rows per line: each non-empty token of a split on single spaces."""

    def eval(self, value: str):
        if value is None:
            return
        for i, tok in enumerate(value.split(" "), start=1):
            if tok:
                yield i, tok, len(tok)


def udtf_flat_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every non-empty token of every text line, from a Python table function joined laterally."""
    spark.udtf.register("non_empty_tokens", NonEmptyTokens)
    read_table(spark, sf_dir, "text_lines").createOrReplaceTempView("text_lines_udtf")
    return spark.sql("""SELECT t.line_id, u.pos, u.token, u.n_chars
                        FROM text_lines_udtf t, LATERAL non_empty_tokens(t.value) u""")


UDTF_FLAT_MAP_SQL = """WITH t AS (SELECT line_id, unnest(string_split(value, ' ')) AS token,
  generate_subscripts(string_split(value, ' '), 1) AS pos FROM text_lines)
SELECT line_id, pos, token, length(token) AS n_chars FROM t WHERE token <> ''"""


# ---- keyed fold ---------------------------------------------------------------------------------

FOLD_TYPE = T.StructType([T.StructField("n", T.LongType()), T.StructField("faults", T.LongType()),
                          T.StructField("last_good", T.IntegerType())])


def _health_zero():
    return {"n": 0, "faults": 0, "last_good": None}


def _health_step(acc, rec):
    vc = rec["vc"]
    bad = vc is None or pd.isna(vc) or vc in (-1, 9999)
    return {"n": acc["n"] + 1, "faults": acc["faults"] + (1 if bad else 0),
            "last_good": acc["last_good"] if bad else int(vc)}


def _health_merge(a, b):
    a, b = _as_dict(a), _as_dict(b)
    return {"n": a["n"] + b["n"], "faults": a["faults"] + b["faults"],
            "last_good": b["last_good"] if b["last_good"] is not None else a["last_good"]}


def _as_dict(x):
    if isinstance(x, dict):
        return x
    return {"n": x[0], "faults": x[1], "last_good": x[2]}


def udf_keyed_fold(spark: SparkSession, sf_dir: str, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor, a user fold over readings in arrival order: readings so far, bad readings so
    far (null, fault or spike) and the last good level. The fold has a merge, so hot sensors
    fold in parallel chunks."""
    r = readings(spark, sf_dir).select("seq", "arrival", "sensor_id", "vc")
    out = keyed_fold(r, ["sensor_id"], ["arrival", "seq"], _health_zero, _health_step, FOLD_TYPE,
                     merge=_health_merge, rows_per_chunk=rows_per_chunk, acc_name="health")
    return out.select("seq", "sensor_id", F.col("health.n").alias("n"), F.col("health.faults").alias("faults"),
                      F.col("health.last_good").alias("last_good"))


UDF_KEYED_FOLD_SQL = """WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings)
SELECT seq, sensor_id, count(*) OVER w AS n,
  count(*) FILTER (vc IS NULL OR vc IN (-1, 9999)) OVER w AS faults,
  last(CASE WHEN vc NOT IN (-1, 9999) THEN vc END IGNORE NULLS) OVER w AS last_good
FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING)"""


# ---- per-task lifecycle -------------------------------------------------------------------------

LIFECYCLE_SCHEMA = "seq bigint, sensor_id string, sensor_no int, task int"


def _open_task(index: int):
    """Per-task setup: compile the id pattern once and start a row counter."""
    return {"pattern": re.compile(r"^ws(\d+)-(\d+)$"), "rows": 0, "task": index}


def _map_batch(resource, pdf: pd.DataFrame, index: int) -> pd.DataFrame:
    pat = resource["pattern"]

    def number(s):
        m = pat.match(s) if isinstance(s, str) else None
        return int(m.group(2)) if m else None

    resource["rows"] += len(pdf)
    return pd.DataFrame({"seq": pdf["seq"], "sensor_id": pdf["sensor_id"],
                         "sensor_no": pd.array([number(s) for s in pdf["sensor_id"]], dtype="Int32"),
                         "task": index})


def _close_task(resource) -> None:
    resource["pattern"] = None


def udf_rich_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings with the sensor number parsed by a per-task compiled pattern, and the task index."""
    r = readings(spark, sf_dir).select("seq", "sensor_id")
    return map_partitions_with_lifecycle(r, _open_task, _map_batch, _close_task, LIFECYCLE_SCHEMA)


# ---- window process ----------------------------------------------------------------------------

WINDOW_PROCESS_SCHEMA = ("sensor_id string, window_start timestamp, window_end timestamp, n bigint, "
                         "vc_median double, vc_range int")


def _describe_window(key: tuple, rows: dict[str, np.ndarray]):
    """User window function: key and bounds arrive with all of the window's readings."""
    sensor, start, end = key
    v = sorted(x for x in rows["vc"].tolist() if x is not None and x == x)
    m = len(v)
    yield (sensor, start, end, len(rows["vc"]), (v[(m - 1) // 2] + v[m // 2]) / 2 if m else None,
           int(v[-1] - v[0]) if m else None)


def udf_window_process(spark: SparkSession, sf_dir: str, size: str = "10 seconds") -> DataFrame:
    """Per sensor and 10 s arrival window, a user function over all of the window's readings.

    Windows are small groups, so they are streamed through sorted partitions
    in large batches rather than handed to Python one group at a time.
    """
    w = F.window("arrival", size)
    r = readings(spark, sf_dir).select("sensor_id", "vc", w.start.alias("window_start"), w.end.alias("window_end"))
    return sorted_groups(r, ["sensor_id", "window_start", "window_end"], _describe_window, WINDOW_PROCESS_SCHEMA)


UDF_WINDOW_PROCESS_SQL = """WITH r AS (SELECT DISTINCT ON (seq) *, epoch_us(arrival) // 10000000 * 10000000 AS s
  FROM water_readings)
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, count(*) AS n,
  median(vc)::DOUBLE AS vc_median, max(vc) - min(vc) AS vc_range FROM r GROUP BY sensor_id, s"""


# ---- global window with a user trigger ----------------------------------------------------------

def every_nth_or_spike(n: int = 50) -> Column:
    """Trigger: fire on every n-th reading of a sensor and on every spike (9999)."""
    return (F.col("n") % n == 0) | (F.col("vc") == 9999)


def global_window(df: DataFrame, trigger: Column, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One endless window per sensor; a row is emitted only where ``trigger`` holds.

    The window's contents so far are running aggregates (count and level
    sum), so the trigger can look at them and at the reading itself.
    """
    agg = ordered_scan(df, ["sensor_id"], ["arrival", "seq"],
                       [Running("n", "count", F.lit(1)), Running("vc_sum", "sum", F.col("vc").cast("long"))],
                       dedup=["seq"], rows_per_chunk=rows_per_chunk)
    return agg.filter(trigger)


def window_global_trigger(spark: SparkSession, sf_dir: str, every: int = 50,
                          rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor endless window emitting (count, level sum) when the trigger fires."""
    out = global_window(read_table(spark, sf_dir, "water_readings"), every_nth_or_spike(every), rows_per_chunk)
    reason = F.when(F.col("vc") == 9999, F.lit("spike")).otherwise(F.lit("count"))
    return out.select("sensor_id", "seq", "n", "vc_sum", reason.alias("reason"))


WINDOW_GLOBAL_TRIGGER_SQL = """WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings),
a AS (SELECT *, count(*) OVER w AS n, sum(vc) OVER w AS vc_sum FROM r
  WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING))
SELECT sensor_id, seq, n, vc_sum, CASE WHEN vc = 9999 THEN 'spike' ELSE 'count' END AS reason FROM a
WHERE n % 50 = 0 OR vc = 9999"""


# ---- custom source and sink ---------------------------------------------------------------------

def source_custom(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sensor lines read through the user-defined landed-topic source, one reader per row group."""
    custom_source.register(spark)
    return (spark.read.format("landed_topic").option("path", table_path(sf_dir, "sensor_lines"))
            .option("schema", "offset bigint, value string, partition int, position bigint").load())


def sink_custom(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings written through the user-defined manifest sink, then read back via its manifest."""
    custom_sink.register(spark)
    folder = work_dir(spark, "manifest-sink")
    r = readings(spark, sf_dir).select("seq", "sensor_id", "vc")
    r.write.format("manifest_jsonl").option("path", folder).mode("append").save()
    files = custom_sink.committed_files(folder)
    return spark.read.schema("seq bigint, sensor_id string, vc int").json(files)


SINK_CUSTOM_SQL = "SELECT DISTINCT ON (seq) seq, sensor_id, vc FROM water_readings"



# ---- keyed process function over two inputs -----------------------------------------------------

class ValveWatch(KeyedProcessor):
    """Per sensor: remembers the latest valve command; flags a reading above the setpoint while
    the valve is closed; a timer 60 s after each reading reports a sensor gone silent."""

    silence_us = 60_000_000

    def init_state(self) -> dict:
        return {"cmd": None, "timer": None}

    def process(self, key, row, state, timers):
        if row["side"] == 0:
            state["cmd"] = (row["command"], row["setpoint"])
            return []
        if state["timer"] is not None:
            timers.delete(state["timer"])
        state["timer"] = row["t"] + self.silence_us
        timers.register(state["timer"])
        cmd = state["cmd"]
        vc, setpoint = row["vc"], cmd[1] if cmd else None
        if cmd and cmd[0] == "close" and not pd.isna(setpoint) and not pd.isna(vc) and vc > setpoint:
            return [(key[0], "over_setpoint_while_closed", row["t"], row["id"])]
        return []

    def on_timer(self, key, when, state, timers):
        state["timer"] = None
        return [(key[0], "silent", when, None)]


WATCH_SCHEMA = "sensor_id string, kind string, at_us bigint, seq bigint"


def udf_keyed_process(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings and valve commands keyed by sensor through a user process function with state and timers."""
    r = read_table(spark, sf_dir, "water_readings").filter(F.col("sensor_id").isNotNull()).dropDuplicates(["seq"]).select(
        "sensor_id", F.unix_micros("arrival").alias("t"), F.lit(1).alias("side"), F.col("seq").alias("id"), "vc",
        F.lit(None).cast("string").alias("command"), F.lit(None).cast("int").alias("setpoint"))
    c = read_table(spark, sf_dir, "valve_commands").select(
        "sensor_id", F.unix_micros("issued").alias("t"), F.lit(0).alias("side"), F.col("cmd_id").alias("id"),
        F.lit(None).cast("int").alias("vc"), "command", "setpoint")
    out = keyed_process(r.unionByName(c), ["sensor_id"], ["t", "side", "id"], "t", ValveWatch(), WATCH_SCHEMA)
    return out.select("sensor_id", "kind", F.timestamp_micros("at_us").alias("at"), "seq")


UDF_KEYED_PROCESS_SQL = """WITH r AS (SELECT DISTINCT ON (seq) * FROM water_readings WHERE sensor_id IS NOT NULL),
n AS (SELECT *, lead(epoch_us(arrival)) OVER (PARTITION BY sensor_id ORDER BY arrival, seq) AS nxt FROM r),
c AS (SELECT r.seq, r.sensor_id, r.arrival, r.vc, v.command, v.setpoint FROM r
  LEFT JOIN LATERAL (SELECT * FROM valve_commands v WHERE v.sensor_id = r.sensor_id AND v.issued <= r.arrival
    ORDER BY v.issued DESC, v.cmd_id DESC LIMIT 1) v ON true)
SELECT sensor_id, 'silent' AS kind, make_timestamp(epoch_us(arrival) + 60000000) AS at, NULL::BIGINT AS seq FROM n
  WHERE nxt IS NULL OR nxt >= epoch_us(arrival) + 60000000
UNION ALL
SELECT sensor_id, 'over_setpoint_while_closed', arrival, seq FROM c WHERE command = 'close' AND vc > setpoint"""
