"""Streaming event-time windows with allowed lateness and a side output for late lines.

Spark's own watermark drops late rows silently and advances only between
micro-batches, so this job classifies lines itself, in ``foreachBatch``:

* The watermark before a line is the largest earlier event time minus the
  disorder minus 1 ms. Within a batch it is the chunked running maximum in
  arrival order, started from the previous batch's high-water mark.
* Window state (on-time count and sum, late count and sum, fired or not)
  is merged per batch into a new state version named by the batch id. A
  window leaves the state once the watermark is past its end plus the
  allowed lateness, since no line can reach it any more.
* A window fires for the first time once the watermark has passed its end;
  every accepted late line fires it again with itself included; lines later
  than that go to the side output. At the end of a bounded input, ``flush``
  fires the windows that never fired.

A copy of a line counts once, however much later it is delivered (see
``streaming.tables.Ledger``). Every output and state version is written under the batch id, and each
batch reads only versions of earlier batches, so a replayed batch after a
restart reproduces exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.parsing import valid_rows, with_sensor_fields
from tidepool.operators.scan import Running, ordered_scan
from tidepool.streaming.jobs import run_available
from tidepool.streaming.tables import Ledger, latest_batch

KEYS = ["id", "window_start", "window_end"]
STATE = ("id string, window_start timestamp, window_end timestamp, n0 bigint, s0 bigint, nl bigint, sl bigint, "
         "fired boolean")
FIRINGS = "id string, window_start timestamp, window_end timestamp, firing int, n_lines bigint, vc_sum bigint"
LATE = "offset bigint, id string, vc int, ts bigint, window_end timestamp, watermark timestamp"


class LateWindows:
    """The job's folders and parameters: windows of ``size`` s, ``delay`` s disorder, ``lateness`` s."""

    def __init__(self, base: str, size: int = 10, delay: int = 3, lateness: int = 2):
        self.base, self.size, self.delay, self.lateness = base, size, delay, lateness
        self.ledger = Ledger(f"{base}/lines", "offset")

    def _high_water(self, spark: SparkSession, batch_id: int):
        path = latest_batch(spark, f"{self.base}/high_water", batch_id)
        return spark.read.parquet(path).first()["m"] if path else None

    def _state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        path = latest_batch(spark, f"{self.base}/state", batch_id)
        return spark.read.schema(STATE).parquet(path) if path else spark.createDataFrame([], STATE)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        size, delay, late_s = self.size, self.delay, self.lateness
        parsed = self.ledger.take(with_sensor_fields(batch), batch_id)
        parsed.filter(~F.col("ok")).select("offset", "arrival", "value").write.mode("overwrite").parquet(
            f"{self.base}/quarantine/batch={batch_id}")
        lines = valid_rows(parsed).select("offset", "arrival", "id", "vc", "ts")
        carry = self._high_water(spark, batch_id)
        scanned = ordered_scan(lines, [], ["arrival", "offset"], [Running("_m", "max", F.col("ts"), inclusive=False)])
        m = F.greatest(F.col("_m"), F.lit(carry).cast("bigint")) if carry is not None else F.col("_m")
        start = F.floor(F.col("ts") / size).cast("long") * size
        classified = scanned.select("offset", "arrival", "id", "vc", "ts", m.alias("m"), start.alias("s")).select(
            "*", F.timestamp_seconds("s").alias("window_start"), F.timestamp_seconds(F.col("s") + size).alias("window_end"),
            F.when(F.col("m") - delay >= F.col("s") + size + late_s, "dropped")
             .when(F.col("m") - delay >= F.col("s") + size, "accepted").otherwise("on_time").alias("cls"))
        path = f"{self.base}/classified/batch={batch_id}"
        classified.write.mode("overwrite").parquet(path)
        self._write_batch(spark, spark.read.schema(classified.schema).parquet(path), batch_id, carry)

    def _write_batch(self, spark: SparkSession, rows: DataFrame, batch_id: int, carry) -> None:
        size, delay, late_s = self.size, self.delay, self.lateness
        (rows.filter(F.col("cls") == "dropped")
         .select("offset", "id", "vc", "ts", "window_end",
                 F.timestamp_millis(F.col("m") * 1000 - (delay * 1000 + 1)).alias("watermark"))
         .write.mode("overwrite").parquet(f"{self.base}/late/batch={batch_id}"))
        high = rows.agg(F.max("ts").alias("m")).first()["m"]
        high = max(x for x in (high, carry) if x is not None) if (high is not None or carry is not None) else None
        spark.createDataFrame([(high,)], "m bigint").write.mode("overwrite").parquet(
            f"{self.base}/high_water/batch={batch_id}")

        prev = self._state(spark, batch_id)
        on_time = (rows.filter(F.col("cls") == "on_time").groupBy(*KEYS)
                   .agg(F.count(F.lit(1)).alias("n0"), F.sum("vc").cast("long").alias("s0")))
        # Accepted late lines refire their window; numbering continues from the state.
        w = Window.partitionBy(*KEYS).orderBy("arrival", "offset").rowsBetween(Window.unboundedPreceding, 0)
        accepted = (rows.filter(F.col("cls") == "accepted")
                    .select(*KEYS, F.count(F.lit(1)).over(w).alias("i"), F.sum("vc").over(w).cast("long").alias("si")))
        before = prev.unionByName(on_time.select(*KEYS, "n0", "s0", F.lit(0).cast("long").alias("nl"),
                                                 F.lit(0).cast("long").alias("sl"), F.lit(False).alias("fired")))
        merged = (before.groupBy(*KEYS)
                  .agg(F.sum("n0").alias("n0"), F.sum("s0").alias("s0"), F.sum("nl").alias("nl"),
                       F.sum("sl").alias("sl"), F.max("fired").alias("fired")))
        refire = (accepted.join(merged, KEYS, "left")
                  .select(*KEYS, (F.coalesce("nl", F.lit(0)) + F.col("i")
                                  + F.when(F.coalesce("n0", F.lit(0)) > 0, 1).otherwise(0)).cast("int").alias("firing"),
                          (F.coalesce("n0", F.lit(0)) + F.coalesce("nl", F.lit(0)) + F.col("i")).alias("n_lines"),
                          (F.coalesce("s0", F.lit(0)) + F.coalesce("sl", F.lit(0)) + F.col("si")).alias("vc_sum")))
        late_tot = accepted.groupBy(*KEYS).agg(F.max("i").alias("dn"), F.max_by("si", "i").alias("ds"))
        wm_end = F.lit(high).cast("bigint") - delay if high is not None else F.lit(None).cast("bigint")
        end_s = F.unix_seconds("window_end")
        state = (merged.join(late_tot, KEYS, "full")
                 .select(*KEYS, F.coalesce("n0", F.lit(0)).alias("n0"), F.coalesce("s0", F.lit(0)).alias("s0"),
                         (F.coalesce("nl", F.lit(0)) + F.coalesce("dn", F.lit(0))).alias("nl"),
                         (F.coalesce("sl", F.lit(0)) + F.coalesce("ds", F.lit(0))).alias("sl"),
                         F.coalesce("fired", F.lit(False)).alias("fired")))
        due = ~F.col("fired") & (F.col("n0") > 0) & F.coalesce(wm_end >= end_s, F.lit(False))
        first = state.filter(due).select(*KEYS, F.lit(1).alias("firing"), F.col("n0").alias("n_lines"),
                                         F.col("s0").alias("vc_sum"))
        first.unionByName(refire).write.mode("overwrite").parquet(f"{self.base}/firings/batch={batch_id}")
        closed = F.coalesce(wm_end >= end_s + late_s, F.lit(False))
        kept = state.withColumn("fired", F.col("fired") | due).filter(~closed)
        kept.write.mode("overwrite").parquet(f"{self.base}/state/batch={batch_id}")

    def flush(self, spark: SparkSession) -> None:
        """End of a bounded input: fire every window that has on-time lines and never fired."""
        state = self._state(spark, 1 << 62)
        (state.filter(~F.col("fired") & (F.col("n0") > 0))
         .select(*KEYS, F.lit(1).alias("firing"), F.col("n0").alias("n_lines"), F.col("s0").alias("vc_sum"))
         .write.mode("overwrite").parquet(f"{self.base}/firings/flush"))

    def firings(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(FIRINGS).parquet(f"{self.base}/firings/*")

    def late_lines(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LATE).parquet(f"{self.base}/late/batch=*")


def run_late_windows(lines: DataFrame, job: LateWindows, max_batches: int | None = None) -> int:
    """Run the job over a stream of raw sensor lines until the available input is consumed."""
    return run_available(lines, f"{job.base}/checkpoint", job.handle, max_batches=max_batches)
