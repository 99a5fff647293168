"""Streaming windowed top-N over sliding event-time windows.

Rows are classified against the watermark carried from earlier batches (as
in ``streaming.lateness``): a row counts in a window unless the watermark
had already reached the window's end when it arrived. Per (window, key)
counts are merged into a state version per batch; once the watermark
passes a window's end no row can count in it any more, so the window is
ranked, its top rows are written, and it leaves the state. ``flush`` ranks
the windows still open at the end of a bounded input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.scan import Running, ordered_scan
from tidepool.operators.watermark import event_windows
from tidepool.streaming.jobs import run_available
from tidepool.streaming.tables import Ledger, latest_batch


class WindowTopN:
    """Top ``n`` keys per sliding window by count.

    ``key`` is the ranked column; ``by_first_seen`` breaks ties by the key's
    first counted row in arrival order, otherwise by the key ascending
    (nulls last). ``required`` columns must be non-null for a row to count.
    """

    def __init__(self, base: str, key: str, key_type: str, n: int = 2, size: int = 10, slide: int = 5,
                 delay: int = 3, by_first_seen: bool = False, required: tuple[str, ...] = ("ts",)):
        self.base, self.key, self.key_type, self.n = base, key, key_type, n
        self.size, self.slide, self.delay = size, slide, delay
        self.by_first_seen, self.required = by_first_seen, required
        self.ledger = Ledger(f"{base}/readings", "seq")
        self.state_schema = (f"window_start bigint, {key} {key_type}, n bigint, "
                             "first struct<arrival:timestamp,seq:bigint>")

    def _order(self) -> list[Column]:
        tie = F.asc("first") if self.by_first_seen else F.asc_nulls_last(self.key)
        return [F.desc("n"), tie]

    def _rank(self, counts: DataFrame) -> DataFrame:
        w = Window.partitionBy("window_start").orderBy(*self._order())
        top = counts.withColumn("rnk", F.row_number().over(w)).filter(F.col("rnk") <= self.n)
        return top.select(F.timestamp_seconds("window_start").alias("window_start"),
                          F.timestamp_seconds(F.col("window_start") + self.size).alias("window_end"),
                          F.col("rnk").cast("int").alias("rnk"), self.key, "n")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = self.ledger.take(batch, batch_id).dropna(subset=list(self.required))
        path = latest_batch(spark, f"{self.base}/high_water", batch_id)
        carry = spark.read.parquet(path).first()["m"] if path else None
        scanned = ordered_scan(rows, [], ["arrival", "seq"], [Running("_m", "max", F.col("ts"), inclusive=False)])
        m = F.greatest(F.col("_m"), F.lit(carry).cast("bigint")) if carry is not None else F.col("_m")
        starts = (scanned.select("arrival", "seq", self.key, "ts", m.alias("m"))
                  .withColumn("window_start", F.explode(event_windows(F.col("ts"), self.size, self.slide))))
        counted = starts.filter(F.col("m").isNull() | (F.col("m") - self.delay < F.col("window_start") + self.size))
        fresh = counted.groupBy("window_start", self.key).agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("arrival", "seq")).alias("first"))
        prev_path = latest_batch(spark, f"{self.base}/state", batch_id)
        prev = (spark.read.schema(self.state_schema).parquet(prev_path) if prev_path
                else spark.createDataFrame([], self.state_schema))
        merged = prev.unionByName(fresh).groupBy("window_start", self.key).agg(
            F.sum("n").alias("n"), F.min("first").alias("first"))
        high = rows.agg(F.max("ts").alias("m")).first()["m"]
        known = [x for x in (high, carry) if x is not None]
        high = max(known) if known else None
        spark.createDataFrame([(high,)], "m bigint").write.mode("overwrite").parquet(
            f"{self.base}/high_water/batch={batch_id}")
        closed = (F.lit(high - self.delay) >= F.col("window_start") + self.size) if high is not None else F.lit(False)
        path = f"{self.base}/counted/batch={batch_id}"
        merged.withColumn("closed", closed).write.mode("overwrite").parquet(path)
        counts = spark.read.schema(f"{self.state_schema}, closed boolean").parquet(path)
        self._rank(counts.filter("closed").drop("closed")).write.mode("overwrite").parquet(
            f"{self.base}/out/batch={batch_id}")
        counts.filter("not closed").drop("closed").write.mode("overwrite").parquet(f"{self.base}/state/batch={batch_id}")

    def flush(self, spark: SparkSession) -> None:
        """End of a bounded input: rank every window still open."""
        path = latest_batch(spark, f"{self.base}/state", 1 << 62)
        if path:
            self._rank(spark.read.schema(self.state_schema).parquet(path)).write.mode("overwrite").parquet(
                f"{self.base}/out/flush")

    def results(self, spark: SparkSession) -> DataFrame:
        schema = f"window_start timestamp, window_end timestamp, rnk int, {self.key} {self.key_type}, n bigint"
        return spark.read.schema(schema).parquet(f"{self.base}/out/*")


def run_top_n(readings: DataFrame, job: WindowTopN, max_batches: int | None = None) -> int:
    """Run ``job`` over a stream of readings until the available input is consumed."""
    return run_available(readings, f"{job.base}/checkpoint", job.handle, max_batches=max_batches)
