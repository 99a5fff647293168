"""Streaming forms of the text topics: parse, quarantine, aggregate, keep running totals.

Each micro-batch is parsed once. Records that do not parse go unchanged to a
quarantine folder; the others feed the result. A record that is delivered
again counts once, however late the copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.parsing import with_stock_fields, with_trade_fields
from tidepool.streaming.jobs import run_available
from tidepool.streaming.tables import Ledger
from tidepool.streaming.totals import RunningTotals

STOCK_PARTS = ("stock_code string, window_start timestamp, window_end timestamp, "
               "latest struct<arrival:timestamp,offset:bigint,stock_name:string>, vol bigint, n_lines bigint")


def stock_volume_stream(lines: DataFrame, base: str, size: str = "5 seconds",
                        max_batches: int | None = None) -> DataFrame:
    """Stock volume per code and arrival window from a stream of raw lines; returns the result so far.

    Each micro-batch writes what it adds to its windows, and reading the
    result adds these parts up, so a window may grow at any later time.
    ``max_batches`` stops the run midway; calling again resumes it.
    """
    ledger = Ledger(f"{base}/lines", "offset")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ledger.take(with_stock_fields(batch), batch_id)
        parsed.filter("not ok").select("offset", "arrival", "value").write.mode("overwrite").parquet(
            f"{base}/quarantine/batch={batch_id}")
        parts = parsed.filter("ok").groupBy("stock_code", F.window("arrival", size).alias("w")).agg(
            F.max(F.struct("arrival", "offset", "stock_name")).alias("latest"), F.sum("vol").alias("vol"),
            F.count("*").alias("n_lines"))
        parts.select("stock_code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "latest",
                     "vol", "n_lines").write.mode("overwrite").parquet(f"{base}/parts/batch={batch_id}")

    run_available(lines, f"{base}/checkpoint", handle, max_batches=max_batches)
    return (lines.sparkSession.read.schema(STOCK_PARTS).parquet(f"{base}/parts/batch=*")
            .groupBy("stock_code", "window_start", "window_end")
            .agg(F.max("latest").alias("latest"), F.sum("vol").alias("vol"), F.sum("n_lines").alias("n_lines"))
            .select("stock_code", "window_start", "window_end", F.col("latest.stock_name").alias("stock_name"), "vol",
                    "n_lines"))


def trade_totals_stream(messages: DataFrame, base: str, max_batches: int | None = None) -> DataFrame:
    """Running total volume per symbol from a stream of JSON messages, from the earliest offset."""
    job = RunningTotals(base, "offset", "symbol", "volume", "total_volume", with_trade_fields)
    run_available(messages, f"{base}/checkpoint", job.handle, max_batches=max_batches)
    return messages.sparkSession.read.schema(
        "offset bigint, symbol string, volume bigint, total_volume bigint").parquet(f"{base}/out/batch=*")


def running_sum_stream(readings: DataFrame, base: str, max_batches: int | None = None) -> DataFrame:
    """Per reading the sum of its sensor's levels so far: seq, sensor_id and vc_sum."""
    job = RunningTotals(base, "seq", "sensor_id", "vc", "vc_sum")
    run_available(readings, f"{base}/checkpoint", job.handle, max_batches=max_batches)
    return readings.sparkSession.read.schema("seq bigint, sensor_id string, vc_sum bigint").parquet(f"{base}/out/batch=*")
