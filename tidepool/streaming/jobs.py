"""Structured Streaming jobs: landed files in, checkpointed progress, idempotent sinks.

Every job here reads a folder of files as a stream with a declared schema,
keeps its progress (and any state) in a checkpoint folder, and writes each
micro-batch through ``foreachBatch`` into a folder named after the batch
id. A batch that is replayed after a failure overwrites its own folder, so
the sink takes each batch once even though ``foreachBatch`` itself is at
least once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidepool.sinks.files import write_text_batch


def file_stream(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or glob) of files read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


class StopRun(Exception):
    """Raised inside a batch to interrupt a run before that batch commits."""


def run_available(df: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                  timeout_seconds: int | None = None, max_batches: int | None = None,
                  output_mode: str = "append", state_partitions: int | None = None) -> int:
    """Process what is available now, then stop; returns the batches this run committed.

    With ``max_batches`` the run is interrupted when the next batch starts:
    that batch fails before its output is written, exactly like a job that
    dies midway, and a later call with the same checkpoint replays it.

    The run takes as long as it needs. With ``timeout_seconds`` it fails when
    that passes, so a partial result never looks whole.

    ``state_partitions`` (default: the cluster's parallelism) sets how many
    partitions hold the query's state. It is fixed when the query first
    starts and kept in the checkpoint, so a resumed run keeps it.
    """
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    seen: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and len(seen) >= max_batches:
            raise StopRun(f"stopped before batch {batch_id}")
        on_batch(batch, batch_id)
        seen.append(batch_id)

    try:
        q = (df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .outputMode(output_mode).trigger(availableNow=True).start())
    finally:
        spark.conf.set(key, before)
    try:
        if timeout_seconds is None:
            q.awaitTermination()
        elif not q.awaitTermination(timeout_seconds):
            raise TimeoutError(f"not done after {timeout_seconds} s; {len(seen)} batches are committed")
    except Exception as err:
        if "StopRun" not in str(err):
            raise
    finally:
        q.stop()
    return len(seen)


def watch(df: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
          poll_seconds: float = 1.0) -> StreamingQuery:
    """Start a query that looks for new input every ``poll_seconds`` until it is stopped; returns it.

    Started again with the same checkpoint, it goes on after the last finished batch.
    """
    return (df.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{poll_seconds} seconds").start())


# ---- topic relay ------------------------------------------------------------------------------

def relay_batch(target: str, id_col: str, value_col: str) -> Callable[[DataFrame, int], None]:
    """Sink step of a relay: write a batch with each record's source position as its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col(id_col).alias("record_id"), F.col(value_col).alias("value"))
         .write.mode("overwrite").parquet(f"{target}/batch={batch_id}"))

    return write


def read_relayed(spark: SparkSession, target: str) -> DataFrame:
    """What a reader of the relay's target sees: each record id once."""
    return (spark.read.schema("record_id bigint, value string").parquet(f"{target}/batch=*")
            .dropDuplicates(["record_id"]))


# ---- sinks ------------------------------------------------------------------------------------

def batch_folder_sink(target: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """Each micro-batch into ``target/batch=<id>``; a replayed batch overwrites its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{target}/batch={batch_id}")

    return write


# ---- folder monitor into rolled text files ----------------------------------------------------

def rolling_text_sink(target: str, prefix: str, suffix: str) -> Callable[[DataFrame, int], None]:
    """Each micro-batch becomes one roll: files ``{prefix}{batch}-{n}{suffix}`` in their own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_text_batch(batch.select("value"), f"{target}/roll-{batch_id:08d}", prefix, suffix, f"{batch_id:08d}")

    return write
