"""Streamed replication of a table from its snapshot and change log.

Snapshot rows and change rows arrive as one stream of keyed events, each
with its position in the log (the snapshot comes before every change). Each
micro-batch is merged into the target by primary key: for each key the event
with the highest position wins, and deletes stay as tombstones, so an older
event in a later batch, or a copy, can never revive or overwrite a newer
state. Only the buckets of changed keys are rewritten. The same changes also
go to a second sink, and one line per batch is printed as a log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.changes import ROW_TYPE, profile_events, row_changes
from tidepool.sources.tables import SCHEMAS
from tidepool.streaming.jobs import file_stream, run_available
from tidepool.streaming.tables import KeyedTable

STATE_SCHEMA = f"id bigint, pos struct<p:bigint,i:int,s:int>, alive boolean, row {ROW_TYPE}"


def replica(base: str, buckets: int = 64) -> KeyedTable:
    """The target table below ``base``, with tombstones."""
    return KeyedTable(f"{base}/target", STATE_SCHEMA, ["id"], buckets)


def merge_events(state: DataFrame, events: DataFrame) -> DataFrame:
    """Per key, the state or event with the highest position."""
    both = state.unionByName(events.select(*state.columns))
    return both.groupBy("id").agg(F.max_by(F.struct("pos", "alive", "row"), "pos").alias("e")).select("id", "e.*")


def apply_batch(events: DataFrame, batch_id: int, target: KeyedTable, changes_sink: str) -> None:
    """Merge one micro-batch of events into the target; a replayed batch leaves it as it is."""
    once = events.dropDuplicates(["pos", "id"])
    once.write.mode("overwrite").json(f"{changes_sink}/batch={batch_id}")
    written = events.sparkSession.read.schema(STATE_SCHEMA).json(f"{changes_sink}/batch={batch_id}")
    target.update(written, batch_id, merge_events)
    counts = written.agg(F.count_if("alive").alias("upserts"), F.count_if(~F.col("alive")).alias("deletes")).first()
    print(f"replication batch {batch_id}: {counts['upserts']} upserts, {counts['deletes']} deletes")


def current_table(spark: SparkSession, target: KeyedTable) -> DataFrame:
    """The replicated table: its live rows."""
    return target.read(spark).filter("alive").select("row.*")


def replicate_stream(spark: SparkSession, snapshot_glob: str, log_glob: str, base: str,
                     table: str = r"shop\.profiles") -> DataFrame:
    """Replicate a table by streaming its snapshot and its change log; returns the target table."""
    snapshot = file_stream(spark, snapshot_glob, SCHEMAS["profiles"])
    events = profile_events(snapshot, row_changes(file_stream(spark, log_glob, SCHEMAS["binlog_entries"]), table))
    target = replica(base)
    run_available(events, f"{base}/checkpoint", lambda b, i: apply_batch(b, i, target, f"{base}/changes"))
    return current_table(spark, target)
