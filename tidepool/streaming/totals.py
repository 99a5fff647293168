"""Running totals per key over a stream, with hot keys split between tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import Running, ordered_scan
from tidepool.streaming.tables import KeyedTable, Ledger


class RunningTotals:
    """For each record the sum of ``value`` over its key's records up to it; null while all are null.

    ``parse`` may add columns, ``ok`` among them: records for which it is false
    go to a quarantine folder and count nowhere. Batches follow the order of
    arrival; within one the order is arrival, then ``record``. The last total
    of each key is kept from batch to batch.
    """

    def __init__(self, base: str, record: str, key: str, value: str, total: str,
                 parse: Callable[[DataFrame], DataFrame] | None = None):
        self.base, self.record, self.key, self.value, self.total, self.parse = base, record, key, value, total, parse
        self.ledger = Ledger(f"{base}/records", record)
        self.totals = KeyedTable(f"{base}/totals", f"`{key}` string, so_far bigint", [key])

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = self.ledger.take(self.parse(batch) if self.parse else batch, batch_id)
        if self.parse:
            records.filter("not ok").select(*batch.columns).write.mode("overwrite").parquet(
                f"{self.base}/quarantine/batch={batch_id}")
            records = records.filter("ok")
        rows = ordered_scan(records.select(self.record, "arrival", self.key, self.value), [self.key],
                            ["arrival", self.record], [Running("here", "sum", F.col(self.value))])
        before = self.totals.read(spark, batch_id).withColumnRenamed(self.key, "of_key")
        total = F.coalesce(F.col("so_far") + F.col("here"), "here", "so_far")
        rows.join(before, rows[self.key].eqNullSafe(before["of_key"]), "left").withColumn(self.total, total).drop(
            "arrival", "here", "of_key", "so_far").write.mode("overwrite").parquet(f"{self.base}/out/batch={batch_id}")
        here = records.groupBy(self.key).agg(F.sum(self.value).alias("so_far"))
        self.totals.update(here, batch_id, lambda old, new: old.unionByName(new).groupBy(self.key).agg(
            F.sum("so_far").alias("so_far")))
