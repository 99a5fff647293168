"""Tables that streaming jobs write batch by batch, so that a replayed batch changes nothing.

Everything a batch writes lies under its id, and a batch reads only what
earlier ones wrote. A batch that is run again after a failure therefore sees
the same input and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sinks.files import exists

HOUR = "arrival_hour"


def finished_batches(spark: SparkSession, folder: str, before: int | None = None) -> list[int]:
    """Ids of the complete ``batch=<id>`` folders below ``folder``, in order, those under ``before`` if given."""
    if not exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    names = [s.getPath().getName() for s in
             path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
    ids = sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))
    return [i for i in ids if (before is None or i < before) and exists(spark, f"{folder}/batch={i}/_SUCCESS")]


def latest_batch(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The newest complete batch folder below ``folder``, older than ``before`` if given."""
    ids = finished_batches(spark, folder, before)
    return f"{folder}/batch={ids[-1]}" if ids else None


class Ledger:
    """The records of a stream, each kept once, by hour of arrival.

    Copies of a record share its ``key`` and its arrival, so a new record is
    compared only with those of its own hour. A copy is found however much
    later it is delivered, and no record is too late to count.
    """

    def __init__(self, folder: str, key: str, time_col: str = "arrival"):
        self.folder, self.key, self.time_col = folder, key, time_col

    def take(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the records of a batch that no earlier one held, and return them as written."""
        spark = batch.sparkSession
        hour = F.floor(F.unix_seconds(self.time_col) / 3600).cast("long")
        rows = batch.withColumn(HOUR, hour).dropDuplicates([self.key])
        earlier = finished_batches(spark, self.folder, batch_id)
        if earlier:
            hours = [r[0] for r in batch.select(hour).distinct().collect()]
            seen = (spark.read.option("basePath", self.folder).schema(f"`{self.key}` long, {HOUR} long")
                    .parquet(*[f"{self.folder}/batch={i}" for i in earlier])
                    .filter(F.col(HOUR).isin(hours)).select(F.col(self.key).alias("seen")))
            rows = rows.join(seen, rows[self.key] == seen["seen"], "left_anti")
        path = f"{self.folder}/batch={batch_id}"
        rows.hint("rebalance", HOUR).write.mode("overwrite").partitionBy(HOUR).parquet(path)
        return spark.read.schema(batch.schema).parquet(path).select(*batch.columns)


class KeyedTable:
    """A table in buckets by key, of which a batch rewrites only those that it touches.

    A manifest per batch says which batch wrote each bucket last.
    """

    def __init__(self, folder: str, schema: str, keys: Sequence[str], buckets: int = 64):
        self.folder, self.schema, self.keys, self.buckets = folder, schema, list(keys), buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def written_by(self, spark: SparkSession, before: int | None = None) -> dict[int, int]:
        """For each bucket the batch that wrote it last."""
        path = latest_batch(spark, f"{self.folder}/manifest", before)
        return {r["bucket"]: r["writer"] for r in spark.read.schema("bucket int, writer long").json(path).collect()
                } if path else {}

    def _rows(self, spark: SparkSession, writers: dict[int, int]) -> DataFrame:
        if not writers:
            return spark.createDataFrame([], self.schema)
        wanted = F.lit(False)
        for writer in sorted(set(writers.values())):
            wanted |= (F.col("batch") == writer) & F.col("bucket").isin([b for b, w in writers.items() if w == writer])
        rows = f"{self.folder}/rows"
        return (spark.read.option("basePath", rows).schema(f"{self.schema}, batch long, bucket int")
                .parquet(*[f"{rows}/batch={w}" for w in sorted(set(writers.values()))]).filter(wanted)
                .drop("batch", "bucket"))

    def update(self, changes: DataFrame, batch_id: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets of all keys in ``changes`` by ``combine(their rows so far, changes)``."""
        spark = changes.sparkSession
        touched = [r[0] for r in changes.select(self._bucket()).distinct().collect()]
        held = self.written_by(spark, batch_id)
        merged = combine(self._rows(spark, {b: held[b] for b in touched if b in held}), changes)
        (merged.withColumn("bucket", self._bucket()).hint("rebalance", "bucket").write.mode("overwrite")
         .partitionBy("bucket").parquet(f"{self.folder}/rows/batch={batch_id}"))
        manifest = sorted((held | dict.fromkeys(touched, batch_id)).items())
        spark.createDataFrame(manifest, "bucket int, writer long").coalesce(1).write.mode("overwrite").json(
            f"{self.folder}/manifest/batch={batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The whole table as the last batch left it, or the last one older than ``before``."""
        return self._rows(spark, self.written_by(spark, before))
