"""One up-to-date row per sensor, kept while readings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.scan import Running, ordered_scan
from tidepool.streaming.tables import KeyedTable, Ledger

PLACE = "struct<arrival:timestamp,seq:bigint>"
LEVEL = "struct<arrival:timestamp,seq:bigint,vc:int>"
SENSORS = (f"sensor_id string, last {PLACE}, n bigint, n_levels bigint, vc_sum bigint, newest {LEVEL}, "
           f"previous {LEVEL}, high {LEVEL}, gap {PLACE}")
LEVELS = f"sensor_id string, vc int, times bigint, first {PLACE}"


class SensorStates:
    """Latest, previous, mean and most frequent level of each sensor, and the high level still held.

    A level above ``least_high`` is held until two readings arrive ``silence``
    seconds or more apart. State lies in two tables: one row per sensor, and
    one per sensor and level. Batches follow the order of arrival.
    """

    def __init__(self, base: str, least_high: int = 10, silence: int = 10):
        self.least_high, self.silence = least_high, silence
        self.ledger = Ledger(f"{base}/readings", "seq")
        self.sensors = KeyedTable(f"{base}/sensors", SENSORS, ["sensor_id"])
        self.levels = KeyedTable(f"{base}/levels", LEVELS, ["sensor_id"])

    def _silent(self, earlier: F.Column, later: F.Column) -> F.Column:
        return F.unix_micros(later) - F.unix_micros(earlier) >= self.silence * 1_000_000

    def _summary(self, readings: DataFrame) -> DataFrame:
        """One row per sensor of a batch, in the columns of the state."""
        place, level = F.struct("arrival", "seq"), F.when(F.col("vc").isNotNull(), F.struct("arrival", "seq", "vc"))
        rows = ordered_scan(readings.select("sensor_id", "arrival", "seq", "vc"), ["sensor_id"], ["arrival", "seq"],
                            [Running("before", "last", F.col("arrival"), inclusive=False),
                             Running("earlier", "last", level, inclusive=False)])
        return rows.groupBy("sensor_id").agg(
            F.min(place).alias("start"), F.max(place).alias("last"), F.count("*").alias("n"),
            F.count("vc").alias("n_levels"), F.sum("vc").alias("vc_sum"), F.max(level).alias("newest"),
            F.max_by("earlier", level).alias("previous"),
            F.max(F.when(F.col("vc") > self.least_high, level)).alias("high"),
            F.max(F.when(self._silent(F.col("before"), F.col("arrival")), place)).alias("gap"))

    def _merge(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        s, b = state.alias("s"), batch.alias("b")
        both = s.join(b, F.col("s.sensor_id").eqNullSafe(F.col("b.sensor_id")), "full")
        since = F.when(self._silent(F.col("s.last.arrival"), F.col("b.start.arrival")), F.col("b.start"))
        added = lambda c: (F.coalesce(f"s.{c}", F.lit(0)) + F.coalesce(f"b.{c}", F.lit(0))).alias(c)
        later = lambda c: F.coalesce(f"b.{c}", f"s.{c}").alias(c)
        return both.select(
            F.coalesce("s.sensor_id", "b.sensor_id").alias("sensor_id"), later("last"), added("n"), added("n_levels"),
            added("vc_sum"), later("newest"),
            F.when(F.col("b.newest").isNull(), F.col("s.previous")).otherwise(
                F.coalesce("b.previous", "s.newest")).alias("previous"),
            later("high"), F.coalesce("b.gap", since, "s.gap").alias("gap"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        readings = self.ledger.take(batch, batch_id)
        self.sensors.update(self._summary(readings), batch_id, self._merge)
        seen = readings.filter("vc is not null").groupBy("sensor_id", "vc").agg(
            F.count("*").alias("times"), F.min(F.struct("arrival", "seq")).alias("first"))
        self.levels.update(seen, batch_id, lambda old, new: old.unionByName(new).groupBy("sensor_id", "vc").agg(
            F.sum("times").alias("times"), F.min("first").alias("first")))

    def table(self, spark: SparkSession) -> DataFrame:
        """The sensors as they stand: latest, previous, mean, most frequent and held level."""
        most = self.levels.read(spark).groupBy(F.col("sensor_id").alias("of_sensor")).agg(
            F.min_by(F.struct("vc", "times"), F.struct(-F.col("times"), "first")).alias("top"))
        states = self.sensors.read(spark)
        held = F.col("gap").isNull() | (F.col("gap") <= F.struct("high.arrival", "high.seq"))
        return states.join(most, F.col("sensor_id").eqNullSafe(F.col("of_sensor")), "left").select(
            "sensor_id", F.col("last.seq").alias("last_seq"), "n", F.col("newest.vc").alias("vc"),
            F.when(F.col("newest").isNotNull(), F.coalesce("previous.vc", F.lit(0))).alias("prev_vc"),
            F.try_divide("vc_sum", "n_levels").alias("vc_avg"), F.col("top.vc").alias("top_vc"),
            F.col("top.times").alias("top_n"), F.when(held, F.col("high.vc")).alias("held_vc"))
