"""Build small landed tables in a temporary folder, so jobs can run on rows a test writes."""

import datetime as dt

from tidepool.sources.tables import SCHEMAS, table_path

T0 = dt.datetime(2025, 3, 10, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def write_tables(spark, folder: str, **tables) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            table_path(folder, name))
    return folder


def readings_rows(items):
    """(sensor, vc, ts) triples as water_readings rows, one second apart in arrival order."""
    return [(i + 1, at(i), s, vc, ts, 1) for i, (s, vc, ts) in enumerate(items)]


def land_in_thirds(df, folder: str, time_col: str = "arrival") -> str:
    """Write ``df`` as three files of consecutive arrival ranges, in order, and return a glob of them.

    Copies of a message share their arrival time, so they land in one file.
    """
    from pyspark.sql import functions as F

    cuts = df.select(F.unix_micros(time_col).alias("t")).approxQuantile("t", [1 / 3, 2 / 3], 0.0)
    bounds = [None, *cuts, None]
    for i in range(3):
        part = df
        if bounds[i] is not None:
            part = part.filter(F.unix_micros(time_col) > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.unix_micros(time_col) <= bounds[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part-{i}")
    return f"{folder}/*"
