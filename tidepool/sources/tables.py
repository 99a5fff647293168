"""Typed access to the landed tables.

Every table is read with a declared schema, so a scan never infers types
and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


IMAGE = T.MapType(_S, _S)
ROW_CHANGE = T.StructType([T.StructField("before", IMAGE, True), T.StructField("after", IMAGE, True)])

SCHEMAS: dict[str, T.StructType] = {
    # decoded sensor readings from a message topic; ts is epoch seconds
    "water_readings": _schema(("seq", _L), ("arrival", _TS), ("sensor_id", _S), ("vc", _I),
                              ("ts", _L), ("interval_s", _I)),
    # raw text topics: one message value per row, with its position and arrival time
    "sensor_lines": _schema(("offset", _L), ("arrival", _TS), ("value", _S)),
    "stock_lines": _schema(("offset", _L), ("arrival", _TS), ("value", _S)),
    "trade_messages": _schema(("offset", _L), ("arrival", _TS), ("value", _S)),
    # database snapshot and its change log
    "profiles": _schema(("id", _L), ("name", _S), ("city", _S), ("level", _I)),
    "binlog_entries": _schema(("log_pos", _L), ("exec_time", _TS), ("entry_type", _S), ("db", _S),
                              ("tbl", _S), ("event_type", _I),
                              ("row_datas", T.ArrayType(ROW_CHANGE, True))),
    "text_lines": _schema(("line_id", _L), ("source", _S), ("value", _S)),
    "lexicon": _schema(("word_id", _I), ("word", _S)),
    "word_picks": _schema(("seq", _L), ("gen_time", _TS), ("word_id", _I)),
    "valve_commands": _schema(("cmd_id", _L), ("issued", _TS), ("sensor_id", _S), ("command", _S),
                              ("setpoint", _I)),
    "stations": _schema(("sensor_id", _S), ("site", _S), ("kind", _S), ("max_level", _I),
                        ("installed", _TS)),
    "score_rows": _schema(("entry_id", _L), ("student", _S), ("course", _S), ("score", _I),
                          ("weight", _I)),
}

# Column whose equal values mark full copies of one landed message.
COPY_KEY = {
    "water_readings": "seq",
    "sensor_lines": "offset",
    "stock_lines": "offset",
    "trade_messages": "offset",
    "binlog_entries": "log_pos",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_unique(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed table with repeated deliveries of one message collapsed.

    Copies share their key column (seq, offset or log_pos) and every other
    value, so dropping duplicates on the key alone keeps exactly one of each.
    The aggregate runs partially before the shuffle, so copies that land in
    the same input split never cross the network.
    """
    df = read_table(spark, base_dir, name)
    key = COPY_KEY.get(name)
    return df.dropDuplicates([key]) if key else df


def from_rows(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Rows given as tuples, typed with the declared schema of table ``name``."""
    return spark.createDataFrame(rows, SCHEMAS[name])
