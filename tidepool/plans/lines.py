"""Jobs over raw text topics: sensor lines, stock lines and JSON trade messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.parsing import valid_rows, with_sensor_fields, with_stock_fields, with_trade_fields
from tidepool.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan
from tidepool.session import work_dir
from tidepool.sources.tables import read_table, read_unique


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse result: offset, ok, id, vc, ts (null unless parsed), raw."""
    return with_sensor_fields(lines.select("offset", F.col("value").alias("raw")), "raw").select(
        "offset", "ok", "id", "vc", "ts", "raw")


def ingest_sensor_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sensor lines parsed once into two tables: readings under ``ok=true``, and lines to look at under ``ok=false``.

    Both keep the raw line. They are read back as one result.
    """
    work = work_dir(spark, "ingest")
    parsed = parse_sensor_lines(read_unique(spark, sf_dir, "sensor_lines"))
    parsed.write.mode("overwrite").partitionBy("ok").parquet(work)
    return spark.read.schema(parsed.schema).parquet(work).select("offset", "ok", "id", "vc", "ts", "raw")


def parsed_stocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid stock lines as (offset, arrival, stock_code, stock_name, vol)."""
    lines = read_unique(spark, sf_dir, "stock_lines")
    parsed = with_stock_fields(lines.select("offset", "arrival", "value"))
    return valid_rows(parsed).select("offset", "arrival", "stock_code", "stock_name", "vol")


def stock_window_volume(spark: SparkSession, sf_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per stock code, volume summed in tumbling arrival-time windows, keeping the latest name."""
    s = parsed_stocks(spark, sf_dir)
    return (s.groupBy("stock_code", F.window("arrival", size).alias("w"))
            .agg(F.max_by("stock_name", F.struct("arrival", "offset")).alias("stock_name"),
                 F.sum("vol").alias("vol"), F.count(F.lit(1)).alias("n_lines"))
            .select("stock_code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "stock_name", "vol", "n_lines"))


def stock_topn_volume(spark: SparkSession, sf_dir: str, n: int = 2, size: str = "10 seconds",
                      slide: str = "5 seconds") -> DataFrame:
    """Per sliding arrival-time window, the ``n`` stock codes with the most volume (ties: smaller code)."""
    s = parsed_stocks(spark, sf_dir)
    per = (s.groupBy(F.window("arrival", size, slide).alias("w"), "stock_code").agg(F.sum("vol").alias("vol"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "stock_code", "vol"))
    w = Window.partitionBy("window_start").orderBy(F.desc("vol"), F.asc("stock_code"))
    return (per.withColumn("rnk", F.row_number().over(w)).filter(F.col("rnk") <= n)
            .select("window_start", "window_end", F.col("rnk").cast("int"), "stock_code", "vol"))


def parsed_trades(trades: DataFrame) -> DataFrame:
    """Valid trade messages as (offset, arrival, symbol, volume)."""
    parsed = with_trade_fields(trades.select("offset", "arrival", "value"))
    return valid_rows(parsed).select("offset", "arrival", "symbol", "volume")


def trade_running_volume(spark: SparkSession, sf_dir: str,
                         rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """For each valid trade message, the running total volume of its symbol."""
    t = parsed_trades(read_table(spark, sf_dir, "trade_messages"))
    out = ordered_scan(t, ["symbol"], ["arrival", "offset"], [Running("total_volume", "sum", F.col("volume"))],
                       dedup=["offset"], rows_per_chunk=rows_per_chunk)
    return out.select("offset", "symbol", "volume", "total_volume")


def trade_minute_volume(spark: SparkSession, sf_dir: str, size: str = "1 minute") -> DataFrame:
    """Per symbol, messages and volume of valid trades in one-minute arrival-time windows."""
    t = parsed_trades(read_unique(spark, sf_dir, "trade_messages"))
    return (t.groupBy("symbol", F.window("arrival", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("volume").alias("volume"))
            .select("symbol", F.col("w.start").alias("window_start"), "n", "volume"))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ------------------------

INGEST_SENSOR_LINES_SQL = r"""WITH l AS (SELECT DISTINCT ON ("offset") * FROM sensor_lines),
s AS (SELECT *, string_split(value, ',') AS f FROM l),
t AS (SELECT "offset", value, len(f) = 3 AS three, trim(f[1], E' \t\n\r\f\x0b') AS id,
        trim(f[2], E' \t\n\r\f\x0b') AS v, trim(f[3], E' \t\n\r\f\x0b') AS t FROM s),
p AS (SELECT *, coalesce(three AND id <> '' AND regexp_full_match(v, '[+-]?[0-9]+')
        AND regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL
        AND TRY_CAST(t AS BIGINT) IS NOT NULL, false) AS ok FROM t)
SELECT "offset", ok, CASE WHEN ok THEN id END AS id, CASE WHEN ok THEN TRY_CAST(v AS INTEGER) END AS vc,
  CASE WHEN ok THEN TRY_CAST(t AS BIGINT) END AS ts, value AS raw FROM p"""

_STOCKS_SQL = r"""WITH l AS (SELECT DISTINCT ON ("offset") * FROM stock_lines),
s AS (SELECT *, string_split(value, ',') AS f FROM l),
t AS (SELECT "offset", arrival, trim(f[1], ' ') AS stock_code, trim(f[2], ' ') AS stock_name, trim(f[3], ' ') AS v
      FROM s WHERE len(f) = 3),
p AS (SELECT "offset", arrival, stock_code, stock_name, TRY_CAST(v AS BIGINT) AS vol FROM t
      WHERE stock_code <> '' AND stock_name <> '' AND regexp_full_match(v, '[+-]?[0-9]+')
        AND TRY_CAST(v AS BIGINT) IS NOT NULL)
"""

STOCK_WINDOW_VOLUME_SQL = _STOCKS_SQL + """SELECT stock_code, make_timestamp(epoch_us(arrival) // 5000000 * 5000000)
  AS window_start, make_timestamp(epoch_us(arrival) // 5000000 * 5000000 + 5000000) AS window_end,
  arg_max(stock_name, (arrival, "offset")) AS stock_name, sum(vol) AS vol, count(*) AS n_lines FROM p GROUP BY ALL"""

STOCK_TOPN_VOLUME_SQL = _STOCKS_SQL + """, x AS (SELECT p.*, (epoch_us(arrival) // 5000000 - k.i) * 5000000 AS s
  FROM p, range(2) k(i)),
v AS (SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, stock_code,
  sum(vol) AS vol FROM x GROUP BY ALL)
SELECT window_start, window_end, rnk, stock_code, vol FROM (SELECT *, row_number() OVER (PARTITION BY window_start
  ORDER BY vol DESC, stock_code) AS rnk FROM v) WHERE rnk <= 2"""

_TRADES_SQL = """WITH l AS (SELECT DISTINCT ON ("offset") * FROM trade_messages),
j AS (SELECT *, TRY_CAST(value AS JSON) AS doc FROM l),
k AS (SELECT *, json_type(doc) AS dt, json_type(doc, '$.symbol') AS st, json_type(doc, '$.volume') AS vt,
        json_extract_string(doc, '$.symbol') AS symbol, json_extract_string(doc, '$.volume') AS vs FROM j),
p AS (SELECT "offset", arrival, symbol, TRY_CAST(vs AS BIGINT) AS volume FROM k
      WHERE dt = 'OBJECT' AND st = 'VARCHAR' AND (
        (vt = 'VARCHAR' AND regexp_full_match(vs, '[+-]?[0-9]+')) OR
        (vt IN ('BIGINT', 'UBIGINT') AND regexp_full_match(vs, '-?[0-9]+')))
        AND TRY_CAST(vs AS BIGINT) IS NOT NULL)
"""

TRADE_RUNNING_VOLUME_SQL = _TRADES_SQL + """SELECT "offset", symbol, volume, sum(volume) OVER (PARTITION BY symbol
  ORDER BY arrival, "offset" ROWS UNBOUNDED PRECEDING) AS total_volume FROM p"""

TRADE_MINUTE_VOLUME_SQL = _TRADES_SQL + """SELECT symbol, make_timestamp(epoch_us(arrival) // 60000000 * 60000000)
  AS window_start, count(*) AS n, sum(volume) AS volume FROM p GROUP BY ALL"""
