"""Change data capture: normalize a database change log, turn it into SQL
statements, and replicate a table from its snapshot plus the log.

Each entry of ``binlog_entries`` holds one or more changed rows in
``row_datas`` with before and after images (column name -> text). Repeated
deliveries of an entry share its ``log_pos`` and are applied once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import strict_int
from tidepool.session import work_dir
from tidepool.sources.tables import read_table, read_unique

OPS = {1: "insert", 2: "update", 3: "delete"}


def row_changes(entries: DataFrame, pattern: str = ".*") -> DataFrame:
    """One row per changed row of ROWDATA entries whose ``db.tbl`` fully matches ``pattern``.

    Columns: log_pos, idx (1-based), exec_time, db, tbl, event_type, op,
    before, after, pk (after image's id, or the before image's for a delete).
    Transaction markers, schema changes and other event types are dropped.
    """
    kept = entries.filter((F.col("entry_type") == "ROWDATA") & F.col("event_type").isin(*OPS)
                          & F.concat_ws(".", "db", "tbl").rlike(f"^(?:{pattern})$"))
    op = F.when(F.col("event_type") == 1, "insert").when(F.col("event_type") == 2, "update").otherwise("delete")
    rows = kept.select("log_pos", "exec_time", "db", "tbl", "event_type",
                       F.posexplode("row_datas").alias("i", "rd"))
    pk = F.when(F.col("event_type") == 3, F.col("rd.before").getItem("id")).otherwise(F.col("rd.after").getItem("id"))
    return rows.select("log_pos", (F.col("i") + 1).cast("int").alias("idx"), "exec_time", "db", "tbl",
                       "event_type", op.alias("op"), F.col("rd.before").alias("before"),
                       F.col("rd.after").alias("after"), pk.alias("pk"))


def cdc_normalize(spark: SparkSession, sf_dir: str, pattern: str = ".*") -> DataFrame:
    """Change-log entries flattened to one row per changed row, with both images."""
    return row_changes(read_unique(spark, sf_dir, "binlog_entries"), pattern).drop("event_type")


# ---- change rows as SQL statements ------------------------------------------------------------

def _sql_value(v: Column) -> Column:
    """A text value as a SQL literal: quoted with quotes doubled, or NULL."""
    return F.when(v.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("'"), F.replace(v, F.lit("'"), F.lit("''")),
                                                                F.lit("'")))


def _sorted_entries(image: Column) -> Column:
    return F.array_sort(F.map_entries(image))


def _insert_sql(table: Column, after: Column) -> Column:
    e = _sorted_entries(after)
    cols = F.array_join(F.transform(e, lambda x: x["key"]), ", ")
    vals = F.array_join(F.transform(e, lambda x: _sql_value(x["value"])), ", ")
    return F.concat(F.lit("INSERT INTO "), table, F.lit(" ("), cols, F.lit(") VALUES ("), vals, F.lit(")"))


def _where_sql(before: Column) -> Column:
    conds = F.transform(_sorted_entries(before), lambda x: F.when(
        x["value"].isNull(), F.concat(x["key"], F.lit(" IS NULL"))).otherwise(
        F.concat(x["key"], F.lit(" = "), _sql_value(x["value"]))))
    return F.array_join(conds, " AND ")


def _update_sql(table: Column, before: Column, after: Column) -> Column:
    sets = F.array_join(F.transform(_sorted_entries(after),
                                    lambda x: F.concat(x["key"], F.lit(" = "), _sql_value(x["value"]))), ", ")
    return F.concat(F.lit("UPDATE "), table, F.lit(" SET "), sets, F.lit(" WHERE "), _where_sql(before))


def _delete_sql(table: Column, before: Column) -> Column:
    return F.concat(F.lit("DELETE FROM "), table, F.lit(" WHERE "), _where_sql(before))


def change_statements(changes: DataFrame) -> DataFrame:
    """DML text per changed row: INSERT from the after image, UPDATE and DELETE
    conditioned on the whole before image, columns in ascending name order."""
    table = F.concat_ws(".", "db", "tbl")
    stmt = (F.when(F.col("event_type") == 1, _insert_sql(table, F.col("after")))
            .when(F.col("event_type") == 2, _update_sql(table, F.col("before"), F.col("after")))
            .otherwise(_delete_sql(table, F.col("before"))))
    return changes.select("log_pos", "idx", stmt.alias("stmt"))


NORMALIZED_SCHEMA = ("log_pos bigint, idx int, exec_time timestamp, db string, tbl string, event_type int, "
                     "op string, before map<string,string>, after map<string,string>, pk string")


def binlog_to_statements(spark: SparkSession, sf_dir: str, pattern: str = ".*") -> DataFrame:
    """One SQL statement per changed row of the change log.

    The normalized change rows, with their before and after images, are
    written first; the statements are made from that written table.
    """
    folder = work_dir(spark, "normalized-changes")
    row_changes(read_unique(spark, sf_dir, "binlog_entries"), pattern).write.mode("overwrite").parquet(folder)
    return change_statements(spark.read.schema(NORMALIZED_SCHEMA).parquet(folder))


# ---- replication ------------------------------------------------------------------------------

PROFILE_COLUMNS = ("id", "name", "city", "level")
ROW_TYPE = "struct<id:bigint,name:string,city:string,level:int>"


def image_row(image: Column) -> Column:
    """A profiles row from an image of text values (id and level as integers)."""
    return F.struct(strict_int(image.getItem("id"), "bigint").alias("id"), image.getItem("name").alias("name"),
                    image.getItem("city").alias("city"), strict_int(image.getItem("level"), "int").alias("level"))


def profile_events(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Per-id upserts and deletes in apply order: (id, pos, row, alive).

    The snapshot comes first (position before every change). An insert or
    update upserts the after image's id; an update whose before id differs
    first deletes the before id; a delete removes the before image's id.
    """
    snap = snapshot.select(F.col("id"), F.struct(F.lit(-1).cast("long").alias("p"), F.lit(0).alias("i"),
                                                  F.lit(0).alias("s")).alias("pos"),
                           F.struct(*[F.col(c) for c in PROFILE_COLUMNS]).alias("row"), F.lit(True).alias("alive"))
    def pos(step: int) -> Column:
        return F.struct(F.col("log_pos").alias("p"), F.col("idx").alias("i"), F.lit(step).alias("s"))

    after = image_row(F.col("after"))
    before_id = strict_int(F.col("before").getItem("id"), "bigint")
    upserts = changes.filter(F.col("event_type").isin(1, 2)).select(
        after["id"].alias("id"), pos(1).alias("pos"), after.alias("row"), F.lit(True).alias("alive"))
    moved = changes.filter((F.col("event_type") == 2) & ~before_id.eqNullSafe(after["id"])).select(
        before_id.alias("id"), pos(0).alias("pos"), F.lit(None).cast(ROW_TYPE).alias("row"),
        F.lit(False).alias("alive"))
    deletes = changes.filter(F.col("event_type") == 3).select(
        before_id.alias("id"), pos(0).alias("pos"), F.lit(None).cast(ROW_TYPE).alias("row"),
        F.lit(False).alias("alive"))
    return snap.unionByName(upserts).unionByName(moved).unionByName(deletes).filter(F.col("id").isNotNull())


def replicate(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after applying the changes: the last event per id, if it keeps the row.

    One aggregation by id (partial before the shuffle); no id is ever
    processed by more than one group, and no ordering of the log is needed
    beyond the (log_pos, idx) position carried by each event.
    """
    last = (profile_events(snapshot, changes).groupBy("id")
            .agg(F.max_by(F.struct("alive", "row"), "pos").alias("last")))
    return last.filter(F.col("last.alive")).select("last.row.*")


def profile_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return row_changes(read_unique(spark, sf_dir, "binlog_entries"), r"shop\.profiles")


def cdc_replicate_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """shop.profiles replicated from its snapshot and change log."""
    return replicate(read_table(spark, sf_dir, "profiles"), profile_changes(spark, sf_dir))


def profiles_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replicated profiles counted per (city, level)."""
    return cdc_replicate_table(spark, sf_dir).groupBy("city", "level").agg(F.count(F.lit(1)).alias("n_profiles"))


def changelog_retract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean level per city from the snapshot and the log, with deletes and updates retracting rows.

    Every image becomes a signed row (+1 added, -1 retracted); the mean is
    sum(sign * level) / sum(sign) over images with a level.
    """
    snap = read_table(spark, sf_dir, "profiles").select("city", "level", F.lit(1).alias("sign"))
    ch = profile_changes(spark, sf_dir)
    added = ch.filter(F.col("event_type").isin(1, 2)).select(
        F.col("after").getItem("city").alias("city"), strict_int(F.col("after").getItem("level")).alias("level"),
        F.lit(1).alias("sign"))
    retracted = ch.filter(F.col("event_type").isin(2, 3)).select(
        F.col("before").getItem("city").alias("city"), strict_int(F.col("before").getItem("level")).alias("level"),
        F.lit(-1).alias("sign"))
    signed = snap.unionByName(added).unionByName(retracted)
    with_level = F.col("level").isNotNull()
    return (signed.groupBy("city")
            .agg(F.sum("sign").cast("long").alias("net_rows"),
                 F.try_divide(F.sum(F.when(with_level, F.col("sign") * F.col("level"))).cast("double"),
                              F.sum(F.when(with_level, F.col("sign")))).alias("avg_level")))


def map_nested_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every after image with its id pulled out and its level scaled by ten (as text)."""
    entries = read_unique(spark, sf_dir, "binlog_entries")
    rows = entries.select("log_pos", F.posexplode("row_datas").alias("i", "rd")).filter(F.col("rd.after").isNotNull())
    scaled = F.transform_values(F.col("rd.after"), lambda k, v: F.when(
        k == "level", (strict_int(v, "bigint") * 10).cast("string")).otherwise(v))
    return rows.select("log_pos", (F.col("i") + 1).cast("int").alias("idx"),
                       F.col("rd.after").getItem("id").alias("id"), scaled.alias("image"))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ------------------------

_CHANGES_SQL = """WITH e AS (SELECT DISTINCT ON (log_pos) * FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND event_type IN (1, 2, 3)),
c AS (SELECT log_pos, exec_time, db, tbl, event_type, unnest(row_datas) AS rd,
        generate_subscripts(row_datas, 1) AS idx FROM e)
"""

CDC_NORMALIZE_SQL = _CHANGES_SQL + """SELECT log_pos, idx, exec_time, db, tbl,
  CASE event_type WHEN 1 THEN 'insert' WHEN 2 THEN 'update' ELSE 'delete' END AS op, rd.before AS before,
  rd.after AS after, CASE WHEN event_type = 3 THEN rd.before['id'] ELSE rd.after['id'] END AS pk FROM c"""

_INT = "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS {t}) END"

_PROFILE_CHANGES_SQL = _CHANGES_SQL.replace("event_type IN (1, 2, 3)",
                                            "event_type IN (1, 2, 3) AND db = 'shop' AND tbl = 'profiles'")

CDC_REPLICATE_TABLE_SQL = _PROFILE_CHANGES_SQL + f""", ev AS (
  SELECT id, -1::BIGINT AS p, 0 AS i, 0 AS s, true AS alive, name, city, level FROM profiles
  UNION ALL SELECT {_INT.format(v="rd.after['id']", t="BIGINT")}, log_pos, idx, 1, true, rd.after['name'],
    rd.after['city'], {_INT.format(v="rd.after['level']", t="INTEGER")} FROM c WHERE event_type IN (1, 2)
  UNION ALL SELECT {_INT.format(v="rd.before['id']", t="BIGINT")}, log_pos, idx, 0, false, NULL, NULL, NULL FROM c
    WHERE event_type = 3 OR (event_type = 2 AND {_INT.format(v="rd.before['id']", t="BIGINT")}
      IS DISTINCT FROM {_INT.format(v="rd.after['id']", t="BIGINT")})),
l AS (SELECT id, arg_max_null((alive, name, city, level), (p, i, s)) AS r FROM ev WHERE id IS NOT NULL GROUP BY id)
SELECT id, r[2] AS name, r[3] AS city, r[4] AS level FROM l WHERE r[1]"""

PROFILES_BY_CITY_SQL = CDC_REPLICATE_TABLE_SQL.replace(
    "SELECT id, r[2] AS name, r[3] AS city, r[4] AS level FROM l WHERE r[1]",
    "SELECT r[3] AS city, r[4] AS level, count(*) AS n_profiles FROM l WHERE r[1] GROUP BY ALL")

CHANGELOG_RETRACT_SQL = _PROFILE_CHANGES_SQL + f""", s AS (
  SELECT city, level, 1 AS sign FROM profiles
  UNION ALL SELECT rd.after['city'], {_INT.format(v="rd.after['level']", t="INTEGER")}, 1 FROM c
    WHERE event_type IN (1, 2)
  UNION ALL SELECT rd.before['city'], {_INT.format(v="rd.before['level']", t="INTEGER")}, -1 FROM c
    WHERE event_type IN (2, 3))
SELECT city, sum(sign) AS net_rows, CASE WHEN sum(sign) FILTER (level IS NOT NULL) <> 0 THEN
  (sum(sign * level) FILTER (level IS NOT NULL))::DOUBLE / sum(sign) FILTER (level IS NOT NULL) END AS avg_level
FROM s GROUP BY city"""

MAP_NESTED_IMAGES_SQL = f"""WITH e AS (SELECT DISTINCT ON (log_pos) * FROM binlog_entries),
c AS (SELECT log_pos, unnest(row_datas) AS rd, generate_subscripts(row_datas, 1) AS idx FROM e)
SELECT log_pos, idx, rd.after['id'] AS id, map_from_entries(list_transform(map_entries(rd.after),
  lambda x: {{'key': x.key, 'value': CASE WHEN x.key = 'level' THEN
    ({_INT.format(v="x.value", t="BIGINT")} * 10)::VARCHAR ELSE x.value END}})) AS image
FROM c WHERE rd.after IS NOT NULL"""

_LIT = "CASE WHEN x.value IS NULL THEN 'NULL' ELSE '''' || replace(x.value, '''', '''''') || '''' END"
_COND = "CASE WHEN x.value IS NULL THEN x.key || ' IS NULL' ELSE x.key || ' = ' || " + _LIT + " END"

BINLOG_TO_STATEMENTS_SQL = _CHANGES_SQL + f"""SELECT log_pos, idx, CASE event_type
  WHEN 1 THEN 'INSERT INTO ' || db || '.' || tbl || ' (' ||
    array_to_string(list_transform(list_sort(map_entries(rd.after)), lambda x: x.key), ', ') || ') VALUES (' ||
    array_to_string(list_transform(list_sort(map_entries(rd.after)), lambda x: {_LIT}), ', ') || ')'
  WHEN 2 THEN 'UPDATE ' || db || '.' || tbl || ' SET ' ||
    array_to_string(list_transform(list_sort(map_entries(rd.after)), lambda x: x.key || ' = ' || {_LIT}), ', ') ||
    ' WHERE ' || array_to_string(list_transform(list_sort(map_entries(rd.before)), lambda x: {_COND}), ' AND ')
  ELSE 'DELETE FROM ' || db || '.' || tbl || ' WHERE ' ||
    array_to_string(list_transform(list_sort(map_entries(rd.before)), lambda x: {_COND}), ' AND ')
  END AS stmt FROM c"""
