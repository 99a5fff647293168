"""Join strategies that stay safe when one key or one side is large.

* ``broadcast_if_small`` sends a dimension table to every task only after
  counting it; above the limit the join stays a shuffle join, where
  adaptive execution splits skewed partitions.
* ``latest_before`` is an as-of join: each row of one side gets the latest
  row of the other side for its key at or before its time. It is a tagged
  union ordered by time and a running "last" from ``ordered_scan``, so a
  hot key is chunked rather than gathered into one task, and no pair of
  rows is ever enumerated.
* ``interval_join`` adds a time bucket to the equi-join key so that each
  row only meets rows in neighbouring buckets; a hot key spreads over its
  buckets instead of forming one huge join group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan

# Row limit under which a dimension table is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count only looks at as many rows as the limit needs.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def tagged_union(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                 left_id: str, right_id: str, right_first: bool = True) -> DataFrame:
    """One time-ordered stream of two inputs: (key, _t, _side, _id, _l, _r).

    ``_side`` orders rows of equal time: 0 before 1. ``_l`` and ``_r`` hold
    each side's record as a struct (null on the other side's rows).
    """
    r_side, l_side = (0, 1) if right_first else (1, 0)
    lrec = F.struct(*[F.col(c) for c in left.columns])
    rrec = F.struct(*[F.col(c) for c in right.columns])
    a = left.select(F.col(key).alias(key), F.col(left_time).alias("_t"), F.lit(l_side).alias("_side"),
                    F.col(left_id).alias("_id"), lrec.alias("_l"), F.lit(None).cast(_struct_type(right)).alias("_r"))
    b = right.select(F.col(key).alias(key), F.col(right_time).alias("_t"), F.lit(r_side).alias("_side"),
                     F.col(right_id).alias("_id"), F.lit(None).cast(_struct_type(left)).alias("_l"), rrec.alias("_r"))
    return a.unionByName(b)


def _struct_type(df: DataFrame) -> str:
    return df.schema.simpleString()


def latest_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  left_id: str, right_id: str, *, both_ways: bool = False, dedup: bool = False,
                  rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """As-of join over the tagged union of both sides (see ``tagged_union``).

    Every row gets ``_last_r``: the latest right record of its key strictly
    before it in (time, side, id) order. At equal times right rows come
    first, so for a left row that is the latest right row at or before its
    time. With ``both_ways`` every row also gets ``_last_l``, the latest
    earlier left record. Rows of both sides are kept; ``_side`` tells them
    apart (0 right, 1 left). Rows with a null key never match.
    """
    u = tagged_union(left.filter(F.col(key).isNotNull()), right.filter(F.col(key).isNotNull()),
                     key, left_time, right_time, left_id, right_id)
    specs = [Running("_last_r", "last", F.col("_r"), inclusive=False)]
    if both_ways:
        specs.append(Running("_last_l", "last", F.col("_l"), inclusive=False))
    out = ordered_scan(u, [key], ["_t", "_side", "_id"], specs, time_col="_t",
                       dedup=["_side", "_id"] if dedup else None, rows_per_chunk=rows_per_chunk)
    return out


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  lo_seconds: float, hi_seconds: float) -> DataFrame:
    """Pairs with equal key and ``left_time + lo <= right_time <= left_time + hi``.

    Right rows are bucketed by time into buckets of width ``hi - lo``; each
    left row is copied to the (at most two) buckets its interval touches,
    and the bucket joins the equi-key. The time condition then filters
    exactly.
    """
    lo_us, hi_us = int(lo_seconds * 1_000_000), int(hi_seconds * 1_000_000)
    width = max(hi_us - lo_us, 1)
    rt = F.unix_micros(F.col(right_time))
    lt = F.unix_micros(F.col(left_time))
    rb = right.withColumn("_bucket", F.floor(rt / width).cast("long"))
    first = F.floor((lt + lo_us) / width).cast("long")
    last = F.floor((lt + hi_us) / width).cast("long")
    lb = left.withColumn("_bucket", F.explode(F.sequence(first, last)))
    cond = [lb[key] == rb[key], lb["_bucket"] == rb["_bucket"],
            rb[right_time] >= lb[left_time] + F.expr(f"INTERVAL {lo_us} MICROSECONDS"),
            rb[right_time] <= lb[left_time] + F.expr(f"INTERVAL {hi_us} MICROSECONDS")]
    return lb.join(rb, cond, "inner").drop(lb["_bucket"]).drop(rb["_bucket"])

