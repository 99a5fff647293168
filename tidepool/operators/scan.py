"""Running aggregates in arrival order that stay parallel on hot keys.

A keyed stream processor emits, for every record, a value that depends on
all earlier records of the same key (a running sum, the previous level,
the largest event time so far). The direct Spark form is a window function
over ``Window.partitionBy(key).orderBy(arrival, seq)``, which sends every
row of a key to one task. When one key holds a large share of the data that
task is the whole job, and a global order (no key, as for a watermark) is a
single task outright.

``ordered_scan`` computes the same values in two levels, the classic
parallel prefix scan:

1. Keys with more rows than a task should sort are "hot" (see
   ``chunk_plan``). Their rows are cut into contiguous slices of arrival
   time of about ``n / (4 * cores)`` rows, at most ``MAX_CHUNK_ROWS``, and
   slices that a burst filled are cut again; every other key is one group.
   There are at most 200 000 slices before the burst cut, so the hot-key
   table, the burst table and the carry table are bounded by construction
   and safe to broadcast. Without a key (a watermark) the whole input is
   always cut this way, so no task gets all rows.
2. Window functions run per (key, chunk), giving each row its value within
   its chunk. One shuffle on (key, chunk) feeds both this and the optional
   removal of repeated deliveries.
3. Per (key, chunk) summaries of the hot keys are combined in chunk order
   into the carry-in of every chunk (one row per chunk), broadcast back,
   and merged with the in-chunk values.

Only associative aggregates are offered: sum, count, min, max, the last
non-null value and the first value. Min and max of a struct give arg-max
style results (the whole record holding the largest level).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root

# None: size chunks from the data and the cluster (see ``chunk_plan``).
DEFAULT_ROWS_PER_CHUNK: int | None = None
# Upper bound on chunks (and so on the broadcast hot-key and carry tables).
MAX_CHUNKS = 200_000
# A key with more rows is hot, however many there are in all: a task sorts a key's
# rows in memory, so without this bound its memory would grow with the table. With
# fewer, cutting a key costs more for the carry between chunks than it saves.
HOT_KEY_ROWS = 1_000_000
# Chunks aim at a quarter of a per-core share, within these bounds. Several may
# meet in one task.
TASKS_PER_CORE = 4
MIN_CHUNK_ROWS = 50_000
MAX_CHUNK_ROWS = 250_000
# Rows for each partition of the shuffle, on average.
PARTITION_ROWS = 250_000


def chunk_plan(n: int, cores: int, keyed: bool, rows_per_chunk: int | None) -> tuple[int, int]:
    """(hot threshold, rows per chunk) for ``n`` rows on ``cores`` cores.

    With ``rows_per_chunk`` given, both are that number. Otherwise keys are
    hot above ``HOT_KEY_ROWS``, and chunks hold about ``n / (4 * cores)`` rows,
    within ``MIN_CHUNK_ROWS`` and ``MAX_CHUNK_ROWS``. A scan without a key has at least two
    chunks per core. Chunks never number more than ``MAX_CHUNKS``.
    """
    least = max(math.ceil(n / MAX_CHUNKS), 1)
    if rows_per_chunk is not None:
        size = max(int(rows_per_chunk), least)
        return size, size
    size = max(least, min(MAX_CHUNK_ROWS, max(MIN_CHUNK_ROWS, math.ceil(n / (TASKS_PER_CORE * cores)))))
    if not keyed:
        size = max(least, min(size, math.ceil(n / (2 * cores))))
        return size, size
    return max(HOT_KEY_ROWS, size), size


def spread(df: DataFrame, part: Sequence[str], n: int) -> DataFrame:
    """``df`` with its ``n`` rows partitioned by ``part``, about ``PARTITION_ROWS`` in each.

    A large table gets a fixed number of partitions. Left to the session, adaptive
    execution merges them until each core has one, which then grows with the table.
    """
    if n <= PARTITION_ROWS:
        return df.repartition(*part)
    return df.repartition(max(math.ceil(n / PARTITION_ROWS), df.sparkSession.sparkContext.defaultParallelism), *part)


CHUNK = "_chunk"
_HOT = "_hot"
# Marks rows planned without chunks (no hot key): a further scan needs no carry.
COLD = "_cold"
_KINDS = ("sum", "count", "min", "max", "last", "first")


@dataclass(frozen=True)
class Running:
    """One running value: ``kind`` of ``expr`` over the key's earlier rows.

    ``inclusive`` includes the current row; otherwise only rows strictly
    before it count (as for a previous value or a watermark). ``first``
    expects a non-null expression, such as a struct of the wanted fields.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")


def _local(spec: Running, frame: Window) -> Column:
    e = spec.expr
    fn = {
        "sum": F.sum,
        "count": F.count,
        "min": F.min,
        "max": F.max,
        "last": lambda c: F.last(c, ignorenulls=True),
        "first": lambda c: F.first(c, ignorenulls=False),
    }[spec.kind]
    return fn(e).over(frame)


def _summary(spec: Running, order: Sequence[str]) -> Column:
    e = spec.expr
    pos = F.struct(*[F.col(c) for c in order])
    if spec.kind == "last":
        return F.max_by(e, F.when(e.isNotNull(), pos))
    if spec.kind == "first":
        return F.min_by(e, pos)
    return {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[spec.kind](e)


def _carry(spec: Running, col: Column, frame: Window) -> Column:
    fn = {
        "sum": F.sum,
        "count": F.sum,
        "min": F.min,
        "max": F.max,
        "last": lambda c: F.last(c, ignorenulls=True),
        "first": lambda c: F.first(c, ignorenulls=True),
    }[spec.kind]
    return fn(col).over(frame)


def _combine(spec: Running, carry: Column, local: Column) -> Column:
    if spec.kind == "sum":
        return F.coalesce(carry + local, carry, local)
    if spec.kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if spec.kind == "min":
        return F.least(carry, local)
    if spec.kind == "max":
        return F.greatest(carry, local)
    if spec.kind == "last":
        return F.coalesce(local, carry)
    return F.coalesce(carry, local)


def _axis(df: DataFrame, col: str) -> Column:
    """The chunking axis as a long: microseconds for timestamps, else the value."""
    if df.schema[col].dataType.typeName() in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(col).cast("timestamp"))
    return F.col(col).cast("long")


def with_chunks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> tuple[DataFrame, bool, int]:
    """Add ``_chunk`` (contiguous slice of ``time_col``) and ``_hot`` columns.

    ``time_col`` is a timestamp or an integer position such as a line number.
    Returns the DataFrame, whether any key is hot (needs a carry between
    chunks), and the number of rows. With no hot key there are no chunks: each key is one group and
    only a ``_cold`` marker column is added. One small job finds the row
    count, the time range and the largest key's row count; only those
    scalars reach the driver.
    """
    axis = _axis(df, time_col)
    if keys:
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(axis).alias("_lo"),
                                        F.max(axis).alias("_hi"))
        stats = per_key.agg(F.sum("_n").alias("n"), F.min("_lo").alias("lo"), F.max("_hi").alias("hi"),
                            F.max("_n").alias("top")).first()
    else:
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(axis).alias("lo"), F.max(axis).alias("hi")).first()
    n = int(stats["n"] or 0)
    lo = int(stats["lo"] or 0)
    span = int(stats["hi"] or 0) - lo + 1
    cores = max(int(df.sparkSession.sparkContext.defaultParallelism), 1)
    threshold, rows = chunk_plan(n, cores, bool(keys), rows_per_chunk)
    top = int(stats["top"] or 0) if keys else n
    if top <= threshold:
        return df.withColumn(COLD, F.lit(True)), False, n
    offset = axis - F.lit(lo)
    if not keys:
        width = max(math.ceil(span * rows / n), 1)
        sliced = df.withColumn("_w", F.lit(width).cast("long")).withColumn(_HOT, F.lit(True))
    else:
        # Keys holding more than `threshold` rows; there are at most n / threshold of them.
        hk = [f"_hk{i}" for i in range(len(keys))]
        hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > threshold)
               .select(*[F.col(k).alias(h) for k, h in zip(keys, hk)],
                       F.ceil(F.lit(float(span) * rows) / F.col("_n")).cast("long").alias("_w")))
        cond = [df[k].eqNullSafe(hot[h]) for k, h in zip(keys, hk)]
        sliced = df.join(F.broadcast(hot), cond, "left").drop(*hk).withColumn(_HOT, F.col("_w").isNotNull())
    sliced = sliced.withColumn("_c0", F.when(F.col(_HOT), F.floor(offset / F.col("_w")).cast("long")))
    # The number of rows stays with the column, for further scans over the same chunks.
    return _split_bursts(sliced, keys, offset, rows).withMetadata(CHUNK, {"rows": n}), True, n


# Most slices an oversized chunk is cut into.
SPLIT = 1024


def _split_bursts(df: DataFrame, keys: list[str], offset: Column, rows: int) -> DataFrame:
    """Turn the even time slices ``_c0`` into ``_chunk``, cutting slices that a burst made large.

    Slices of hot keys are counted (one small aggregate); a slice with more
    than twice its share of rows is cut into ``ceil(count / rows)`` finer
    time slices. There are at most ``n / (2 * rows)`` such slices, so their
    table is bounded and broadcast. Chunk ids stay increasing in time within
    a key, which is all the carry between chunks needs.
    """
    bk = [f"_bk{i}" for i in range(len(keys))]
    sizes = df.filter(F.col(_HOT)).groupBy(*keys, "_c0").agg(F.count(F.lit(1)).alias("_m"))
    big = (sizes.filter(F.col("_m") > 2 * rows)
           .select(*[F.col(k).alias(b) for k, b in zip(keys, bk)], F.col("_c0").alias("_bc"),
                   F.least(F.ceil(F.col("_m") / F.lit(rows)), F.lit(SPLIT)).cast("long").alias("_f")))
    cond = [df[k].eqNullSafe(big[b]) for k, b in zip(keys, bk)] + [df["_c0"] == big["_bc"]]
    joined = df.join(F.broadcast(big), cond, "left")
    within = offset - F.col("_c0") * F.col("_w")
    sub = F.when(F.col("_f").isNotNull(),
                 F.least(F.floor(within * F.col("_f") / F.col("_w")).cast("long"), F.col("_f") - 1))
    chunk = F.col("_c0") * SPLIT + F.coalesce(sub, F.lit(0).cast("long"))
    return (joined.withColumn(CHUNK, F.coalesce(chunk, F.lit(0).cast("long")))
            .drop(*bk, "_bc", "_f", "_c0", "_w"))


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: Sequence[Running],
    *,
    time_col: str = "arrival",
    dedup: Sequence[str] | None = None,
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
    keep_chunks: bool = False,
) -> DataFrame:
    """Add one column per ``Running`` spec, computed in ``order`` within ``keys``.

    ``order`` must start with ``time_col`` (the chunks are slices of it) and
    identify rows uniquely. ``dedup`` names columns whose equal values mark
    copies of one record; copies are dropped in the same shuffle.

    With ``keep_chunks`` the result keeps its chunk columns. A further scan
    over it with the same keys then reuses them: no second look at the data
    to plan chunks, and without a hot key no second shuffle, since the rows
    are already partitioned by key. When no key was hot, the hot flag is a
    constant and Catalyst drops the carry branch of the further scan.
    """
    keys, order = list(keys), list(order)
    if order[0] != time_col:
        raise ValueError("order must start with the chunking time column")
    planned = COLD in df.columns or (CHUNK in df.columns and _HOT in df.columns)
    if planned:
        carried = COLD not in df.columns
        chunked, n = df, df.schema[CHUNK].metadata.get("rows", 0) if carried else 0
    else:
        chunked, carried, n = with_chunks(df, keys, time_col, rows_per_chunk)
    part = keys + [CHUNK] if carried else keys

    def gathered(rows: DataFrame) -> DataFrame:
        if part and (carried or not planned):
            rows = spread(rows, part, n)
        if dedup:
            rows = (rows if part else rows.repartition(1)).dropDuplicates(part + list(dedup))
        return rows

    # Chunks of other keys have no carry; leaving their rows out first keeps them out of the second shuffle.
    # Without copies to drop, each task sums up its rows first and only the sums are shuffled.
    hot = chunked.filter(F.col(_HOT)) if carried else None
    if carried and dedup:
        hot = gathered(hot)
    chunked = gathered(chunked)
    w = (Window.partitionBy(*part) if part else Window).orderBy(*order)
    frames = {True: w.rowsBetween(Window.unboundedPreceding, Window.currentRow),
              False: w.rowsBetween(Window.unboundedPreceding, -1)}
    local = chunked.select("*", *[_local(s, frames[s.inclusive]).alias(f"_l_{s.name}") for s in specs])
    kept = [c for c in chunked.columns if keep_chunks or c not in (CHUNK, _HOT, COLD)]
    if not carried:
        return local.select(*[F.col(c) for c in kept], *[F.col(f"_l_{s.name}").alias(s.name) for s in specs])

    # Carry-in per chunk of hot keys, from the summaries of earlier chunks.
    summary = (hot.groupBy(*part)
               .agg(*[_summary(s, order).alias(f"_s_{s.name}") for s in specs]))
    cw = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(CHUNK)
    cframe = cw.rowsBetween(Window.unboundedPreceding, -1)
    ck = [f"_ck{i}" for i in range(len(keys))]
    carry = summary.select(*[F.col(k).alias(c) for k, c in zip(keys, ck)],
                           F.col(CHUNK).alias("_cchunk"),
                           *[_carry(s, F.col(f"_s_{s.name}"), cframe).alias(f"_c_{s.name}") for s in specs])
    cond = [local[k].eqNullSafe(carry[c]) for k, c in zip(keys, ck)] + [local[CHUNK] == carry["_cchunk"]]
    out = local.join(F.broadcast(carry), cond, "left")
    result = out.select(
        *[local[c] for c in kept],
        *[_combine(s, F.col(f"_c_{s.name}"), F.col(f"_l_{s.name}")).alias(s.name) for s in specs],
    )
    if keep_chunks:
        # A further scan reads this result twice (its chunks and their summaries);
        # a reliable checkpoint in the shared folder computes it once and survives
        # the loss of executors.
        checkpoint_root(result.sparkSession)
        return result.checkpoint(eager=True)
    return result
