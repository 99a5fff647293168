"""Running user-written Python code over DataFrames without losing parallelism.

* ``Accumulator`` / ``aggregate_with``: a user aggregate with create, add,
  merge and result steps. Rows are added into per-key accumulators inside
  each input partition (map-side, like Spark's partial aggregation); only the
  small partial states are shuffled and merged per key. A hot key therefore
  never sends its rows to one task.
* ``register_sql_aggregate``: the same aggregate as a grouped pandas UDF
  registered by name, for use in SQL ``GROUP BY`` queries.
* ``keyed_fold``: a per-key fold in arrival order with any step function,
  emitting the accumulator after each row. With a ``merge`` the fold is
  associative and runs chunked (see ``operators.scan``); without one it is
  inherently serial per key.
* ``map_partitions_with_lifecycle``: per-task setup and teardown around a
  vectorized map, with the task's partition index.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.scan import CHUNK, COLD, DEFAULT_ROWS_PER_CHUNK, spread, with_chunks


class Accumulator:
    """Base class for a user aggregate. Subclasses override the four steps."""

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, *values: Any) -> Any:
        raise NotImplementedError

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def result(self, acc: Any) -> Any:
        raise NotImplementedError


def key_of(record: dict, columns: list[str]) -> tuple:
    """A record's key. A null number reaches pandas as NaN, which equals nothing; here it is None again."""
    return tuple(None if (v := record[c]) != v or v is pd.NaT else v for c in columns)


def _keyof(row: tuple, n: int) -> tuple:
    return tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in row[:n])


def aggregate_with(df: DataFrame, keys: Sequence[str], acc: Accumulator, inputs: Sequence[str],
                   result_type: T.DataType, result_name: str = "result", most_keys: int = 100_000) -> DataFrame:
    """Apply ``acc`` per key: partial accumulators per partition, merged per key.

    A task that holds accumulators of ``most_keys`` keys sends them on and
    starts anew, so its memory does not grow with the number of keys.
    """
    keys, inputs = list(keys), list(inputs)
    key_fields = [df.schema[k] for k in keys]
    state_schema = T.StructType(key_fields + [T.StructField("_state", T.BinaryType(), False)])

    def sent_on(states: dict[tuple, Any]) -> pd.DataFrame:
        out = pd.DataFrame([list(k) for k in states], columns=keys)
        out["_state"] = [pickle.dumps(s) for s in states.values()]
        return out

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, Any] = {}
        for pdf in batches:
            for row in pdf[keys + inputs].itertuples(index=False, name=None):
                k = _keyof(row, len(keys))
                values = [None if (isinstance(v, float) and pd.isna(v)) else v for v in row[len(keys):]]
                if k not in states and len(states) >= most_keys:
                    yield sent_on(states)
                    states = {}
                states[k] = acc.add(states[k] if k in states else acc.create(), *values)
        if states:
            yield sent_on(states)

    out_schema = T.StructType(key_fields + [T.StructField(result_name, result_type, True)])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        state = acc.create()
        for blob in pdf["_state"]:
            state = acc.merge(state, pickle.loads(blob))
        row = {k: pdf[k].iloc[0] for k in keys}
        row[result_name] = acc.result(state)
        return pd.DataFrame([row], columns=keys + [result_name])

    partials = df.select(*keys, *inputs).mapInPandas(partial, state_schema)
    return partials.groupBy(*keys).applyInPandas(final, out_schema)


def register_sql_aggregate(spark: SparkSession, name: str, acc: Accumulator, return_type: T.DataType,
                           arity: int):
    """Register ``acc`` as a grouped-aggregate pandas UDF callable from SQL as ``name``."""

    def run(*cols: pd.Series) -> Any:
        state = acc.create()
        for values in zip(*cols):
            state = acc.add(state, *[None if (isinstance(v, float) and pd.isna(v)) else v for v in values])
        return acc.result(state)

    # Grouped-aggregate pandas UDFs are recognised by their type hints
    # (Series in, scalar out), so each arity gets its own hinted wrapper.
    def one(a: pd.Series) -> float:
        return run(a)

    def two(a: pd.Series, b: pd.Series) -> float:
        return run(a, b)

    def three(a: pd.Series, b: pd.Series, c: pd.Series) -> float:
        return run(a, b, c)

    wrappers = {1: one, 2: two, 3: three}
    if arity not in wrappers:
        raise ValueError("aggregates of one to three columns are supported")
    return spark.udf.register(name, F.pandas_udf(wrappers[arity], return_type))


def keyed_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], zero: Callable[[], Any],
               step: Callable[[Any, dict], Any], acc_type: T.DataType, *,
               merge: Callable[[Any, Any], Any] | None = None, time_col: str | None = None,
               rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK, acc_name: str = "acc") -> DataFrame:
    """Fold each key's rows in ``order`` with ``step(acc, row_dict)``; one output row per input row.

    Rows are hash-partitioned by key (and chunk), sorted inside partitions
    and streamed through ``mapInPandas`` batch by batch; the accumulator is
    carried across Arrow batches. With ``merge`` (associative, ``zero`` its
    identity) hot keys are cut into chunks that fold in parallel and the
    chunk results are combined: carry-in of each chunk = merge of all
    earlier chunks' final accumulators, applied to every row of the chunk.
    """
    keys, order = list(keys), list(order)
    time_col = time_col or order[0]
    carried, n = False, 0
    base = df
    if merge is not None:
        base, carried, n = with_chunks(df, keys, time_col, rows_per_chunk)
        base = base.drop("_hot", COLD)
    part = keys + [CHUNK] if carried else keys
    cols = base.columns
    schema = T.StructType(base.schema.fields + [T.StructField(acc_name, acc_type, True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = object(), None
        for pdf in batches:
            records = pdf.to_dict("records")
            out = []
            for rec in records:
                k = key_of(rec, part)
                if k != current:
                    current, acc = k, zero()
                acc = step(acc, rec)
                out.append(acc)
            pdf = pdf.copy()
            pdf[acc_name] = out
            yield pdf[cols + [acc_name]]

    local = spread(base, part, n).sortWithinPartitions(*part, *order).mapInPandas(run, schema)
    if not carried:
        return local

    # Final accumulator of each chunk, then the carry-in per chunk, folded in chunk order.
    last = local.groupBy(*part).agg(F.max_by(F.col(acc_name), F.struct(*[F.col(c) for c in order])).alias("_fin"))
    ck = [f"_ck{i}" for i in range(len(keys))]
    carry_schema = T.StructType([T.StructField(c, base.schema[k].dataType, True) for c, k in zip(ck, keys)]
                                + [T.StructField("_cchunk", T.LongType(), True),
                                   T.StructField("_carry", acc_type, True)])

    def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                k = key_of(rec, keys)
                if k != current:
                    current, state = k, zero()
                rows.append([*k, rec[CHUNK], state])
                state = merge(state, rec["_fin"])
            yield pd.DataFrame(rows, columns=ck + ["_cchunk", "_carry"])

    carries = (last.repartition(*keys).sortWithinPartitions(*keys, CHUNK)
               .select(*keys, CHUNK, "_fin").mapInPandas(carry, carry_schema))
    cond = [local[k].eqNullSafe(carries[c]) for k, c in zip(keys, ck)] + [local[CHUNK] == carries["_cchunk"]]
    joined = local.join(carries, cond, "left")
    out_cols = [c for c in cols if c != CHUNK]

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.copy()
            pdf[acc_name] = [a if c is None else merge(c, a) for c, a in zip(pdf["_carry"], pdf[acc_name])]
            yield pdf[out_cols + [acc_name]]

    out_schema = T.StructType([schema[c] for c in out_cols] + [schema[acc_name]])
    return joined.select(*out_cols, acc_name, "_carry").mapInPandas(combine, out_schema)


def map_partitions_with_lifecycle(df: DataFrame, setup: Callable[[int], Any],
                                  fn: Callable[[Any, pd.DataFrame, int], pd.DataFrame],
                                  teardown: Callable[[Any], None], schema: T.StructType | str) -> DataFrame:
    """Vectorized map with per-task ``setup(task_index)`` and ``teardown(resource)``.

    ``fn(resource, batch, task_index)`` maps one Arrow batch. Teardown runs
    even when the map fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx else 0
        resource = setup(index)
        try:
            for pdf in batches:
                yield fn(resource, pdf, index)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def sorted_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[tuple, dict[str, np.ndarray]], Iterable[tuple]],
                  schema: T.StructType | str, order: Sequence[str] = ()) -> DataFrame:
    """Call ``fn(key, rows)`` once per group of ``keys``; it returns output rows as tuples.

    ``rows`` maps each column besides the keys to an array of the group's values.

    Rows are hash-partitioned by the keys and sorted, so each group is
    contiguous inside one partition, and ``mapInPandas`` streams them in
    large Arrow batches; a group that spans batches is put together first.
    Groups are slices of a batch's arrays. This suits many small groups (such
    as one sensor's 10 s window), where a DataFrame for each group would cost
    far more than the user code itself.
    """
    keys = list(keys)
    names = [c for c in df.columns if c not in keys]
    out_schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_key: tuple | None = None
        parts: list[list[np.ndarray]] = []

        def close() -> list[tuple]:
            return list(fn(open_key, {c: np.concatenate(p) for c, p in zip(names, zip(*parts))})) if parts else []

        for pdf in batches:
            if pdf.empty:
                continue
            new = np.zeros(len(pdf), dtype=bool)
            new[0] = True
            for k in keys:
                here, before = pdf[k].iloc[1:].reset_index(drop=True), pdf[k].iloc[:-1].reset_index(drop=True)
                new[1:] |= ((here != before) & ~(here.isna() & before.isna())).to_numpy(dtype=bool)
            starts = np.flatnonzero(new)
            first = pdf[keys].iloc[starts]
            found = [tuple(None if v is pd.NaT or v != v else v for v in k) for k in zip(*[first[k].tolist() for k in keys])]
            columns = [pdf[c].to_numpy() for c in names]
            bounds = [*starts.tolist(), len(pdf)]
            rows: list[tuple] = []
            if found[0] != open_key:
                rows += close()
                parts = []
            parts.append([c[:bounds[1]] for c in columns])
            open_key = found[0]
            if len(found) > 1:
                rows += close()
                for key, a, b in zip(found[1:-1], bounds[1:], bounds[2:]):
                    rows += fn(key, {c: v[a:b] for c, v in zip(names, columns)})
                open_key, parts = found[-1], [[c[bounds[-2]:] for c in columns]]
            if rows:
                yield pd.DataFrame(rows, columns=out_schema.names)
        rows = close()
        if rows:
            yield pd.DataFrame(rows, columns=out_schema.names)

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(run, out_schema)
