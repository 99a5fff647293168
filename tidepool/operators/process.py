"""Keyed process functions: user code with per-key state and event-time timers.

``keyed_process`` hash-partitions rows by key, sorts each partition by key
and time, and streams it through ``mapInPandas`` one Arrow batch at a time,
so a key's rows are never gathered into memory together. Timers are per
key and fire in time order before the first later row of the key, and at
the end of the key's input (the end of a bounded stream). Arbitrary user
code is not associative, so one key's rows are processed in order by one
task; use ``operators.scan`` or ``keyed_fold`` with a merge when the logic
can be expressed as an associative aggregate.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidepool.operators.udfs import key_of


class Timers:
    """Event-time timers of the current key."""

    def __init__(self) -> None:
        self._heap: list = []
        self._live: set = set()

    def register(self, when: Any) -> None:
        if when not in self._live:
            self._live.add(when)
            heapq.heappush(self._heap, when)

    def delete(self, when: Any) -> None:
        self._live.discard(when)

    def due(self, until: Any | None) -> Iterator[Any]:
        while self._heap and (until is None or self._heap[0] <= until):
            when = heapq.heappop(self._heap)
            if when in self._live:
                self._live.discard(when)
                yield when


class KeyedProcessor:
    """Override ``process`` (and ``on_timer``); both return output rows as tuples."""

    def init_state(self) -> dict:
        return {}

    def process(self, key: tuple, row: dict, state: dict, timers: Timers) -> Iterable[tuple]:
        raise NotImplementedError

    def on_timer(self, key: tuple, when: Any, state: dict, timers: Timers) -> Iterable[tuple]:
        return ()


def keyed_process(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                  processor: KeyedProcessor, schema: T.StructType | str) -> DataFrame:
    """Run ``processor`` over each key's rows in ``order``; ``time_col`` drives its timers."""
    keys, order = list(keys), list(order)
    out_schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    names = out_schema.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, timers = None, None, None
        started = False
        for pdf in batches:
            out: list[tuple] = []
            for rec in pdf.to_dict("records"):
                k = key_of(rec, keys)
                if not started or k != current:
                    if started:
                        for when in timers.due(None):
                            out.extend(processor.on_timer(current, when, state, timers))
                    current, state, timers, started = k, processor.init_state(), Timers(), True
                for when in timers.due(rec[time_col]):
                    out.extend(processor.on_timer(k, when, state, timers))
                out.extend(processor.process(k, rec, state, timers))
            if out:
                yield pd.DataFrame(out, columns=names)
        if started:
            rest = [r for when in timers.due(None) for r in processor.on_timer(current, when, state, timers)]
            if rest:
                yield pd.DataFrame(rest, columns=names)

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(run, out_schema)
