"""Event-time watermarks and late-data classification in batch form.

A stream's watermark before a record is the largest event time among the
records that arrived earlier, minus the allowed disorder, minus 1 ms. Over
a whole table that is an exclusive running maximum in arrival order across
all keys, computed by ``ordered_scan`` without a key so that it stays a
parallel two-level scan instead of one task holding every row.

Times below are whole seconds (``ts``), so every comparison with the
millisecond watermark reduces to integer arithmetic on seconds:
``watermark >= end - 1 ms`` holds exactly when ``max_ts - delay >= end``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan

MAX_BEFORE = "_max_ts_before"


def with_watermark_column(
    df: DataFrame,
    event_seconds: str = "ts",
    order: Sequence[str] = ("arrival", "seq"),
    dedup: Sequence[str] | None = ("seq",),
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Add ``_max_ts_before``: the largest event time of all earlier rows (null for none)."""
    return ordered_scan(df, [], list(order),
                        [Running(MAX_BEFORE, "max", F.col(event_seconds), inclusive=False)],
                        time_col=order[0], dedup=list(dedup) if dedup else None,
                        rows_per_chunk=rows_per_chunk)


def watermark_ts(delay_seconds: int) -> Column:
    """The watermark as a timestamp: max earlier event time - delay - 1 ms."""
    return F.timestamp_millis(F.col(MAX_BEFORE) * 1000 - (delay_seconds * 1000 + 1))


def closed_at(window_end_seconds: Column, delay_seconds: int, lateness_seconds: int = 0) -> Column:
    """True when, on arrival, the watermark had passed ``end - 1 ms + lateness``."""
    return F.coalesce(F.col(MAX_BEFORE) - delay_seconds >= window_end_seconds + lateness_seconds,
                      F.lit(False))


def event_windows(ts_seconds: Column, size: int, slide: int | None = None) -> Column:
    """Array of window start seconds holding ``ts``: [start, start + size), start a multiple of slide."""
    slide = slide or size
    last = F.floor(ts_seconds / slide).cast("long") * slide
    n = -(-size // slide)
    return F.filter(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: last - i * slide),
                    lambda s: s + size > ts_seconds)

