"""Printed output with a label, for batches and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str) -> DataFrame:
    """Rows prefixed with a label column, as a printed stream shows them."""
    return df.select(F.lit(label).alias("label"), *df.columns)


def print_rows(df: DataFrame, label: str, n: int = 20) -> None:
    """Print the first ``n`` labelled rows of a batch DataFrame."""
    labelled(df, label).show(n, truncate=False)


def print_stream(df: DataFrame, label: str, checkpoint: str, trigger_seconds: int = 5):
    """Start a console sink for a streaming DataFrame; returns the running query."""
    return (labelled(df, label).writeStream.format("console").option("truncate", False)
            .option("checkpointLocation", checkpoint).trigger(processingTime=f"{trigger_seconds} seconds").start())
