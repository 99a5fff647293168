"""Reading the corpus tables and keeping intermediate results in the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import work_dir

ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table below ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new shared folder and read it back.

    Later jobs start from the written rows, so a lost executor costs only
    the tasks that were running on it.
    """
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for every row, and that column's name, which no other column has.

    Rows that come straight from files get the same numbers each time they are
    read. Others are written out first.
    """
    name = "row"
    while name in docs.columns:
        name += "_"
    rows = docs.withColumn(name, F.monotonically_increasing_id())
    try:
        docs.select("_metadata.file_path")
    except AnalysisException:
        return saved(rows, "numbered"), name
    return rows, name


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, most_sent: int = 1000) -> DataFrame:
    """``rows`` joined with their groups; ``groups`` has one row per ``key``, and how many rows it has in ``size``.

    The largest groups, ``most_sent`` of them, are sent to all tasks, so their
    rows stay where they are. Any other group has less than one in
    ``most_sent`` of all rows.
    """
    groups = saved(groups, "groups")
    large = F.broadcast(saved(groups.orderBy(F.desc(size), key).limit(most_sent), "large-groups"))
    others = rows.join(large.select(key), key, "left_anti").join(groups, key)
    return rows.join(large, key).unionByName(others)


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """``doc_id``, ``text`` and ``more``; a null text becomes empty. Other columns, however named, go.

    Unless the session sets another size, rows then reach Python in batches of
    4 MB: each task holds a batch several times, in the JVM and in Python.
    """
    if docs.sparkSession.conf.get(ARROW_BYTES, None) is None:
        docs.sparkSession.conf.set(ARROW_BYTES, "4m")
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), *more)


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text",
                  most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``most_bytes`` at most, or a single longer value.

    In the end, freed memory goes back: a worker process outlives its task.
    """
    for batch in batches:
        start = held = 0
        for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
            if held and held + n > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()
