"""File and message-topic sinks.

Spark names part files itself; where a job needs its own file names (a
prefix and a suffix), the batch is written into a fresh folder and the part
files are then renamed through the Hadoop file system API, so the same code
works on local disks and on cluster storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def rename_parts(spark: SparkSession, folder: str, prefix: str, suffix: str, tag: str) -> list[str]:
    """Rename the part files of ``folder`` to ``{prefix}{tag}-{n}{suffix}``; drop Spark's marker files."""
    fs, p, jvm = _fs(spark, folder)
    names = []
    statuses = sorted(fs.listStatus(p), key=lambda s: s.getPath().getName())
    n = 0
    for st in statuses:
        name = st.getPath().getName()
        if name.startswith("part-"):
            target = jvm.org.apache.hadoop.fs.Path(p, f"{prefix}{tag}-{n:05d}{suffix}")
            fs.rename(st.getPath(), target)
            names.append(target.toString())
            n += 1
        elif name.startswith("_") or name.startswith("."):
            fs.delete(st.getPath(), False)
    return names


def write_text_batch(df: DataFrame, folder: str, prefix: str, suffix: str, tag: str) -> None:
    """Write a one-column DataFrame as UTF-8 text lines with named part files.

    Each call writes a new folder (one roll of output), so earlier files are
    never touched and a replay of the same tag rewrites only its own folder.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").text(folder)
    rename_parts(spark, folder, prefix, suffix, tag)


def hour_now() -> Column:
    """The hour in which a row is written, as ``yyyy-MM-dd--HH``: the clock is read for each row."""
    return F.expr("date_format(timestamp_millis(bigint(reflect('java.lang.System', 'currentTimeMillis'))), "
                  "'yyyy-MM-dd--HH')")


def write_hourly_text(df: DataFrame, folder: str, prefix: str, suffix: str, tag: str, hour: Column | None = None) -> None:
    """Write a one-column DataFrame as UTF-8 text lines, each into the folder of the hour in which it is written."""
    spark, batch = df.sparkSession, f"{folder}/_{tag}"
    df.withColumn("hour", hour_now() if hour is None else hour).write.mode("overwrite").partitionBy("hour").text(batch)
    fs, p, jvm = _fs(spark, batch)
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("hour="):
            target = f"{folder}/{name.removeprefix('hour=')}"
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(target))
            for file in rename_parts(spark, f"{batch}/{name}", prefix, suffix, tag):
                fs.rename(jvm.org.apache.hadoop.fs.Path(file), jvm.org.apache.hadoop.fs.Path(target))


def write_topic(df: DataFrame, path: str, key: str, value: str, partitions: int = 8,
                record_id: str | None = None, bootstrap: str | None = None, topic: str | None = None) -> None:
    """Publish ``(key, value)`` messages.

    With ``bootstrap`` and ``topic`` the rows go to a Kafka topic (the
    connector partitions by key). Otherwise the topic is a folder of JSON
    lines with one subfolder per topic partition, chosen by a hash of the key
    so all messages of a key land in one partition, as a keyed producer does.
    A record id, when given, travels with each message so readers can drop
    repeats.
    """
    cols = [F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value")]
    if record_id:
        cols.append(F.col(record_id).cast("string").alias("record_id"))
    msgs = df.select(*cols)
    if bootstrap and topic:
        out = msgs if not record_id else msgs.withColumn(
            "headers", F.array(F.struct(F.lit("record_id").alias("key"), F.col("record_id").cast("binary").alias("value"))))
        out.drop("record_id").write.format("kafka").option("kafka.bootstrap.servers", bootstrap) \
            .option("topic", topic).save()
        return
    part = F.pmod(F.xxhash64(F.col("key")), F.lit(partitions)).cast("int")
    (msgs.withColumn("partition", part).hint("rebalance", "partition")
     .write.mode("overwrite").partitionBy("partition").json(path))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a folder topic written by ``write_topic``, with their partition."""
    return spark.read.schema("key string, value string, record_id string, partition int").json(path)
