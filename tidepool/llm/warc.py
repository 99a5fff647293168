"""Writing pages as WARC archives, and reading them back.

Records are range-sorted by page id into shards whose bounds depend on the
data alone, so the same pages give the same files. Within a shard a file is
closed once its compressed size reaches a limit. Each file is written under a
temporary name and moved into place when complete; a manifest of the files
commits the archive, and readers open only what it lists. A task that runs
again writes the same bytes to the same names.

Pages with equal payloads are stored once: the page with the largest id is the
response, others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs as files
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import tables
from tidepool.session import work_dir

RECORD = "urn:x-page:"
DATE = "1970-01-01T00:00:00Z"
LEVEL = 4
MANIFEST = "file string, records long, bytes long, sha256 string"
PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the response's header lines, which give the payload's length, and no payload."""
    name = f"{RECORD}{'' if page_id is None else page_id}"
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url) if url else name
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Date: {DATE}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            f"WARC-Block-Digest: sha1:{payload_digest(block)}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{RECORD}{refers_to}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


class ShardFile:
    """A file of a shard, under a temporary name until it is closed."""

    def __init__(self, folder: str, shard: int, part: int):
        self.store, self.folder = files.FileSystem.from_uri(folder)
        self.name, self.temporary = f"pages-{shard:05d}-{part:05d}.warc.gz", f".{uuid.uuid4().hex}.tmp"
        self.out = self.store.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
        self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()

    def add(self, data: bytes) -> None:
        packed = gzip.compress(data, LEVEL, mtime=0)  # each record can be read on its own
        self.out.write(packed)
        self.digest.update(packed)
        self.records += 1
        self.bytes += len(packed)

    def close(self) -> dict:
        self.out.close()
        self.store.move(f"{self.folder}/{self.temporary}", f"{self.folder}/{self.name}")
        return {"file": self.name, "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}


def _writer(folder: str, most_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, shard, part, page, referred = None, None, 0, None, {}
        for batch in tables.small_batches(batches, "html"):
            for row in batch.to_pylist():
                if out and (row["shard"] != shard or out.bytes >= most_bytes):
                    yield pa.RecordBatch.from_pylist([out.close()])
                    out, part = None, part + 1
                if row["shard"] != shard:
                    shard, part = row["shard"], 0
                if row["page_id"] != page:
                    page, referred = row["page_id"], {}
                if row["content"] is not None:  # comes before the page's own row
                    referred[row["content"]] = row["refers_to"]
                    continue
                payload = (row["html"] or "").encode()
                refers_to = referred.get(hashlib.sha1(payload).hexdigest()) if referred else None
                out = out or ShardFile(folder, shard, part)
                out.add(record(page, row["url"], payload, refers_to))
        if out:
            yield pa.RecordBatch.from_pylist([out.close()])

    return write


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = 32 << 20, most_shards: int = 10_000,
                  most_bytes: int = 1 << 30, least_revisit: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) into ``folder`` and return the manifest.

    A null html is an empty payload. Payloads of at least ``least_revisit``
    bytes are stored once. A page without an id sorts first and is always a
    response; rows that are repeated in full are written each time. The folder
    must be one that all executors reach.
    """
    html = F.coalesce("html", F.lit(""))
    known = tables.saved(pages.select("page_id", F.sha1(html).alias("content"), F.octet_length(html).alias("n")), "pages")
    equal = known.filter(F.col("n") >= least_revisit).dropna(subset=["page_id"])
    last = (equal.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
            .filter("least < refers_to").select("content", "refers_to"))
    revisits = equal.join(last, "content").filter("page_id < refers_to").select(
        "page_id", "content", "refers_to").distinct()

    # Bounds at even steps through the ids with the smallest hashes, which are the same in every run.
    shards = int(min((known.agg(F.sum("n")).first()[0] or 0) // shard_bytes + 1, most_shards))
    sample = known.select("page_id").dropna().orderBy(F.xxhash64("page_id"), "page_id").limit(100 * min(shards, 1000))
    ids = np.sort(np.array([r[0] for r in sample.collect()], np.int64))
    bounds = ids[np.arange(1, shards) * len(ids) // shards] if len(ids) else ids

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page_id.fillna(-(1 << 63)).to_numpy(np.int64), "right"), dtype="int32")

    none = F.lit(None)
    rows = pages.select("page_id", none.cast("string").alias("content"), none.cast("long").alias("refers_to"), "url",
                        "html").unionByName(revisits.withColumns({"url": none.cast("string"),
                                                                  "html": none.cast("string")}))
    sharded = rows.withColumn("shard", shard_of(F.col("page_id").cast("long"))).repartition(shards, "shard")
    # Revisit notes come just before the pages they are for.
    ordered = sharded.sortWithinPartitions("shard", "page_id", F.col("content").isNull(), "html", "url")
    return tables.saved(ordered.mapInArrow(_writer(folder, most_bytes), MANIFEST), "manifest")


def _records(stream: gzip.GzipFile) -> Iterator[dict]:
    while stream.readline():
        head = {}
        while line := stream.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(http.rpartition(b"Content-Length: ")[2])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        response = head["WARC-Type"] == "response"
        if response and (len(payload) != length or payload_digest(payload) != digest):
            raise ValueError(f"{head['WARC-Record-ID']} is damaged")
        number = lambda name: int(n) if (n := head.get(name, "").removeprefix(f"<{RECORD}").rstrip(">")) else None
        yield {"page_id": number("WARC-Record-ID"), "payload_bytes": length, "payload_digest": digest,
               "record_type": head["WARC-Type"], "refers_to": number("WARC-Refers-To"), "url": head["WARC-Target-URI"]}


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files in ``manifest``; payloads of responses are checked against their digests."""
    kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = files.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows = []
                for row in _records(stream):
                    rows.append(row)
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kinds)

    names = manifest.select("file")
    return names.repartition(max(manifest.count(), 1), "file").mapInArrow(read, PAGE)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``pages`` table written as archives in the shared folder and read back."""
    out = work_dir(spark, "warc")
    manifest = write_archive(spark.read.parquet(f"{folder}/pages.parquet"), out)
    return read_archive(manifest, out).drop("url")
