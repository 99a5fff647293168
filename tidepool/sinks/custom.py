"""A user-defined sink: JSON lines written per task, committed through a manifest.

The write has two phases. Every task writes its rows to a file of its own in
the target folder and reports that file. Only when all tasks succeed does the
driver put the manifest in place, which names exactly those files, under a
temporary name first. Readers follow manifests, so they see all rows of a
write or none, and never those of failed or repeated task attempts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


@dataclass
class FileWritten(WriterCommitMessage):
    name: str
    rows: int


class ManifestWriter(DataSourceWriter):
    def __init__(self, folder: str, write_id: str):
        self.folder = folder
        self.write_id = write_id

    def write(self, rows: Iterator) -> FileWritten:
        from pyspark import TaskContext

        task = TaskContext.get()
        # The attempt's id is its own even when a whole stage runs again.
        name = f"part-{self.write_id}-{task.partitionId():05d}-{task.taskAttemptId()}.jsonl"
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder)
        n = 0
        with store.open_output_stream(f"{folder}/{name}", buffer_size=1 << 20) as out:
            for row in rows:
                out.write((json.dumps(row.asDict(), ensure_ascii=False, default=str) + "\n").encode())
                n += 1
        return FileWritten(name, n)

    def commit(self, messages: list[FileWritten]) -> None:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder)
        unfinished = f"{folder}/_unfinished-{self.write_id}"
        with store.open_output_stream(unfinished) as out:
            out.write(json.dumps({"files": [m.name for m in messages], "rows": sum(m.rows for m in messages)}).encode())
        store.move(unfinished, f"{folder}/_manifest-{self.write_id}.json")

    def abort(self, messages: list[FileWritten]) -> None:
        """Remove the files that this write's finished tasks made; those of failed ones are in no manifest."""
        store, folder = fs.FileSystem.from_uri(self.folder)
        for m in messages:
            if m is not None:
                store.delete_file(f"{folder}/{m.name}")


class ManifestSink(DataSource):
    """``df.write.format("manifest_jsonl").option("path", folder).mode("append").save()``.

    ``folder`` is an absolute path that all executors share, or the URI of a
    folder in any store PyArrow can open, such as ``hdfs://`` or ``s3://``.
    """

    @classmethod
    def name(cls) -> str:
        return "manifest_jsonl"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return ManifestWriter(self.options["path"], uuid.uuid4().hex[:12])


def register(spark) -> None:
    spark.dataSource.register(ManifestSink)


def committed_files(folder: str) -> list[str]:
    """Files named by the committed manifests of ``folder``, as paths below it."""
    store, path = fs.FileSystem.from_uri(folder)
    names: list[str] = []
    for info in sorted(store.get_file_info(fs.FileSelector(path)), key=lambda i: i.base_name):
        if info.base_name.startswith("_manifest-"):
            with store.open_input_stream(info.path) as f:
                names.extend(json.loads(f.read())["files"])
    return [f"{folder.rstrip('/')}/{name}" for name in names]
