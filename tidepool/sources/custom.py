"""A user-defined source: a landed Parquet table read as a partitioned topic.

Each Parquet row group is one input partition, read by its own task with
PyArrow and handed to Spark as Arrow record batches. The reader adds the
partition number and the row's offset inside it, as a topic consumer sees
them. It shows the Python data source API: a source class, its schema,
its partitions and one reader per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


class RowGroupPartition(InputPartition):
    def __init__(self, path: str, index: int, first_offset: int):
        super().__init__(index)
        self.path = path
        self.index = index
        self.first_offset = first_offset


class LandedTopicReader(DataSourceReader):
    def __init__(self, path: str, schema):
        self.path = path
        self.schema = schema

    def partitions(self):
        import pyarrow.parquet as pq
        from pyarrow.dataset import dataset

        parts, offset = [], 0
        for path in dataset(self.path, format="parquet").files:  # a table is one file or a folder of them
            meta = pq.ParquetFile(path).metadata
            for i in range(meta.num_row_groups):
                parts.append(RowGroupPartition(path, i, offset))
                offset += meta.row_group(i).num_rows
        return parts

    def read(self, partition: RowGroupPartition) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq

        names = [f.name for f in self.schema.fields if f.name not in ("partition", "position")]
        table = pq.ParquetFile(partition.path).read_row_group(partition.index, columns=names)
        n = table.num_rows
        table = table.append_column("partition", pa.array([partition.index] * n, pa.int32()))
        table = table.append_column("position", pa.array(range(partition.first_offset,
                                                               partition.first_offset + n), pa.int64()))
        yield from table.to_batches()


class LandedTopicSource(DataSource):
    """``spark.read.format("landed_topic").option("path", file).schema(...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "landed_topic"

    def schema(self) -> str:
        return self.options.get("schema", "value string, partition int, position bigint")

    def reader(self, schema) -> DataSourceReader:
        return LandedTopicReader(self.options["path"], schema)


def register(spark) -> None:
    spark.dataSource.register(LandedTopicSource)
