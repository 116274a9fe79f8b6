"""A Spark data source that reads every file of a folder, whatever its name.

Spark's own file sources skip names that begin with ``_`` or ``.``. A drop folder can
hold such files, and whoever dropped them wants to know what became of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ledgermatch.session import ship_package

PARTITION_BYTES = 64 * 2**20
FILES = pa.schema(
    [("path", pa.string()), ("file_name", pa.string()), ("modification_time", pa.timestamp("us")), ("length", pa.int64()), ("content", pa.binary())]
)


@dataclass
class FileGroup(InputPartition):
    """Files that one task reads: path below the folder, modification time and length of each."""

    files: list[tuple]


class EveryFileReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def partitions(self) -> list[FileGroup]:
        """All files at any depth, in groups of bounded size; only names and sizes are read here."""
        system, root = fs.FileSystem.from_uri(self.folder)
        groups, size = [FileGroup([])], 0
        for found in system.get_file_info(fs.FileSelector(root, recursive=True)):
            if found.type != fs.FileType.File:
                continue
            if size > PARTITION_BYTES:
                groups, size = [*groups, FileGroup([])], 0
            groups[-1].files.append((found.path[len(root.rstrip("/")) :], found.mtime_ns // 1000, found.size))
            size += found.size
        return groups

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(self.folder)
        for below, changed, length in partition.files:
            with system.open_input_stream(root.rstrip("/") + below) as stream:
                row = [self.folder + below, below.rsplit("/", 1)[-1], changed, length, stream.read()]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, FILES)], schema=FILES)


class EveryFile(DataSource):
    @classmethod
    def name(cls) -> str:
        return "every_file"

    def schema(self) -> str:
        return "path string, file_name string, modification_time timestamp_ntz, length bigint, content binary"

    def reader(self, schema) -> EveryFileReader:
        return EveryFileReader(self.options["path"])


def read_every_file(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` (an absolute path or URI that all executors can open), for the workbook decoder."""
    ship_package(spark)
    spark.dataSource.register(EveryFile)
    return spark.read.format("every_file").load(folder)
