"""List and read a drop folder of workbook files with Spark's binary file source.

Every entry of the folder is read (no extension filter, not recursive), as
(path, file_name, modification_time, length, content): the shape the workbook
decoder takes. Spark's file sources skip names starting with ``_`` or ``.``,
which mark unfinished uploads and editors' lock files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    return as_workbook_files(spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder))


def as_workbook_files(files: DataFrame) -> DataFrame:
    """Rows of the binary file source, batch or stream, in the shape that the workbook decoder takes."""
    return files.select(
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def list_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's files without their bytes, e.g. to check them against the ingest ledger first."""
    return read_drop_folder(spark, folder).drop("content")
