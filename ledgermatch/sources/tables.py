"""Read the stored and drop tables from a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table. Reads are lazy: Catalyst prunes
columns and pushes filters into the Parquet scan of each query that uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.session import plan_unions_safely


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Named access to the tables of one folder, e.g. ``Tables(spark, d).po_line_items``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        plan_unions_safely(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
