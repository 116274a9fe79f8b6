"""Surrogate keys: content-derived text keys and fresh dense integer ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.session import materialize


def content_key(*cols: Column | str) -> Column:
    """A SHA-256 hex key of the given values; JSON encoding keeps distinct tuples distinct."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256)


def with_sequence(df: DataFrame, order: Sequence[str], name: str, start: int) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order`` without sorting in one task.

    Rows are range-partitioned on ``order`` and written once with their
    partition number as a column, so every range keeps its identity; the
    per-range counts (one row per range, a size fixed by configuration, not by
    the data) give each range its offset. ``start`` is the first number,
    typically one more than the largest id in use.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()), "sequence")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_pid", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    inner = Window.partitionBy("_pid").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.lit(start - 1) + F.col("_offset") + F.row_number().over(inner)).cast("bigint"))
        .drop("_pid", "_offset")
    )
