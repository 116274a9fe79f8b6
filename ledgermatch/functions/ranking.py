"""Positions within a group that stay parallel when one group is very large.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sorts a whole group in
one task. ``position_within`` instead numbers rows inside small blocks of the
group (for example one invoice of a PO) and adds the number of rows in earlier
blocks. Only the per-block counts, one row per block, are ordered per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum_within(
    df: DataFrame,
    group: Sequence[str],
    block: Sequence[Column | str],
    order: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``, the running sum of ``value`` in ``group`` by (``block``, ``order``), current row included.

    ``block`` must be a prefix of the sort order (rows of an earlier block sort
    first) and each block should be small. Per-block sums are aggregated
    map-side; only those, one row per block, are ordered per group.
    """
    block_cols = [F.col(c) if isinstance(c, str) else c for c in block]
    block_names = [f"_block{i}" for i in range(len(block_cols))]
    keyed = df.select("*", *[c.alias(n) for c, n in zip(block_cols, block_names)], value.alias("_v"))
    sums = keyed.groupBy(*group, *block_names).agg(F.sum("_v").alias("_n"))
    running = Window.partitionBy(*group).orderBy(*block_names).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = sums.select(*group, *block_names, (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    inner = (
        Window.partitionBy(*group, *block_names)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        keyed.join(offsets, [*group, *block_names], "inner")
        .withColumn(name, F.col("_offset") + F.sum("_v").over(inner))
        .drop("_offset", "_v", *block_names)
    )


def position_within(
    df: DataFrame,
    group: Sequence[str],
    block: Sequence[Column | str],
    order: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add ``name``, the 1-based rank of each row in ``group`` by (``block``, ``order``).

    ``order`` must break every tie inside a block, so that ranks are unique.
    """
    ranked = running_sum_within(df, group, block, order, F.lit(1), name)
    return ranked.withColumn(name, F.col(name).cast("int"))
