"""Splitting a corpus into shards of equal bytes, tokens and rows by vector bin packing.

Documents with equal texts form a group and stay together whenever the group fits a
shard; a larger one is dealt in parts. Small groups
are gathered into bundles by a hash of their text and larger ones packed as they are, so
the packing itself handles a number of items set by the number of shards, not by the corpus. Items go largest
first to the shard whose free capacity has the highest dot product with the item's
vector of bytes, tokens and rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.session import materialize, ship_package

ITEMS_PER_SHARD = 256
#: A group's documents are numbered in parts of at most a twentieth of a shard; only groups above a shard are also placed so.
PARTS_PER_SHARD = 20
MEASURES = ("size", "tokens", "rows")


def place_items(items: pd.DataFrame, shards: int) -> np.ndarray:
    """Shard of every item (``size, tokens, rows``), largest items first."""
    vectors = items[list(MEASURES)].to_numpy(float)
    vectors /= np.maximum(vectors.sum(axis=0), 1) / shards
    free = np.ones((shards, len(MEASURES)))
    placed = np.zeros(len(items), np.int32)
    for i in np.lexsort((items["item"], -vectors.max(axis=1))):
        best = int(np.argmax(free @ vectors[i]))
        placed[i] = best
        free[best] -= vectors[i]
    return placed


def balanced_shards(docs: DataFrame, shards: int, size: Column, tokens: Column) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``slot`` numbers a shard's documents from zero without gaps. Null texts are
    documents too, with the same group as empty ones. Repeated rows are placed like
    any other equal texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = materialize(
        docs.select(
            F.col("doc_id"),
            size.cast("bigint").alias("size"),
            tokens.cast("bigint").alias("tokens"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "shard-sizes",
    )
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    total = measured.agg(*sums).first()
    bundles = shards * ITEMS_PER_SHARD
    share = F.greatest(*[F.col(m) / float(total[m] or 1) for m in MEASURES])
    parts = F.ceil(share * shards * PARTS_PER_SHARD)
    # At most three times as many groups as bundles can each exceed a bundle's share of some measure.
    heavy = (
        measured.groupBy("text_hash")
        .agg(*sums)
        .where(share * bundles > 1)
        .select("text_hash", parts.cast("int").alias("parts"), (share * shards <= 1).alias("fits"))
    )
    by_text = F.pmod("text_hash", F.lit(bundles))
    by_row = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    dealt = measured.join(F.broadcast(heavy), "text_hash", "left").select(
        "doc_id",
        "size",
        "tokens",
        "text_crc32",
        F.when(F.col("parts").isNull(), F.struct(F.lit(0).cast("bigint").alias("heavy"), by_text.alias("part")))
        .otherwise(F.struct(F.col("text_hash").alias("heavy"), by_row.cast("bigint").alias("part")))
        .alias("item"),
        F.coalesce("fits", F.lit(False)).alias("fits"),
    )

    def place(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("item", ignore_index=True)
        groups = items.groupby("group", as_index=False)[list(MEASURES)].sum().rename(columns={"group": "item"})
        items["shard"] = items["group"].map(dict(zip(groups["item"], place_items(groups, shards))))
        items["before"] = items.groupby("shard")["rows"].cumsum() - items["rows"]
        return items[["item", "shard", "before"]]

    item = F.concat_ws(":", "item.heavy", "item.part")
    named = dealt.withColumn("group", F.when(F.col("fits"), F.col("item.heavy").cast("string")).otherwise(item)).withColumn(
        "item", item
    )
    items = named.groupBy("item", "group").agg(*sums).withColumn("all", F.lit(0))
    placed = items.groupBy("all").applyInPandas(place, "item string, shard int, before bigint")
    inside = Window.partitionBy("item").orderBy("doc_id", "text_crc32")
    return named.join(placed, "item").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.row_number().over(inside) - 1).alias("slot")
    )
