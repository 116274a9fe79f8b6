"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end on a line of words and cut
into blocks of equal length; the line may be walked more than once. A round of
the mix is a fixed number of places laid along the cumulative targets, so every
source owns a share of places equal to its share of the mix. Place ``j`` comes at
time ``frac(j * golden ratio)`` of its round, which spreads each source evenly
over the mix. A source's blocks take its places in order, round after round, and
stop exactly at its target.

Every step is a column expression: the position of a document on its source's
line comes from running sums over hash ranges, so a source holding most of the
corpus is never ordered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.ranking import running_sum_within

GOLDEN = 0.6180339887498949
HASH_RANGES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_passes: float) -> DataFrame:
    """One row per source: ``source, source_size, target`` and its first place and number of places in a round.

    ``weights`` go to the sources by code point, null last, repeating. The
    targets add up to ``share`` of all sizes; none exceeds ``max_passes`` times its
    source, and what is cut off there goes to the others by weight. With sources
    ordered by the level at which they fill up, that common level is the highest
    of the levels reached when the ones before are full.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    filling = everything.orderBy("full_at", "number")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    places = F.greatest(F.lit(1), F.ceil(F.lit(PLACES) * F.try_divide("target", F.sum("target").over(everything))))
    earlier = by_name.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(max_passes))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .withColumn("places", F.coalesce(places, F.lit(1)))
        .withColumn("first_place", F.coalesce(F.sum("places").over(earlier), F.lit(0)))
        .select("source", "source_size", "target", "places", "first_place")
    )


PLACES = 4096


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = (1.0,),
    share: float = 1.0,
    max_passes: int = 2,
    block_words: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """One row per document: ``document`` (its columns as a struct), ``size, source_size, target, spans``.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` gives a document's words. A span
    ``(position, start, length)`` is a part of the document that the mix takes;
    sorting spans by ``position`` gives the mix. A document is taken once per pass
    over its source, so its spans add up to at most ``max_passes`` times its size.
    Null sources form one source; empty documents have no spans. The order is a
    hash of ids, so reruns agree; repeated rows take neighbouring places.
    """
    sized = docs.select(
        F.struct("*").alias("document"),
        F.col("doc_id").alias("id"),
        F.col("source").alias("source"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("mix"),
    )
    targets = source_targets(sized.select("source", "size"), weights, share, max_passes).withColumnRenamed(
        "source", "named"
    )
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("named"))).drop("source", "named")
    block = F.pmod(F.shiftright("mix", 40), F.lit(HASH_RANGES))
    laid = running_sum_within(joined, ["first_place"], [block], ["mix", "id", "size"], F.col("size"), "end")
    stop = F.floor(F.col("target"))

    def spans_of(turn: Column) -> Column:
        shift = turn * F.col("source_size")
        start = F.col("end") - F.col("size") + shift
        end = F.least(F.col("end") + shift, stop)
        blocks = F.when(end > start, F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words)))
        return F.transform(
            F.coalesce(blocks, F.array().cast("array<bigint>")),
            lambda b: F.struct(
                _time(b).alias("position"),
                (F.greatest(start, b * block_words) - start).alias("start"),
                (F.least(end, (b + 1) * block_words) - F.greatest(start, b * block_words)).alias("length"),
            ),
        )

    def _time(b: Column) -> Column:
        place = F.col("first_place") + b % F.col("places")
        return F.floor(b / F.col("places")) + (place * GOLDEN) % 1.0

    turns = [spans_of(F.lit(turn).cast("bigint")) for turn in range(max_passes)]
    return laid.select("document", "size", "source_size", "target", F.concat(*turns).alias("spans"))


def taken_words(spans: Column) -> Column:
    """Words that the mix takes of a document, repeats counted."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, s: total + s["length"])


def whole_documents(mixed: DataFrame) -> DataFrame:
    """The mixed corpus as whole documents, one row per time that a document is taken.

    The words taken are rounded to whole copies, which keeps each source within
    about half a document of its target for every pass.
    """
    copies = F.round(F.try_divide(taken_words(F.col("spans")), F.col("size"))).cast("int")
    return mixed.select(F.explode(F.array_repeat("document", copies)).alias("document")).select("document.*")
