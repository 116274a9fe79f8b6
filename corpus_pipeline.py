"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run`` writes
what a stage keeps as Parquet in the shared work folder and reads it back for the
next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from ledgermatch.llm.text import word_count
from ledgermatch.session import materialize, ship_package
from ledgermatch.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    ship_package(spark)
    model = queries.toxicity_model(spark, tables_dir)
    return docs.where(toxicity.toxicity(F.col("text"), model) < queries.TOXIC_FROM)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of identical texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, max_distance=2)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in whole copies."""
    mixed = mixing.mix_sources(docs, word_count(F.col("text")), queries.SOURCE_WEIGHTS, queries.MIX_SHARE)
    return mixing.whole_documents(mixed)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every piece of the documents with its place in the training sequences."""
    pieces = packing.cut_documents(docs, queries.token_ranks(), queries.SEQUENCE_TOKENS, queries.END_ID)
    return packing.pack_pieces(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
