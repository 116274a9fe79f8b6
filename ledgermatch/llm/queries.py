"""Corpus jobs over a folder of tables, as functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import (
    exact_dedup,
    licences,
    line_quality,
    main_text,
    mixing,
    ngram_lm,
    packing,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
    whitening,
)
from ledgermatch.llm.text import word_count
from ledgermatch.session import materialize, ship_package
from ledgermatch.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED = 0.5
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
SHARDS = 24
SEQUENCE_TOKENS = 2048
END_ID = 1
TOXIC_FROM = 0.3


def quality_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic length and repetition gates for every document, then the verdict of line-first cleaning."""
    cleaned = line_quality.clean_lines(read_table(spark, tables_dir, "documents")).drop("clean_text")
    too_repetitive = 100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words")
    return cleaned.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive).withColumn(
        "kept", ~F.col("base_failed") & F.col("kept")
    )


def near_copies_by_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, from SimHash fingerprints."""
    found = simhash.near_copies(read_table(spark, tables_dir, "documents"), shingle=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_copies_by_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical documents; the newest (largest id) of each group stays."""
    return exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of one and a half times the corpus, by source weight."""
    docs = read_table(spark, tables_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    mixed = mixing.mix_sources(sized, F.col("size"), SOURCE_WEIGHTS, MIX_SHARE)
    return mixed.select(
        F.col("document.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        mixing.taken_words(F.col("spans")).alias("taken"),
        F.get("spans", F.lit(0))["position"].alias("position"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it, with shards of nearly equal bytes."""
    docs = read_table(spark, tables_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    placed = sharding.balanced_shards(docs, SHARDS, size, word_count(F.col("text")))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_ranks(path: str | None = None) -> str:
    """Content of a rank file, read on the driver; the default lies in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_text()


def packed_sequences(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.cut_documents(docs, token_ranks(ranks_path), SEQUENCE_TOKENS, END_ID)
    digested = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(digested, SEQUENCE_TOKENS)


def article_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = read_table(spark, tables_dir, "pages")
    ship_package(spark)
    return pages.select("page_id", "url", main_text.main_text_of(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How expected every document's words are after the two before them, given the rest of the corpus."""
    return ngram_lm.corpus_scores(read_table(spark, tables_dir, "documents"), order=3)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of a corpus, trained on its labelled documents."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.train_on_labels(read_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document."""
    ship_package(spark)
    model = toxicity_model(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents")
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document remains when passages of 200 bytes that repeat anywhere go."""
    cut = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"), length=200)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading components of every embedding, whitened over the distinct ones."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = whitening.whiten(vectors, "vec_id", F.col("embedding"), components=4, scale=256)
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").cast("bigint"))
