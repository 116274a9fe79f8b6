"""Exact deduplication against a dictionary of texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgermatch.llm.exact_dedup import drop_exact_copies, exact_copies


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_match_a_dictionary(sample_docs, sample, keep):
    groups = defaultdict(list)
    for doc_id, text, *_ in sample:
        groups[text or ""].append(doc_id)
    pick = min if keep == "smallest" else max
    expected = {
        (i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    rows = exact_copies(sample_docs, keep=keep).collect()
    assert len(rows) == len(sample)
    assert {tuple(r) for r in rows} == expected


def test_a_group_over_many_ranges_keeps_one_row(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_copies(docs)
        assert found.where("kept").count() == 1
        assert found.select("keep_id", "group_size").distinct().collect() == [(0, 5000)]
        assert [r.doc_id for r in drop_exact_copies(docs).collect()] == [0]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)


def test_normalised_texts_and_whole_rows(spark):
    docs = spark.createDataFrame(
        [(2, "Ab", "x"), (1, "aB", "y"), (1, "aB", "y"), (None, "ab", "z"), (None, "alone", "w")],
        "doc_id bigint, text string, document string",
    )
    kept = drop_exact_copies(docs, normalise=F.lower)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == ["(1, 'aB', 'y')", "(None, 'alone', 'w')"]


def test_kept_rows_survive_a_union_with_other_rows(spark):
    docs = spark.range(3000).select((F.col("id") % 1500).alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 500).alias("text"))
    other = spark.range(700).select(F.col("id").alias("doc_id"), F.lit("other").alias("text"))
    both = other.unionByName(drop_exact_copies(docs.repartition(16)))
    assert both.where("text != 'other'").select("text").distinct().count() == 500
    assert both.count() == 1200


def test_no_rows(no_docs):
    assert exact_copies(no_docs).count() == 0
    assert drop_exact_copies(no_docs).columns == no_docs.columns
