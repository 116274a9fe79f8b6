"""Source mixes against a plain water-filling, and balanced shards."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgermatch.llm.mixing import mix_sources, taken_words, whole_documents
from ledgermatch.llm.sharding import balanced_shards
from ledgermatch.llm.text import word_count


def plain_targets(sizes: dict, weights: list[float], share: float, passes: float) -> dict:
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode()) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[n] for n in free)
        full = {n for n in free if passes * sizes[n] < weight[n] * level}
        if not full:
            return target | {n: weight[n] * level for n in free}
        target |= {n: passes * sizes[n] for n in full}
        left -= sum(target[n] for n in full)
        free -= full
    return target


def test_sources_reach_their_targets(sample_docs, sample):
    mixed = mix_sources(sample_docs, word_count(F.col("text")), [5, 2, 1], 1.5, block_words=500)
    rows = mixed.select("document.doc_id", "document.source", "size", "target", taken_words(F.col("spans")), "spans").collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc_id, source, size, _, words, spans in rows:
        sizes[source] += size
        taken[source] += words
        assert words <= 2 * size
        assert all(0 <= s.start and s.start + s.length <= size and 0 < s.length <= 500 for s in spans)
    assert len(rows) == len(sample)
    expected = plain_targets(sizes, [5, 2, 1], 1.5, 2)
    for source, target in expected.items():
        assert abs(taken[source] - target) < 1.001
    for row in rows:
        assert row.target == pytest.approx(expected[row.source])


def test_every_stretch_of_the_mix_holds_the_shares(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source")
    )
    mixed = mix_sources(docs, F.lit(100), [1, 1], 1.0, block_words=100)
    spans = mixed.select("document.source", F.explode("spans").alias("s")).orderBy("s.position").collect()
    for start in range(0, len(spans) - 300, 300):
        assert abs(sum(r.source == "a" for r in spans[start : start + 300]) - 150) <= 15


def test_whole_documents_stay_near_the_targets(sample_docs, no_docs):
    mixed = mix_sources(sample_docs, word_count(F.col("text")), [5, 2, 1], 1.5)
    copies = whole_documents(mixed)
    assert copies.columns == sample_docs.columns
    assert copies.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert whole_documents(mix_sources(no_docs, F.lit(1))).count() == 0


def test_empty_sources_do_not_fail(spark):
    docs = spark.createDataFrame([(1, None), (2, "x")], "doc_id bigint, source string")
    rows = mix_sources(docs, F.lit(None).cast("bigint"), [5, 2, 1], 1.5).collect()
    assert [(r["size"], r.target, r.spans) for r in rows] == [(0, 0.0, [])] * 2


def test_shards_are_balanced_and_complete(sample_docs, sample, no_docs):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    rows = balanced_shards(sample_docs.where("n_chars < 100000"), 3, size, word_count(F.col("text"))).collect()
    texts = {doc_id: text or "" for doc_id, text, *_ in sample}
    assert len(rows) == len(sample) - 1
    slots, loads = defaultdict(list), defaultdict(int)
    for r in rows:
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        slots[r.shard].append(r.slot)
        loads[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) < 1.1 * min(loads.values())
    assert balanced_shards(no_docs, 3, size, F.lit(1)).count() == 0


def test_copies_stay_together_in_a_small_corpus(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 300).cast("string").alias("text"))
    placed = balanced_shards(docs, 3, F.length("text"), F.lit(1)).collect()
    shards = {r.doc_id: r.shard for r in placed}
    assert all(shards[i] == shards[i + 300] for i in range(300))
    assert sorted(list(shards.values()).count(s) for s in range(3)) == [200, 200, 200]


def test_a_group_of_most_rows_is_dealt_over_all_shards(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "copy").otherwise(F.col("id").cast("string")).alias("text")
    )
    rows = balanced_shards(docs, 8, F.octet_length("text"), F.lit(1)).groupBy("shard").count().collect()
    counts = [r["count"] for r in rows]
    assert len(counts) == 8 and max(counts) < 1.1 * min(counts)
