"""SimHash fingerprints and components against plain Python and all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from ledgermatch.llm.components import smallest_reachable
from ledgermatch.llm.simhash import close_pairs, drop_near_copies, near_copies


def plain_fingerprint(text: str | None, shingle: int = 3) -> int:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for white in "\t\n\x0b\x0c\r":
        words = words.replace(white, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes: list, linked) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_documents_match_all_pairs(sample_docs, sample):
    prints = {doc_id: plain_fingerprint(text) for doc_id, text, *_ in sample}
    expected = plain_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = near_copies(sample_docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == expected
    kept = drop_near_copies(sample_docs)
    assert kept.columns[0] == "doc_id" and set(kept.columns) == set(sample_docs.columns)
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_no_close_pair_is_missed(spark, distance):
    rng = random.Random(distance)
    values = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        values.add(value)
        for _ in range(4):
            value ^= 1 << rng.randrange(64)
            values.add(value)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    expected = {
        (a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    }
    found = close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), distance)
    assert {tuple(r) for r in found.collect()} == expected


def test_candidates_do_not_pass_through_the_driver(spark, tmp_path, capsys):
    spark.range(1000).selectExpr("xxhash64(id) AS fingerprint").write.parquet(f"{tmp_path}/prints")
    close_pairs(spark.read.parquet(f"{tmp_path}/prints"), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_do_not_pass_through_the_driver(spark, tmp_path, capsys):
    spark.range(100).selectExpr("id AS doc_id", "concat('text ', id) AS text").write.parquet(f"{tmp_path}/docs")
    drop_near_copies(spark.read.parquet(f"{tmp_path}/docs")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_long_chains_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(100)] + [(i + 1, i) for i in range(0, 100, 3)] + [(200, 201), (300, 300)]
    found = {tuple(r) for r in smallest_reachable(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert found == {(i, 0) for i in range(1, 101)} | {(201, 200)}


def test_rows_without_id_or_text(spark, no_docs):
    docs = spark.createDataFrame([(None, None), (4, None), (9, " "), (9, " ")], "doc_id bigint, text string")
    assert {(r.doc_id, r.component_id) for r in near_copies(docs).collect()} == {(None, 4), (4, 4), (9, 4)}
    assert {r.doc_id for r in drop_near_copies(docs).collect()} == {None, 4}
    assert near_copies(no_docs).count() == 0
