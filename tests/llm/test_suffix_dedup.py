"""Removal of repeated passages against a dictionary of all strings of that length."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm import suffix_dedup
from ledgermatch.session import materialize

SCHEMA = "doc_id bigint, text string"


def brute_force(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts(seed: int, length: int) -> list[str | None]:
    """Prose made up for the test, with shared passages around the limit, copies, periodic and odd texts."""
    rng = random.Random(seed)

    def prose(chars: int) -> str:
        return "".join(rng.choices("abcdefghij é漢", k=chars))

    shared = [prose(rng.randint(length // 2, 3 * length)) for _ in range(8)]
    texts: list[str | None] = [
        "".join(x for _ in range(rng.randint(1, 4)) for x in (prose(rng.randint(0, 150)), rng.choice(shared)))
        for _ in range(60)
    ]
    cut = prose(length * 2)
    texts += [cut[i:] + prose(30) for i in range(0, 60, 7)] + [prose(40) + cut[: length + k] for k in (-30, -1, 0, 1)]
    one = [c for c in "abcdefgh" for _ in range(length)]
    texts += ["".join(one[: length - 1]), "".join(one[:length]), "".join(one[:length]), "x" * (length + 50), "xy" * length]
    return texts + [texts[0]] * 20 + [None, None, "", " ", prose(30_000)]


@pytest.mark.parametrize("length, chunk, block", [(200, 2**18, 2**22), (128, 1000, 3000), (141, 777, 20_000)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, length, chunk, block):
    monkeypatch.setattr(suffix_dedup, "CHUNK", chunk)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block)
    texts = made_up_texts(length, length)
    ids = [None if i % 17 == 0 else i // 2 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts)), SCHEMA).withColumns({"id": F.lit("clash"), "place": F.lit(1)})
    got = suffix_dedup.remove_repeats(docs.repartition(6), length).collect()
    want = [(i, *row) for i, row in zip(ids, brute_force(texts, length))]
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == Counter(want)


def test_a_frequent_passage_adds_few_rows_per_text(spark, monkeypatch):
    """Made-up texts around one passage, in so many partitions that it goes on from each to the next."""
    rows = []

    def counted(df: DataFrame, purpose: str) -> DataFrame:
        rows.append((purpose, (kept := materialize(df, purpose)).count()))
        return kept

    monkeypatch.setattr(suffix_dedup, "materialize", counted)
    rng = random.Random(5)
    passage, *around = ("".join(rng.choices("abcdefghij", k=300)) for _ in range(601))
    texts = [a + passage + b for a, b in zip(around[::2], around[1::2])]
    many = spark.newSession()
    many.conf.set("spark.sql.shuffle.partitions", "40")
    many.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = suffix_dedup.remove_repeats(many.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    want = [(i, *row) for i, row in enumerate(brute_force(texts, 200))]
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert max(n for purpose, n in rows if purpose != "suffix-runs") < 30 * len(texts), rows


def test_no_documents_and_bad_length(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.remove_repeats(none).collect() == []
    with pytest.raises(ValueError):
        suffix_dedup.remove_repeats(none, 10)
