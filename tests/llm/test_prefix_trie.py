"""The prefix trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgermatch.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force(rows: list[tuple], more_ids: list[int] = ()) -> set[tuple]:
    """Every node by listing every prefix of every conversation."""
    turns = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append(((turn is not None, turn or 0), role or "", text or ""))
    sequences = {c: tuple((r, t) for _, r, t in sorted(ts)) for c, ts in turns.items()} | {c: () for c in more_ids if c not in turns}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, s in sequences.items():
        ends[s].append(c)
        for d in range(len(s) + 1):
            members[s[:d]].append(c)
            if d:
                children[s[: d - 1]].add(s[:d])

    def below(p) -> tuple[int, int]:
        own = (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        parts = [below(k) for k in children.get(p, ())]
        return sum(x for x, _ in parts) or 1, own + sum(y for _, y in parts)

    return {
        (
            min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children.get(p, ())), *below(p),
            hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest(),
        )
        for p, m in list(members.items())
    }


def made_up_turns(seed: int) -> list[tuple]:
    """Chat turns made up for the test: shared openings, copies, prefixes of others and odd values."""
    rng = random.Random(seed)
    rows = []
    for c in range(120):
        for turn in range(rng.choice([1, 2, 3, 6])):
            said = rng.choice(["hi", "help", "é", ""]) if turn < 2 else rng.choice("ab")
            rows.append((c, turn, rng.choice(["user", "user", "bot"]), said))
    rows += [(1000 + c, t, "user", "same") for c in range(60) for t in range(3)]
    rows += [(2000, t, "user", "long") for t in range(300)] + [(2001, 0, "user", "x" * 100_000)]
    rows += [(3000, None, None, None), (3000, 1, "user", None), (3000, 1, "user", None), (None, 0, "user", "hi")]
    return rows


@pytest.mark.parametrize("partitions", [1, 2, 7, 40])
def test_nodes_equal_brute_force(spark, partitions):
    rows = made_up_turns(partitions)
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"key": F.lit("clash"), "path": F.lit(1)}).repartition(3)
    ids = spark.createDataFrame([(5,), (7000,), (7001,), (None,)], "conv_id bigint")
    got = [tuple(r) for r in prefix_trie(turns, ids, partitions).collect()]
    want = brute_force(rows, [5, 7000, 7001])
    assert len(got) == len(want)
    assert set(got) == want


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
