"""Whitened embeddings against plain numpy over the same vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ledgermatch.llm.whitening import whiten


def brute_force(vectors: list[list[float]], components: int):
    """Exact deviations and whitened scores, by the definition."""
    x = [[math.floor(256 * c) for c in v] for v in vectors]
    fit = np.array(sorted(set(map(tuple, x))), dtype=object)
    n, s = len(fit), fit.sum(axis=0)
    centred = (np.array(fit * n - s, dtype=float)) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    top = np.argsort(values)[::-1][:components]
    moved = np.array(x, dtype=object) * n - s
    return n, (moved**2).sum(axis=1), (moved.astype(float) / n) @ axes[:, top] / np.sqrt(values[top]), values[top] / values.sum()


def test_scores_equal_brute_force_with_odd_rows(spark):
    rng = random.Random(3)
    mix = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(6)]
    sound = [[float(v) for v in np.array([rng.gauss(1, 3 / (1 + k)) for k in range(6)]) @ np.array(mix)] for _ in range(80)]
    sound += [sound[0]] * 40 + [[0.0] * 6, [-0.0] * 6, [3e5] * 6]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate(sound)] + [(None, sound[1], "clash")] + [(900 + i, v, "x") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, component string").withColumn("x", F.lit(1))
    got = whiten(df.repartition(5), "vec_id", F.col("embedding"), components=3).collect()
    n, deviation, scores, share = brute_force(sound, 3)
    assert len(got) == 3 * (len(sound) + 1) and {r.n for r in got} == {n}
    of = {(r.id, r.component): r for r in got if r.id is not None}
    for k in range(3):
        sign = np.sign(scores[0, k] * of[0, k + 1].whitened)
        for i in range(len(sound)):
            row = of[i, k + 1]
            assert row.deviation == deviation[i]
            assert abs(row.whitened * sign - scores[i, k]) < 1e-6
            assert abs(row.explained - share[k]) < 1e-9
    assert max(r.identity_error for r in got) < 1e-6


def test_empty_table_and_constant_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema), "vec_id", F.col("embedding")).collect() == []
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema), "vec_id", F.col("embedding"))
    assert {(r.id, r.component, r.deviation, r.whitened) for r in flat.collect()} == {
        (i, c, 0, 0.0) for i in (1, 2) for c in (1, 2)
    }
