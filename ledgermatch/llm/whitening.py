"""Whitening of embeddings from an exactly summed covariance.

Vectors become whole numbers (``floor(scale * entry)``), so every sum is exact
whatever the order of tasks. The covariance comes from variances alone: besides
every dimension's squares, the squares of every sum of two dimensions are added
up, and ``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. Only these totals, a
size fixed by the number of dimensions, reach the Spark driver, which takes the
leading eigenvectors of the assembled matrix.

Every distinct vector counts once in the fit, so a vector repeated by a large part
of the table does not bend it. Left out: null vectors, vectors with a null, infinite
or NaN entry, and vectors that have not the commonest length (ties: the longest).
Rows without an id or with a repeated one are scored like any other. Columns other than the id and the vector play no part.
An empty table gives an empty result; a component without variance scores zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import materialize, ship_package

# Squares of sums of two entries below this bound, added up over one Arrow batch, fit 64 bits.
SMALL = 2**20
TOTALS = "a int, b int, total decimal(38,0)"
RESULT = (
    "id {id}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


@dataclass(frozen=True)
class Whitening:
    """``centre + rest / n`` is the exact mean of the ``n`` distinct vectors."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _decimals(totals: np.ndarray | list) -> pa.Array:
    return pa.array([str(t) for t in totals], pa.string()).cast(pa.decimal128(38, 0))


def _totals(rows: DataFrame, add_up: Callable[[np.ndarray], dict[tuple[int, int], int]]) -> dict[tuple[int, int], int]:
    """Exact totals per pair of dimensions over all rows: summed per task, then by Spark."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], int] = {}
        for batch in batches:
            if batch.num_rows:
                for pair, total in add_up(_matrix(batch.column(0))).items():
                    totals[pair] = totals.get(pair, 0) + total
        a, b = zip(*totals) if totals else ((), ())
        columns = [pa.array(a, pa.int32()), pa.array(b, pa.int32()), _decimals(totals.values())]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "total"])

    summed = rows.mapInArrow(per_task, TOTALS).groupBy("a", "b").agg(F.sum("total").alias("total"))
    return {(r.a, r.b): int(r.total) for r in summed.collect()}


def _sums(x: np.ndarray) -> dict[tuple[int, int], int]:
    return {(i, i): int(s) for i, s in enumerate(_exact(x).sum(axis=0))}


def _exact(x: np.ndarray) -> np.ndarray:
    """Whole numbers that cannot overflow: 64 bits where they are small, Python's integers elsewhere."""
    return x if np.abs(x).max(initial=0) < SMALL else x.astype(object)


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], dict[tuple[int, int], int]]:
    """Totals of squares, for every dimension (a, a) and every sum of two dimensions (a, b)."""

    def add_up(x: np.ndarray) -> dict[tuple[int, int], int]:
        u = _exact(x - centre)
        totals = {}
        for a in range(u.shape[1]):
            totals[a, a] = int((u[:, a] ** 2).sum())
            both = ((u[:, a + 1 :] + u[:, a : a + 1]) ** 2).sum(axis=0)
            totals |= {(a, a + 1 + k): int(s) for k, s in enumerate(both)}
        return totals

    return add_up


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """The leading eigenvectors of the covariance of ``distinct``, one column of whole-number vectors."""
    n = distinct.count()
    if not n:
        return None
    sums = _totals(distinct, _sums)
    dims = len(sums)
    centre, rest = (np.array(v) for v in zip(*(divmod(sums[i, i], n) for i in range(dims))))
    squares = _totals(distinct, _squares(centre))
    r = [int(v) for v in rest]

    def variance(a: int, b: int) -> int:
        """n squared times the variance of dimension a, or of the sum of two dimensions."""
        return n * squares[a, b] - (r[a] if a == b else r[a] + r[b]) ** 2

    own = [variance(a, a) for a in range(dims)]
    covariance = np.empty((dims, dims))
    for a, b in squares:
        crossed = 2 * own[a] if a == b else variance(a, b) - own[a] - own[b]
        covariance[a, b] = covariance[b, a] = crossed / (2 * n * n)
    values, vectors = np.linalg.eigh(covariance)
    top = np.argsort(values)[::-1][:components]
    return Whitening(n, centre, rest, vectors[:, top], np.maximum(values[top], 0.0), sum(own) / (n * n))


def _scored(rows: DataFrame, id_type: str, model: Whitening) -> DataFrame:
    """``id``, the exact parts of the squared distance to the mean, and the score on every component."""
    has_spread = model.values > 1e-12 * max(model.trace, 1e-300)
    scale = np.where(has_spread, 1 / np.sqrt(np.where(has_spread, model.values, 1.0)), 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            u = _matrix(batch.column("x")) - model.centre
            scores = (u - model.rest / model.n) @ model.vectors * scale
            exact = _exact(u)
            columns = [
                batch.column("id"),
                _decimals((exact**2).sum(axis=1)),
                _decimals((exact.astype(object) * model.rest).sum(axis=1)),
                pa.array(list(scores), pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "squared", "crossed", "scores"])

    return rows.mapInArrow(
        score, f"id {id_type}, squared decimal(38,0), crossed decimal(38,0), scores array<double>"
    )


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at most over all entries."""
    scored = _scored(distinct.withColumn("id", F.lit(0)), "int", model)
    pairs = list(combinations_with_replacement(range(len(model.values)), 2))
    part = [F.covar_pop(F.col("scores")[a], F.col("scores")[b]).alias(f"{a}_{b}") for a, b in pairs]
    found = scored.agg(*part).first()
    return max(abs(found[k] - (a == b)) for k, (a, b) in enumerate(pairs))


def whiten(vectors: DataFrame, id_col: str, vector: Column, components: int = 4, scale: int = 256) -> DataFrame:
    """Scores of every vector on the leading components, with unit variance and no correlation.

    One row per vector and component (numbered from 1 by falling variance): ``id``,
    ``component``, ``n`` distinct vectors fitted, ``deviation`` (the exact squared
    distance to the mean, times ``n`` squared), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` of the whole fit.
    """
    ship_package(vectors.sparkSession)
    given = vectors.select(F.col(id_col).alias("id"), vector.cast("array<double>").alias("v"))
    sound = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = given.where(F.col("v").isNotNull() & (F.size("v") > 0) & sound).select(
        "id", F.transform("v", lambda c: F.floor(c * scale)).alias("x")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], RESULT.format(id=id_type))
    rows = rows.where(F.size("x") == length["length"])
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, components)
    n, rest = F.lit(model.n).cast("decimal(19,0)"), sum(int(v) ** 2 for v in model.rest)
    deviation = F.col("squared") * n * n - 2 * n * F.col("crossed") + F.lit(str(rest)).cast("decimal(38,0)")
    explained = F.array(*[F.lit(float(v) / model.trace if model.trace else 0.0) for v in model.values])
    return (
        _scored(rows, id_type, model)
        .select("id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("scores").alias("k", "whitened"))
        .select(
            "id",
            (F.col("k") + 1).alias("component"),
            F.lit(model.n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("k")).alias("explained"),
            F.lit(_identity_error(distinct, model)).alias("identity_error"),
        )
    )
