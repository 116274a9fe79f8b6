"""Sketch error bounds, sampling laws and the sampled, skew-safe numbering helpers."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import functions as F

from ledgermatch import queries
from ledgermatch.functions.keys import with_sequence
from ledgermatch.functions.ranking import position_within


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW invoice_line_items AS SELECT * FROM read_parquet('{folder}/invoice_line_items.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_items_within_five_percent(spark, sf_small):
    exact = dict(
        _duck(
            sf_small,
            "SELECT date_trunc('month', created_at)::DATE, count(DISTINCT item_code) FROM invoice_line_items GROUP BY 1",
        )
    )
    got = {r.month: r.distinct_items for r in queries.approx_distinct_items_by_month(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf_small):
    totals = {}
    for month, t in _duck(
        sf_small, "SELECT date_trunc('month', created_at)::DATE, CAST(total_price AS DOUBLE) FROM invoice_line_items"
    ):
        totals.setdefault(month, []).append(t)
    for r in queries.approx_line_total_quantiles(spark, sf_small).collect():
        values = sorted(totals[r.month])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_laws(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/invoice_line_items.parquet")
    n = lines.count()
    a = queries.sampled_invoice_audit(spark, sf_small, seed=7)
    b = queries.sampled_invoice_audit(spark, sf_small, seed=7)
    ids = [r.line_id for r in a.collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r.line_id for r in b.collect())
    assert abs(len(ids) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert a.join(lines, a.columns, "left_anti").count() == 0
    # The draw does not depend on how the input is partitioned.
    from ledgermatch.operators.analytics import sampled_invoice_audit

    again = sampled_invoice_audit(lines.repartition(13), 7)
    assert sorted(r.line_id for r in again.collect()) == sorted(ids)


def test_with_sequence_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k"))
    out = with_sequence(df, ["k"], "seq", 101).collect()
    by_key = sorted(out, key=lambda r: r.k)
    assert [r.seq for r in by_key] == list(range(101, 5101))


def test_position_within_blocks_equals_plain_ranking(spark):
    # One very large group and many small ones, with interleaved keys.
    rows = [("big", i, f"x{i % 97}") for i in range(3000)] + [(f"g{j}", i, "y") for j in range(50) for i in range(5)]
    df = spark.createDataFrame(rows, "grp string, line int, tag string")
    got = position_within(df, ["grp"], [F.floor(F.col("line") / 64)], ["line"])
    for r in got.collect():
        assert r.position == r.line + 1


def test_overbilled_value_matches_duckdb(spark, sf_small):
    from ledgermatch.operators.analytics import OVERBILLED_VALUE_BY_MONTH_SQL
    from tests.oracle import assert_matches_sql

    assert assert_matches_sql(queries.overbilled_value_by_month(spark, sf_small), sf_small, OVERBILLED_VALUE_BY_MONTH_SQL) > 0
