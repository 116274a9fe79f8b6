"""Cases in which data could be lost or misjudged without an error."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgermatch import queries
from ledgermatch.functions import cells
from ledgermatch.operators.ingest import resent_files
from ledgermatch.plans import batch
from ledgermatch.plans.store import RunStore


def test_arithmetic_is_exact_at_any_scale(spark):
    cases = [
        (1.0, 1.0000001, 1.0, False), (1.0, 1e12, 1e12, True), (3.0, 1.1, 3.3, True), (1.0, 2.0, 3.0, False),
        (2e19, 0.5, 1e19, True), (1e-7, 1e-7, 1e-14, True), (0.0, 1e30, 0.0, True), (-3.0, 1.0000001, -3.0000003, True),
        (123456789.0, 100.0, 12345678900.0, True), (1e200, 1e100, 1e300, True), (10.0, 10.0, 1000.0, False),
    ]
    rows = spark.createDataFrame(cases, "q double, p double, t double, expected boolean")
    judged = rows.select("*", cells.exact_line_ok(F.col("q"), F.col("p"), F.col("t")).alias("ok")).collect()
    assert [r for r in judged if r.ok != r.expected] == []
    whole = spark.createDataFrame([(1e19, True), (1e300, True), (1.5, False), (-2.0, True)], "d double, expected boolean")
    assert whole.where(cells.is_whole(F.col("d")) != F.col("expected")).count() == 0


def test_arithmetic_counts_every_written_digit(spark):
    cases = [
        ("1", "1.00000000000000001", "1", False), ("3", "3333333333333333333", "9999999999999999999", True),
        ("3", "3333333333333333333", "9999999999999999998", False), ("+2", " 1.50 ", "3", True), ("-2", "1.5", "-3.00", True),
        ("1", "12345678901234567890.12", "12345678901234567890.12", True), ("0", "5.00", "0.00", True),
        ("1", "1e-400", "0", False), ("1E3", ".5", "500.", True), ("0010", "1.10", "11", True),
        ("ten", "1", "0", False), ("", "1", "0", False), (None, "1", "0", False), ("2", "2.00", "5.00", False),
    ]
    rows = spark.createDataFrame(cases, "q string, p string, t string, expected boolean")
    numbers, texts = [cells.as_number(F.col(c)) for c in "qpt"], [cells.trimmed(F.col(c)) for c in "qpt"]
    judged = rows.select("*", F.coalesce(cells.exact_line_ok(*numbers, texts), F.lit(False)).alias("ok")).collect()
    assert [r for r in judged if r.ok != r.expected] == []


def test_a_marker_without_its_success_file_is_no_commit(spark, scratch_dir):
    store = RunStore(spark, scratch_dir, f"{scratch_dir}/store")
    os.makedirs(f"{scratch_dir}/store/_commits/run_id=r1/attempt=a1")
    assert not store.is_committed("r1") and store.committed_runs() == []
    store.commit("r1", datetime(2026, 7, 1))
    assert store.is_committed("r1")


def test_ingest_and_reports_at_one_time_both_take_effect(spark, sf_small, scratch_dir):
    store = RunStore(spark, sf_small, f"{scratch_dir}/store")
    when = datetime(2026, 7, 9, 6)
    rows = spark.read.parquet(f"{sf_small}/sheet_rows.parquet")
    batch.ingest_drop(store, rows, when)
    assert batch.report_all(store, when).count() == store.table("purchase_orders").count() > 0


def test_blanks_in_other_places_make_another_sheet(spark):
    sheets = {"f0": [None, "a"], "f1": ["a", None], "f2": ["a", None], "f3": ["a", None]}
    rows = [(f, datetime(2026, 7, i + 1), ["h", None], 1, c) for i, (f, c) in enumerate(sheets.items())]
    schema = "source_file string, modification_time timestamp_ntz, header array<string>, row_idx int, cells array<string>"
    found = resent_files(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r) for r in found) == [("f2", "f1"), ("f3", "f1")]


def test_a_cluster_must_name_its_shared_folder():
    from types import SimpleNamespace

    from ledgermatch.session import shared_work_dir

    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_work_dir(session, "x")
