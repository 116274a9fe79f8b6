"""Batch ingest decisions against an independent DuckDB statement, and the stored-state laws."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgermatch import queries
from ledgermatch.operators import ingest as I
from tests.oracle import assert_matches_sql

RUN_TS = datetime(2026, 7, 9, 6, 0, 0)

CASES = [
    ("rejection_reasons", queries.rejection_reasons, I.REJECTION_REASONS_SQL),
    ("orphan_invoices", queries.orphan_invoices, I.ORPHAN_INVOICES_SQL),
    ("duplicate_documents", queries.duplicate_documents, I.DUPLICATE_DOCUMENTS_SQL),
    ("affected_pos", queries.affected_pos, I.AFFECTED_POS_SQL),
    ("load_purchase_orders", queries.load_purchase_orders, I.LOAD_PURCHASE_ORDERS_SQL),
    ("load_invoices", queries.load_invoices, I.LOAD_INVOICES_SQL),
    ("unprocessed_files", queries.unprocessed_files, I.UNPROCESSED_FILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_small, name, job, sql):
    assert_matches_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, sf_odd, name, job, sql):
    assert_matches_sql(job(spark, sf_odd), sf_odd, sql)


def test_batch_ingest_outcomes_and_rerun(spark, sf_small, scratch_dir):
    out = queries.ingest_drop_batch(spark, sf_small, out_dir=scratch_dir, run_ts=RUN_TS)
    assert_matches_sql(out, sf_small, I.INGEST_DROP_BATCH_SQL)
    # Exactly one outcome per new file.
    assert out.count() == out.select("source_file").distinct().count()
    # A second run on the same inputs stores nothing new.
    again = queries.ingest_drop_batch(spark, sf_small, out_dir=scratch_dir, run_ts=datetime(2026, 7, 10))
    assert again.where(F.col("outcome").startswith("Ingested")).count() == 0


def test_loaded_lines_obey_stored_rules(spark, sf_odd):
    lines = queries.load_purchase_orders(spark, sf_odd)
    bad = lines.where(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") != F.col("total_price"))
    assert bad.count() == 0
    assert lines.groupBy("po_number", "po_line").count().where("count > 1").count() == 0
    assert lines.groupBy("po_number", "item_code").count().where("count > 1").count() == 0


def test_stable_line_keys_repeat_and_are_unique(spark, sf_small):
    a = queries.stable_line_ids(spark, sf_small, run_ts=RUN_TS)
    b = queries.stable_line_ids(spark, sf_small, run_ts=RUN_TS)
    assert a.select("line_key").distinct().count() == a.count()
    assert sorted(r.line_key for r in a.collect()) == sorted(r.line_key for r in b.collect())


MORE = [
    ("typed_sheet_lines", queries.typed_sheet_lines, "validation", "TYPED_SHEET_LINES_SQL"),
    ("resent_files", queries.resent_files, "ingest", "RESENT_FILES_SQL"),
    ("scoped_reconciliation", queries.scoped_reconciliation, "ingest", "SCOPED_RECONCILIATION_SQL"),
    ("report_lineage", queries.report_lineage, "ingest", "REPORT_LINEAGE_SQL"),
]


@pytest.mark.parametrize("name,job,module,const", MORE, ids=[c[0] for c in MORE])
def test_more_matches_duckdb(spark, sf_odd, name, job, module, const):
    from ledgermatch.operators import ingest, validation

    sql = getattr({"ingest": ingest, "validation": validation}[module], const)
    assert_matches_sql(job(spark, sf_odd), sf_odd, sql)


def test_runs_match_duckdb(spark, sf_small, scratch_dir):
    summary = queries.incremental_reconcile_run(spark, sf_small, out_dir=f"{scratch_dir}/a", run_ts=RUN_TS)
    assert_matches_sql(summary, sf_small, I.INCREMENTAL_SUMMARY_SQL)
    everything = queries.report_run_all(spark, sf_small, out_dir=f"{scratch_dir}/b", run_ts=RUN_TS)
    assert_matches_sql(everything, sf_small, I.REPORT_RUN_ALL_SQL)
    stored = queries.resume_after_stop(spark, sf_small, out_dir=f"{scratch_dir}/c", run_ts=RUN_TS)
    assert_matches_sql(stored, sf_small, I.STORED_DOCUMENTS_AFTER_RUN_SQL)


def test_report_rows_get_fresh_ids(spark, sf_small):
    rows = queries.report_audit_rows(spark, sf_small, run_ts=RUN_TS)
    existing = spark.read.parquet(f"{sf_small}/reports.parquet")
    top = existing.agg(F.max("report_id")).first()[0]
    ids = [r.report_id for r in rows.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > top
    assert rows.count() == queries.affected_pos(spark, sf_small).count()


def test_many_rows_of_a_file_are_one_file_to_the_ledger(spark, capsys):
    columns = "source_file string, modification_time timestamp_ntz, file_length bigint"
    rows = spark.createDataFrame([("/a", None, 1), ("/b", datetime(2026, 7, 1), 2)] * 50, columns)
    ledger = spark.createDataFrame(
        [("/b", datetime(2026, 7, 1), 2)], "path string, modification_time timestamp_ntz, length bigint"
    )
    fresh = I.not_in_ledger(rows, ledger)
    assert [r.source_file for r in fresh.collect()] == ["/a"] * 50
    fresh.explain()
    semi_join = capsys.readouterr().out.split("LeftSemi")[1]
    assert "HashAggregate" in semi_join
