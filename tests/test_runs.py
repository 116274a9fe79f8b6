"""Multi-run behaviour of the run store: incremental runs, restarts and report lineage."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgermatch.plans import batch
from ledgermatch.plans.store import RunStore

PO = ["PO Number", "PO Line", "Item Code", "Description", "Ordered Qty", "Unit Price", "Total Amount"]
INV = ["Invoice Number", "PO Number", "Item Code", "Description", "Invoiced Qty", "Unit Price", "Total Amount"]

FILES = {
    "PurchaseOrder_PO-1001.xlsx": (
        PO,
        [
            ["PO-1001", "1", "A-100", "Widget", "10", "5.00", "50.00"],
            ["PO-1001", "2", "B-200", "Gadget", "4", "12.50", "50.00"],
            ["PO-1001", "3", "C-300", "Bolt", "20", "0.25", "5.00"],
            ["PO-1001", "4", "D-400", "Panel", "2", "100.00", "200.00"],
            ["PO-1001", "5", "E-500", "Cable", "6", "3.00", "18.00"],
            ["PO-1001", "6", "F-600", "Valve", "1", "40.00", "40.00"],
        ],
    ),
    "PurchaseOrder_PO-1002.xlsx": (PO, [["PO-1002", "1", "Z-900", "Freight", "1", "15.00", "15.00"]]),
    "Invoice_INV-1.xlsx": (
        INV,
        [
            ["INV-1", "PO-1001", "A-100", "Widget", "6", "5.00", "30.00"],
            ["INV-1", "PO-1001", "B-200", "Gadget", "3", "12.50", "37.50"],
            ["INV-1", "PO-1001", "C-300", "Bolt", "24", "0.25", "6.00"],
            ["INV-1", "PO-1001", "E-500", "Cable", "3", "3.00", "9.00"],
        ],
    ),
    "Invoice_INV-2.xlsx": (
        INV,
        [
            ["INV-2", "PO-1001", "A-100", "Widget", "4", "5.00", "20.00"],
            ["INV-2", "PO-1001", "E-500", "Cable 2m", "3", "3.00", "9.00"],
            ["INV-2", "PO-1001", "F-600", "Valve", "1", "42.00", "42.00"],
            ["INV-2", "PO-1001", "Z-900", "Freight", "1", "15.00", "15.00"],
        ],
    ),
}
SCHEMA = (
    "source_file string, file_name string, modification_time timestamp_ntz, file_length bigint, "
    "header array<string>, row_idx int, cells array<string>, read_error string"
)


def drop(spark, names):
    rows = []
    for name in names:
        header, lines = FILES[name]
        for i, cells in enumerate(lines, start=1):
            rows.append((f"/drop/{name}", name, datetime(2026, 7, 1), 1000, header, i, cells, None))
    return spark.createDataFrame(rows, SCHEMA)


def test_incremental_runs(spark, scratch_dir):
    store = RunStore(spark, f"{scratch_dir}/empty-base", f"{scratch_dir}/store")
    run1 = batch.incremental_run(store, drop(spark, ["Invoice_INV-1.xlsx"]), datetime(2026, 7, 1, 8))
    assert run1.count() == 0
    outcomes = {r.source_file: r.outcome for r in store.run_rows("ingest_outcomes").collect()}
    assert outcomes == {"/drop/Invoice_INV-1.xlsx": "Failed to Ingest Invoice"}

    names2 = ["Invoice_INV-1.xlsx", "PurchaseOrder_PO-1001.xlsx", "PurchaseOrder_PO-1002.xlsx"]
    run2 = {r.po_number: r for r in batch.incremental_run(store, drop(spark, names2), datetime(2026, 7, 2, 8)).collect()}
    assert set(run2) == {"PO-1001", "PO-1002"}
    assert store.table("invoices").count() == 1

    names3 = names2 + ["Invoice_INV-2.xlsx"]
    run3 = {r.po_number: r for r in batch.incremental_run(store, drop(spark, names3), datetime(2026, 7, 3, 8)).collect()}
    assert set(run3) == {"PO-1001"}
    s = run3["PO-1001"]
    assert (s.ordered_total, s.invoiced_total, s.total_variance, s.mismatch_count) == (
        Decimal("381.00"),
        Decimal("153.50"),
        Decimal("-227.50"),
        5,
    )
    report = store.run_rows("reports", [batch.run_id_for(datetime(2026, 7, 3, 8), "incremental")]).collect()
    assert [r.po_number for r in report] == ["PO-1001"]
    links = store.run_rows("report_invoices", [batch.run_id_for(datetime(2026, 7, 3, 8), "incremental")])
    assert sorted(r.invoice_number for r in links.collect()) == ["INV-1", "INV-2"]

    run4 = batch.incremental_run(store, drop(spark, names3), datetime(2026, 7, 4, 8))
    assert run4.count() == 0
    ids = [r.report_id for r in store.table("reports").collect()]
    assert len(ids) == len(set(ids)) == 3


def _state(store):
    pos = sorted(tuple(r) for r in store.table("purchase_orders").select("po_number").collect())
    lines = sorted(tuple(r) for r in store.table("po_line_items").drop("line_id").collect())
    invs = sorted(tuple(r) for r in store.table("invoice_line_items").drop("line_id").collect())
    ledger = sorted(tuple(r) for r in store.table("ingest_ledger").collect())
    reports = sorted(tuple(r) for r in store.table("reports").drop("report_id").collect())
    return pos, lines, invs, ledger, reports


def test_restart_after_stop_equals_uninterrupted_run(spark, scratch_dir):
    names = list(FILES)
    ts = datetime(2026, 7, 5, 8)
    clean = RunStore(spark, f"{scratch_dir}/empty-base", f"{scratch_dir}/clean")
    batch.incremental_run(clean, drop(spark, names), ts)
    for step in ["po_line_items", "reports"]:
        store = RunStore(spark, f"{scratch_dir}/empty-base", f"{scratch_dir}/stopped-{step}")
        try:
            batch.incremental_run(store, drop(spark, names), ts, stop_after=step)
        except batch.RunStopped:
            pass
        # Nothing of the stopped run is visible before the restart.
        assert store.table("purchase_orders").count() == 0
        batch.incremental_run(store, drop(spark, names), ts)
        assert _state(store) == _state(clean)


def test_replay_days_resolves_late_po(spark, scratch_dir):
    rows = drop(spark, list(FILES)).withColumn(
        "modification_time",
        F.when(F.col("file_name").startswith("Invoice"), F.lit(datetime(2026, 7, 1, 9)))
        .otherwise(F.lit(datetime(2026, 7, 3, 9)))
        .cast("timestamp_ntz"),
    )
    store = RunStore(spark, f"{scratch_dir}/empty-base", f"{scratch_dir}/replay")
    fates = {r.source_file.split("/")[-1]: (r.outcome, str(r.run_date)) for r in batch.replay_days(store, rows).collect()}
    assert fates["Invoice_INV-1.xlsx"] == ("Ingested Invoice", "2026-07-03")
    assert fates["PurchaseOrder_PO-1001.xlsx"] == ("Ingested Purchase Order", "2026-07-03")


def test_report_all_skips_soft_deleted_pos(spark, scratch_dir):
    base = f"{scratch_dir}/base"
    store = RunStore(spark, base, f"{scratch_dir}/store")
    batch.ingest_drop(store, drop(spark, list(FILES)), datetime(2026, 7, 1, 8))
    deleted = spark.createDataFrame([("PO-1002", datetime(2026, 7, 2))], "po_number string, requested_at timestamp_ntz")
    got = {r.po_number: r.linked_invoices for r in batch.report_all(store, datetime(2026, 7, 3, 8), deleted).collect()}
    assert got == {"PO-1001": 2}


def test_compaction_keeps_the_state(spark, scratch_dir):
    from ledgermatch.plans.maintenance import compact

    store = RunStore(spark, f"{scratch_dir}/empty-base", f"{scratch_dir}/store")
    batch.ingest_drop(store, drop(spark, list(FILES)), datetime(2026, 7, 1, 8))
    folded = compact(store, f"{scratch_dir}/snapshot")
    fresh = RunStore(spark, f"{scratch_dir}/snapshot", f"{scratch_dir}/store2")
    assert folded and _state(fresh) == _state(store)
    # The compacted ledger keeps a re-run from storing anything again.
    again = batch.ingest_drop(fresh, drop(spark, list(FILES)), datetime(2026, 7, 2, 8))
    assert again.count() == 0


def test_replay_matches_a_day_by_day_duckdb_loop(spark, sf_small, scratch_dir):
    import duckdb

    from ledgermatch import queries
    from ledgermatch.operators.ingest import INGEST_DECISIONS_SQL

    got = {r.source_file: (r.outcome, r.run_date) for r in queries.replay_daily_runs(spark, sf_small, f"{scratch_dir}/s").collect()}

    con = duckdb.connect()
    for name in ["purchase_orders", "invoices", "ingest_ledger", "sheet_rows"]:
        con.execute(f"CREATE TABLE {name}_all AS SELECT * FROM read_parquet('{sf_small}/{name}.parquet')")
    con.execute("CREATE TABLE purchase_orders AS SELECT * FROM purchase_orders_all")
    con.execute("CREATE TABLE invoices AS SELECT * FROM invoices_all")
    con.execute("CREATE TABLE ingest_ledger AS SELECT * FROM ingest_ledger_all")
    days = [d for (d,) in con.execute(
        "SELECT DISTINCT CAST(modification_time AS DATE) FROM sheet_rows_all ORDER BY 1").fetchall()]
    con.execute("CREATE TABLE pending (source_file VARCHAR)")
    want = {}
    for day in days:
        con.execute(
            "CREATE OR REPLACE TABLE sheet_rows AS SELECT * FROM sheet_rows_all "
            "WHERE CAST(modification_time AS DATE) = ? OR source_file IN (SELECT source_file FROM pending)",
            [day],
        )
        decided = con.execute(INGEST_DECISIONS_SQL + " SELECT source_file, outcome, doc_id, po_ref FROM o").fetchall()
        for source_file, outcome, doc_id, po_ref in decided:
            want[source_file] = (outcome, day)
            if outcome == "Ingested Purchase Order":
                con.execute("INSERT INTO purchase_orders VALUES (?, now()::TIMESTAMP)", [doc_id])
            if outcome == "Ingested Invoice":
                con.execute("INSERT INTO invoices VALUES (?, ?, now()::TIMESTAMP)", [doc_id, po_ref])
            if outcome.startswith("Ingested"):
                con.execute(
                    "INSERT INTO ingest_ledger SELECT DISTINCT source_file, modification_time, file_length, 'x', "
                    "now()::TIMESTAMP FROM sheet_rows WHERE source_file = ?",
                    [source_file],
                )
        con.execute("DELETE FROM pending")
        for source_file, outcome, _, _ in decided:
            if not outcome.startswith("Ingested"):
                con.execute("INSERT INTO pending VALUES (?)", [source_file])
    assert got == want
