"""The store's layout by PO bucket, its stored totals, and maintenance kept as rows of runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgermatch import queries
from ledgermatch.operators import matching, reports
from ledgermatch.plans import batch, maintenance
from ledgermatch.plans.store import RunStore, buckets_of
from ledgermatch.sources.tables import Tables
from tests.oracle import normalise

RUN = datetime(2026, 7, 9, 6)


def same_rows(a, b) -> bool:
    return normalise(tuple(r) for r in a.collect()) == normalise(tuple(r) for r in b.select(*a.columns).collect())


def test_runs_read_touched_buckets_and_add_to_stored_totals(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    first = RunStore(spark, sf_small, f"{scratch_dir}/first")
    batch.ingest_drop(first, t.sheet_rows.where("modification_time < '2026-07-04'"), RUN)
    maintenance.compact(first, f"{scratch_dir}/compacted")
    store = RunStore(spark, f"{scratch_dir}/compacted", f"{scratch_dir}/store")
    batch.incremental_run(store, t.sheet_rows, RUN + timedelta(days=1))

    one = store.run_rows("reports").select("po_number").limit(1)
    buckets = buckets_of(one)
    assert len(buckets) == 1
    for name in ("po_line_items", "invoice_line_items", "invoiced_totals"):
        scoped, everything = store.table(name, buckets=buckets), store.table(name)
        assert 0 < len(scoped.inputFiles())
        assert "po_bucket" in scoped._jdf.queryExecution().executedPlan().toString()
        pruned = scoped.join(one, "po_number", "left_semi")
        assert same_rows(pruned, everything.join(one, "po_number", "left_semi"))
        read = scoped.select(F.input_file_name().alias("f")).distinct().count()
        assert read < everything.select(F.input_file_name().alias("f")).distinct().count() / 4

    lines = store.table("invoice_line_items")
    assert same_rows(matching.totals_to_store(lines), matching.added_up(store.table("invoiced_totals")))


def test_maintenance_reaches_documents_of_every_run(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store = RunStore(spark, sf_small, f"{scratch_dir}/store")
    batch.incremental_run(store, t.sheet_rows, RUN)
    new_po, other = [r[0] for r in store.run_rows("purchase_orders").orderBy("po_number").limit(2).collect()]
    old_po = t.purchase_orders.join(t.po_line_items, "po_number").orderBy("po_number").first().po_number
    requests = spark.createDataFrame([(new_po,), (old_po,), (old_po,), ("unknown",)], "po_number string")
    line = store.table("po_line_items").where(F.col("po_number") == other).orderBy("po_line").first()
    changes = spark.createDataFrame(
        [(line.line_id, 7, line.unit_price, 7 * line.unit_price, RUN)],
        "line_id bigint, quantity int, unit_price decimal(10,2), total_price decimal(10,2), requested_at timestamp_ntz",
    )
    before = {r.po_number: r for r in maintenance.stored_overview(store).collect()}
    shown = {r.po_number: r for r in maintenance.maintain(store, requests, changes, RUN + timedelta(hours=1)).collect()}
    assert {(p, r.deleted) for p, r in shown.items()} == {(new_po, True), (old_po, True), (other, False)}
    assert shown[old_po].ordered_total == before[old_po].ordered_total
    assert shown[old_po].invoices == before[old_po].invoices
    assert shown[other].ordered_total == before[other].ordered_total - line.total_price + 7 * line.unit_price
    changed = store.table("po_line_items").where(F.col("line_id") == line.line_id).first()
    assert (changed.quantity, changed.updated_at, changed.created_at) == (7, RUN + timedelta(hours=1), line.created_at)
    for name in ("purchase_orders", "po_line_items", "invoices", "invoice_line_items", "reports", "invoiced_totals"):
        assert store.table(name).where(F.col("po_number").isin(new_po, old_po)).isEmpty()
    links = store.table("report_invoices")
    assert links.join(store.table("reports"), "report_id", "left_anti").isEmpty()
    assert links.join(store.table("invoices"), "invoice_number", "left_anti").isEmpty()


def test_a_deleted_po_can_be_stored_again(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store = RunStore(spark, sf_small, f"{scratch_dir}/store")
    batch.ingest_drop(store, t.sheet_rows, RUN)
    file = store.run_rows("ingest_outcomes").where("outcome = 'Ingested Purchase Order'").first()
    gone = spark.createDataFrame([(file.document_id,)], "po_number string")
    maintenance.maintain(store, gone, t.line_changes.limit(0), RUN + timedelta(hours=1))
    sent_again = t.sheet_rows.where(F.col("source_file") == file.source_file).withColumn("source_file", F.lit("/in/PurchaseOrder.xlsx"))
    batch.ingest_drop(store, sent_again, RUN + timedelta(hours=2))
    assert store.table("purchase_orders").where(F.col("po_number") == file.document_id).count() == 1


def test_the_maintenance_job_over_all_runs(spark, sf_small, scratch_dir):
    rows = queries.maintenance_after_runs(spark, sf_small, f"{scratch_dir}/store", RUN).collect()
    t = Tables(spark, sf_small)
    store = RunStore(spark, sf_small, f"{scratch_dir}/store")
    asked = {r.po_number for r in t.po_deletions.collect()}
    plain = RunStore(spark, sf_small, f"{scratch_dir}/plain")
    batch.ingest_drop(plain, t.sheet_rows, RUN)
    assert {r.po_number for r in rows if r.deleted} >= asked & {r.po_number for r in plain.table("purchase_orders").collect()}
    assert len({r.po_number for r in rows}) == len(rows)
    by_hand = reports.po_overview(
        store.table("purchase_orders"), store.table("po_line_items"), store.table("invoices"),
        matching.totals_to_store(store.table("invoice_line_items")),
    )
    totals = {r.po_number: r for r in by_hand.collect()}
    for r in rows:
        if not r.deleted:
            assert tuple(r)[2:] == tuple(totals[r.po_number][c] for c in maintenance.MAINTAINED[1:])
