"""Refused files that only bear another name or column layout are mended and stored."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from ledgermatch import queries
from ledgermatch.plans.recovery import recover_refused_files
from ledgermatch.plans.store import RunStore
from ledgermatch.schemas import INVOICE_HEADER as INV
from ledgermatch.schemas import PO_HEADER as PO
from tests.test_runs import SCHEMA

WHEN = datetime(2026, 7, 2)


def po(number, price="5.00"):
    return [number, "1", "A", "Widget", "2", price, "10.00"]


def invoice(number, of):
    return [number, of, "A", "Widget", "2", "5.00", "10.00"]


# Made-up drop files: name, header and one data row each.
SHEETS = {
    "order one.xlsx": (PO, po("P1")),
    "Invoice_waits.xlsx": (INV, invoice("I1", "P1")),
    "PurchaseOrder_b.xlsx": (["Note", " unit PRICE ", *PO[:5], "total amount\t"], ["n", "5.00", *po("P2")[:5], "10.00"]),
    "PurchaseOrder_copy.xlsx": (["Note", *PO], ["n", *po("P2")]),
    "PurchaseOrder_twice.xlsx": ([*PO, "po number"], [*po("P3"), "P3"]),
    "PurchaseOrder_short.xlsx": (PO[:6], po("P4")[:6]),
    "PurchaseOrder_both.xlsx": ([*PO, "Invoice Number", "Invoiced Qty"], [*po("P5"), "I5", "2"]),
    "PurchaseOrder_wrong.xlsx": (PO, po("P6", price="6.00")),
    "Invoice_orphan.xlsx": (INV, invoice("I9", "P9")),
    "PurchaseOrder_fine.xlsx": (PO, po("P7")),
    "again.xlsx": (PO, po("P7")),
}
SECOND = {
    "order one.xlsx": ("Invalid File Name", "purchase_order", "Ingested Purchase Order"),
    "Invoice_waits.xlsx": ("Failed to Ingest Invoice", "invoice", "Ingested Invoice"),
    "PurchaseOrder_b.xlsx": ("Unsupported Format", "purchase_order", "Ingested Purchase Order"),
    "PurchaseOrder_copy.xlsx": ("Unsupported Format", "purchase_order", "Failed to Ingest Purchase Order"),
    "PurchaseOrder_twice.xlsx": ("Unsupported Format", None, "Unsupported Format"),
    "PurchaseOrder_short.xlsx": ("Unsupported Format", None, "Unsupported Format"),
    "PurchaseOrder_both.xlsx": ("Unsupported Format", None, "Unsupported Format"),
    "PurchaseOrder_wrong.xlsx": ("Unsupported Format", "purchase_order", "Unsupported Format"),
    "Invoice_orphan.xlsx": ("Failed to Ingest Invoice", "invoice", "Failed to Ingest Invoice"),
    "again.xlsx": ("Invalid File Name", "purchase_order", "Failed to Ingest Purchase Order"),
}


def test_files_with_another_name_or_layout_are_recovered(spark, scratch_dir):
    rows = [(n, n, WHEN, 9, header, 1, cells, None) for n, (header, cells) in SHEETS.items()]
    rows += [("broken", "broken", WHEN, 9, None, None, None, "no zip"), ("empty", "empty", WHEN, 9, PO, None, None, None)]
    drop = spark.createDataFrame(rows, SCHEMA)
    store = RunStore(spark, f"{scratch_dir}/empty-base", f"{scratch_dir}/store")
    judged = {r.source_file: tuple(r)[1:] for r in recover_refused_files(store, drop, WHEN).collect()}
    assert judged == SECOND
    assert sorted(r.po_number for r in store.table("purchase_orders").collect()) == ["P1", "P2", "P7"]
    lines = {r.po_number: (r.item_code, r.quantity, str(r.unit_price)) for r in store.table("po_line_items").collect()}
    assert lines == dict.fromkeys(["P1", "P2", "P7"], ("A", 2, "5.00"))
    stored = {"order one.xlsx", "Invoice_waits.xlsx", "PurchaseOrder_b.xlsx", "PurchaseOrder_fine.xlsx"}
    assert {r.path for r in store.table("ingest_ledger").collect()} == stored

    repeated = recover_refused_files(store, drop, WHEN)
    assert repeated.count() == len(SECOND)
    later = recover_refused_files(store, drop.where(F.col("source_file").isin(*stored)), datetime(2026, 7, 3))
    assert later.count() == 0


def test_no_document_is_stored_twice(spark, sf_odd, scratch_dir):
    again = queries.recover_refused_files(spark, sf_odd, scratch_dir, WHEN)
    assert again.count() == again.select("source_file").distinct().count() > 0
    store = RunStore(spark, sf_odd, scratch_dir)
    for table, key in [("purchase_orders", "po_number"), ("invoices", "invoice_number"), ("ingest_ledger", "path")]:
        new = store.run_rows(table)
        assert new.count() == new.select(key).distinct().count()


def test_recovery_finishes_when_joins_shuffle(spark, no_broadcasts, sf_small, scratch_dir):
    judged = queries.recover_refused_files(spark, sf_small, scratch_dir, WHEN)
    assert judged.count() == judged.select("source_file").distinct().count() > 0
