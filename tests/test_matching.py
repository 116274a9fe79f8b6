"""Matching jobs against independent DuckDB statements, plus the hand-checked golden report."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgermatch import queries
from ledgermatch.operators import matching, reports
from tests.oracle import assert_matches_sql

CASES = [
    ("invoiced_totals", queries.invoiced_totals, matching.INVOICED_TOTALS_SQL),
    ("invoiced_totals_corrected", queries.invoiced_totals_corrected, matching.INVOICED_TOTALS_CORRECTED_SQL),
    ("reconciliation", queries.reconciliation, matching.RECONCILIATION_SQL),
    ("reconciliation_corrected", queries.reconciliation_corrected, matching.RECONCILIATION_CORRECTED_SQL),
    ("po_summary", queries.po_summary, matching.PO_SUMMARY_SQL),
    ("po_summary_corrected", queries.po_summary_corrected, matching.PO_SUMMARY_CORRECTED_SQL),
    ("items_not_in_po", queries.items_not_in_po, matching.ITEMS_NOT_IN_PO_SQL),
    ("po_lines_without_invoice", queries.po_lines_without_invoice, matching.PO_LINES_WITHOUT_INVOICE_SQL),
    ("invoice_lines_with_po", queries.invoice_lines_with_po, matching.INVOICE_LINES_WITH_PO_SQL),
    ("raw_po_lines", queries.raw_po_lines, reports.RAW_PO_LINES_SQL),
    ("raw_invoice_lines", queries.raw_invoice_lines, reports.RAW_INVOICE_LINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_small, name, job, sql):
    assert assert_matches_sql(job(spark, sf_small), sf_small, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, sf_odd, name, job, sql):
    assert_matches_sql(job(spark, sf_odd), sf_odd, sql)


MONEY = "decimal(10,2)"


def _golden(spark):
    po = spark.createDataFrame(
        [
            ("PO-1001", 1, "A-100", "Widget", 10, "5.00", "50.00"),
            ("PO-1001", 2, "B-200", "Gadget", 4, "12.50", "50.00"),
            ("PO-1001", 3, "C-300", "Bolt", 20, "0.25", "5.00"),
            ("PO-1001", 4, "D-400", "Panel", 2, "100.00", "200.00"),
            ("PO-1001", 5, "E-500", "Cable", 6, "3.00", "18.00"),
            ("PO-1001", 6, "F-600", "Valve", 1, "40.00", "40.00"),
            ("PO-1002", 1, "Z-900", "Freight", 1, "15.00", "15.00"),
        ],
        "po_number string, po_line int, item_code string, description string, quantity int, up string, tp string",
    ).selectExpr("*", f"cast(up as {MONEY}) unit_price", f"cast(tp as {MONEY}) total_price").drop("up", "tp")
    inv = spark.createDataFrame(
        [
            ("INV-1", "PO-1001", "A-100", "Widget", 6, "5.00", "30.00"),
            ("INV-1", "PO-1001", "B-200", "Gadget", 3, "12.50", "37.50"),
            ("INV-1", "PO-1001", "C-300", "Bolt", 24, "0.25", "6.00"),
            ("INV-1", "PO-1001", "E-500", "Cable", 3, "3.00", "9.00"),
            ("INV-2", "PO-1001", "A-100", "Widget", 4, "5.00", "20.00"),
            ("INV-2", "PO-1001", "E-500", "Cable 2m", 3, "3.00", "9.00"),
            ("INV-2", "PO-1001", "F-600", "Valve", 1, "42.00", "42.00"),
            ("INV-2", "PO-1001", "Z-900", "Freight", 1, "15.00", "15.00"),
        ],
        "invoice_number string, po_number string, item_code string, description string, quantity int, "
        "up string, tp string",
    ).selectExpr("*", f"cast(up as {MONEY}) unit_price", f"cast(tp as {MONEY}) total_price").drop("up", "tp")
    pos = spark.createDataFrame([("PO-1001",), ("PO-1002",)], "po_number string")
    return pos, po, inv


def test_golden_reconciliation_classic(spark):
    _, po, inv = _golden(spark)
    rows = sorted(tuple(r) for r in matching.reconciliation(po, inv).collect())
    d = Decimal
    assert rows == [
        ("PO-1001", "A-100", 10, 10, 0, d("50.00"), d("50.00"), d("0.00"), "Fully Matched"),
        ("PO-1001", "B-200", 4, 3, -1, d("50.00"), d("37.50"), d("-12.50"), "Under-Invoiced"),
        ("PO-1001", "C-300", 20, 24, 4, d("5.00"), d("6.00"), d("1.00"), "Over-Invoiced"),
        ("PO-1001", "D-400", 2, None, None, d("200.00"), None, None, "Item not in PO"),
        ("PO-1001", "E-500", 6, 3, -3, d("18.00"), d("9.00"), d("-9.00"), "Under-Invoiced"),
        ("PO-1001", "E-500", 6, 3, -3, d("18.00"), d("9.00"), d("-9.00"), "Under-Invoiced"),
        ("PO-1001", "F-600", 1, 1, 0, d("40.00"), d("42.00"), d("2.00"), "Fully Matched"),
        ("PO-1002", "Z-900", 1, None, None, d("15.00"), None, None, "Item not in PO"),
    ]


def test_golden_summaries(spark):
    pos, po, inv = _golden(spark)
    ref = {r.po_number: tuple(r)[1:] for r in matching.po_summary(pos, po, inv).collect()}
    d = Decimal
    assert ref["PO-1001"] == (d("381.00"), d("153.50"), d("-227.50"), 5)
    assert ref["PO-1002"] == (d("15.00"), d("0.00"), d("-15.00"), 1)
    cor = {r.po_number: tuple(r)[1:] for r in matching.po_summary_corrected(pos, po, inv).collect()}
    assert cor["PO-1001"] == (d("363.00"), d("168.50"), d("-194.50"), 4)
    assert cor["PO-1002"] == (d("15.00"), d("0.00"), d("-15.00"), 1)


def test_golden_corrected_labels(spark):
    _, po, inv = _golden(spark)
    rows = {(r.po_number, r.item_code): r.status for r in matching.reconciliation_corrected(po, inv).collect()}
    assert rows[("PO-1001", "E-500")] == "Fully Matched"
    assert rows[("PO-1001", "D-400")] == "Not Invoiced"
    assert rows[("PO-1002", "Z-900")] == "Not Invoiced"
    assert rows[("PO-1001", "Z-900")] == "Item not in PO"
    assert len(rows) == 8


def test_golden_exceptions(spark):
    _, po, inv = _golden(spark)
    assert [(r.invoice_number, r.item_code) for r in matching.items_not_in_po(po, inv).collect()] == [("INV-2", "Z-900")]
    assert sorted((r.po_number, r.item_code) for r in matching.po_lines_without_invoice(po, inv).collect()) == [
        ("PO-1001", "D-400"),
        ("PO-1002", "Z-900"),
    ]
