"""Document checks against row-by-row DuckDB statements, and hand-built edge cases."""

from __future__ import annotations

import pytest

from ledgermatch import queries
from ledgermatch.operators import validation as V
from tests.oracle import assert_matches_sql

CASES = [
    ("empty_documents", queries.empty_documents, V.EMPTY_DOCUMENTS_SQL),
    ("file_name_check", queries.file_name_check, V.FILE_NAME_CHECK_SQL),
    ("header_kind", queries.header_kind, V.HEADER_KIND_SQL),
    ("constant_document_ids", queries.constant_document_ids, V.CONSTANT_DOCUMENT_IDS_SQL),
    ("po_line_sequence", queries.po_line_sequence, V.PO_LINE_SEQUENCE_SQL),
    ("unique_item_codes", queries.unique_item_codes, V.UNIQUE_ITEM_CODES_SQL),
    ("whole_quantities", queries.whole_quantities, V.WHOLE_QUANTITIES_SQL),
    ("two_decimal_amounts", queries.two_decimal_amounts, V.TWO_DECIMAL_AMOUNTS_SQL),
    ("line_arithmetic", queries.line_arithmetic, V.LINE_ARITHMETIC_SQL),
    ("po_gate", queries.po_gate, V.PO_GATE_SQL),
    ("invoice_gate", queries.invoice_gate, V.INVOICE_GATE_SQL),
    ("float_arithmetic_verdicts", queries.float_arithmetic_verdicts, V.FLOAT_ARITHMETIC_VERDICTS_SQL),
    ("constraint_violations", queries.constraint_violations, V.CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_small, name, job, sql):
    assert_matches_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, sf_odd, name, job, sql):
    assert_matches_sql(job(spark, sf_odd), sf_odd, sql)


PO = ["PO Number", "PO Line", "Item Code", "Description", "Ordered Qty", "Unit Price", "Total Amount"]
INV = ["Invoice Number", "PO Number", "Item Code", "Description", "Invoiced Qty", "Unit Price", "Total Amount"]


def _sheets(spark, files):
    """Staged rows for small hand-built documents: {file_name: (header, [cells, ...])}."""
    from datetime import datetime

    rows = []
    for name, (header, lines) in files.items():
        path = f"/drop/{name}"
        if not lines:
            rows.append((path, name, datetime(2026, 7, 1), 100, header, None, None, None))
        for i, cells in enumerate(lines, start=1):
            rows.append((path, name, datetime(2026, 7, 1), 100, header, i, cells, None))
    schema = (
        "source_file string, file_name string, modification_time timestamp_ntz, file_length bigint, "
        "header array<string>, row_idx int, cells array<string>, read_error string"
    )
    return spark.createDataFrame(rows, schema)


def _verdict(spark, files):
    return {r.source_file.split("/")[-1]: r for r in V.with_gates(V.judge_files(_sheets(spark, files))).collect()}


def test_rule_edge_cases(spark):
    ok = [["PO-1", "1", "A", "a", "3", "1.10", "3.30"], ["PO-1", "2.0", "B", "b", "2.0", "0", "0"]]
    v = _verdict(
        spark,
        {
            "PurchaseOrder_ok.xlsx": (PO, ok),
            "PurchaseOrder_seq.xlsx": (PO, [["PO-1", "2", "A", "a", "1", "1", "1"], ["PO-1", "3", "B", "b", "1", "1", "1"]]),
            "PurchaseOrder_dup_blank.xlsx": (PO, [["PO-1", "1", None, "a", "1", "1", "1"], ["PO-1", "2", None, "b", "1", "1", "1"]]),
            "PurchaseOrder_one_blank.xlsx": (PO, [["PO-1", "1", None, "a", "1", "1", "1"], ["PO-1", "2", "B", "b", "1", "1", "1"]]),
            "PurchaseOrder_ten.xlsx": (PO, [["PO-1", "1", "A", "a", "ten", "1", "1"]]),
            "PurchaseOrder_frac.xlsx": (PO, [["PO-1", "1", "A", "a", "1.5", "2", "3"]]),
            "PurchaseOrder_3dp.xlsx": (PO, [["PO-1", "1", "A", "a", "2", "1.005", "2.01"]]),
            "PurchaseOrder_sum.xlsx": (PO, [["PO-1", "1", "A", "a", "1", "2.00", "3.00"]]),
            "PurchaseOrder_ids.xlsx": (PO, [["PO-1", "1", "A", "a", "1", "1", "1"], ["PO-1 ", "2", "B", "b", "1", "1", "1"]]),
            "Invoice_short.xlsx": (INV, [["INV-1", "PO-1", "A", "a", "1"]]),
            "Invoice_empty.xlsx": (INV, []),
            "notes.xlsx": (["Date", "Amount"], [["x", "1"]]),
        },
    )
    assert v["PurchaseOrder_ok.xlsx"].passes and v["PurchaseOrder_ok.xlsx"].float_ok is False
    assert v["PurchaseOrder_seq.xlsx"].failed == ["line_sequence"]
    assert v["PurchaseOrder_dup_blank.xlsx"].failed == ["unique_items"]
    assert v["PurchaseOrder_one_blank.xlsx"].passes and v["PurchaseOrder_one_blank.xlsx"].blank_item_code
    assert v["PurchaseOrder_ten.xlsx"].failed == ["whole_quantity", "arithmetic"]
    assert v["PurchaseOrder_frac.xlsx"].failed == ["whole_quantity"]
    assert v["PurchaseOrder_3dp.xlsx"].failed == ["two_decimals"]
    assert v["PurchaseOrder_sum.xlsx"].failed == ["arithmetic"]
    assert v["PurchaseOrder_ids.xlsx"].failed == ["constant_id"]
    assert v["Invoice_short.xlsx"].failed == ["two_decimals", "arithmetic"]
    assert v["Invoice_empty.xlsx"].data_rows == 0 and v["Invoice_empty.xlsx"].failed is None
    assert v["notes.xlsx"].kind is None


def test_float_arithmetic_option_rejects_inexact_binary_totals(spark):
    files = V.judge_files(_sheets(spark, {"PurchaseOrder_f.xlsx": (PO, [["PO-1", "1", "A", "a", "3", "1.10", "3.30"]])}))
    exact = V.with_gates(files).first()
    floating = V.with_gates(files, arithmetic="float").first()
    assert exact.passes and floating.failed == ["arithmetic"]
