"""Deletes, line changes and audits on small hand-built tables with odd rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgermatch import schemas as S
from ledgermatch.operators import integrity, maintenance

T0 = datetime(2026, 1, 1)
D = Decimal


def _tables(spark):
    pos = spark.createDataFrame([("PO-1", T0), ("PO-2", T0), ("PO-3", T0)], S.PURCHASE_ORDERS)
    lines = spark.createDataFrame(
        [
            (1, "PO-1", 1, "A", "a", 2, D("1.50"), D("3.00"), T0, T0),
            (2, "PO-1", 2, "B", "b", 1, D("2.00"), D("2.00"), T0, T0),
            (3, "PO-2", 1, "A", "a", 3, D("1.00"), D("3.00"), T0, T0),
        ],
        S.PO_LINE_ITEMS,
    )
    invoices = spark.createDataFrame([("INV-1", "PO-1", T0), ("INV-2", "PO-2", T0)], S.INVOICES)
    inv_lines = spark.createDataFrame(
        [
            (10, "INV-1", "PO-1", "A", "a", 2, D("1.50"), D("3.00"), T0, T0),
            (11, "INV-2", "PO-2", "A", "a", 3, D("1.00"), D("3.00"), T0, T0),
        ],
        S.INVOICE_LINE_ITEMS,
    )
    reports = spark.createDataFrame([(100, "PO-1", T0), (101, "PO-2", T0)], S.REPORTS)
    links = spark.createDataFrame([(1000, 100, "INV-1"), (1001, 101, "INV-2"), (1002, 101, "INV-1")], S.REPORT_INVOICES)
    return {
        "purchase_orders": pos,
        "po_line_items": lines,
        "invoices": invoices,
        "invoice_line_items": inv_lines,
        "reports": reports,
        "report_invoices": links,
    }


def test_cascade_delete_leaves_no_dangling_reference(spark):
    tables = _tables(spark)
    # Repeated and unknown requests.
    requests = spark.createDataFrame(
        [("PO-1", T0), ("PO-1", datetime(2026, 2, 1)), ("PO-404", T0)], "po_number string, requested_at timestamp_ntz"
    )
    removed, kept = maintenance.cascade_delete(tables, requests)
    got = sorted((r.table_name, r.row_key) for r in removed.collect())
    assert got == [
        ("invoice_line_items", "10"),
        ("invoices", "INV-1"),
        ("po_line_items", "1"),
        ("po_line_items", "2"),
        ("purchase_orders", "PO-1"),
        ("report_invoices", "1000"),
        ("report_invoices", "1002"),
        ("reports", "100"),
    ]
    audit_rows = integrity.stored_constraint_audit(*[kept[n] for n in S.STORED_TABLES]).collect()
    assert audit_rows == []


def test_line_changes_latest_wins_ties_cancel_and_arithmetic_guards(spark):
    tables = _tables(spark)
    changes = spark.createDataFrame(
        [
            (1, 4, D("1.50"), D("6.00"), datetime(2026, 3, 1)),
            (1, 5, D("1.50"), D("7.50"), datetime(2026, 2, 1)),
            (1, 4, D("1.50"), D("6.00"), datetime(2026, 3, 1)),  # exact repeat counts once
            (2, 2, D("2.00"), D("4.00"), datetime(2026, 3, 1)),
            (2, 3, D("2.00"), D("6.00"), datetime(2026, 3, 1)),  # different request, same time: none applies
            (3, 2, D("1.00"), D("9.99"), datetime(2026, 3, 1)),  # breaks the arithmetic rule
            (99, 1, D("1.00"), D("1.00"), datetime(2026, 3, 1)),  # unknown line
        ],
        "line_id bigint, quantity int, unit_price decimal(10,2), total_price decimal(10,2), requested_at timestamp_ntz",
    )
    run_ts = datetime(2026, 7, 9, 6)
    result, lines = maintenance.apply_line_changes(tables["po_line_items"], changes, run_ts)
    got = {r.line_id: tuple(r)[1:] for r in result.collect()}
    assert got == {
        1: (4, D("1.50"), D("6.00"), run_ts, True),
        2: (1, D("2.00"), D("2.00"), T0, False),
        3: (3, D("1.00"), D("3.00"), T0, False),
    }
    updated = {r.line_id: r for r in lines.collect()}
    assert updated[1].quantity == 4 and updated[1].created_at == T0 and updated[2].updated_at == T0


def test_constraint_audit_finds_each_rule(spark):
    tables = _tables(spark)
    bad_lines = tables["po_line_items"].unionByName(
        spark.createDataFrame(
            [
                (2, "PO-1", 1, "C", "c", 1, D("1.00"), D("2.00"), T0, T0),  # repeated key, line and wrong total
                (4, "PO-9", 1, "A", None, 1, D("1.00"), D("1.00"), T0, T0),  # no parent, null description
            ],
            S.PO_LINE_ITEMS,
        )
    )
    tables["po_line_items"] = bad_lines
    tables["invoice_line_items"] = tables["invoice_line_items"].withColumn(
        "po_number", F.when(F.col("line_id") == 11, F.lit("PO-1")).otherwise(F.col("po_number"))
    )
    rows = {(r.table_name, r.rule, r.row_key) for r in integrity.stored_constraint_audit(*[tables[n] for n in S.STORED_TABLES]).collect()}
    assert ("po_line_items", "duplicate_key", "2") in rows
    assert ("po_line_items", "duplicate_line", "1") in rows
    assert ("po_line_items", "arithmetic", "2") in rows
    assert ("po_line_items", "missing_parent", "4") in rows
    assert ("po_line_items", "null_value", "4") in rows
    assert ("invoice_line_items", "po_mismatch", "11") in rows
    assert ("invoice_line_items", "missing_parent", "11") not in rows


def test_deletion_job_writes_tables_without_dangling_rows(spark, sf_small, scratch_dir):
    from ledgermatch import queries
    from ledgermatch.sources.tables import Tables

    out = f"{scratch_dir}/after"
    removed = queries.apply_po_deletions(spark, sf_small, out_dir=out)
    assert removed.count() > 0
    after = Tables(spark, out)
    assert integrity.stored_constraint_audit(*[after[n] for n in S.STORED_TABLES]).count() == 0
    before = Tables(spark, sf_small)
    for name in S.STORED_TABLES:
        gone = removed.where(F.col("table_name") == name).count()
        assert before[name].count() - after[name].count() == gone


def test_line_changes_match_a_plain_python_reading(spark, sf_odd, scratch_dir):
    import pyarrow.parquet as pq

    from ledgermatch import queries

    run_ts = datetime(2026, 7, 9, 6)
    got = {r.line_id: tuple(r)[1:] for r in queries.apply_line_changes(spark, sf_odd, f"{scratch_dir}/o", run_ts).collect()}
    lines = {r["line_id"]: r for r in pq.read_table(f"{sf_odd}/po_line_items.parquet").to_pylist()}
    requests = {}
    for r in pq.read_table(f"{sf_odd}/line_changes.parquet").to_pylist():
        requests.setdefault(r["line_id"], set()).add((r["requested_at"], r["quantity"], r["unit_price"], r["total_price"]))
    want = {}
    for line_id, reqs in requests.items():
        if line_id not in lines:
            continue
        old = lines[line_id]
        latest = max(t for t, *_ in reqs)
        at_latest = [x for x in reqs if x[0] == latest]
        ok = False
        if len(at_latest) == 1:
            _, q, u, t = at_latest[0]
            ok = q is not None and u is not None and t is not None and q * u == t
        if ok:
            want[line_id] = (q, u, t, run_ts, True)
        else:
            want[line_id] = (old["quantity"], old["unit_price"], old["total_price"], old["updated_at"], False)
    assert got == want
