"""The raw-data sheets of a PO report, for all POs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.ranking import position_within
from ledgermatch.operators import matching

# PO lines are numbered in blocks of this many line numbers, so a blanket order
# with very many lines is ranked by many tasks rather than one.
LINE_BLOCK = 1024


def raw_po_lines(po_lines: DataFrame) -> DataFrame:
    """Every PO line with ``position``, its 1-based rank by line number within the PO."""
    lines = po_lines.select(
        "po_number",
        "po_line",
        "item_code",
        "description",
        F.col("quantity").alias("ordered_qty"),
        "unit_price",
        "total_price",
    )
    return position_within(
        lines, ["po_number"], [F.floor(F.col("po_line") / LINE_BLOCK)], ["po_line", "item_code"]
    )


def raw_invoice_lines(invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every invoice line under its invoice's PO, ranked by invoice number then item code.

    Both sort keys compare by code point, so ``INV-10`` precedes ``INV-2``.
    """
    headers = invoices.select("invoice_number", "po_number")
    return ranked_invoice_lines(invoice_lines.drop("po_number").join(headers, "invoice_number", "inner"))


def ranked_invoice_lines(invoice_lines: DataFrame) -> DataFrame:
    """``raw_invoice_lines`` for lines that already carry their invoice's PO."""
    lines = invoice_lines.select(
        "po_number",
        "item_code",
        "description",
        F.col("quantity").alias("invoiced_qty"),
        "unit_price",
        "total_price",
        "invoice_number",
    )
    return position_within(lines, ["po_number"], ["invoice_number"], ["item_code", "description"])


def po_overview(
    purchase_orders: DataFrame, po_lines: DataFrame, invoices: DataFrame, totals: DataFrame
) -> DataFrame:
    """Every PO's summary (zero without PO lines), its invoices and its rows in both exception lists.

    ``totals`` are the invoiced totals with their numbers of lines, so no invoice line is read.
    """

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("po_number").agg(F.count(F.lit(1)).alias(name))

    ordered = po_lines.select("po_number", "item_code").distinct()
    unordered = totals.join(ordered, ["po_number", "item_code"], "left_anti").groupBy("po_number")
    overview = purchase_orders.select("po_number").distinct()
    for part in (
        matching.summary_of(purchase_orders, matching.reconcile_totals(po_lines, totals)),
        counted(invoices, "invoices"),
        unordered.agg(F.sum("invoiced_lines").alias("unordered_lines")),
        counted(matching.po_lines_without_invoice(po_lines, totals), "uninvoiced_lines"),
    ):
        overview = overview.join(part, "po_number", "left")
    return overview.fillna(0)


RAW_PO_LINES_SQL = """
SELECT po_number, po_line, item_code, description, quantity AS ordered_qty, unit_price, total_price,
       CAST(row_number() OVER (PARTITION BY po_number ORDER BY po_line) AS INTEGER) AS position
FROM po_line_items
"""

RAW_INVOICE_LINES_SQL = """
SELECT h.po_number, l.item_code, l.description, l.quantity AS invoiced_qty, l.unit_price, l.total_price,
       l.invoice_number,
       CAST(row_number() OVER (PARTITION BY h.po_number ORDER BY l.invoice_number, l.item_code) AS INTEGER)
         AS position
FROM invoice_line_items l JOIN invoices h ON h.invoice_number = l.invoice_number
"""
