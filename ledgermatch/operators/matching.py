"""Two-way matching of PO lines against invoiced totals.

Every function works on all POs at once; a report for one PO is a filter on the
result. ``po_number`` is part of every join key so that items never match across
POs.

Two semantics are offered:

* ``classic``: invoices are totalled per PO, item code **and description**, and
  PO lines are left-joined to those totals. An item billed under two descriptions
  yields two rows (and counts its ordered amount twice in the summary); items
  billed but not ordered do not appear; an uninvoiced line reads "Item not in PO".
* ``corrected``: totals per PO and item code, joined both ways, so that every
  ordered and invoiced amount counts once and each side's gaps are labelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch import schemas as S

RECONCILIATION_COLUMNS = [
    "po_number",
    "item_code",
    "ordered_qty",
    "invoiced_qty",
    "qty_variance",
    "ordered_price",
    "invoiced_price",
    "price_variance",
    "status",
]
SUMMARY_COLUMNS = ["po_number", "ordered_total", "invoiced_total", "total_variance", "mismatch_count"]


def invoiced_totals(invoice_lines: DataFrame) -> DataFrame:
    """Invoiced quantity and amount per PO, item code and description (exact text)."""
    return invoice_lines.groupBy("po_number", "item_code", "description").agg(
        F.sum("quantity").alias("invoiced_qty"),
        F.sum("total_price").alias("invoiced_total"),
    )


def added_up(totals: DataFrame) -> DataFrame:
    """Stored totals of several runs as one row per PO, item code and description."""
    return totals.groupBy("po_number", "item_code", "description").agg(
        F.sum("invoiced_qty").alias("invoiced_qty"),
        F.sum("invoiced_total").cast("decimal(20,2)").alias("invoiced_total"),
        F.sum("invoiced_lines").alias("invoiced_lines"),
    )


def totals_to_store(invoice_lines: DataFrame) -> DataFrame:
    """Invoiced totals with their number of lines, so that later lines' totals can be added."""
    return invoice_lines.groupBy("po_number", "item_code", "description").agg(
        F.sum("quantity").alias("invoiced_qty"),
        F.sum("total_price").alias("invoiced_total"),
        F.count(F.lit(1)).alias("invoiced_lines"),
    )


def invoiced_totals_corrected(invoice_lines: DataFrame) -> DataFrame:
    """Invoiced quantity, amount and invoice count per PO and item code."""
    return invoice_lines.groupBy("po_number", "item_code").agg(
        F.sum("quantity").alias("invoiced_qty"),
        F.sum("total_price").alias("invoiced_total"),
        F.countDistinct("invoice_number").alias("invoice_count"),
    )


def _status_classic(qty_variance: Column) -> Column:
    return (
        F.when(qty_variance.isNull(), F.lit(S.STATUS_NOT_IN_PO))
        .when(qty_variance < 0, F.lit(S.STATUS_UNDER))
        .when(qty_variance > 0, F.lit(S.STATUS_OVER))
        .otherwise(F.lit(S.STATUS_MATCHED))
    )


def reconciliation(po_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """PO lines left-joined to per-description invoiced totals (classic semantics)."""
    return reconcile_totals(po_lines, invoiced_totals(invoice_lines))


def reconcile_totals(po_lines: DataFrame, totals: DataFrame) -> DataFrame:
    """The classic reconciliation from invoiced totals that are at hand."""
    invoiced = totals.select("po_number", "item_code", "invoiced_qty", "invoiced_total")
    lines = po_lines.select(
        "po_number",
        "item_code",
        F.col("quantity").alias("ordered_qty"),
        F.col("total_price").alias("ordered_price"),
    )
    joined = lines.join(invoiced, ["po_number", "item_code"], "left")
    qty_variance = F.col("invoiced_qty") - F.col("ordered_qty")
    return joined.select(
        "po_number",
        "item_code",
        "ordered_qty",
        "invoiced_qty",
        qty_variance.alias("qty_variance"),
        "ordered_price",
        F.col("invoiced_total").alias("invoiced_price"),
        (F.col("invoiced_total") - F.col("ordered_price")).alias("price_variance"),
        _status_classic(qty_variance).alias("status"),
    )


def status_corrected(ordered: Column, invoiced: Column) -> Column:
    """The two-way status of an item, whose quantity is null on a side that lacks it."""
    return (
        F.when(invoiced.isNull(), F.lit(S.STATUS_NOT_INVOICED))
        .when(ordered.isNull(), F.lit(S.STATUS_NOT_IN_PO))
        .when(invoiced < ordered, F.lit(S.STATUS_UNDER))
        .when(invoiced > ordered, F.lit(S.STATUS_OVER))
        .otherwise(F.lit(S.STATUS_MATCHED))
    )


def reconciliation_corrected(po_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """PO lines and invoiced items matched both ways per PO and item code."""
    invoiced = invoiced_totals_corrected(invoice_lines).drop("invoice_count")
    lines = po_lines.select(
        "po_number",
        "item_code",
        F.col("quantity").alias("ordered_qty"),
        F.col("total_price").alias("ordered_price"),
    )
    joined = lines.join(invoiced, ["po_number", "item_code"], "full")
    qty_variance = F.col("invoiced_qty") - F.col("ordered_qty")
    status = status_corrected(F.col("ordered_qty"), F.col("invoiced_qty"))
    return joined.select(
        "po_number",
        "item_code",
        "ordered_qty",
        "invoiced_qty",
        qty_variance.alias("qty_variance"),
        "ordered_price",
        F.col("invoiced_total").alias("invoiced_price"),
        (F.col("invoiced_total") - F.col("ordered_price")).alias("price_variance"),
        status.alias("status"),
    )


def _summary(recon: DataFrame, mismatch: Column) -> DataFrame:
    ordered = F.coalesce(F.sum("ordered_price"), F.lit(0)).cast("decimal(20,2)")
    invoiced = F.coalesce(F.sum("invoiced_price"), F.lit(0)).cast("decimal(20,2)")
    return (
        recon.groupBy("po_number")
        .agg(ordered.alias("ordered_total"), invoiced.alias("invoiced_total"), F.count_if(mismatch).alias("mismatch_count"))
        .select(
            "po_number",
            "ordered_total",
            "invoiced_total",
            (F.col("invoiced_total") - F.col("ordered_total")).alias("total_variance"),
            "mismatch_count",
        )
    )


def po_summary(purchase_orders: DataFrame, po_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Per-PO totals over the classic reconciliation, for POs with at least one line.

    A quantity mismatch is a row whose invoiced quantity is missing or differs.
    """
    return summary_of(purchase_orders, reconciliation(po_lines, invoice_lines))


def summary_of(purchase_orders: DataFrame, recon: DataFrame) -> DataFrame:
    """``po_summary`` from a classic reconciliation."""
    mismatch = ~F.col("ordered_qty").eqNullSafe(F.col("invoiced_qty"))
    summary = _summary(recon, mismatch)
    return summary.join(purchase_orders.select("po_number"), "po_number", "left_semi").select(*SUMMARY_COLUMNS)


def po_summary_corrected(purchase_orders: DataFrame, po_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Per-PO totals over the two-way match, one row per stored PO (zeros when empty)."""
    recon = reconciliation_corrected(po_lines, invoice_lines)
    summary = _summary(recon, F.col("status") != F.lit(S.STATUS_MATCHED))
    pos = purchase_orders.select("po_number").distinct()
    zero = F.lit(0).cast("decimal(20,2)")
    return pos.join(summary, "po_number", "left").select(
        "po_number",
        F.coalesce("ordered_total", zero).alias("ordered_total"),
        F.coalesce("invoiced_total", zero).alias("invoiced_total"),
        F.coalesce("total_variance", F.lit(0).cast("decimal(21,2)")).alias("total_variance"),
        F.coalesce("mismatch_count", F.lit(0).cast("bigint")).alias("mismatch_count"),
    )


def _invoiced_keys(invoice_lines: DataFrame) -> DataFrame:
    # Collapse to distinct keys before the anti join: the map-side combine keeps a
    # PO billed on thousands of invoices from shuffling every line.
    return invoice_lines.select("po_number", "item_code").distinct()


def items_not_in_po(po_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Invoice lines whose item code is not on their own PO (not aggregated)."""
    ordered = po_lines.select("po_number", "item_code").distinct()
    return invoice_lines.join(ordered, ["po_number", "item_code"], "left_anti").select(
        "po_number", "invoice_number", "item_code", "description", "quantity", "unit_price", "total_price"
    )


def po_lines_without_invoice(po_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """PO lines whose item never appears on an invoice of that PO (zero quantity counts)."""
    return po_lines.join(_invoiced_keys(invoice_lines), ["po_number", "item_code"], "left_anti").select(
        "po_number",
        "item_code",
        "description",
        F.col("quantity").alias("ordered_qty"),
        "unit_price",
        "total_price",
    )


def invoice_lines_with_po(invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each invoice line with its header's PO number, flagging lines that disagree."""
    headers = invoices.select("invoice_number", F.col("po_number").alias("header_po"))
    return invoice_lines.join(headers, "invoice_number", "inner").select(
        "line_id",
        "invoice_number",
        F.col("header_po").alias("po_number"),
        F.coalesce(F.col("po_number") == F.col("header_po"), F.lit(False)).alias("po_matches"),
    )


# DuckDB statements that state the same results independently of the plans above.
INVOICED_TOTALS_SQL = """
SELECT po_number, item_code, description,
       CAST(sum(quantity) AS BIGINT) AS invoiced_qty,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS invoiced_total
FROM invoice_line_items
GROUP BY po_number, item_code, description
"""

INVOICED_TOTALS_CORRECTED_SQL = """
SELECT po_number, item_code,
       CAST(sum(quantity) AS BIGINT) AS invoiced_qty,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS invoiced_total,
       count(DISTINCT invoice_number) AS invoice_count
FROM invoice_line_items
GROUP BY po_number, item_code
"""

RECONCILIATION_SQL = """
WITH t AS (
  SELECT po_number, item_code, description, sum(quantity) AS q, sum(total_price) AS amt
  FROM invoice_line_items GROUP BY po_number, item_code, description
)
SELECT p.po_number, p.item_code, p.quantity AS ordered_qty,
       CAST(t.q AS BIGINT) AS invoiced_qty,
       CAST(t.q - p.quantity AS BIGINT) AS qty_variance,
       p.total_price AS ordered_price,
       CAST(t.amt AS DECIMAL(20,2)) AS invoiced_price,
       CAST(t.amt - p.total_price AS DECIMAL(21,2)) AS price_variance,
       CASE WHEN t.q IS NULL THEN 'Item not in PO'
            WHEN t.q < p.quantity THEN 'Under-Invoiced'
            WHEN t.q > p.quantity THEN 'Over-Invoiced'
            ELSE 'Fully Matched' END AS status
FROM po_line_items p
LEFT JOIN t ON t.po_number = p.po_number AND t.item_code = p.item_code
"""

RECONCILIATION_CORRECTED_SQL = """
WITH t AS (
  SELECT po_number, item_code, sum(quantity) AS q, sum(total_price) AS amt
  FROM invoice_line_items GROUP BY po_number, item_code
)
SELECT coalesce(p.po_number, t.po_number) AS po_number,
       coalesce(p.item_code, t.item_code) AS item_code,
       p.quantity AS ordered_qty,
       CAST(t.q AS BIGINT) AS invoiced_qty,
       CAST(t.q - p.quantity AS BIGINT) AS qty_variance,
       p.total_price AS ordered_price,
       CAST(t.amt AS DECIMAL(20,2)) AS invoiced_price,
       CAST(t.amt - p.total_price AS DECIMAL(21,2)) AS price_variance,
       CASE WHEN t.q IS NULL THEN 'Not Invoiced'
            WHEN p.quantity IS NULL THEN 'Item not in PO'
            WHEN t.q < p.quantity THEN 'Under-Invoiced'
            WHEN t.q > p.quantity THEN 'Over-Invoiced'
            ELSE 'Fully Matched' END AS status
FROM po_line_items p
FULL JOIN t ON t.po_number = p.po_number AND t.item_code = p.item_code
"""

PO_SUMMARY_SQL = f"""
WITH r AS ({RECONCILIATION_SQL})
SELECT po_number,
       CAST(sum(ordered_price) AS DECIMAL(20,2)) AS ordered_total,
       CAST(coalesce(sum(invoiced_price), 0) AS DECIMAL(20,2)) AS invoiced_total,
       CAST(coalesce(sum(invoiced_price), 0) - sum(ordered_price) AS DECIMAL(21,2)) AS total_variance,
       count(*) FILTER (WHERE invoiced_qty IS NULL OR invoiced_qty <> ordered_qty) AS mismatch_count
FROM r
WHERE po_number IN (SELECT po_number FROM purchase_orders)
GROUP BY po_number
"""

PO_SUMMARY_CORRECTED_SQL = """
SELECT o.po_number,
       CAST(coalesce((SELECT sum(total_price) FROM po_line_items l WHERE l.po_number = o.po_number), 0)
            AS DECIMAL(20,2)) AS ordered_total,
       CAST(coalesce((SELECT sum(total_price) FROM invoice_line_items i WHERE i.po_number = o.po_number), 0)
            AS DECIMAL(20,2)) AS invoiced_total,
       CAST(coalesce((SELECT sum(total_price) FROM invoice_line_items i WHERE i.po_number = o.po_number), 0)
            - coalesce((SELECT sum(total_price) FROM po_line_items l WHERE l.po_number = o.po_number), 0)
            AS DECIMAL(21,2)) AS total_variance,
       (SELECT count(*) FROM (
          SELECT item_code FROM po_line_items l WHERE l.po_number = o.po_number
          UNION
          SELECT item_code FROM invoice_line_items i WHERE i.po_number = o.po_number) k
        WHERE NOT EXISTS (
          SELECT 1 FROM po_line_items l WHERE l.po_number = o.po_number AND l.item_code = k.item_code
            AND l.quantity = (SELECT sum(quantity) FROM invoice_line_items i
                              WHERE i.po_number = o.po_number AND i.item_code = k.item_code))
       ) AS mismatch_count
FROM purchase_orders o
"""

ITEMS_NOT_IN_PO_SQL = """
SELECT i.po_number, i.invoice_number, i.item_code, i.description, i.quantity, i.unit_price, i.total_price
FROM invoice_line_items i
WHERE NOT EXISTS (SELECT 1 FROM po_line_items p WHERE p.po_number = i.po_number AND p.item_code = i.item_code)
"""

PO_LINES_WITHOUT_INVOICE_SQL = """
SELECT p.po_number, p.item_code, p.description, p.quantity AS ordered_qty, p.unit_price, p.total_price
FROM po_line_items p
WHERE NOT EXISTS (SELECT 1 FROM invoice_line_items i WHERE i.po_number = p.po_number AND i.item_code = p.item_code)
"""

INVOICE_LINES_WITH_PO_SQL = """
SELECT l.line_id, l.invoice_number, h.po_number, coalesce(l.po_number = h.po_number, false) AS po_matches
FROM invoice_line_items l JOIN invoices h ON h.invoice_number = l.invoice_number
"""
