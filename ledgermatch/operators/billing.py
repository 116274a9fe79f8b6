"""Invoices against the terms of their POs: what can be paid, and where prices drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THIRTY_DAYS = 30 * 86_400 * 1_000_000


def invoice_payment_check(invoices: DataFrame, invoice_lines: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Per invoice, its total, whether it can be paid, and what holds it back.

    An item's billed quantity runs up over the PO's invoices in order of storage, held
    ones included, so the invoice that first exceeds the order is the one held. The
    running sum is per PO and item, which spreads a large PO over its items.
    """
    ordered = po_lines.select(
        "po_number", "item_code", F.col("quantity").alias("ordered"), F.col("unit_price").alias("agreed")
    )
    dated = invoices.select("invoice_number", "po_number", F.col("created_at").alias("stored_at"))
    lines = invoice_lines.select("invoice_number", "item_code", "quantity", "unit_price", "total_price")
    so_far = Window.partitionBy("po_number", "item_code").orderBy("stored_at", "invoice_number")
    judged = (
        lines.join(dated, "invoice_number")
        .withColumn("billed", F.sum("quantity").over(so_far))
        .join(ordered, ["po_number", "item_code"], "left")
        .groupBy("invoice_number")
        .agg(
            F.sum("total_price").alias("total"),
            F.bool_or(F.col("ordered").isNull()).alias("not_ordered"),
            F.bool_or(F.col("unit_price") != F.col("agreed")).alias("price"),
            F.bool_or(F.col("billed") > F.col("ordered")).alias("quantity"),
        )
    )
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in ("not_ordered", "price", "quantity")]))
    return invoices.join(judged, "invoice_number", "left").select(
        "invoice_number",
        "po_number",
        F.coalesce("total", F.lit(0)).cast("decimal(20,2)").alias("invoice_total"),
        (F.size(reasons) == 0).alias("payable"),
        reasons.alias("reasons"),
    )


def invoice_price_drift(invoice_lines: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Per item, how far billed unit prices lie from the PO's, and how fast that gap grows in 30 days."""
    agreed = po_lines.where("unit_price <> 0").select("po_number", "item_code", F.col("unit_price").alias("agreed"))
    periods = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'2025-01-01 00:00:00', created_at)") / THIRTY_DAYS
    gap = F.col("unit_price").cast("double") / F.col("agreed").cast("double") - 1
    slope = F.regr_slope(gap, periods)
    return (
        invoice_lines.join(agreed, ["po_number", "item_code"])
        .groupBy("item_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.try_divide((F.sum("unit_price") - F.sum("agreed")).cast("double"), F.sum("agreed").cast("double")).alias("drift"),
            F.when(F.abs(slope) < 1e-9, F.lit(0.0)).otherwise(slope).alias("trend"),
        )
    )


INVOICE_PAYMENT_CHECK_SQL = """
WITH l AS (
  SELECT i.invoice_number, p.quantity AS ordered, l.unit_price <> p.unit_price AS price, l.total_price,
         (SELECT sum(l2.quantity) FROM invoice_line_items l2 JOIN invoices i2 USING (invoice_number)
          WHERE i2.po_number = i.po_number AND l2.item_code = l.item_code
            AND (i2.created_at, i2.invoice_number) <= (i.created_at, i.invoice_number)) AS billed
  FROM invoices i JOIN invoice_line_items l USING (invoice_number)
  LEFT JOIN po_line_items p ON p.po_number = i.po_number AND p.item_code = l.item_code
), g AS (
  SELECT invoice_number, sum(total_price) AS total, bool_or(ordered IS NULL) AS no, bool_or(price) AS price,
         bool_or(billed > ordered) AS quantity FROM l GROUP BY ALL
), r AS (
  SELECT i.invoice_number, i.po_number, CAST(coalesce(total, 0) AS DECIMAL(20,2)) AS invoice_total,
         list_filter([CASE WHEN no THEN 'not_ordered' END, CASE WHEN price THEN 'price' END,
                      CASE WHEN quantity THEN 'quantity' END], lambda x: x IS NOT NULL) AS reasons
  FROM invoices i LEFT JOIN g USING (invoice_number)
)
SELECT invoice_number, po_number, invoice_total, len(reasons) = 0 AS payable, reasons FROM r
"""

INVOICE_PRICE_DRIFT_SQL = """
WITH p AS (
  SELECT l.item_code, l.unit_price AS u, o.unit_price AS a, CAST(l.unit_price AS DOUBLE) / o.unit_price - 1 AS gap,
         epoch_us(l.created_at) / (30 * 86400 * 1e6) - 670 AS x
  FROM invoice_line_items l JOIN po_line_items o USING (po_number, item_code) WHERE o.unit_price <> 0
), g AS (
  SELECT item_code, count(*) AS lines, CAST(sum(u) - sum(a) AS DOUBLE) / nullif(CAST(sum(a) AS DOUBLE), 0) AS drift,
         CASE WHEN min(x) < max(x) THEN regr_slope(gap, x) END AS slope FROM p GROUP BY item_code
)
SELECT item_code, lines, drift, CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS trend FROM g
"""
