"""Finance and audit analytics over stored lines: rollups, rates, open value, sketches, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch import schemas as S
from ledgermatch.operators.matching import reconciliation_corrected

# Relative standard deviation of the distinct-count sketch (HyperLogLog++); a 5%
# bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def _month(col: str = "created_at") -> F.Column:
    return F.trunc(F.col(col).cast("date"), "month")


def monthly_invoicing_rollup(invoice_lines: DataFrame) -> DataFrame:
    """Invoiced totals per (month, PO), per month and overall, in one rollup."""
    level = F.when(F.grouping_id() == 0, F.lit("po")).when(F.grouping_id() == 1, F.lit("month")).otherwise(F.lit("all"))
    return (
        invoice_lines.withColumn("month", _month())
        .rollup("month", "po_number")
        .agg(F.sum("total_price").alias("invoiced_total"), F.count(F.lit(1)).alias("lines"), level.alias("level"))
        .select("level", "month", "po_number", "invoiced_total", "lines")
    )


def mismatch_rate_by_item(po_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Share of each item's two-way match rows that are not fully matched."""
    recon = reconciliation_corrected(po_lines, invoice_lines)
    return (
        recon.groupBy("item_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("status") != S.STATUS_MATCHED).alias("mismatches"),
        )
        .withColumn("rate", F.col("mismatches") / F.col("rows"))
    )


def open_order_value(po_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Per PO, the lines and ordered value not yet invoiced (never negative per line)."""
    invoiced = invoice_lines.groupBy("po_number", "item_code").agg(F.sum("quantity").alias("_invoiced"))
    lines = po_lines.join(invoiced, ["po_number", "item_code"], "left").withColumn(
        "_open", F.greatest(F.col("quantity") - F.coalesce("_invoiced", F.lit(0)), F.lit(0))
    )
    return lines.groupBy("po_number").agg(
        F.count_if(F.col("_open") > 0).alias("open_lines"),
        F.coalesce(F.sum(F.col("_open").cast("decimal(20,0)") * F.col("unit_price")), F.lit(0))
        .cast("decimal(38,2)")
        .alias("open_value"),
    )


def approx_distinct_items_by_month(invoice_lines: DataFrame) -> DataFrame:
    return invoice_lines.groupBy(_month().alias("month")).agg(
        F.approx_count_distinct("item_code", DISTINCT_RSD).cast("double").alias("distinct_items")
    )


def approx_line_total_quantiles(invoice_lines: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        invoice_lines.groupBy(_month().alias("month"))
        .agg(q.alias("_q"))
        .select("month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def sampled_invoice_audit(invoice_lines: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """A reproducible Bernoulli sample: each line is kept when a seeded hash of its key falls below ``fraction``.

    The draw depends only on the seed and the line id, never on partitioning or
    retries, so a lost executor or a different cluster size gives the same sample.
    """
    bits = F.xxhash64(F.lit(seed), F.col("line_id")).bitwiseAND(F.lit((1 << 53) - 1))
    unit = bits.cast("double") / F.lit(float(1 << 53))
    return invoice_lines.where(unit < F.lit(fraction)).select(
        "line_id", "invoice_number", "po_number", "item_code", "description", "quantity", "unit_price", "total_price"
    )


def unit_price_discrepancies(po_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Invoice lines billed at another unit price than the PO line for the same item."""
    po = po_lines.select("po_number", "item_code", F.col("unit_price").alias("po_unit_price"))
    return (
        invoice_lines.join(po, ["po_number", "item_code"], "inner")
        .where(F.col("unit_price") != F.col("po_unit_price"))
        .select(
            "po_number",
            "invoice_number",
            "item_code",
            "po_unit_price",
            F.col("unit_price").alias("invoice_unit_price"),
            (F.col("unit_price") - F.col("po_unit_price")).alias("difference"),
        )
    )


def duplicate_billing_suspects(invoice_lines: DataFrame) -> DataFrame:
    """Pairs of invoices on one PO with identical (item, quantity, unit price, total) line sets.

    Each invoice gets an order-independent fingerprint (two seeded hash sums and
    a line count, combined map-side); only invoices sharing PO and fingerprint
    are paired, and every candidate pair is then confirmed line by line.
    """
    line = ["item_code", "quantity", "unit_price", "total_price"]
    content = invoice_lines.select("po_number", "invoice_number", *line).distinct()
    prints = content.groupBy("po_number", "invoice_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64(F.lit(1), *line).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.xxhash64(F.lit(2), *line).cast("decimal(38,0)")).alias("_h2"),
    )
    a = prints.select("po_number", "lines", "_h1", "_h2", F.col("invoice_number").alias("invoice_a"))
    b = prints.select("po_number", "lines", "_h1", "_h2", F.col("invoice_number").alias("invoice_b"))
    pairs = a.join(b, ["po_number", "lines", "_h1", "_h2"]).where(F.col("invoice_a") < F.col("invoice_b"))
    lines_a = content.select(F.col("invoice_number").alias("invoice_a"), *line)
    lines_b = content.select(F.col("invoice_number").alias("invoice_b"), *line)
    confirmed = (
        pairs.select("po_number", "invoice_a", "invoice_b", "lines")
        .join(lines_a, "invoice_a")
        .join(lines_b, ["invoice_b", *line])
        .groupBy("po_number", "invoice_a", "invoice_b", "lines")
        .agg(F.count(F.lit(1)).alias("_same"))
        .where(F.col("_same") == F.col("lines"))
    )
    return confirmed.select("po_number", "invoice_a", "invoice_b", F.col("lines").cast("bigint").alias("lines"))


def item_price_history(po_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Monthly min and max unit price per item, on POs and on invoices."""
    both = po_lines.select("item_code", "unit_price", "created_at", F.lit("po").alias("source")).unionByName(
        invoice_lines.select("item_code", "unit_price", "created_at", F.lit("invoice").alias("source"))
    )
    return both.groupBy("item_code", "source", _month().alias("month")).agg(
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.count(F.lit(1)).alias("lines"),
    )


MONTHLY_INVOICING_ROLLUP_SQL = """
SELECT 'po' AS level, date_trunc('month', created_at)::DATE AS month, po_number,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS invoiced_total, count(*) AS lines
FROM invoice_line_items GROUP BY 2, 3
UNION ALL
SELECT 'month', date_trunc('month', created_at)::DATE, NULL, CAST(sum(total_price) AS DECIMAL(20,2)), count(*)
FROM invoice_line_items GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, CAST(sum(total_price) AS DECIMAL(20,2)), count(*) FROM invoice_line_items
"""

OPEN_ORDER_VALUE_SQL = """
WITH l AS (
  SELECT p.po_number, p.unit_price,
         greatest(p.quantity - coalesce((SELECT sum(i.quantity) FROM invoice_line_items i
                                         WHERE i.po_number = p.po_number AND i.item_code = p.item_code), 0), 0)
           AS open_qty
  FROM po_line_items p
)
SELECT po_number, count(*) FILTER (WHERE open_qty > 0) AS open_lines,
       CAST(coalesce(sum(open_qty * unit_price), 0) AS DECIMAL(38,2)) AS open_value
FROM l GROUP BY po_number
"""

UNIT_PRICE_DISCREPANCIES_SQL = """
SELECT i.po_number, i.invoice_number, i.item_code, p.unit_price AS po_unit_price,
       i.unit_price AS invoice_unit_price, CAST(i.unit_price - p.unit_price AS DECIMAL(11,2)) AS difference
FROM invoice_line_items i JOIN po_line_items p ON p.po_number = i.po_number AND p.item_code = i.item_code
WHERE i.unit_price <> p.unit_price
"""

ITEM_PRICE_HISTORY_SQL = """
SELECT item_code, source, month, min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       count(*) AS lines
FROM (
  SELECT item_code, 'po' AS source, date_trunc('month', created_at)::DATE AS month, unit_price FROM po_line_items
  UNION ALL
  SELECT item_code, 'invoice', date_trunc('month', created_at)::DATE, unit_price FROM invoice_line_items
) GROUP BY 1, 2, 3
"""

DUPLICATE_BILLING_SUSPECTS_SQL = """
WITH c AS (
  SELECT DISTINCT po_number, invoice_number, item_code, quantity, unit_price, total_price FROM invoice_line_items
), n AS (SELECT po_number, invoice_number, count(*) AS lines FROM c GROUP BY 1, 2)
SELECT a.po_number, a.invoice_number AS invoice_a, b.invoice_number AS invoice_b, a.lines
FROM n a JOIN n b ON a.po_number = b.po_number AND a.invoice_number < b.invoice_number AND a.lines = b.lines
WHERE NOT EXISTS (
  SELECT item_code, quantity, unit_price, total_price FROM c WHERE c.invoice_number = a.invoice_number
  EXCEPT
  SELECT item_code, quantity, unit_price, total_price FROM c WHERE c.invoice_number = b.invoice_number
)
"""

MISMATCH_RATE_BY_ITEM_SQL = """
WITH t AS (SELECT po_number, item_code, sum(quantity) AS q FROM invoice_line_items GROUP BY 1, 2),
r AS (
  SELECT coalesce(p.item_code, t.item_code) AS item_code,
         (p.quantity IS NOT NULL AND t.q IS NOT NULL AND p.quantity = t.q) AS matched
  FROM po_line_items p FULL JOIN t ON t.po_number = p.po_number AND t.item_code = p.item_code
)
SELECT item_code, count(*) AS rows, count(*) FILTER (WHERE NOT matched) AS mismatches,
       (count(*) FILTER (WHERE NOT matched))::DOUBLE / count(*) AS rate
FROM r GROUP BY item_code
"""


def overbilled_value_by_month(po_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Per month and PO, the change in value invoiced beyond what was ordered for each item.

    Invoice lines of a (PO, item) accumulate in time order (ties by invoice
    number and line id); a line adds max(0, after - ordered) - max(0, before -
    ordered), so credits reduce the exposure and items not on the PO count in
    full. Running sums are computed per day block, so a heavily billed item is
    not ordered in one task.
    """
    from ledgermatch.functions.ranking import running_sum_within

    ordered = po_lines.groupBy("po_number", "item_code").agg(F.sum("total_price").alias("_ordered"))
    running = running_sum_within(
        invoice_lines.select("po_number", "item_code", "invoice_number", "line_id", "created_at", "total_price"),
        ["po_number", "item_code"],
        [F.to_date("created_at")],
        ["created_at", "invoice_number", "line_id"],
        F.col("total_price"),
        "_after",
    )
    with_ordered = running.join(ordered, ["po_number", "item_code"], "left").withColumn(
        "_ordered", F.coalesce("_ordered", F.lit(0).cast("decimal(20,2)"))
    )
    after = F.greatest(F.col("_after") - F.col("_ordered"), F.lit(0))
    before = F.greatest(F.col("_after") - F.col("total_price") - F.col("_ordered"), F.lit(0))
    return (
        with_ordered.withColumn("_delta", after - before)
        .groupBy(_month().alias("month"), "po_number")
        .agg(F.sum("_delta").cast("decimal(22,2)").alias("overbilled_value"))
    )


OVERBILLED_VALUE_BY_MONTH_SQL = """
WITH o AS (SELECT po_number, item_code, sum(total_price) AS ordered FROM po_line_items GROUP BY 1, 2),
r AS (
  SELECT i.po_number, i.created_at, i.total_price, coalesce(o.ordered, 0) AS ordered,
         sum(i.total_price) OVER (PARTITION BY i.po_number, i.item_code
                                  ORDER BY i.created_at, i.invoice_number, i.line_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after
  FROM invoice_line_items i LEFT JOIN o ON o.po_number = i.po_number AND o.item_code = i.item_code
)
SELECT date_trunc('month', created_at)::DATE AS month, po_number,
       CAST(sum(greatest(after - ordered, 0) - greatest(after - total_price - ordered, 0)) AS DECIMAL(22,2))
         AS overbilled_value
FROM r GROUP BY 1, 2
"""
