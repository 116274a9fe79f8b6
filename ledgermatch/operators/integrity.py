"""Audits of the stored tables: keys, checks and references that plain files do not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch import schemas as S
from ledgermatch.functions.ranking import running_sum_within
from ledgermatch.session import materialize

# Columns, besides a table's own key, that no two rows may share.
UNIQUE_LINES = {
    "po_line_items": [["po_number", "po_line"], ["po_number", "item_code"]],
    "invoice_line_items": [["invoice_number", "item_code"]],
    "report_invoices": [["report_id", "invoice_number"]],
}
# Tables that a row refers to by their keys.
PARENTS = {
    "po_line_items": ["purchase_orders"],
    "invoices": ["purchase_orders"],
    "invoice_line_items": ["invoices", "purchase_orders"],
    "reports": ["purchase_orders"],
    "report_invoices": ["reports", "invoices"],
}


def _check(rule: str, among: str | None = None, key: list[str] | None = None, own: bool = False, po: bool = False) -> Column:
    """A rule that a row may break. Whether it does shows among all checks with the same ``among`` and ``key``.

    ``own`` marks the row that such a key belongs to, in contrast to rows that refer to it.
    """
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(among).cast("string").alias("among"),
        F.array(*[F.col(c).cast("string") for c in key or []]).cast("array<string>").alias("key"),
        F.lit(own).alias("own"),
        (F.xxhash64("po_number") if po else F.lit(None).cast("bigint")).alias("po"),
    )


def _checks(name: str, df: DataFrame) -> DataFrame:
    """All checks of a table's rows, from one scan: those broken by the row itself, and those that need other rows."""
    own_key = S.STORED_KEYS[name]
    checks = [
        F.when(_any_null(df), _check("null_value")),
        F.when(F.col(own_key).isNotNull(), _check("duplicate_key", name, [own_key], own=True, po=name == "invoices")),
    ]
    if "total_price" in df.columns:
        checks.append(F.when(_arithmetic_broken(df), _check("arithmetic")))
    for columns in UNIQUE_LINES.get(name, []):
        checks.append(_check("duplicate_line", f"{name} by {columns}", columns, own=True))
    for parent in PARENTS.get(name, []):
        with_po = (name, parent) == ("invoice_line_items", "invoices")
        checks.append(_check("missing_parent", parent, [S.STORED_KEYS[parent]], po=with_po))
    return df.select(
        F.lit(name).alias("table_name"),
        F.col(own_key).cast("string").alias("row_key"),
        F.inline(F.array_compact(F.array(*checks))),
    )


def _any_null(df: DataFrame) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])


def _arithmetic_broken(df: DataFrame) -> Column:
    product = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return F.coalesce(product != F.col("total_price"), F.lit(False))


def stored_constraint_audit(
    purchase_orders: DataFrame,
    po_lines: DataFrame,
    invoices: DataFrame,
    invoice_lines: DataFrame,
    reports: DataFrame,
    report_invoices: DataFrame,
) -> DataFrame:
    """One row per (table, rule, row key) where a stored row breaks the stored schema.

    Each table is read twice: one aggregation over all keys finds those that are repeated, have
    no parent or disagree on the PO, which are few in sound tables; then the rows with such keys
    are named. PO numbers of invoices and their lines are compared by 64-bit hashes.
    """
    tables = {
        "purchase_orders": purchase_orders,
        "po_line_items": po_lines,
        "invoices": invoices,
        "invoice_line_items": invoice_lines,
        "reports": reports,
        "report_invoices": report_invoices,
    }
    checks = reduce(DataFrame.unionByName, [_checks(name, df) for name, df in tables.items()])
    own_po = F.when(F.col("own"), F.col("po"))
    suspects = (
        checks.where(F.col("among").isNotNull())
        .groupBy("among", "key")
        .agg(
            F.count_if("own").alias("owners"),
            F.min(own_po).alias("lowest"),
            F.max(own_po).alias("highest"),
            (F.min("po") != F.max("po")).alias("differ"),
        )
        .where((F.col("owners") != 1) | F.col("differ"))
        .drop("differ")
    )
    # Written first, so that Spark knows their size when it chooses the join.
    judged = checks.join(materialize(suspects, "suspect-keys"), ["among", "key"], "left")
    other_po = (F.col("po") != F.col("lowest")) | (F.col("po") != F.col("highest"))
    mismatch = ~F.col("own") & (F.col("owners") > 0) & other_po
    broken = (
        F.col("among").isNull()
        | (F.col("own") & (F.col("owners") > 1))
        | (~F.col("own") & (F.col("owners") == 0))
        | mismatch
    )
    rule = F.when(mismatch, F.lit("po_mismatch")).otherwise(F.col("rule"))
    return judged.where(broken).select("table_name", rule.alias("rule"), "row_key").distinct()


def report_link_audit(reports: DataFrame, report_invoices: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reports whose links differ from the invoices their PO had when the report was written.

    Expected counts are a running count of invoices over each PO's invoices and
    reports in time order, computed inside hourly blocks plus per-block offsets,
    so no report is paired with every invoice of its PO and a PO with very many
    invoices is spread over many tasks. Links are checked one by one.
    """
    inv_events = invoices.select("po_number", "created_at", F.lit(0).alias("_order"), F.lit(1).alias("_inv"),
                                 F.lit(None).cast("bigint").alias("report_id"))
    rep_events = reports.select("po_number", "created_at", F.lit(1).alias("_order"), F.lit(0).alias("_inv"),
                                "report_id")
    expected = (
        running_sum_within(
            inv_events.unionByName(rep_events),
            ["po_number"],
            [F.date_trunc("hour", F.col("created_at"))],
            ["created_at", "_order", "report_id"],
            F.col("_inv"),
            "_expected",
        )
        .where(F.col("_order") == 1)
        .select("report_id", "po_number", F.col("created_at").alias("_report_at"), "_expected")
    )
    links = report_invoices.select("report_id", "invoice_number").distinct()
    inv = invoices.select("invoice_number", F.col("po_number").alias("_inv_po"), F.col("created_at").alias("_inv_at"))
    rep = reports.select("report_id", F.col("po_number").alias("_rep_po"), F.col("created_at").alias("_rep_at"))
    judged = (
        links.join(rep, "report_id", "inner")
        .join(inv, "invoice_number", "left")
        .withColumn(
            "_ok",
            F.coalesce((F.col("_inv_po") == F.col("_rep_po")) & (F.col("_inv_at") <= F.col("_rep_at")), F.lit(False)),
        )
        .groupBy("report_id")
        .agg(F.count_if("_ok").alias("_linked_ok"), F.count(F.lit(1)).alias("_linked"))
    )
    return (
        expected.join(judged, "report_id", "left")
        .select(
            "report_id",
            "po_number",
            (F.col("_expected") - F.coalesce("_linked_ok", F.lit(0))).cast("bigint").alias("missing"),
            (F.coalesce("_linked", F.lit(0)) - F.coalesce("_linked_ok", F.lit(0))).cast("bigint").alias("extra"),
        )
        .where((F.col("missing") != 0) | (F.col("extra") != 0))
    )


STORED_CONSTRAINT_AUDIT_SQL = """
WITH k AS (
  SELECT 'purchase_orders' t, 'duplicate_key' r, po_number::VARCHAR k FROM purchase_orders
    WHERE po_number IN (SELECT po_number FROM purchase_orders GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'po_line_items', 'duplicate_key', line_id::VARCHAR FROM po_line_items
    WHERE line_id IN (SELECT line_id FROM po_line_items GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'invoices', 'duplicate_key', invoice_number FROM invoices
    WHERE invoice_number IN (SELECT invoice_number FROM invoices GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'invoice_line_items', 'duplicate_key', line_id::VARCHAR FROM invoice_line_items
    WHERE line_id IN (SELECT line_id FROM invoice_line_items GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'reports', 'duplicate_key', report_id::VARCHAR FROM reports
    WHERE report_id IN (SELECT report_id FROM reports GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'report_invoices', 'duplicate_key', link_id::VARCHAR FROM report_invoices
    WHERE link_id IN (SELECT link_id FROM report_invoices GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'po_line_items', 'duplicate_line', line_id::VARCHAR FROM po_line_items a
    WHERE (SELECT count(*) FROM po_line_items b WHERE b.po_number = a.po_number AND b.po_line = a.po_line) > 1
       OR (SELECT count(*) FROM po_line_items b WHERE b.po_number = a.po_number AND b.item_code = a.item_code) > 1
  UNION ALL SELECT 'invoice_line_items', 'duplicate_line', line_id::VARCHAR FROM invoice_line_items a
    WHERE (SELECT count(*) FROM invoice_line_items b
           WHERE b.invoice_number = a.invoice_number AND b.item_code = a.item_code) > 1
  UNION ALL SELECT 'report_invoices', 'duplicate_line', link_id::VARCHAR FROM report_invoices a
    WHERE (SELECT count(*) FROM report_invoices b
           WHERE b.report_id = a.report_id AND b.invoice_number = a.invoice_number) > 1
  UNION ALL SELECT 'po_line_items', 'arithmetic', line_id::VARCHAR FROM po_line_items
    WHERE quantity * unit_price <> total_price
  UNION ALL SELECT 'invoice_line_items', 'arithmetic', line_id::VARCHAR FROM invoice_line_items
    WHERE quantity * unit_price <> total_price
  UNION ALL SELECT 'po_line_items', 'missing_parent', line_id::VARCHAR FROM po_line_items l
    WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.po_number = l.po_number)
  UNION ALL SELECT 'invoices', 'missing_parent', invoice_number FROM invoices i
    WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.po_number = i.po_number)
  UNION ALL SELECT 'invoice_line_items', 'missing_parent', line_id::VARCHAR FROM invoice_line_items l
    WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_number = l.invoice_number)
       OR NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.po_number = l.po_number)
  UNION ALL SELECT 'reports', 'missing_parent', report_id::VARCHAR FROM reports r
    WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.po_number = r.po_number)
  UNION ALL SELECT 'report_invoices', 'missing_parent', link_id::VARCHAR FROM report_invoices x
    WHERE NOT EXISTS (SELECT 1 FROM reports r WHERE r.report_id = x.report_id)
       OR NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_number = x.invoice_number)
  UNION ALL SELECT 'invoice_line_items', 'po_mismatch', l.line_id::VARCHAR FROM invoice_line_items l
    JOIN invoices i ON i.invoice_number = l.invoice_number WHERE l.po_number IS DISTINCT FROM i.po_number
  UNION ALL SELECT 'purchase_orders', 'null_value', po_number FROM purchase_orders
    WHERE po_number IS NULL OR created_at IS NULL
  UNION ALL SELECT 'invoices', 'null_value', invoice_number FROM invoices
    WHERE invoice_number IS NULL OR po_number IS NULL OR created_at IS NULL
  UNION ALL SELECT 'po_line_items', 'null_value', line_id::VARCHAR FROM po_line_items
    WHERE line_id IS NULL OR po_number IS NULL OR po_line IS NULL OR item_code IS NULL OR description IS NULL
       OR quantity IS NULL OR unit_price IS NULL OR total_price IS NULL OR created_at IS NULL OR updated_at IS NULL
  UNION ALL SELECT 'invoice_line_items', 'null_value', line_id::VARCHAR FROM invoice_line_items
    WHERE line_id IS NULL OR invoice_number IS NULL OR po_number IS NULL OR item_code IS NULL
       OR description IS NULL OR quantity IS NULL OR unit_price IS NULL OR total_price IS NULL
       OR created_at IS NULL OR updated_at IS NULL
  UNION ALL SELECT 'reports', 'null_value', report_id::VARCHAR FROM reports
    WHERE report_id IS NULL OR po_number IS NULL OR created_at IS NULL
  UNION ALL SELECT 'report_invoices', 'null_value', link_id::VARCHAR FROM report_invoices
    WHERE link_id IS NULL OR report_id IS NULL OR invoice_number IS NULL
)
SELECT DISTINCT t AS table_name, r AS rule, k AS row_key FROM k
"""

REPORT_LINK_AUDIT_SQL = """
WITH expected AS (
  SELECT r.report_id, i.invoice_number FROM reports r
  JOIN invoices i ON i.po_number = r.po_number AND i.created_at <= r.created_at
), linked AS (SELECT DISTINCT report_id, invoice_number FROM report_invoices),
m AS (
  SELECT r.report_id, r.po_number,
         (SELECT count(*) FROM expected e WHERE e.report_id = r.report_id
            AND NOT EXISTS (SELECT 1 FROM linked l WHERE l.report_id = e.report_id
                            AND l.invoice_number = e.invoice_number)) AS missing,
         (SELECT count(*) FROM linked l WHERE l.report_id = r.report_id
            AND NOT EXISTS (SELECT 1 FROM expected e WHERE e.report_id = l.report_id
                            AND e.invoice_number = l.invoice_number)) AS extra
  FROM reports r
)
SELECT report_id, po_number, missing, extra FROM m WHERE missing <> 0 OR extra <> 0
"""
