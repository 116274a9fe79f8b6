"""Deletes and updates of stored rows, expressed as new versions of the tables.

Stored tables are never edited in place: each function returns the rows that
change (for audit) and the tables as they should be written next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch import schemas as S


def deletion_scope(po_deletions: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Distinct requested PO numbers that exist; repeats and unknown numbers drop out."""
    return po_deletions.select("po_number").distinct().join(
        purchase_orders.select("po_number"), "po_number", "left_semi"
    )


def cascade_delete(tables: dict[str, DataFrame], po_deletions: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove requested POs and everything hanging from them.

    Returns ``(removed, kept)``: ``removed`` has one row per removed row
    (``table_name``, ``row_key``) and ``kept`` the six tables without them.
    Each foreign key is followed by a semi or anti join on the removed keys.
    """
    doomed = deletion_scope(po_deletions, tables["purchase_orders"])
    gone_invoices = tables["invoices"].join(doomed, "po_number", "left_semi").select("invoice_number")
    gone_reports = tables["reports"].join(doomed, "po_number", "left_semi").select("report_id")
    removed = {
        "purchase_orders": tables["purchase_orders"].join(doomed, "po_number", "left_semi"),
        "po_line_items": tables["po_line_items"].join(doomed, "po_number", "left_semi"),
        "invoices": tables["invoices"].join(doomed, "po_number", "left_semi"),
        "invoice_line_items": tables["invoice_line_items"].join(gone_invoices, "invoice_number", "left_semi"),
        "reports": tables["reports"].join(doomed, "po_number", "left_semi"),
        "report_invoices": tables["report_invoices"]
        .join(gone_reports, "report_id", "left_semi")
        .unionByName(tables["report_invoices"].join(gone_invoices, "invoice_number", "left_semi")),
    }
    kept = {
        "purchase_orders": tables["purchase_orders"].join(doomed, "po_number", "left_anti"),
        "po_line_items": tables["po_line_items"].join(doomed, "po_number", "left_anti"),
        "invoices": tables["invoices"].join(doomed, "po_number", "left_anti"),
        "invoice_line_items": tables["invoice_line_items"].join(gone_invoices, "invoice_number", "left_anti"),
        "reports": tables["reports"].join(doomed, "po_number", "left_anti"),
        "report_invoices": tables["report_invoices"]
        .join(gone_reports, "report_id", "left_anti")
        .join(gone_invoices, "invoice_number", "left_anti"),
    }
    listing = reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(name).alias("table_name"), F.col(S.STORED_KEYS[name]).cast("string").alias("row_key"))
            for name, df in removed.items()
        ],
    ).distinct()
    return listing, kept


def line_change_winners(line_changes: DataFrame) -> DataFrame:
    """Per line: the single latest request, or nothing when different requests tie at that time."""
    requests = line_changes.distinct()
    latest = requests.groupBy("line_id").agg(F.max("requested_at").alias("requested_at"))
    at_latest = requests.join(latest, ["line_id", "requested_at"], "left_semi")
    return (
        at_latest.groupBy("line_id")
        .agg(
            F.count(F.lit(1)).alias("_requests"),
            F.min("quantity").alias("new_quantity"),
            F.min("unit_price").alias("new_unit_price"),
            F.min("total_price").alias("new_total_price"),
        )
        .where(F.col("_requests") == 1)
        .drop("_requests")
    )


def apply_line_changes(po_lines: DataFrame, line_changes: DataFrame, run_ts) -> tuple[DataFrame, DataFrame]:
    """Apply the winning request of each changed line when it keeps quantity x price = total.

    Returns ``(changes, lines)``: one row per requested line that exists, with its
    resulting values and whether the request applied, and the full table after the update.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    winners = line_change_winners(line_changes)
    requested = line_changes.select("line_id").distinct()
    exact = F.col("new_quantity").cast("decimal(10,0)") * F.col("new_unit_price") == F.col("new_total_price")
    applies = F.coalesce(
        F.col("new_quantity").isNotNull()
        & F.col("new_unit_price").isNotNull()
        & F.col("new_total_price").isNotNull()
        & exact,
        F.lit(False),
    )
    touched = (
        po_lines.join(requested, "line_id", "left_semi")
        .join(winners, "line_id", "left")
        .withColumn("applied", applies)
    )

    def pick(new: str, old: str):
        return F.when(F.col("applied"), F.col(new)).otherwise(F.col(old))

    changes = touched.select(
        "line_id",
        pick("new_quantity", "quantity").alias("quantity"),
        pick("new_unit_price", "unit_price").alias("unit_price"),
        pick("new_total_price", "total_price").alias("total_price"),
        F.when(F.col("applied"), ts).otherwise(F.col("updated_at")).alias("updated_at"),
        "applied",
    )
    applied = changes.where("applied").select(
        "line_id",
        F.col("quantity").alias("_q"),
        F.col("unit_price").alias("_u"),
        F.col("total_price").alias("_t"),
        F.col("updated_at").alias("_ts"),
    )
    lines = po_lines.join(applied, "line_id", "left").select(
        "line_id",
        "po_number",
        "po_line",
        "item_code",
        "description",
        F.coalesce("_q", "quantity").alias("quantity"),
        F.coalesce("_u", "unit_price").alias("unit_price"),
        F.coalesce("_t", "total_price").alias("total_price"),
        "created_at",
        F.coalesce("_ts", "updated_at").alias("updated_at"),
    )
    return changes, lines


APPLY_PO_DELETIONS_SQL = """
WITH d AS (SELECT DISTINCT po_number FROM po_deletions WHERE po_number IN (SELECT po_number FROM purchase_orders)),
gi AS (SELECT invoice_number FROM invoices WHERE po_number IN (SELECT po_number FROM d)),
gr AS (SELECT report_id FROM reports WHERE po_number IN (SELECT po_number FROM d))
SELECT DISTINCT * FROM (
  SELECT 'purchase_orders' AS table_name, po_number AS row_key FROM purchase_orders WHERE po_number IN (SELECT * FROM d)
  UNION ALL SELECT 'po_line_items', line_id::VARCHAR FROM po_line_items WHERE po_number IN (SELECT * FROM d)
  UNION ALL SELECT 'invoices', invoice_number FROM invoices WHERE po_number IN (SELECT * FROM d)
  UNION ALL SELECT 'invoice_line_items', line_id::VARCHAR FROM invoice_line_items
    WHERE invoice_number IN (SELECT * FROM gi)
  UNION ALL SELECT 'reports', report_id::VARCHAR FROM reports WHERE po_number IN (SELECT * FROM d)
  UNION ALL SELECT 'report_invoices', link_id::VARCHAR FROM report_invoices
    WHERE report_id IN (SELECT * FROM gr) OR invoice_number IN (SELECT * FROM gi)
)
"""
