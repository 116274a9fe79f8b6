"""Names, headers, labels and types shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Header row of a purchase-order sheet, in the only accepted order.
PO_HEADER = [
    "PO Number",
    "PO Line",
    "Item Code",
    "Description",
    "Ordered Qty",
    "Unit Price",
    "Total Amount",
]
# Header row of an invoice sheet, in the only accepted order.
INVOICE_HEADER = [
    "Invoice Number",
    "PO Number",
    "Item Code",
    "Description",
    "Invoiced Qty",
    "Unit Price",
    "Total Amount",
]
# File-name prefixes a drop file must start with (case-sensitive).
PO_FILE_PREFIX = "PurchaseOrder"
INVOICE_FILE_PREFIX = "Invoice"

KIND_PO = "purchase_order"
KIND_INVOICE = "invoice"

# Per-file ingest outcomes, in the order in which they are decided.
OUTCOME_UNREADABLE = "Unreadable"
OUTCOME_NO_DATA = "No data"
OUTCOME_BAD_NAME = "Invalid File Name"
OUTCOME_UNSUPPORTED = "Unsupported Format"
OUTCOME_FAILED_PO = "Failed to Ingest Purchase Order"
OUTCOME_FAILED_INVOICE = "Failed to Ingest Invoice"
OUTCOME_INGESTED_PO = "Ingested Purchase Order"
OUTCOME_INGESTED_INVOICE = "Ingested Invoice"

# Reconciliation status labels.
STATUS_NOT_IN_PO = "Item not in PO"
STATUS_UNDER = "Under-Invoiced"
STATUS_OVER = "Over-Invoiced"
STATUS_MATCHED = "Fully Matched"
STATUS_NOT_INVOICED = "Not Invoiced"

# Money columns are NUMERIC(10,2): at most 99,999,999.99 in magnitude.
MONEY = T.DecimalType(10, 2)
MONEY_LIMIT = "99999999.99"
INT_MIN = -2147483648
INT_MAX = 2147483647

# Stored tables and their key column.
STORED_KEYS = {
    "purchase_orders": "po_number",
    "po_line_items": "line_id",
    "invoices": "invoice_number",
    "invoice_line_items": "line_id",
    "reports": "report_id",
    "report_invoices": "link_id",
}
STORED_TABLES = list(STORED_KEYS)

PURCHASE_ORDERS = T.StructType(
    [
        T.StructField("po_number", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
PO_LINE_ITEMS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("po_number", T.StringType()),
        T.StructField("po_line", T.IntegerType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("total_price", MONEY),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
INVOICES = T.StructType(
    [
        T.StructField("invoice_number", T.StringType()),
        T.StructField("po_number", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
INVOICE_LINE_ITEMS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("invoice_number", T.StringType()),
        T.StructField("po_number", T.StringType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("total_price", MONEY),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("po_number", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
REPORT_INVOICES = T.StructType(
    [
        T.StructField("link_id", T.LongType()),
        T.StructField("report_id", T.LongType()),
        T.StructField("invoice_number", T.StringType()),
    ]
)
INGEST_LEDGER = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
SHEET_ROWS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("file_length", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("read_error", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "purchase_orders": PURCHASE_ORDERS,
    "po_line_items": PO_LINE_ITEMS,
    "invoices": INVOICES,
    "invoice_line_items": INVOICE_LINE_ITEMS,
    "reports": REPORTS,
    "report_invoices": REPORT_INVOICES,
    "ingest_ledger": INGEST_LEDGER,
    "sheet_rows": SHEET_ROWS,
}
