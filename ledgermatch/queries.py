"""Every job as a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder holding one ``<table>.parquet`` per stored or drop
table. Jobs that also write (ingest, reports, maintenance) write under a fresh
folder inside the session's shared checkpoint folder and return the DataFrame
that describes what they did.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch import schemas as S
from ledgermatch.operators import analytics, billing, forecast, ingest, integrity, matching, reports, validation
from ledgermatch.plans import batch as plans_batch
from ledgermatch.plans import folder as plans_folder
from ledgermatch.plans import maintenance as plans_maintenance
from ledgermatch.plans import recovery as plans_recovery
from ledgermatch.plans.store import RunStore
from ledgermatch.session import shared_work_dir
from ledgermatch.sources import workbooks as wb
from ledgermatch.sources.tables import Tables


# --- matching -------------------------------------------------------------------------


def invoiced_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced quantity and amount per PO, item code and description."""
    return matching.invoiced_totals(Tables(spark, tables_dir).invoice_line_items)


def invoiced_totals_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced quantity, amount and invoice count per PO and item code."""
    return matching.invoiced_totals_corrected(Tables(spark, tables_dir).invoice_line_items)


def reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every PO line against what was invoiced for it, with variances and status."""
    t = Tables(spark, tables_dir)
    return matching.reconciliation(t.po_line_items, t.invoice_line_items)


def reconciliation_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PO lines and invoiced items matched both ways per PO and item code."""
    t = Tables(spark, tables_dir)
    return matching.reconciliation_corrected(t.po_line_items, t.invoice_line_items)


def po_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-PO ordered and invoiced totals, variance and mismatch count (classic numbers)."""
    t = Tables(spark, tables_dir)
    return matching.po_summary(t.purchase_orders, t.po_line_items, t.invoice_line_items)


def po_summary_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-PO totals from the two-way match, every amount counted once."""
    t = Tables(spark, tables_dir)
    return matching.po_summary_corrected(t.purchase_orders, t.po_line_items, t.invoice_line_items)


def items_not_in_po(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines whose item is not on their PO."""
    t = Tables(spark, tables_dir)
    return matching.items_not_in_po(t.po_line_items, t.invoice_line_items)


def po_lines_without_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PO lines never billed on any invoice of their PO."""
    t = Tables(spark, tables_dir)
    return matching.po_lines_without_invoice(t.po_line_items, t.invoice_line_items)


def invoice_lines_with_po(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines with their header's PO number and whether their own one agrees."""
    t = Tables(spark, tables_dir)
    return matching.invoice_lines_with_po(t.invoice_line_items, t.invoices)


def raw_po_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's raw PO sheet for every PO, with line positions."""
    return reports.raw_po_lines(Tables(spark, tables_dir).po_line_items)


def raw_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's raw invoice sheet for every PO, with positions."""
    t = Tables(spark, tables_dir)
    return reports.raw_invoice_lines(t.invoice_line_items, t.invoices)


# --- validation of staged sheets ------------------------------------------------------



def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.judge_files(Tables(spark, tables_dir).sheet_rows)


def typed_sheet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows of PO- and invoice-shaped files as typed line columns."""
    return validation.typed_sheet_lines(Tables(spark, tables_dir).sheet_rows)


def empty_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable drop files without a data row."""
    return validation.empty_documents(_files(spark, tables_dir))


def file_name_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each drop file's name starts with an accepted prefix."""
    return validation.file_name_check(_files(spark, tables_dir))


def header_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable file's kind by header, and the kind its name suggests."""
    return validation.header_kinds(_files(spark, tables_dir))


def constant_document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document carries one document number (and one PO number)."""
    return validation.constant_document_ids(_files(spark, tables_dir))


def po_line_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each PO document's line numbers run 1, 2, 3, ... in sheet order."""
    return validation.po_line_sequence(_files(spark, tables_dir))


def unique_item_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document lists every item code once."""
    return validation.unique_item_codes(_files(spark, tables_dir))


def whole_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every quantity of each document is a whole number."""
    return validation.whole_quantities(_files(spark, tables_dir))


def two_decimal_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document's prices and totals have at most two decimals."""
    return validation.two_decimal_amounts(_files(spark, tables_dir))


def line_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether quantity times unit price equals total on every line, exactly."""
    return validation.line_arithmetic(_files(spark, tables_dir))


def po_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PO documents: pass or the list of broken rules."""
    return validation.po_gate(_files(spark, tables_dir))


def invoice_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice documents: pass or the list of broken rules."""
    return validation.invoice_gate(_files(spark, tables_dir))


def float_arithmetic_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate-passing documents and whether a binary floating-point total check would accept them."""
    return validation.float_arithmetic_verdicts(_files(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-schema breaches in gate-passing documents, one row per (file, rule)."""
    return validation.constraint_violations(_files(spark, tables_dir))


# --- ingest decisions -------------------------------------------------------------------


def _verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingest.judge_drop(t.sheet_rows, t.ingest_ledger, t.purchase_orders, t.invoices)


def unprocessed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop files not yet ingested by path, time and length; replaced files included."""
    t = Tables(spark, tables_dir)
    files = t.sheet_rows.select("source_file", "modification_time", "file_length").distinct()
    return ingest.unprocessed_files(files, t.ingest_ledger)


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every new drop file that is not ingested, with its outcome and reasons."""
    return ingest.rejection_reasons(_verdicts(spark, tables_dir))


def orphan_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptable invoices whose PO is neither stored nor ingested in this batch."""
    return ingest.orphan_invoices(_verdicts(spark, tables_dir))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptable documents refused because their id is stored or taken by an earlier copy."""
    return ingest.duplicate_documents(_verdicts(spark, tables_dir))


def affected_pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POs whose report must be rebuilt after this batch."""
    return ingest.affected_pos(_verdicts(spark, tables_dir))


def _stored_by(store: RunStore, run_id: str, name: str, columns: list[str]) -> DataFrame:
    """Rows that a run appended to a table."""
    rows = store.run_rows(name, [run_id])
    return (store.table(name).where(F.lit(False)) if rows is None else rows).select(*columns)


def load_purchase_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Store the drop's sound documents; the typed PO lines appended."""
    store, ts = _store(spark, tables_dir, out_dir), _run_ts(run_ts)
    plans_batch.ingest_drop(store, Tables(spark, tables_dir).sheet_rows, ts)
    return _stored_by(store, plans_batch.run_id_for(ts, "ingest"), "po_line_items", plans_batch.matching_po_columns())


def load_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Store the drop's sound documents; the typed invoice lines appended."""
    store, ts = _store(spark, tables_dir, out_dir), _run_ts(run_ts)
    plans_batch.ingest_drop(store, Tables(spark, tables_dir).sheet_rows, ts)
    run_id = plans_batch.run_id_for(ts, "ingest")
    return _stored_by(store, run_id, "invoice_line_items", plans_batch.matching_invoice_columns())


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop files that repeat an earlier file's sheet exactly under another name."""
    return ingest.resent_files(Tables(spark, tables_dir).sheet_rows)


def stable_line_ids(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Content keys for every line this batch stores, stamped with the run time."""
    t = Tables(spark, tables_dir)
    verdicts = ingest.judge_drop(t.sheet_rows, t.ingest_ledger, t.purchase_orders, t.invoices)
    return ingest.stable_line_ids(
        ingest.load_purchase_orders(t.sheet_rows, verdicts),
        ingest.load_invoices(t.sheet_rows, verdicts),
        _run_ts(run_ts),
    )


def scoped_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classic reconciliation of the POs this batch touches, over stored plus new lines."""
    t = Tables(spark, tables_dir)
    verdicts = ingest.judge_drop(t.sheet_rows, t.ingest_ledger, t.purchase_orders, t.invoices)
    scope = ingest.affected_pos(verdicts).select("po_number")
    po_lines = t.po_line_items.select(*LINE_COLUMNS_PO).unionByName(
        ingest.load_purchase_orders(t.sheet_rows, verdicts).select(*LINE_COLUMNS_PO)
    )
    inv_lines = t.invoice_line_items.select(*LINE_COLUMNS_INVOICE).unionByName(
        ingest.load_invoices(t.sheet_rows, verdicts).select(*LINE_COLUMNS_INVOICE)
    )
    po_lines = po_lines.join(scope, "po_number", "left_semi")
    inv_lines = inv_lines.join(scope, "po_number", "left_semi")
    return matching.reconciliation(po_lines, inv_lines)


# --- audit, maintenance and analytics -----------------------------------------------------

LINE_COLUMNS_PO = ["po_number", "po_line", "item_code", "description", "quantity", "unit_price", "total_price"]
LINE_COLUMNS_INVOICE = ["invoice_number", "po_number", "item_code", "description", "quantity", "unit_price", "total_price"]


def _run_ts(run_ts=None) -> datetime:
    """The run time: given, or now truncated to the second."""
    return run_ts or datetime.now().replace(microsecond=0)


def report_audit_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Run the drop with its reports; the row, with a fresh id, appended for each PO touched."""
    store, ts = _store(spark, tables_dir, out_dir), _run_ts(run_ts)
    plans_batch.incremental_run(store, Tables(spark, tables_dir).sheet_rows, ts)
    run_id = plans_batch.run_id_for(ts, "incremental")
    return _stored_by(store, run_id, "reports", ["report_id", "po_number", "created_at"])


def report_lineage(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Run the drop with its reports; the links appended from each new report's PO to all its invoices so far."""
    store, ts = _store(spark, tables_dir, out_dir), _run_ts(run_ts)
    new_reports = report_audit_rows(spark, tables_dir, store.root, ts).select("report_id", "po_number")
    run_id = plans_batch.run_id_for(ts, "incremental")
    links = _stored_by(store, run_id, "report_invoices", ["report_id", "invoice_number"])
    return links.join(new_reports, "report_id").select("po_number", "invoice_number")


def stored_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, check and reference breaches in the stored tables."""
    t = Tables(spark, tables_dir)
    return integrity.stored_constraint_audit(
        t.purchase_orders, t.po_line_items, t.invoices, t.invoice_line_items, t.reports, t.report_invoices
    )


def report_link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose invoice links differ from the invoices their PO had at the time."""
    t = Tables(spark, tables_dir)
    return integrity.report_link_audit(t.reports, t.report_invoices, t.invoices)


def apply_po_deletions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete requested POs with everything under them; write the new tables, list the removed rows."""
    target = out_dir or shared_work_dir(spark, "after-deletions")
    return plans_maintenance.delete_pos(spark, tables_dir, target)


def apply_line_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Apply requested PO line changes; write the new line table, return each requested line's result."""
    target = out_dir or shared_work_dir(spark, "after-line-changes")
    return plans_maintenance.update_lines(spark, tables_dir, target, _run_ts(run_ts))


def monthly_invoicing_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced totals by month and PO with monthly subtotals and a grand total."""
    return analytics.monthly_invoicing_rollup(Tables(spark, tables_dir).invoice_line_items)


def mismatch_rate_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items ranked by how often their two-way match is not fully matched."""
    t = Tables(spark, tables_dir)
    return analytics.mismatch_rate_by_item(t.po_line_items, t.invoice_line_items)


def open_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered value per PO still waiting to be invoiced."""
    t = Tables(spark, tables_dir)
    return analytics.open_order_value(t.po_line_items, t.invoice_line_items)


def approx_distinct_items_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct invoiced item codes per month."""
    return analytics.approx_distinct_items_by_month(Tables(spark, tables_dir).invoice_line_items)


def approx_line_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of invoice line totals per month."""
    return analytics.approx_line_total_quantiles(Tables(spark, tables_dir).invoice_line_items)


def sampled_invoice_audit(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of invoice lines."""
    return analytics.sampled_invoice_audit(Tables(spark, tables_dir).invoice_line_items, seed)


def unit_price_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines billed at another unit price than their PO line."""
    t = Tables(spark, tables_dir)
    return analytics.unit_price_discrepancies(t.po_line_items, t.invoice_line_items)


def invoice_payment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored invoices their POs cover, and what holds back the others."""
    t = Tables(spark, tables_dir)
    return billing.invoice_payment_check(t.invoices, t.invoice_line_items, t.po_line_items)


def invoice_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far billed unit prices lie from PO prices per item, and whether the gap grows."""
    t = Tables(spark, tables_dir)
    return billing.invoice_price_drift(t.invoice_line_items, t.po_line_items)


def duplicate_billing_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of invoices of one PO with identical lines."""
    return analytics.duplicate_billing_suspects(Tables(spark, tables_dir).invoice_line_items)


def item_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly unit-price range per item on POs and on invoices."""
    t = Tables(spark, tables_dir)
    return analytics.item_price_history(t.po_line_items, t.invoice_line_items)


# --- jobs that write -----------------------------------------------------------------


def _store(spark: SparkSession, tables_dir: str, out_dir: str | None) -> RunStore:
    return RunStore(spark, tables_dir, out_dir or shared_work_dir(spark, "ledgermatch-store"))


def ingest_drop_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Ingest the drop folder as one run: store accepted documents whole, one outcome per new file."""
    store = _store(spark, tables_dir, out_dir)
    return plans_batch.ingest_drop(store, Tables(spark, tables_dir).sheet_rows, _run_ts(run_ts))


def recover_refused_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Ingest the drop, then save refused files whose only fault is their name or column layout."""
    store = _store(spark, tables_dir, out_dir)
    return plans_recovery.recover_refused_files(store, Tables(spark, tables_dir).sheet_rows, _run_ts(run_ts))


def incremental_reconcile_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """One scheduled run: ingest, rebuild touched POs' reports with audit rows; their summaries."""
    store = _store(spark, tables_dir, out_dir)
    return plans_batch.incremental_run(store, Tables(spark, tables_dir).sheet_rows, _run_ts(run_ts))


def report_run_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Reports for every stored PO from one snapshot, with audit rows and links."""
    return plans_batch.report_all(_store(spark, tables_dir, out_dir), _run_ts(run_ts))


def resume_after_stop(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Stop an incremental run after its first line writes, restart it, list every stored document."""
    store = _store(spark, tables_dir, out_dir)
    rows = Tables(spark, tables_dir).sheet_rows
    ts = _run_ts(run_ts)
    try:
        plans_batch.incremental_run(store, rows, ts, stop_after="po_line_items")
    except plans_batch.RunStopped:
        pass
    plans_batch.incremental_run(store, rows, ts)
    pos = store.table("purchase_orders").select(
        F.lit(S.KIND_PO).alias("kind"), F.col("po_number").alias("document_id"), "po_number"
    )
    invs = store.table("invoices").select(
        F.lit(S.KIND_INVOICE).alias("kind"), F.col("invoice_number").alias("document_id"), "po_number"
    )
    return pos.unionByName(invs)


def replay_daily_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the drop one day at a time, oldest first; each file's last outcome and its date."""
    return plans_batch.replay_days(_store(spark, tables_dir, out_dir), Tables(spark, tables_dir).sheet_rows)


# --- workbooks ---------------------------------------------------------------------------


def decode_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sheet of every raw workbook as staged rows, or a read error."""
    decoded = wb.decode_workbooks(Tables(spark, tables_dir).workbook_files)
    return decoded.select("source_file", "file_name", "header", "row_idx", "cells", "read_error")


def ingest_workbook_drop(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Decode the workbook folder on the executors, then ingest it as one run."""
    store = _store(spark, tables_dir, out_dir)
    return plans_folder.ingest_folder(store, Tables(spark, tables_dir).workbook_files, _run_ts(run_ts))


def workbook_folder_to_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Ingest the workbook folder, then write a report workbook for every PO that it touches."""
    store = _store(spark, tables_dir, out_dir)
    return plans_folder.report_folder(store, Tables(spark, tables_dir).workbook_files, _run_ts(run_ts))


def report_after_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Ingest the staged drop and the workbook folder, then report on all that is stored."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, out_dir)
    ts = _run_ts(run_ts)
    plans_batch.ingest_drop(store, t.sheet_rows, ts)
    plans_folder.ingest_folder(store, t.workbook_files, ts)
    return plans_maintenance.stored_overview(store)


def maintenance_after_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Ingest both drops, then delete POs and change PO lines on request across all that is stored.

    Line ids in the requests name lines of the original tables; runs give new lines ids of their own.
    """
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, out_dir)
    ts = _run_ts(run_ts)
    plans_batch.ingest_drop(store, t.sheet_rows, ts)
    plans_folder.ingest_folder(store, t.workbook_files, ts)
    changes = t.line_changes.join(t.po_line_items.select("line_id"), "line_id", "left_semi")
    shown = plans_maintenance.maintain(store, t.po_deletions, changes, ts)
    return shown.select("po_number", "deleted", *plans_maintenance.MAINTAINED[1:])


def invoicing_forecast(spark: SparkSession, tables_dir: str, as_of: date = date(2026, 1, 1)) -> DataFrame:
    """Expected invoicing on existing POs per coming month."""
    t = Tables(spark, tables_dir)
    return forecast.invoicing_forecast(t.purchase_orders, t.invoice_line_items, as_of)


def overbilled_value_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and PO, invoiced value beyond what was ordered (credits reduce it)."""
    t = Tables(spark, tables_dir)
    return analytics.overbilled_value_by_month(t.po_line_items, t.invoice_line_items)
