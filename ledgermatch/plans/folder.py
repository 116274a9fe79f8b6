"""Jobs over a folder of raw workbooks: store the new documents, then report on the POs they touch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.ingest import OUTCOME_COLUMNS
from ledgermatch.operators.matching import SUMMARY_COLUMNS
from ledgermatch.plans.batch import incremental_run, ingest_drop, run_id_for
from ledgermatch.plans.export import export_workbooks
from ledgermatch.plans.store import RunStore
from ledgermatch.session import materialize
from ledgermatch.sources.every_file import read_every_file
from ledgermatch.sources.workbooks import decode_workbooks, new_workbooks


def _staged(store: RunStore, workbook_files: DataFrame) -> DataFrame:
    """Sheet rows of the files that the ledger lacks, decoded once."""
    fresh = new_workbooks(workbook_files, store.table("ingest_ledger"))
    return materialize(decode_workbooks(fresh), "decoded-workbooks")


def ingest_folder(store: RunStore, workbook_files: DataFrame, run_ts: datetime) -> DataFrame:
    """Ingest every new workbook as one run; one outcome per file."""
    return ingest_drop(store, _staged(store, workbook_files), run_ts, job="ingest-workbooks")


def report_folder(store: RunStore, workbook_files: DataFrame, run_ts: datetime) -> DataFrame:
    """Ingest every new workbook and write a report workbook for each PO touched.

    Returns ``po_number, file_name, content``, the PO's summary and its number of
    invoices. The workbooks lie under ``workbooks`` in the store's folder. A later
    run over the same files touches nothing and returns no rows; repeating a run
    at its own ``run_ts``, as after a failure, writes its workbooks again.
    """
    run_id = run_id_for(run_ts, REPORTING)
    incremental_run(store, _staged(store, workbook_files), run_ts, job=REPORTING)
    reports = store.run_rows("reports", [run_id])
    if reports is None:
        return store.spark.createDataFrame([], REPORTED)
    tables = [store.table(name) for name in ("po_line_items", "invoices", "invoice_line_items")]
    books = export_workbooks(reports, *tables, run_ts, f"{store.root}/workbooks")
    summary = store.run_rows("report_summary", [run_id]).select(*SUMMARY_COLUMNS)
    links = store.run_rows("report_invoices", [run_id]).groupBy("report_id")
    return (
        books.join(reports.select("po_number", "report_id"), "po_number")
        .join(summary, "po_number", "left")
        .join(links.agg(F.count(F.lit(1)).alias("linked_invoices")), "report_id", "left")
        .drop("report_id")
        .fillna(0)
    )


def run_drop_folder(store: RunStore, folder: str, run_ts: datetime) -> DataFrame:
    """The whole job on a folder of files: store what is sound, report on every PO touched, account for every file.

    Returns one row per new file (``source_file, kind, outcome``), whatever its name. The report
    workbooks lie under ``workbooks`` in the store's folder.
    """
    report_folder(store, read_every_file(store.spark, folder), run_ts)
    return store.run_rows("ingest_outcomes", [run_id_for(run_ts, REPORTING)]).select(*OUTCOME_COLUMNS)


REPORTING = "incremental-workbooks"
REPORTED = (
    "po_number string, file_name string, content binary, ordered_total decimal(20,2), invoiced_total decimal(20,2), "
    "total_variance decimal(21,2), mismatch_count bigint, linked_invoices bigint"
)
