"""Batch jobs: ingest a drop, rebuild reports, replay a drop day by day, maintain tables.

Each job is one run of a ``RunStore``: it reads the committed state, writes its
rows under its own ``run_id`` (ledger rows after the data they describe) and
commits last. Runs are keyed by their run time and kind of job, so repeating a run after a
failure rewrites the same folders and commits once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch import schemas as S
from ledgermatch.functions.keys import with_sequence
from ledgermatch.operators import ingest, matching, reports
from ledgermatch.plans.store import RunStore, buckets_of, run_concurrently

REPORT_PARTS = [
    "report_summary",
    "report_reconciliation",
    "report_items_not_in_po",
    "report_po_lines_without_invoice",
    "report_raw_po_lines",
    "report_raw_invoice_lines",
]


def run_id_for(run_ts: datetime, job: str) -> str:
    """Run time to the microsecond and kind of job, so that different jobs at one time are different runs."""
    return f"{run_ts:%Y%m%dT%H%M%S%f}-{job}"


class RunStopped(RuntimeError):
    """Raised when a run is told to stop after a given write (used to exercise restarts)."""


def _step(run_id: str, step: str, stop_after: str | None) -> None:
    if stop_after == step:
        raise RunStopped(f"run {run_id} stopped after writing {step}")


def write_ingest(
    store: RunStore,
    run_id: str,
    run_ts: datetime,
    sheet_rows: DataFrame,
    verdicts: DataFrame,
    stop_after: str | None = None,
) -> None:
    """Append ingested documents, their lines, the outcome table and then the ledger."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    po_lines = ingest.load_purchase_orders(sheet_rows, verdicts)
    inv_lines = ingest.load_invoices(sheet_rows, verdicts)
    new_pos = verdicts.where(F.col("outcome") == S.OUTCOME_INGESTED_PO).select(
        F.col("document_id").alias("po_number"), ts.alias("created_at")
    )
    new_invoices = verdicts.where(F.col("outcome") == S.OUTCOME_INGESTED_INVOICE).select(
        F.col("document_id").alias("invoice_number"), F.col("po_ref").alias("po_number"), ts.alias("created_at")
    )

    def write_lines(name: str, lines: DataFrame, order: list[str], columns: list[str]) -> None:
        first = store.high_water(name, "line_id") + 1
        rows = with_sequence(lines, order, "line_id", first)
        stamped = rows.select("line_id", *columns, ts.alias("created_at"), ts.alias("updated_at"))
        store.write(run_id, name, stamped, ["po_number"])

    # Documents, lines and outcomes are independent writes; the ledger follows them.
    run_concurrently(
        [
            lambda: store.write(run_id, "purchase_orders", new_pos, ["po_number"]),
            lambda: write_lines("po_line_items", po_lines, ["po_number", "po_line"], matching_po_columns()),
            lambda: store.write(run_id, "invoices", new_invoices, ["po_number"]),
            lambda: write_lines(
                "invoice_line_items", inv_lines, ["invoice_number", "item_code"], matching_invoice_columns()
            ),
            lambda: store.write(
                run_id,
                "ingest_outcomes",
                verdicts.select(
                    "source_file", "kind", "outcome", "reasons", "modification_time", "document_id", "po_ref"
                ),
            ),
        ]
    )
    _step(run_id, "po_line_items", stop_after)
    new_lines = store.run_rows("invoice_line_items", [run_id])
    if new_lines is not None:
        store.write(run_id, "invoiced_totals", matching.totals_to_store(new_lines))
    ledger = verdicts.where(ingest.is_ingested(F.col("outcome"))).select(
        F.col("source_file").alias("path"),
        "modification_time",
        F.col("file_length").alias("length"),
        "kind",
        ts.alias("ingested_at"),
    )
    store.write(run_id, "ingest_ledger", ledger)
    _step(run_id, "ingest_ledger", stop_after)


def _marks(store: RunStore, run_id: str, ids: dict[str, str]) -> dict[str, int]:
    """Largest id this run wrote to each table (a scan of this run's rows only)."""
    def top(name: str, col: str):
        rows = store.run_rows(name, [run_id])
        return rows.agg(F.max(col)).first()[0] if rows is not None else None

    found = run_concurrently([lambda n=name, c=col: top(n, c) for name, col in ids.items()])
    return {name: int(v) for name, v in zip(ids, found) if v is not None}


ID_COLUMNS = {
    "po_line_items": "line_id",
    "invoice_line_items": "line_id",
    "reports": "report_id",
    "report_invoices": "link_id",
}


def commit_run(store: RunStore, run_id: str, run_ts: datetime) -> None:
    """Record the run's id marks, then commit it."""
    store.record_marks(run_id, _marks(store, run_id, ID_COLUMNS))
    store.commit(run_id, run_ts)


def matching_po_columns() -> list[str]:
    return ["po_number", "po_line", "item_code", "description", "quantity", "unit_price", "total_price"]


def matching_invoice_columns() -> list[str]:
    return ["invoice_number", "po_number", "item_code", "description", "quantity", "unit_price", "total_price"]


def write_reports(
    store: RunStore,
    run_id: str,
    run_ts: datetime,
    scope: DataFrame,
    include: list[str],
    stop_after: str | None = None,
) -> None:
    """Write the six report parts for the POs in ``scope``, their report rows and invoice links.

    All parts read one snapshot: the committed runs plus ``include``. ``scope`` may
    ask for several reports of a PO by adding ``created_at`` and ``last_run``: such
    a report covers only what runs up to ``last_run`` stored. Therefore every part
    is computed per PO and report, a struct in place of the PO number.
    """
    if scope.isEmpty():
        # Nothing was touched: no report, no link, nothing to write.
        _step(run_id, "report_invoices", stop_after)
        return
    if "last_run" not in scope.columns:
        ts = F.lit(run_ts).cast("timestamp_ntz")
        scope = scope.select("po_number", ts.alias("created_at"), F.lit(None).cast("string").alias("last_run"))
    snapshot = store.snapshot(include)
    first = store.high_water("reports", "report_id", snapshot) + 1
    # Six parts read the reports and the stored rows that they cover, so these are persisted
    # for the length of this step (a lost block is recomputed from its lineage).
    new_reports = with_sequence(scope.distinct(), ["created_at", "po_number"], "report_id", first).persist(KEPT)
    cached = [new_reports]
    buckets = buckets_of(new_reports)

    def covered(name: str, columns: list[str]) -> DataFrame:
        # What is persisted keeps all its columns, so those that no part shows go before the join.
        rows = store.table(name, runs=snapshot, with_run=True, buckets=buckets).select(*columns, "run_id")
        rows = rows.join(new_reports.drop("created_at"), "po_number").where(
            F.col("last_run").isNull() | (F.col("run_id") <= F.col("last_run"))
        )
        keyed = rows.withColumn("po_number", F.struct("po_number", "report_id"))
        cached.append(keyed.drop("report_id", "last_run", "run_id").persist(KEPT))
        return cached[-1]

    try:
        po_lines = covered("po_line_items", matching_po_columns())
        invoices = covered("invoices", ["invoice_number", "po_number"])
        inv_lines = covered("invoice_line_items", matching_invoice_columns())
        keys = new_reports.select(F.struct("po_number", "report_id").alias("po_number"))
        totals = matching.added_up(covered("invoiced_totals", TOTALS_COLUMNS))
        recon = matching.reconcile_totals(po_lines, totals)
        parts = {
            "report_summary": matching.summary_of(keys, recon),
            "report_reconciliation": recon,
            "report_items_not_in_po": matching.items_not_in_po(po_lines, inv_lines),
            "report_po_lines_without_invoice": matching.po_lines_without_invoice(po_lines, totals),
            "report_raw_po_lines": reports.raw_po_lines(po_lines),
            "report_raw_invoice_lines": reports.ranked_invoice_lines(inv_lines),
        }

        def write_part(name: str, part: DataFrame) -> None:
            rest = [c for c in part.columns if c != "po_number"]
            store.write(run_id, name, part.select("po_number.*", *rest), ["po_number"])

        run_concurrently([lambda n=name, d=df: write_part(n, d) for name, df in parts.items()])
        _step(run_id, "report_parts", stop_after)
        store.write(run_id, "reports", new_reports.select("report_id", "po_number", "created_at"), ["po_number"])
        _step(run_id, "reports", stop_after)
        pairs = invoices.select("po_number.report_id", "invoice_number").distinct()
        link_first = store.high_water("report_invoices", "link_id", snapshot) + 1
        links = with_sequence(pairs, ["report_id", "invoice_number"], "link_id", link_first)
        store.write(run_id, "report_invoices", links.select("link_id", "report_id", "invoice_number"))
    finally:
        for df in cached:
            df.unpersist()
    _step(run_id, "report_invoices", stop_after)


KEPT = StorageLevel.MEMORY_AND_DISK
TOTALS_COLUMNS = ["po_number", "item_code", "description", "invoiced_qty", "invoiced_total", "invoiced_lines"]


def ingest_drop(
    store: RunStore, sheet_rows: DataFrame, run_ts: datetime, stop_after: str | None = None, job: str = "ingest"
) -> DataFrame:
    """Ingest one drop batch as a committed run and return its per-file outcomes.

    Drops from several folders at one run time need different names of ``job``.
    """
    run_id = run_id_for(run_ts, job)
    if not store.is_committed(run_id):
        store.begin(run_id)
        verdicts = ingest.judge_drop(
            sheet_rows,
            store.table("ingest_ledger"),
            store.table("purchase_orders"),
            store.table("invoices"),
        )
        write_ingest(store, run_id, run_ts, sheet_rows, verdicts, stop_after)
        commit_run(store, run_id, run_ts)
    return store.run_rows("ingest_outcomes", [run_id]).select(*ingest.OUTCOME_COLUMNS)


def incremental_run(
    store: RunStore, sheet_rows: DataFrame, run_ts: datetime, stop_after: str | None = None, job: str = "incremental"
) -> DataFrame:
    """Ingest new files, rebuild the report of every touched PO, add audit rows, commit.

    Returns the summary of each affected PO. A committed run is not repeated, so drops from
    several folders at one run time need different names of ``job``.
    """
    run_id = run_id_for(run_ts, job)
    if not store.is_committed(run_id):
        store.begin(run_id)
        verdicts = ingest.judge_drop(
            sheet_rows,
            store.table("ingest_ledger"),
            store.table("purchase_orders"),
            store.table("invoices"),
        )
        write_ingest(store, run_id, run_ts, sheet_rows, verdicts, stop_after)
        scope = ingest.affected_pos(verdicts)
        write_reports(store, run_id, run_ts, scope, [run_id], stop_after)
        commit_run(store, run_id, run_ts)
    summary = store.run_rows("report_summary", [run_id]) if store.is_committed(run_id) else None
    if summary is None:
        return store.spark.createDataFrame([], "po_number string, ordered_total decimal(20,2), "
                                               "invoiced_total decimal(20,2), total_variance decimal(21,2), "
                                               "mismatch_count bigint")
    return summary.select(*matching.SUMMARY_COLUMNS)


def report_all(store: RunStore, run_ts: datetime, skip_deleted: DataFrame | None = None) -> DataFrame:
    """Rebuild the report of every stored PO from one snapshot; return each PO's invoice-link count.

    ``skip_deleted`` (e.g. ``po_deletions``) lists POs marked deleted; they get no report.
    """
    run_id = run_id_for(run_ts, "reports")
    if not store.is_committed(run_id):
        store.begin(run_id)
        scope = store.table("purchase_orders").select("po_number")
        if skip_deleted is not None:
            scope = scope.join(skip_deleted.select("po_number"), "po_number", "left_anti")
        write_reports(store, run_id, run_ts, scope, [], None)
        commit_run(store, run_id, run_ts)
    links = store.run_rows("report_invoices", [run_id])
    new_reports = store.run_rows("reports", [run_id])
    if new_reports is None:
        return store.spark.createDataFrame([], "po_number string, linked_invoices bigint")
    new_reports = new_reports.select("report_id", "po_number")
    counts = links.groupBy("report_id").agg(F.count(F.lit(1)).alias("_n")) if links is not None else None
    out = new_reports if counts is None else new_reports.join(counts, "report_id", "left")
    n = F.col("_n") if counts is not None else F.lit(None)
    return out.select("po_number", F.coalesce(n, F.lit(0)).cast("bigint").alias("linked_invoices"))


def replay_days(store: RunStore, sheet_rows: DataFrame) -> DataFrame:
    """Replay the drop one calendar day at a time, retrying every file not yet ingested.

    Each day's batch is every file dated up to that day that the ledger lacks, so
    a rejected file is tried again. All sheets are judged once, before the first
    day; a day then decides on one row per file. Its rows are committed before the
    next day starts. The reports of all days follow in one pass: one per day and PO
    touched, each over what was stored by then. The list of days is collected to
    the driver; it is bounded by the calendar, not by the data.
    """
    day_of = F.to_date("modification_time")
    files = ingest.judged_files(sheet_rows, store.table("ingest_ledger"))
    days = [r.day for r in files.select(day_of.alias("day")).distinct().orderBy("day").collect()]
    runs = {}
    for day in days:
        run_ts = datetime(day.year, day.month, day.day) + timedelta(days=1) - timedelta(seconds=1)
        run_id = run_id_for(run_ts, "replay")
        runs[run_id] = run_ts
        if store.is_committed(run_id):
            continue
        store.begin(run_id)
        waiting = ingest.not_in_ledger(files.where(day_of <= F.lit(day)), store.table("ingest_ledger"))
        verdicts = ingest.verdicts_of(waiting, store.table("purchase_orders"), store.table("invoices"))
        write_ingest(store, run_id, run_ts, sheet_rows, verdicts)
        commit_run(store, run_id, run_ts)
    outcomes = store.run_rows("ingest_outcomes")
    if outcomes is None:
        return store.spark.createDataFrame([], "source_file string, outcome string, run_date date")
    if runs:
        last_ts = max(runs.values())
        report_run = run_id_for(last_ts, "replay-reports")
        if not store.is_committed(report_run):
            store.begin(report_run)
            touched = outcomes.where(F.col("run_id").isin(*runs) & ingest.is_ingested(F.col("outcome"))).select(
                F.col("po_ref").alias("po_number"),
                F.to_timestamp_ntz(F.substring("run_id", 1, 15), F.lit("yyyyMMdd'T'HHmmss")).alias("created_at"),
                F.col("run_id").alias("last_run"),
            )
            write_reports(store, report_run, last_ts, touched, [])
            commit_run(store, report_run, last_ts)
    last = outcomes.groupBy("source_file").agg(F.max("run_id").alias("run_id"))
    return outcomes.join(last, ["source_file", "run_id"]).select(
        "source_file",
        "outcome",
        F.to_date(F.to_timestamp(F.substring("run_id", 1, 8), "yyyyMMdd")).alias("run_date"),
    )
