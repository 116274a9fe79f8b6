"""Command line: ``spark-submit -m ledgermatch <job> --tables DIR [--out DIR] [--run-ts ISO]``.

Jobs: folder, reconcile, summary, ingest, incremental, report-all, replay, export, decode-folder.
Read-only jobs write their result as Parquet to ``--out``.

``folder --drop INBOX --tables DIR --out STORE`` does everything: it stores the sound documents of a
folder of workbooks, writes a report workbook for each PO that they touch, and shows what became of
every file. ``overview --tables DIR --store STORE --out DIR`` reports on all that such runs have stored.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from ledgermatch import queries
from ledgermatch.plans.folder import run_drop_folder
from ledgermatch.plans.maintenance import stored_overview
from ledgermatch.plans.store import RunStore
from ledgermatch.session import build_session
from ledgermatch.sources import workbooks
from ledgermatch.sources.drop_folder import read_drop_folder

READ_ONLY = {
    "reconcile": queries.reconciliation,
    "reconcile-corrected": queries.reconciliation_corrected,
    "summary": queries.po_summary,
    "summary-corrected": queries.po_summary_corrected,
    "items-not-in-po": queries.items_not_in_po,
    "po-lines-without-invoice": queries.po_lines_without_invoice,
    "rejections": queries.rejection_reasons,
    "constraint-audit": queries.stored_constraint_audit,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgermatch")
    parser.add_argument("job", choices=[*READ_ONLY, "folder", "overview", "ingest", "incremental", "report-all", "replay", "export", "decode-folder"])
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet (or a drop folder for decode-folder)")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--drop", help="folder of workbooks, for the folder job")
    parser.add_argument("--store", help="folder that earlier runs wrote to, for the overview job")
    parser.add_argument("--run-ts", help="run time, ISO format; default now")
    args = parser.parse_args(argv)
    spark = build_session()
    run_ts = datetime.fromisoformat(args.run_ts) if args.run_ts else None
    if args.job in READ_ONLY:
        READ_ONLY[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    elif args.job == "folder":
        store = RunStore(spark, args.tables, args.out)
        run_drop_folder(store, args.drop, run_ts or datetime.now()).show(truncate=False)
    elif args.job == "overview":
        stored_overview(RunStore(spark, args.tables, args.store)).write.mode("errorifexists").parquet(args.out)
    elif args.job == "ingest":
        queries.ingest_drop_batch(spark, args.tables, args.out, run_ts).show(truncate=False)
    elif args.job == "incremental":
        queries.incremental_reconcile_run(spark, args.tables, args.out, run_ts).show(truncate=False)
    elif args.job == "report-all":
        queries.report_run_all(spark, args.tables, args.out, run_ts).show(truncate=False)
    elif args.job == "replay":
        queries.replay_daily_runs(spark, args.tables, args.out).show(truncate=False)
    elif args.job == "export":
        queries.export_report_workbooks(spark, args.tables, args.out, run_ts).select("po_number", "file_name").show()
    elif args.job == "decode-folder":
        staged = workbooks.decode_workbooks(read_drop_folder(spark, args.tables))
        staged.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
