"""A second chance for refused files whose only fault is their name or column layout."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch import schemas as S
from ledgermatch.operators import ingest
from ledgermatch.operators.layout import mended_sheets
from ledgermatch.plans.batch import commit_run, ingest_drop, run_id_for, write_ingest
from ledgermatch.plans.store import RunStore
from ledgermatch.session import materialize

BEYOND_REPAIR = [S.OUTCOME_UNREADABLE, S.OUTCOME_NO_DATA]


def recover_refused_files(store: RunStore, sheet_rows: DataFrame, run_ts: datetime) -> DataFrame:
    """Ingest a drop, then mend what it refused and judge that once more as a run of its own.

    All mended files are judged together against everything stored by then, so a mended PO also
    lets in the invoices that waited for it. Recovered documents are stored whole and enter the
    ledger after their rows; files refused again stay eligible for the next run. Returns
    ``source_file, first_outcome, kind, outcome`` for every file judged again.
    """
    first = ingest_drop(store, sheet_rows, run_ts)
    refused = first.where(~ingest.is_ingested(F.col("outcome")) & ~F.col("outcome").isin(BEYOND_REPAIR))
    run_id = run_id_for(run_ts, "recovery")
    if not store.is_committed(run_id):
        store.begin(run_id)
        again = sheet_rows.join(refused.select("source_file"), "source_file", "left_semi")
        mended = materialize(mended_sheets(again), "mended-sheets")
        verdicts = ingest.judge_drop(
            mended, store.table("ingest_ledger"), store.table("purchase_orders"), store.table("invoices")
        )
        write_ingest(store, run_id, run_ts, mended, verdicts)
        commit_run(store, run_id, run_ts)
    second = store.run_rows("ingest_outcomes", [run_id]).select(*ingest.OUTCOME_COLUMNS)
    return refused.select("source_file", F.col("outcome").alias("first_outcome")).join(second, "source_file")
