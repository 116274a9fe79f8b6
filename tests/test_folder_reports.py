"""From workbook folders to reports, reports over several runs, and what past reports showed."""

from __future__ import annotations

from datetime import datetime

from ledgermatch import queries
from ledgermatch.plans.store import RunStore

RUN = datetime(2026, 7, 9, 6)


def test_overview_covers_the_tables_and_both_runs(spark, sf_small, scratch_dir):
    rows = {r.po_number: r for r in queries.report_after_runs(spark, sf_small, f"{scratch_dir}/store", RUN).collect()}
    store = RunStore(spark, sf_small, f"{scratch_dir}/store")
    assert len(store.committed_runs()) == 2
    assert set(rows) == {r.po_number for r in store.table("purchase_orders").collect()}
    assert sum(r.invoices for r in rows.values()) == store.table("invoices").count()
    new = {r.po_ref for r in store.run_rows("ingest_outcomes").collect() if r.outcome.startswith("Ingested")}
    for r in queries.po_summary(spark, sf_small).where("ordered_total != 0").collect():
        if r.po_number not in new:
            assert rows[r.po_number][:5] == tuple(r)


def test_each_workbook_is_decoded_once(spark, sf_small):
    plan = queries.decode_workbooks(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan
