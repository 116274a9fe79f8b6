"""Maintenance jobs that write new versions of stored tables.

Stored tables are never edited in place. A job writes the tables it changes as
``<out_dir>/<table>.parquet``, so ``out_dir`` can serve as the tables folder of
later jobs (tables it does not change are read from the old folder). Files are
clustered by their main key for min/max skipping.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch import schemas as S
from ledgermatch.operators import maintenance, matching
from ledgermatch.operators.reports import po_overview
from ledgermatch.plans.batch import run_id_for
from ledgermatch.plans.store import BUCKETED, RunStore, buckets_of, run_concurrently, write_by_po
from ledgermatch.session import materialize
from ledgermatch.sources.tables import Tables, table_path

CLUSTER_BY = {
    "purchase_orders": "po_number",
    "po_line_items": "po_number",
    "invoices": "po_number",
    "invoice_line_items": "po_number",
    "reports": "po_number",
    "report_invoices": "report_id",
}


def stored_overview(store: RunStore, pos: DataFrame | None = None) -> DataFrame:
    """``po_overview`` of all that is stored, or of some POs, whose part of the store alone is read."""
    buckets = None if pos is None else buckets_of(pos)
    tables = [store.table(name, buckets=buckets) for name in ("purchase_orders", "po_line_items", "invoices", "invoiced_totals")]
    if pos is not None:
        tables = [t.join(pos.select("po_number"), "po_number", "left_semi") for t in tables]
    return po_overview(*tables[:3], matching.added_up(tables[3]))


MAINTAINED = ["po_number", "invoices", "ordered_total", "invoiced_total", "total_variance", "mismatch_count"]


def maintain(store: RunStore, po_deletions: DataFrame, line_changes: DataFrame, run_ts: datetime) -> DataFrame:
    """One run that deletes POs with everything under them and then changes PO lines, whichever run stored them.

    Only the requests' results are written; no stored table is rewritten. Later reads of the
    store apply them. Returns a row per deleted PO, as it stood before, and per PO with a changed line, as it stands now.
    """
    run_id = run_id_for(run_ts, "maintenance")
    if not store.is_committed(run_id):
        store.begin(run_id)
        earlier = store.committed_runs()
        doomed = materialize(maintenance.deletion_scope(po_deletions, store.table("purchase_orders")), "doomed-pos")
        buckets = buckets_of(doomed)
        shown = stored_overview(store, doomed).select(*MAINTAINED).withColumn("deleted", F.lit(True))
        under = {
            key: store.table(name, buckets=buckets).join(doomed, "po_number", "left_semi").select(key)
            for name, key in (("reports", "report_id"), ("invoices", "invoice_number"))
        }
        links = store.table("report_invoices")
        gone_links = [links.join(keys, key, "left_semi").select("link_id") for key, keys in under.items()]
        lines = store.table("po_line_items").join(line_changes.select("line_id"), "line_id", "left_semi")
        lines = lines.join(doomed, "po_number", "left_anti")
        changes = maintenance.apply_line_changes(lines, line_changes, run_ts)[0].where("applied").drop("applied")
        seen = store.spark.createDataFrame([(r,) for r in earlier], "earlier string")
        run_concurrently(
            [
                lambda: store.write(run_id, "maintained_pos", shown),
                lambda: store.write(run_id, "deleted_pos", doomed),
                lambda: store.write(run_id, "deleted_links", gone_links[0].unionByName(gone_links[1]).distinct()),
                lambda: store.write(run_id, "changed_lines", changes.join(lines.select("line_id", "po_number"), "line_id")),
                lambda: store.write(run_id, "runs_before", seen.union(store.spark.createDataFrame([("",)], "earlier string"))),
            ]
        )
        store.commit(run_id, run_ts)
    changed = store.run_rows("changed_lines", [run_id])
    shown = store.run_rows("maintained_pos", [run_id]).drop("run_id")
    if changed is None:
        return shown
    now = stored_overview(store, changed.select("po_number").distinct()).select(*MAINTAINED)
    return shown.unionByName(now.withColumn("deleted", F.lit(False)))


def write_tables(tables: dict[str, DataFrame], out_dir: str, by_po: bool = False) -> None:
    for name, df in tables.items():
        if by_po and name in BUCKETED and not df.isEmpty():
            write_by_po(df, table_path(out_dir, name), [CLUSTER_BY[name]])
        else:
            df.sortWithinPartitions(CLUSTER_BY.get(name, df.columns[0])).write.mode("errorifexists").parquet(
                table_path(out_dir, name)
            )


def delete_pos(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Apply the deletion requests: write the six stored tables without the removed rows.

    Returns the removed rows as (table_name, row_key), read back from ``out_dir``.
    """
    t = Tables(spark, tables_dir)
    removed, kept = maintenance.cascade_delete({n: t[n] for n in S.STORED_TABLES}, t.po_deletions)
    write_tables(kept, out_dir)
    removed.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/_removed_rows")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/_removed_rows")


def update_lines(spark: SparkSession, tables_dir: str, out_dir: str, run_ts) -> DataFrame:
    """Apply the line change requests: write the new ``po_line_items``; return the per-line result."""
    t = Tables(spark, tables_dir)
    changes, lines = maintenance.apply_line_changes(t.po_line_items, t.line_changes, run_ts)
    write_tables({"po_line_items": lines}, out_dir)
    changes.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/_line_changes_applied")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/_line_changes_applied")


COMPACTED_TABLES = [*S.STORED_TABLES, "ingest_ledger"]


def compact(store, out_dir: str) -> list[str]:
    """Fold the base snapshot and every committed run into one new snapshot folder.

    ``out_dir`` then serves as the base of a fresh store; the old folders are
    left for the operator to retire. Returns the runs that were folded in.
    """
    runs = store.committed_runs()
    write_tables({name: store.table(name, runs=runs) for name in COMPACTED_TABLES}, out_dir, by_po=True)
    return runs
