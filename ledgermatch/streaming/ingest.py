"""Ingest drop files continuously with Structured Streaming.

Staged sheet rows arrive as files in a folder. Every micro-batch is one run of
the ``RunStore``: the batch's rows plus the rows of invoices still waiting for
their PO are judged against everything stored so far, accepted documents are
appended, reports of touched POs rebuilt, and the run committed. The run id is
the batch id, so a batch replayed after a restart finds its run committed and
is skipped, or, if it never committed, rewrites its own folders: no file is
skipped or applied twice.

State kept between batches, as committed tables of the store:

* ``pending_rows``   rows of invoices whose PO is unknown, retried every batch;
* ``outcome_counts`` running counts of last outcomes per (kind, outcome).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgermatch import schemas as S
from ledgermatch.operators import ingest
from ledgermatch.plans.batch import commit_run, write_ingest, write_reports
from ledgermatch.plans.store import RunStore

STAGED_COLUMNS = [f.name for f in S.SHEET_ROWS.fields]


def run_id_for_batch(batch_id: int) -> str:
    return f"stream-{batch_id:012d}"


def stream_runs(store: RunStore) -> list[str]:
    """Committed micro-batches, oldest first."""
    return [r for r in store.committed_runs() if r.startswith("stream-")]


def _latest(store: RunStore, name: str) -> DataFrame | None:
    runs = stream_runs(store)
    if not runs:
        return None
    return store.run_rows(name, [runs[-1]])


def process_batch(store: RunStore, batch: DataFrame, batch_id: int, run_ts: datetime | None = None) -> None:
    """Judge, store and report one micro-batch as one committed run."""
    run_id = run_id_for_batch(batch_id)
    if store.is_committed(run_id):
        return
    store.begin(run_id)
    ts = run_ts or datetime.now().replace(microsecond=0)
    pending = _latest(store, "pending_rows")
    rows = batch.select(*STAGED_COLUMNS)
    if pending is not None:
        rows = rows.unionByName(pending.select(*STAGED_COLUMNS))
    verdicts = ingest.judge_drop(
        rows,
        store.table("ingest_ledger"),
        store.table("purchase_orders"),
        store.table("invoices"),
        arrival_order=True,
    )
    write_ingest(store, run_id, ts, rows, verdicts)
    orphans = verdicts.where(F.array_contains("reasons", "orphan")).select("source_file")
    store.write(run_id, "pending_rows", rows.join(orphans, "source_file", "left_semi"))
    store.write(run_id, "outcome_counts", _next_counts(store, verdicts))
    write_reports(store, run_id, ts, ingest.affected_pos(verdicts), [run_id])
    commit_run(store, run_id, ts)


def _next_counts(store: RunStore, verdicts: DataFrame) -> DataFrame:
    """Previous counts, minus the earlier outcomes of files judged again, plus this batch's outcomes."""
    new = verdicts.select("source_file", "kind", "outcome", F.lit(1).alias("delta"))
    earlier = store.run_rows("ingest_outcomes", stream_runs(store))
    parts = [new.select("kind", "outcome", "delta")]
    if earlier is not None:
        last = earlier.groupBy("source_file").agg(F.max("run_id").alias("run_id"))
        previous = earlier.join(last, ["source_file", "run_id"]).join(
            verdicts.select("source_file"), "source_file", "left_semi"
        )
        parts.append(previous.select("kind", "outcome", F.lit(-1).alias("delta")))
    counts = _latest(store, "outcome_counts")
    if counts is not None:
        parts.append(counts.select("kind", "outcome", F.col("files").alias("delta")))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged.groupBy("kind", "outcome").agg(F.sum("delta").cast("bigint").alias("files")).where("files > 0")


def start_ingest_stream(
    spark: SparkSession,
    store: RunStore,
    source_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting staged-row files that appear in ``source_dir``, oldest file first."""
    stream = (
        spark.readStream.schema(S.SHEET_ROWS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(store, df, batch_id)).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_outcomes(store: RunStore) -> DataFrame:
    """Each streamed file with its kind and last outcome."""
    outcomes = store.run_rows("ingest_outcomes", stream_runs(store))
    if outcomes is None:
        return store.spark.createDataFrame([], "source_file string, kind string, outcome string")
    last = outcomes.groupBy("source_file").agg(F.max("run_id").alias("run_id"))
    return outcomes.join(last, ["source_file", "run_id"]).select("source_file", "kind", "outcome")


def outcome_counts(store: RunStore) -> DataFrame:
    counts = _latest(store, "outcome_counts")
    if counts is None:
        return store.spark.createDataFrame([], "kind string, outcome string, files bigint")
    return counts.select("kind", "outcome", "files")


def orphan_resolutions(store: RunStore) -> DataFrame:
    """Invoices that waited for a PO whose file arrived later, with both arrival times."""
    outcomes = store.run_rows("ingest_outcomes", stream_runs(store))
    if outcomes is None:
        return store.spark.createDataFrame(
            [], "source_file string, invoice_number string, po_number string, "
            "arrived_at timestamp_ntz, resolved_at timestamp_ntz"
        )
    invoices = outcomes.where(F.col("outcome") == S.OUTCOME_INGESTED_INVOICE).select(
        "source_file", F.col("document_id").alias("invoice_number"), F.col("po_ref").alias("po_number"),
        F.col("modification_time").alias("arrived_at"),
    )
    pos = outcomes.where(F.col("outcome") == S.OUTCOME_INGESTED_PO).select(
        F.col("document_id").alias("po_number"), F.col("modification_time").alias("resolved_at")
    )
    return (
        invoices.join(store.base("purchase_orders").select("po_number"), "po_number", "left_anti")
        .join(pos, "po_number")
        .where(F.col("resolved_at") > F.col("arrived_at"))
        .select("source_file", "invoice_number", "po_number", "arrived_at", "resolved_at")
    )
