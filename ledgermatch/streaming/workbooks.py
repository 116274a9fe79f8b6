"""Watch a folder of raw workbooks and keep the report of every PO they touch up to date.

Each micro-batch decodes its new files once and passes them to the streaming
ingest, which keeps invoices that wait for their PO and commits the batch as one
run. A report workbook follows for every PO that the run touched. A batch that is
repeated after a failure finds its documents stored and writes only its workbooks
again, into a new folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.operators import ingest, matching
from ledgermatch.plans.export import export_workbooks
from ledgermatch.plans.store import RunStore
from ledgermatch.session import materialize
from ledgermatch.sources.drop_folder import BINARY_FILE, as_workbook_files
from ledgermatch.sources.workbooks import decode_workbooks, new_workbooks
from ledgermatch.streaming.ingest import process_batch, run_id_for_batch, stream_runs


def watch_drop_folder(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """The folder's files as a stream, oldest first."""
    files = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("maxFilesPerTrigger", files_per_batch)
    return as_workbook_files(files.load(folder))


def process_workbooks(store: RunStore, files: DataFrame, batch_id: int) -> None:
    """Store one micro-batch of workbook files and write the workbooks of the POs it touches."""
    run_id = run_id_for_batch(batch_id)
    run_ts = datetime.now().replace(microsecond=0)
    if not store.is_committed(run_id):
        fresh = new_workbooks(files, store.table("ingest_ledger"))
        process_batch(store, materialize(decode_workbooks(fresh), "decoded-workbooks"), batch_id, run_ts)
    touched = store.run_rows("reports", [run_id])
    if touched is not None:
        tables = [store.table(name) for name in ("po_line_items", "invoices", "invoice_line_items")]
        export_workbooks(touched, *tables, run_ts, f"{store.root}/workbooks")


def start_workbook_stream(
    store: RunStore, files: DataFrame, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Start storing and reporting on a stream of ``path, file_name, modification_time, length, content``."""
    writer = files.writeStream.foreachBatch(lambda batch, batch_id: process_workbooks(store, batch, batch_id))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def touched_pos(store: RunStore) -> DataFrame:
    """Every PO with a document from the stream: how many files it got, and its summary over all its lines."""
    outcomes = store.run_rows("ingest_outcomes", stream_runs(store))
    if outcomes is None:
        return store.spark.createDataFrame([], f"po_number string, documents bigint, {SUMMARY}")
    stored = outcomes.where(ingest.is_ingested(F.col("outcome")))
    documents = stored.groupBy(F.col("po_ref").alias("po_number")).agg(F.count(F.lit(1)).alias("documents"))
    lines = [
        store.table(name).join(documents.select("po_number"), "po_number", "left_semi")
        for name in ("po_line_items", "invoice_line_items")
    ]
    summary = matching.po_summary(documents.select("po_number"), *lines)
    return documents.join(summary, "po_number", "left").fillna(0)


SUMMARY = (
    "ordered_total decimal(20,2), invoiced_total decimal(20,2), total_variance decimal(21,2), mismatch_count bigint"
)
