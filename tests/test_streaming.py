"""Streaming ingest and totals: results equal the one-batch answer, across a restart."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from ledgermatch.operators import ingest
from ledgermatch.operators.matching import invoiced_totals_corrected
from ledgermatch.plans.store import RunStore
from ledgermatch.streaming import ingest as stream_ingest
from ledgermatch.streaming import totals as stream_totals
from tests.test_runs import FILES, SCHEMA

ARRIVALS = {
    "Invoice_INV-1.xlsx": datetime(2026, 7, 1, 9),
    "Invoice_INV-2.xlsx": datetime(2026, 7, 1, 9),
    "PurchaseOrder_PO-1001.xlsx": datetime(2026, 7, 2, 9),
    "PurchaseOrder_PO-1002.xlsx": datetime(2026, 7, 3, 9),
}


def _rows(spark, names, copies=()):
    rows = []
    for name in names:
        header, lines = FILES[name]
        for i, cells in enumerate(lines, start=1):
            rows.append((f"/drop/{name}", name, ARRIVALS[name], 1000, header, i, cells, None))
    for original, copy_name, when in copies:
        header, lines = FILES[original]
        for i, cells in enumerate(lines, start=1):
            rows.append((f"/drop/{copy_name}", copy_name, when, 1000, header, i, cells, None))
    return spark.createDataFrame(rows, SCHEMA)


def test_stream_equals_single_batch_and_resolves_orphans(spark, scratch_dir):
    # A later copy of PO-1001 under a name that sorts first: arrival order, not the name, must win.
    copies = [("PurchaseOrder_PO-1001.xlsx", "PurchaseOrder_A-copy.xlsx", datetime(2026, 7, 4, 9))]
    everything = _rows(spark, list(FILES), copies)
    source = os.path.join(scratch_dir, "source")
    batches = [
        ["Invoice_INV-1.xlsx", "Invoice_INV-2.xlsx"],
        ["PurchaseOrder_PO-1001.xlsx"],
        ["PurchaseOrder_PO-1002.xlsx"],
    ]
    store = RunStore(spark, os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "store"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    for k, names in enumerate(batches):
        _rows(spark, names).coalesce(1).write.parquet(os.path.join(source, f"chunk-{k}"))
    stream_ingest.start_ingest_stream(spark, store, f"{source}/*", checkpoint).awaitTermination()
    # Restart on the same checkpoint with one more arrival: nothing is read twice.
    _rows(spark, [], copies).coalesce(1).write.parquet(os.path.join(source, "chunk-3"))
    stream_ingest.start_ingest_stream(spark, store, f"{source}/*", checkpoint).awaitTermination()

    streamed = {r.source_file: r.outcome for r in stream_ingest.stream_outcomes(store).collect()}
    empty = spark.createDataFrame([], "id string")
    one_batch = ingest.decide_batch(ingest.judge_files(everything), empty, empty, arrival_order=True)
    expected = {r.source_file: r.outcome for r in one_batch.collect()}
    assert streamed == expected
    assert streamed["/drop/PurchaseOrder_A-copy.xlsx"] == "Failed to Ingest Purchase Order"
    counts = {(r.kind, r.outcome): r.files for r in stream_ingest.outcome_counts(store).collect()}
    assert counts == {("invoice", "Ingested Invoice"): 2, ("purchase_order", "Ingested Purchase Order"): 2,
                      ("purchase_order", "Failed to Ingest Purchase Order"): 1}
    resolved = {r.invoice_number: (r.arrived_at, r.resolved_at) for r in stream_ingest.orphan_resolutions(store).collect()}
    assert resolved == {
        "INV-1": (datetime(2026, 7, 1, 9), datetime(2026, 7, 2, 9)),
        "INV-2": (datetime(2026, 7, 1, 9), datetime(2026, 7, 2, 9)),
    }


def test_stream_totals_survive_restart(spark, sf_small, scratch_dir):
    lines = spark.read.parquet(f"{sf_small}/invoice_line_items.parquet")
    source, sink, checkpoint = (os.path.join(scratch_dir, p) for p in ("source", "sink", "checkpoint"))
    # Out-of-order arrival: later lines first, then the earlier (late) ones after a restart.
    cut = lines.agg(F.expr("percentile_approx(line_id, 0.5)")).first()[0]
    lines.where(F.col("line_id") > cut).coalesce(1).write.parquet(os.path.join(source, "a"))
    stream_totals.start_totals_stream(spark, f"{source}/*", sink, checkpoint).awaitTermination()
    lines.where(F.col("line_id") <= cut).coalesce(1).write.parquet(os.path.join(source, "b"))
    stream_totals.start_totals_stream(spark, f"{source}/*", sink, checkpoint).awaitTermination()
    got = {(r.po_number, r.item_code): (r.invoiced_qty, r.invoiced_total, r.lines)
           for r in stream_totals.latest_totals(spark, sink).collect()}
    want = {
        (r.po_number, r.item_code): (r.invoiced_qty, r.invoiced_total, r.n)
        for r in invoiced_totals_corrected(lines)
        .join(lines.groupBy("po_number", "item_code").agg(F.count(F.lit(1)).alias("n")), ["po_number", "item_code"])
        .collect()
    }
    assert got == want


def test_first_copy_that_can_be_stored_wins_however_arrivals_are_cut(spark, scratch_dir):
    # INV-1 arrives for PO-1001, which comes last; its copy names PO-1002, which is there by then.
    header, lines = FILES["Invoice_INV-1.xlsx"]
    copy = [
        ("/drop/Invoice_copy.xlsx", "Invoice_copy.xlsx", datetime(2026, 7, 1, 20), 1000, header, i, [c[0], "PO-1002", *c[2:]], None)
        for i, c in enumerate(lines, start=1)
    ]
    late = datetime(2026, 7, 5)
    arrivals = [
        _rows(spark, ["Invoice_INV-1.xlsx"]),
        _rows(spark, [], [("PurchaseOrder_PO-1002.xlsx", "PurchaseOrder_early.xlsx", datetime(2026, 7, 1, 12))]),
        spark.createDataFrame(copy, SCHEMA),
        _rows(spark, [], [("PurchaseOrder_PO-1001.xlsx", "PurchaseOrder_late.xlsx", late)]),
    ]
    for cuts in ([0, 4], [0, 1, 3, 4], [0, 3, 4]):
        store = RunStore(spark, os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, f"store-{len(cuts)}-{cuts[1]}"))
        for batch_id, (start, end) in enumerate(zip(cuts, cuts[1:])):
            batch = arrivals[start]
            for more in arrivals[start + 1 : end]:
                batch = batch.unionByName(more)
            stream_ingest.process_batch(store, batch, batch_id)
        outcomes = {r.source_file: r.outcome for r in stream_ingest.stream_outcomes(store).collect()}
        assert outcomes["/drop/Invoice_copy.xlsx"] == "Ingested Invoice"
        assert outcomes["/drop/Invoice_INV-1.xlsx"] == "Failed to Ingest Invoice"


def test_stream_finishes_when_joins_shuffle(spark, no_broadcasts, sf_small, scratch_dir):
    rows = spark.read.parquet(f"{sf_small}/sheet_rows.parquet")
    store = RunStore(spark, sf_small, scratch_dir)
    early = F.col("modification_time") < F.lit(datetime(2026, 7, 4))
    for batch_id, batch in enumerate([rows.where(early), rows.where(~early)]):
        stream_ingest.process_batch(store, batch, batch_id)
    counts = {(r.kind, r.outcome): r.files for r in stream_ingest.outcome_counts(store).collect()}
    last = stream_ingest.stream_outcomes(store).groupBy("kind", "outcome").count().collect()
    assert counts == {(r.kind, r.outcome): r["count"] for r in last} != {}
    resolved = stream_ingest.orphan_resolutions(store).collect()
    assert resolved and all(r.resolved_at > r.arrived_at for r in resolved)
