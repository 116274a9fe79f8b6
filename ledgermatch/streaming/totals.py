"""Running invoiced totals per PO and item over a stream of invoice lines.

A streaming aggregation with no watermark: late lines are always added, and the
aggregation state lives in the query's checkpoint, so a restart resumes from it
without counting any line twice. Each micro-batch overwrites the totals table
with the complete result, keyed by batch id, which keeps the sink idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgermatch import schemas as S


def running_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("po_number", "item_code").agg(
        F.sum("quantity").alias("invoiced_qty"),
        F.sum("total_price").alias("invoiced_total"),
        F.count(F.lit(1)).alias("lines"),
    )


def start_totals_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Maintain ``sink_dir`` as the current totals of every invoice-line file seen in ``source_dir``."""
    lines = spark.readStream.schema(S.INVOICE_LINE_ITEMS).option("maxFilesPerTrigger", files_per_batch).parquet(
        source_dir
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a new attempt folder beside the old one; never overwrite.
        attempt = "a" + uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{sink_dir}/batch_id={batch_id:012d}/attempt={attempt}")

    return (
        running_totals(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def latest_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The totals of the latest batch (one complete attempt of it; attempts of a batch are equal)."""
    written = spark.read.parquet(sink_dir)
    last = written.agg(F.max("batch_id")).first()[0]
    latest = written.where(F.col("batch_id") == last)
    attempt = latest.agg(F.min("attempt")).first()[0]
    return latest.where(F.col("attempt") == attempt).drop("batch_id", "attempt")
