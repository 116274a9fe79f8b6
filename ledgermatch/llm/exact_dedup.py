"""Exact deduplication by sorting the texts themselves.

Rows are range-partitioned and sorted by content, so equal texts become
neighbours; one pass over each range then compares every text with the one
before it in full. A text's leading characters and a 64-bit hash come first in
the sort key: splitters stay small however long the texts are, and the sort
seldom compares whole texts. The document id comes last, so a text repeated by
a large part of the corpus is spread over many ranges. What such a group's
ranges found is combined from their first and last runs only, at most two rows
per range.

Null texts count as empty. Rows without an id are kept only when no copy has
one. Columns other than the id and the text play no part, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import materialize, ship_package

HEAD_CHARS = 32


def _runs_of_equal_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of equal neighbours: its ids in order, the digest, and the first row's ``document``."""
    part = TaskContext.get().partitionId()
    done: list[tuple] = []
    text, ids, head = None, [], None

    def emit(rows: list[tuple]) -> pa.RecordBatch:
        columns = {
            "ids": pa.array([r[0] for r in rows], pa.list_(pa.int64())),
            "text_sha256": pa.array([r[1] for r in rows], pa.string()),
            "part": pa.array([part] * len(rows), pa.int32()),
            "at_edge": pa.array([r[3] for r in rows], pa.bool_()),
        }
        if rows[0][2] is not None:
            columns["document"] = pa.concat_arrays([r[2] for r in rows])
        return pa.RecordBatch.from_pydict(columns)

    at_start = True
    for batch in batches:
        documents = batch.column("document") if "document" in batch.schema.names else None
        texts = batch.column("text") if "text" in batch.schema.names else pc.struct_field(documents, "text")
        for i, (doc_id, value) in enumerate(zip(batch.column("id").to_pylist(), texts)):
            value = value.as_py() or ""
            if value == text:
                ids.append(doc_id)
                continue
            if text is not None:
                done.append((ids, hashlib.sha256(text.encode()).hexdigest(), head, at_start))
                at_start = False
            text, ids, head = value, [doc_id], documents and documents.slice(i, 1)
        if done:
            yield emit(done)
            done = []
    if text is not None:
        yield emit([(ids, hashlib.sha256(text.encode()).hexdigest(), head, True)])


def _groups(docs: DataFrame, normalise: Callable[[Column], Column] | None, keep: str, whole_rows: bool) -> DataFrame:
    """Runs of equal texts with ``keep_id``, ``group_size`` and ``leads`` (this run holds the row that stays).

    The runs are written once with the number of their range, so every reader sees the same ranges.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    text = normalise(text) if normalise else text
    carried = [F.struct("*").alias("document")] if whole_rows else []
    if normalise or not whole_rows:
        carried.append(text.alias("text"))
    keyed = docs.select(
        F.col("doc_id").cast("bigint").alias("id"),
        F.substring(text, 1, HEAD_CHARS).alias("head"),
        F.xxhash64(text).alias("hash"),
        *carried,
    )
    by_id = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    whole = F.col("text") if "text" in keyed.columns else F.coalesce("document.text", F.lit(""))
    ordered = keyed.repartitionByRange("head", "hash", by_id).sortWithinPartitions("head", "hash", whole, by_id)
    schema = "ids array<bigint>, text_sha256 string, part int, at_edge boolean"
    if whole_rows:
        schema += f", document {keyed.schema['document'].dataType.simpleString()}"
    runs = materialize(ordered.drop("head", "hash").mapInArrow(_runs_of_equal_texts, schema), "equal-texts")
    spanning = (
        runs.where("at_edge")
        .groupBy("text_sha256")
        .agg(
            F.min("part").alias("first_part"),
            F.min_by(F.element_at("ids", 1), "part").alias("first_id"),
            F.sum(F.size("ids")).alias("total"),
        )
    )
    return runs.join(F.broadcast(spanning), "text_sha256", "left").select(
        "*",
        F.when(F.col("first_part").isNull(), F.element_at("ids", 1)).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("total", F.size("ids")).cast("bigint").alias("group_size"),
        F.coalesce(F.col("part") == F.col("first_part"), F.lit(True)).alias("leads"),
    )


def exact_copies(
    docs: DataFrame, normalise: Callable[[Column], Column] | None = None, keep: str = "smallest"
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``normalise`` maps the text column before comparison. Exactly one row of
    every group is kept, also when a row is repeated with its id.
    """
    groups = _groups(docs, normalise, keep, whole_rows=False)
    return groups.select("*", F.posexplode("ids").alias("place", "doc_id")).select(
        "doc_id", "keep_id", "group_size", (F.col("leads") & (F.col("place") == 0)).alias("kept"), "text_sha256"
    )


def drop_exact_copies(
    docs: DataFrame, normalise: Callable[[Column], Column] | None = None, keep: str = "smallest"
) -> DataFrame:
    """The rows of ``docs`` that stay when every group of equal texts keeps one."""
    return _groups(docs, normalise, keep, whole_rows=True).where("leads").select("document.*")
