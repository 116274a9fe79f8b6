"""Packing documents into training sequences by first-fit decreasing.

Documents are cut at every full sequence; what is left of each is packed. Pieces are
dealt at random into groups that fit one task, and every group is packed on its own:
longest piece first, into the first sequence with room for it. A tournament tree
over the free room of all sequences finds that one in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermatch.llm.tokens import id_maker
from ledgermatch.session import materialize, ship_package

GROUP_PIECES = 10_000


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece; pieces are placed longest first."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # node i has the most room of its children 2i and 2i + 1
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def cut_documents(docs: DataFrame, ranks: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, start, length, doc_tokens, ids``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers. Every
    document ends with ``end_id``, so null and empty texts have one token.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = id_maker(shared.value)
        end, width = end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = ids_of(text.as_py() or "") + end
                for start in range(0, len(ids), width):
                    piece = ids[start : start + width]
                    rows.append((doc_id, start // 4, len(piece) // 4, len(ids) // 4, piece))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names=NAMES)

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary")


NAMES = ["doc_id", "start", "length", "doc_tokens", "ids"]
TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, start, length``; all columns stay.

    The pieces are written once, so that grouping sees the same rows when a task is
    repeated. Pieces that fill a sequence get one of their own. Sequence ids are
    unique, not consecutive.
    """
    ship_package(pieces.sparkSession)
    written = materialize(pieces, "pieces")
    groups = written.count() // GROUP_PIECES + 1
    schema = T.StructType([*written.schema, *(T.StructField(n, T.LongType()) for n in ("sequence_id", "offset"))])

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="_group").sort_values(["doc_id", "start", "length"], ignore_index=True)
        bins, group["offset"] = first_fit_decreasing(group["length"].to_numpy(), capacity)
        group["sequence_id"] = (key[0] << 32) + bins
        return group[schema.names]

    dealt = written.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, schema)
