"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

A fingerprint has a bit set where more than half of the document's shingle hashes
have it set. Fingerprints are cut into ``max_distance`` + 6 blocks; two that differ
in at most ``max_distance`` bits agree in at least six of them, so an equi-join on
every choice of six blocks finds each close pair, and the Hamming distance
decides. Equal fingerprints are merged first. What meets in a join key then are
different fingerprints that differ in the few remaining bits only, so neither the
candidates of a key nor the partners of a fingerprint grow with the corpus.

Null, empty and blank texts have fingerprint zero. Columns other than the id and
the text play no part, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.components import smallest_reachable
from ledgermatch.session import materialize, ship_package

SHARED_BLOCKS = 6
HASH_SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, A-Z lower-cased, as a signed integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) of every document."""
    ship_package(docs.sparkSession)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"]
            )

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(of_batches, "doc_id bigint, fingerprint bigint")


def _block_masks(max_distance: int) -> list[int]:
    """Signed masks that keep ``SHARED_BLOCKS`` of the blocks, one for every choice."""
    n = max_distance + SHARED_BLOCKS
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``(low, high)`` of different values of ``fingerprint`` at most ``max_distance`` bits apart.

    Spark estimates the join's sides without the rows that ``posexplode`` adds and would broadcast
    them through the driver, hence the merge hint.
    """
    masks = F.array(*[F.lit(m).cast("bigint") for m in _block_masks(max_distance)])
    keyed = (
        prints.select("fingerprint")
        .distinct()
        .select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
        .select("fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))
    )
    low, high = keyed.alias("low"), keyed.alias("high")
    apart = F.bit_count(F.col("low.fingerprint").bitwiseXOR(F.col("high.fingerprint")))
    return low.hint("merge").join(
        high,
        (F.col("low.choice") == F.col("high.choice"))
        & (F.col("low.shared") == F.col("high.shared"))
        & (F.col("low.fingerprint") < F.col("high.fingerprint"))
        & (apart <= max_distance),
    ).select(F.col("low.fingerprint").alias("low"), F.col("high.fingerprint").alias("high"))


def near_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_distance``
    differing bits reach, the document itself included. The joined tables grow with the
    corpus, so they are merged: a broadcast would pass them through the driver's memory.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = smallest_reachable(close_pairs(prints, max_distance))
    rooted = firsts.join(roots.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(components.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay when every component keeps the document with the smallest id.

    Rows that share an id stay or go together; they stay if one of them leads its
    component. Rows without an id stay.
    """
    found = near_copies(docs, shingle, max_distance)
    leads = F.coalesce(F.bool_or(F.col("doc_id") == F.col("component_id")), F.lit(True))
    dropped = found.groupBy("doc_id").agg(leads.alias("leads")).where("not leads").select("doc_id")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti")
