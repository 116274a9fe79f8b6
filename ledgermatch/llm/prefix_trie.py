"""The trie of conversation prefixes, which shows what can be computed once for many conversations.

A node is a distinct sequence of first turns; the root is the empty one. Conversations
are sorted by their turns, so all that share a prefix are neighbours. Within one range of
the sorted order, neighbours are joined by union-find over edges as deep as their common
prefix, deepest first: every merge makes a branching node, and what lies between
two merges is a chain of nodes with one child each.

Only the prefixes of a range's first and last conversation can reach into another
range. Their partial counts are kept apart, merged by prefix over all ranges, and
summed up along these boundary paths; everything else is final within its range. A
sequence shared by a large part of all conversations is spread over many ranges.

Turns are ordered by ``turn``, nulls first, then by their content; null roles and texts
count as empty, repeated turns stay, and turns without a conversation id are left out.
Turns are compared by the first half of their SHA-256 digest, so a conversation's texts
never meet in one task, only 16 bytes and a length for each turn. Other columns play no part. Without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.session import materialize, ship_package

IDS_PER_PIECE = 4096
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
FOREST = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, parent_key binary, path bigint, key binary, size bigint, ids string"
)
COLUMNS = [c.split()[0] for c in FOREST.split(", ")]
TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
NO_ENDS = hashlib.sha256(b"").hexdigest()


@dataclass
class Sequence:
    """Conversations with the same turns, in order of their ids."""

    ids: list[int]
    keys: list[bytes]
    sizes: list[int]

    def prefixes(self) -> list[bytes]:
        """The name of every prefix, from the empty one to the whole sequence."""
        digest, names = hashlib.sha256(), []
        for key in [b"", *self.keys]:
            digest.update(key)
            names.append(digest.digest()[:16])
        return names


@dataclass
class Component:
    """Neighbouring sequences that share their first ``depth`` turns, and what hangs from that node."""

    depth: int
    sizes: list[int]
    n: int
    low: int
    ends: list[int] | None
    first: bool
    last: bool
    children: int = 0
    leaves: int = 0
    saved: int = 0
    top_rows: list[dict] = field(default_factory=list)


class RangeForest:
    """The part of the trie that one sorted range of sequences forms."""

    def __init__(self, sequences: list[Sequence], part: int):
        self.rows: list[dict] = []
        self.sequences = sequences
        self.names = [sequences[0].prefixes(), sequences[-1].prefixes()]
        self.partial: list[dict[int, dict]] = [{}, {}]
        end = len(sequences) - 1
        self.parts = [
            Component(len(s.keys), s.sizes, len(s.ids), s.ids[0], s.ids, i == 0, i == end)
            for i, s in enumerate(sequences)
        ]
        self.parent = list(range(len(sequences)))
        shared = [_common(a.keys, b.keys) for a, b in zip(sequences, sequences[1:])]
        for i in sorted(range(end), key=shared.__getitem__, reverse=True):
            self._merge(self._root(i), self._root(i + 1), shared[i])
        self._lift(self.parts[self._root(0)], -1)
        for side in (0, 1) if end else (0,):
            self._write_path(side, 2 * part + side)

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def _merge(self, i: int, j: int, depth: int) -> None:
        a, b = self.parts[i], self.parts[j]
        self._lift(a, depth)
        self._lift(b, depth)
        if len(a.top_rows) < len(b.top_rows):
            i, j, a, b = j, i, b, a
        a.n, a.low, a.ends = a.n + b.n, min(a.low, b.low), a.ends or b.ends
        a.first, a.last = a.first or b.first, a.last or b.last
        a.children, a.leaves, a.saved = a.children + b.children, a.leaves + b.leaves, a.saved + b.saved
        a.top_rows += b.top_rows
        self.parent[j], self.parts[j] = i, None

    def _lift(self, c: Component, depth: int) -> None:
        """Finish the nodes of ``c`` below ``depth``; what remains is its node at ``depth``."""
        while c.depth > depth:
            saved = c.saved + (c.n - 1) * (c.sizes[c.depth - 1] if c.depth else 0)
            if c.first or c.last:
                side = 0 if c.first else 1
                name = self.names[side][c.depth]
                for row in c.top_rows:
                    row["parent_key"] = name
                self.partial[side][c.depth] = {
                    "conv_id": c.low, "n_convs": c.n, "n_children": c.children, "n_leaves": c.leaves, "saved_tokens": c.saved
                }
                for k in range(0, len(c.ends or ()), IDS_PER_PIECE):
                    piece = c.ends[k : k + IDS_PER_PIECE]
                    self.rows.append({"key": name, "conv_id": piece[0], "ids": ",".join(map(str, piece))})
                c.children, c.leaves, c.saved, c.top_rows = 0, 0, 0, []
            else:
                for row in c.top_rows:
                    row["parent_conv_id"] = c.low
                ends = hashlib.sha256(",".join(map(str, c.ends)).encode()).hexdigest() if c.ends else NO_ENDS
                node = dict(zip(NODE, (c.low, c.depth, None, c.n, c.children, c.leaves or 1, saved, ends)))
                self.rows.append(node)
                c.children, c.leaves, c.saved, c.top_rows = 1, c.leaves or 1, saved, [node]
            c.ends = None
            c.depth -= 1

    def _write_path(self, side: int, path: int) -> None:
        names, sizes = self.names[side], [0, *self.sequences[-side].sizes]
        for depth, (name, size) in enumerate(zip(names, sizes)):
            above = names[depth - 1] if depth else None
            self.rows.append(
                {"path": path, "key": name, "parent_key": above, "depth": depth, "size": size}
                | self.partial[side].get(depth, {})
            )


def _common(a: list[bytes], b: list[bytes]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _forest_of_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sequences: list[Sequence] = []
    for batch in batches:
        for conv_id, keys, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "keys", "sizes"))):
            if sequences and sequences[-1].keys == keys:
                sequences[-1].ids.append(conv_id)
            else:
                sequences.append(Sequence([conv_id], keys, sizes))
    if sequences:
        rows = RangeForest(sequences, TaskContext.get().partitionId()).rows
        types = [TYPES[c.split()[1]] for c in FOREST.split(", ")]
        for k in range(0, len(rows), 10_000):
            some = rows[k : k + 10_000]
            arrays = [pa.array([r.get(c) for r in some], t) for c, t in zip(COLUMNS, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=COLUMNS)


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 digest per key over its pieces in order, with one piece in hand at a time."""

    def row(key: bytes, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    current, digest = None, None
    for batch in batches:
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids")):
            if key == current:
                digest.update(b",")
            else:
                if current is not None:
                    yield row(current, digest)
                current, digest = key, hashlib.sha256()
            digest.update(ids.as_py().encode())
    if current is not None:
        yield row(current, digest)


def _boundary_nodes(forest: DataFrame) -> DataFrame:
    """Nodes that lie on the first or last path of some range, merged over all ranges."""
    on_path = forest.where(F.col("path").isNotNull())
    merged = on_path.groupBy("key").agg(
        F.min("path").alias("owner"),
        *[F.first(c).alias(c) for c in ("depth", "parent_key", "size")],
        F.min("conv_id").alias("conv_id"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    below = merged.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    nodes = merged.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = nodes.select(
        "key",
        "owner",
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("bigint")).alias("leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    # Every node counts on one path only, which holds all nodes above it.
    upwards = Window.partitionBy("path").orderBy(F.desc("depth"))
    counted = on_path.select("path", "depth", "key").join(own, "key")
    totals = (
        counted.select("key", *[F.sum(F.when(F.col("path") == F.col("owner"), F.col(c)).otherwise(0)).over(upwards).alias(c)
                                for c in ("leaves", "saved")])
        .groupBy("key")
        .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    pieces = forest.where(F.col("ids").isNotNull()).select("key", "conv_id", "ids")
    ends = pieces.repartition("key").sortWithinPartitions("key", "conv_id").select("key", "ids")
    digests = ends.mapInArrow(_digest_pieces, "key binary, ends_sha256 string")
    return (
        nodes.drop("n_leaves", "saved_tokens")
        .join(totals, "key")
        .join(digests, "key", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the smallest conversation that starts with the node's turns and
    ``parent_conv_id`` that of the node above; ``n_convs`` counts such conversations,
    ``n_children`` and ``n_leaves`` the next nodes and the childless ones below.
    ``saved_tokens`` is what computing the subtree's prefixes once saves, in characters, and
    ``ends_sha256`` digests the ids of the conversations that end here.
    ``conversations`` adds ids that may have no turn. ``partitions`` fixes the number of ranges.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    turn = F.struct(
        F.col("turn"),
        F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("key"),
        F.length(text).cast("bigint").alias("size"),
    )
    of_id = F.col("conv_id").cast("bigint").alias("conv_id")
    per_turn = turns.where(F.col("conv_id").isNotNull()).select(of_id, turn.alias("t"))
    sequences = per_turn.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(of_id).distinct()
        sequences = ids.join(sequences, "conv_id", "full")
    sequences = sequences.select(
        "conv_id",
        F.coalesce(F.col("t.key"), F.array().cast("array<binary>")).alias("keys"),
        F.coalesce(F.col("t.size"), F.array().cast("array<bigint>")).alias("sizes"),
    )
    ranges = [*([partitions] if partitions else []), "keys", "conv_id"]
    ordered = sequences.repartitionByRange(*ranges).sortWithinPartitions("keys", "conv_id")
    forest = materialize(ordered.mapInArrow(_forest_of_range, FOREST), "prefix-forest")
    boundary = materialize(_boundary_nodes(forest), "prefix-boundaries")
    above = boundary.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    inner = forest.where(F.col("path").isNull() & F.col("ids").isNull())
    columns = [c for c in NODE if c != "parent_conv_id"]
    below = inner.where(F.col("parent_key").isNotNull()).select(*columns, "parent_key").unionByName(
        boundary.select(*columns, "parent_key")
    )
    return inner.where(F.col("parent_key").isNull()).select(*NODE).unionByName(
        below.join(above, "parent_key", "left").withColumnRenamed("above", "parent_conv_id").select(*NODE)
    )
