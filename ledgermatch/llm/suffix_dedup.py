"""Removal of passages that repeat anywhere in the corpus, found by sorting suffixes.

A byte goes when some string of ``length`` bytes that covers it also starts elsewhere, in
another document or the same one. That asks for suffixes which share their first
``length`` bytes. To sort far fewer of them than there are bytes, suffixes are taken in runs:

1. The leading token of a suffix is the 96-byte string with the smallest hash within its
   first ``length`` bytes (the leftmost of equals). Equal suffixes have equal leading tokens,
   and neighbouring suffixes mostly share theirs: such a run has one row.
2. Sampled splitters range-partition the rows by leading token and digest of the run's text.
   Equal runs become neighbours, and all their suffixes repeat.
3. Tokens with different runs remain: where copies begin, end or differ. One copy of each such
   run is fetched from its document, and ranges of them are sorted suffix by suffix, eight bytes
   at a time, as multikey quicksort does: only ties go on to the next eight.
4. A token at the edge of a sorted block may go on in another block. Runs are sorted by what
   follows from the token on, so a suffix can have an equal in another block only if it agrees with
   the block's first or last run that far. The runs with such suffixes, one row each, are sorted
   again, now by what precedes the token, read backwards. Texts that differ before a frequent
   passage part there.
5. What lies at the edge of a block in both orders is compared by 128-bit digests, one row for each
   distinct suffix and block.

Frequent passages are spread over many ranges, as document and position come last in the sort order. Results count every row:
null texts count as empty, a repeated row repeats all of its text, and null or repeated ids are
allowed. Columns other than the id and the text play no part. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import materialize, ship_package

TOKEN_BYTES = 96
# Suffixes hashed at once, and bytes of run texts sorted at once.
CHUNK = 2**18
BLOCK_BYTES = 2**22
# Odd 64-bit multipliers without regular bit patterns.
MIX = np.random.default_rng(1).integers(2**62, 2**63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# A run's first suffix and its number of suffixes share one integer.
SPAN = 4096
ROW_KEY = ["id", "mark"]


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one big-endian number; zeros follow the end."""
    n = len(data)
    padded = np.zeros((n // 8 + 2) * 8, np.uint8)
    padded[:n] = data
    words = np.empty(len(padded) - 8, np.uint64)
    for shift in range(8):
        words[shift::8] = padded[shift : shift + len(words)].view(">u8")
    return words[:n]


def _mixed(words: np.ndarray, at: np.ndarray | slice, offsets: range | list[int], seed: int) -> np.ndarray:
    """A 64-bit digest of the words at ``offsets`` from every position."""
    total = None
    for k, offset in enumerate(offsets):
        word = words[offset : offset + at.stop] if isinstance(at, slice) else words[at + offset]
        part = (word ^ (word >> np.uint64(29))) * MIX[seed + k]
        part ^= part >> np.uint64(32)
        total = part * MIX[seed + k + 1] if total is None else total + part * MIX[seed + k + 1]
    return total ^ (total >> np.uint64(31))


def _leading_tokens(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every suffix with ``length`` bytes: where its leading token starts; and the digest of every token."""
    tokens = len(data) - TOKEN_BYTES + 1
    digests = _mixed(_words(data), slice(0, tokens), range(0, TOKEN_BYTES, 8), 0)
    low = (digests & np.uint64(0xFFFFFFFF00000000)) | np.arange(tokens, dtype=np.uint64)
    width, reach = length - TOKEN_BYTES + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if width > reach:
        low = np.minimum(low[: reach - width], low[width - reach :])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64), digests


def _runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per run of neighbouring suffixes with the same leading token."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            bounds = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))].astype(np.int64)
            joined = b"".join(texts.to_pylist())
            data, view = np.frombuffer(joined, np.uint8), memoryview(joined)
            for start in range(0, len(data) - length + 1, CHUNK):
                piece = data[start : start + CHUNK + length - 1]
                at, digests = _leading_tokens(piece, length)
                whole = np.ones(len(at), bool)
                first, last = np.searchsorted(bounds, [start, start + len(piece)], "right")
                for b, e in zip(bounds[first - 1 : last], bounds[first : last + 1]):
                    whole[max(b, e - length + 1, start) - start : max(e - start, 0)] = False
                suffix = np.flatnonzero(whole)
                if not len(suffix):
                    continue
                token = at[suffix]
                new = np.flatnonzero(np.r_[True, (np.diff(token) != 0) | (np.diff(suffix) != 1)])
                count = np.diff(np.r_[new, len(suffix)])
                begin = suffix[new] + start
                doc = np.searchsorted(bounds, begin, "right") - 1
                run = [
                    xxhash.xxh3_64_intdigest(view[b:e])
                    for b, e in zip(begin.tolist(), (begin + count + length - 1).tolist())
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "token": digests[token[new]].view(np.int64),
                        "run": np.array(run, np.uint64).view(np.int64),
                        "id": batch.column("id").take(pa.array(doc)),
                        "mark": batch.column("mark").take(pa.array(doc)),
                        "place": (begin - bounds[doc]) * SPAN + count,
                        "ahead": (token[new] - suffix[new]).astype(np.int32),
                    }
                )

    return per_task


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that repeat, and one copy of each run whose token has, or may have, other runs."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    token, run = (table.column(c).to_numpy() for c in ("token", "run"))
    new_token = np.r_[True, token[1:] != token[:-1]]
    new_run = new_token | np.r_[True, run[1:] != run[:-1]]
    repeats = ~new_run | np.r_[~new_run[1:], False]
    group = np.cumsum(new_token) - 1
    several = np.bincount(group, weights=new_run) > 1
    several[[0, -1]] = True
    sample = new_run & several[group]
    keep = pa.array(repeats | sample)
    flags = {"repeats": pa.array(repeats), "sample": pa.array(sample)}
    out = table.select(["token", "id", "mark", "place", "ahead"])
    for name, column in flags.items():
        out = out.append_column(name, column)
    yield from out.filter(keep).combine_chunks().to_batches(max_chunksize=50_000)


def _run_texts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text of every sampled run of a document: before its token, and from there on."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, samples = batch.column("text")[i].as_py(), batch.column("samples")[i].as_py()
                begin = [s["place"] // SPAN for s in samples]
                yield pa.RecordBatch.from_pydict(
                    {
                        "token": pa.array([s["token"] for s in samples], pa.int64()),
                        "ahead": [text[b : b + s["ahead"]] for b, s in zip(begin, samples)],
                        "content": [
                            text[b + s["ahead"] : b + s["place"] % SPAN + length - 1] for b, s in zip(begin, samples)
                        ],
                        "id": pa.array([batch.column("id")[i].as_py()] * len(samples), pa.int64()),
                        "mark": pa.array([batch.column("mark")[i].as_py()] * len(samples), pa.int32()),
                        "place": pa.array([s["place"] for s in samples], pa.int64()),
                    }
                )

    return per_task


def _ties(words: np.ndarray, suffixes: np.ndarray, offsets: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Multikey sort: the suffixes that equal another at all ``offsets``, and their group numbers."""
    left, group = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)
    for offset in offsets:
        key = words[suffixes[left] + offset]
        order = np.lexsort((key, group)) if offset else np.argsort(key)
        left, key, group = left[order], key[order], group[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]), True]
        tied = ~(new[:-1] & new[1:])
        left, group = left[tied], np.cumsum(new[:-1])[tied]
        if not len(left):
            break
    return left, group


def _shared(a: bytes, b: bytes) -> int:
    """The number of first bytes that two texts have in common."""
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax()) if differ.any() else n


def _in_blocks(block: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``block`` applied to neighbouring run texts of bounded size."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                held.append(batch.slice(k, 1000))
                size += pc.sum(pc.binary_length(held[-1].column("content"))).as_py()
                if size >= BLOCK_BYTES:
                    yield block(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield block(pa.Table.from_batches(held))

    return per_task


class _Suffixes:
    """All suffixes of a block of run texts, and which of them repeat in it."""

    def __init__(self, ahead: list[bytes], content: list[bytes], length: int):
        self.offsets = [*range(0, length - 8, 8), length - 8]
        self.before = np.array([len(a) for a in ahead], np.int64)
        sizes = self.before + [len(c) for c in content]
        data = np.frombuffer(b"".join(part for run in zip(ahead, content) for part in run), np.uint8)
        count = sizes - length + 1
        self.words, self.row = _words(data), np.repeat(np.arange(len(sizes)), count)
        self.nth = np.arange(len(self.row)) - np.repeat(np.cumsum(count) - count, count)
        self.start = np.repeat(np.cumsum(sizes) - sizes, count) + self.nth
        self.tied, self.group = _ties(self.words, self.start, self.offsets)

    def repeated(self) -> tuple[np.ndarray, np.ndarray]:
        """The first suffix and the length of every stretch of repeated suffixes in a run."""
        repeated = np.zeros(len(self.row), bool)
        repeated[self.tied] = True
        found = np.flatnonzero(repeated)
        new = np.flatnonzero(np.r_[True, (np.diff(found) != 1) | (np.diff(self.row[found]) != 0)][: len(found)])
        return found[new], np.diff(np.r_[new, len(found)])

    def distinct(self) -> np.ndarray:
        """True for one of each group of equal suffixes."""
        one = np.ones(len(self.row), bool)
        one[self.tied] = False
        one[self.tied[np.r_[True, np.diff(self.group) != 0][: len(self.tied)]]] = True
        return one


def _agreement(token: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """How many first bytes every text shares with the block's first or last, if the token is the same."""
    agrees = np.zeros(len(texts), np.int64)
    for edge in (0, -1):
        for k in np.flatnonzero(token == token[edge]):
            agrees[k] = max(agrees[k], _shared(texts[k], texts[edge]))
    return agrees


def _compare_by_content(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated suffixes of run texts sorted from the token on; and the part of each run that may repeat in another block."""

    def block(table: pa.Table) -> pa.RecordBatch:
        ahead, content = table.column("ahead").to_pylist(), table.column("content").to_pylist()
        suffixes, begin = _Suffixes(ahead, content, length), table.column("place").to_numpy() // SPAN
        first, many = suffixes.repeated()
        agrees = _agreement(table.column("token").to_numpy(), content)
        left = suffixes.before + agrees - length + 1
        edge = np.flatnonzero(left > 0)
        rows, none = np.r_[suffixes.row[first], edge], [None] * len(first)
        at = np.r_[begin[suffixes.row[first]] + suffixes.nth[first], begin[edge]]
        return pa.RecordBatch.from_pydict(
            {
                "id": table.column("id").take(pa.array(rows)).combine_chunks(),
                "mark": table.column("mark").take(pa.array(rows)).combine_chunks(),
                "place": pa.array(at * SPAN + np.r_[many, left[edge]]),
                "token": pa.array(none + table.column("token").take(pa.array(edge)).to_pylist(), pa.int64()),
                "behind": pa.array(none + [ahead[k][::-1] for k in edge], pa.binary()),
                "content": pa.array(none + [content[k][: agrees[k]] for k in edge], pa.binary()),
            }
        )

    return _in_blocks(block)


def _compare_by_opening(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated suffixes of run texts sorted from the token back; and digests of those that may repeat in another block."""

    def block(table: pa.Table) -> pa.RecordBatch:
        behind = table.column("behind").to_pylist()
        suffixes = _Suffixes([b[::-1] for b in behind], table.column("content").to_pylist(), length)
        row, nth, begin = suffixes.row, suffixes.nth, table.column("place").to_numpy() // SPAN
        first, many = suffixes.repeated()
        agrees = _agreement(table.column("token").to_numpy(), behind)
        edge = np.flatnonzero((agrees[row] >= suffixes.before[row] - nth) & suffixes.distinct())
        rows = np.r_[first, edge]
        absent = np.r_[np.ones(len(first), bool), np.zeros(len(edge), bool)]
        columns = {
            "id": table.column("id").take(pa.array(row[rows])).combine_chunks(),
            "mark": table.column("mark").take(pa.array(row[rows])).combine_chunks(),
            "place": pa.array((begin[row[rows]] + nth[rows]) * SPAN + np.r_[many, np.ones(len(edge), np.int64)]),
        }
        for name, seed in (("digest_a", 100), ("digest_b", 600)):
            digest = _mixed(suffixes.words, suffixes.start[edge], suffixes.offsets, seed).view(np.int64)
            columns[name] = pa.array(np.r_[np.zeros(len(first), np.int64), digest], mask=absent)
        return pa.RecordBatch.from_pydict(columns)

    return _in_blocks(block)


def _without_spans(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every document without the bytes that its repeated suffixes cover."""

    def cut(text: bytes, places: list[int] | None) -> tuple[int, int, bytes]:
        spans: list[list[int]] = []
        for place in sorted(places or ()):
            begin, end = place // SPAN, place // SPAN + place % SPAN + length - 1
            if spans and begin <= spans[-1][1]:
                spans[-1][1] = max(end, spans[-1][1])
            else:
                spans.append([begin, end])
        edges = [0, *(x for span in spans for x in span), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else text
        return len(text) - len(kept), len(spans), kept

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                texts = batch.column("text").to_pylist()
                removed, spans, kept = zip(*map(cut, texts, batch.column("places").to_pylist()))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id"),
                        "n_bytes": pa.array(map(len, texts), pa.int64()),
                        "n_removed": pa.array(removed, pa.int64()),
                        "n_spans": pa.array(spans, pa.int64()),
                        "kept": pa.array(kept, pa.binary()),
                    }
                )

    return per_task


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every document's ``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, its bytes that do not repeat.

    ``n_spans`` counts the maximal removed passages. ``length`` is the shortest repeated passage, in
    bytes, from 128 to 4000.
    """
    if not 128 <= length <= 4000:
        raise ValueError(f"length must lie between 128 and 4000, not {length}")
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(text)).alias("id"),
        F.hash("doc_id", text).alias("mark"),
        text.cast("binary").alias("text"),
    )
    order = ["token", "run", "id", "mark", "place"]
    found = "token bigint, id bigint, mark int, place bigint, ahead int"
    runs = keyed.select("id", "mark", "text").mapInArrow(
        _runs(length), "token bigint, run bigint, id bigint, mark int, place bigint, ahead int"
    )
    compared = materialize(
        runs.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_compare_runs, f"{found}, repeats boolean, sample boolean"),
        "suffix-runs",
    )
    samples = compared.where("sample").groupBy(*ROW_KEY).agg(F.collect_set(F.struct("place", "token", "ahead")).alias("samples"))
    texts = keyed.join(samples, ROW_KEY).select("id", "mark", "text", "samples").mapInArrow(
        _run_texts(length), "token bigint, ahead binary, content binary, id bigint, mark int, place bigint"
    )
    by_content = ["token", "content", "id", "mark", "place"]
    by_text = materialize(
        texts.repartitionByRange(*by_content)
        .sortWithinPartitions("token", "content")
        .mapInArrow(
            _compare_by_content(length),
            "id bigint, mark int, place bigint, token bigint, behind binary, content binary",
        ),
        "repeated-suffixes",
    )
    place = [*ROW_KEY, "place"]
    by_opening = materialize(
        by_text.where(F.col("token").isNotNull())
        .repartitionByRange("token", "behind", *place)
        .sortWithinPartitions("token", "behind")
        .mapInArrow(_compare_by_opening(length), "id bigint, mark int, place bigint, digest_a bigint, digest_b bigint"),
        "suffixes-at-edges",
    )
    across = (
        by_opening.where(F.col("digest_a").isNotNull())
        .groupBy("digest_a", "digest_b")
        .agg(F.collect_list(F.struct(*place)).alias("equal"))
        .where(F.size("equal") > 1)
        .select(F.inline("equal"))
    )
    repeated = (
        compared.where("repeats").select(*place)
        .unionByName(by_text.where(F.col("token").isNull()).select(*place))
        .unionByName(by_opening.where(F.col("digest_a").isNull()).select(*place))
        .unionByName(across)
    )
    places = repeated.groupBy(*ROW_KEY).agg(F.collect_set("place").alias("places"))
    return keyed.join(places, ROW_KEY, "left").select("doc_id", "text", "places").mapInArrow(
        _without_spans(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
