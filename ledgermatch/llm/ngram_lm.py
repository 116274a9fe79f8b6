"""Language-model scores with stupid backoff, from n-gram counts of the whole corpus.

Documents are dealt into groups that fit one task. A group counts its n-grams and
sends each with its count, once, to the part of the count table that owns its hash.
That part adds up the counts and answers every group with the totals of what it
sent; the group then looks up its documents' n-grams and sums the log scores. An
n-gram found in every document arrives once per group, so no key is ever hot.

A document is never evidence for itself: its own occurrences are taken off first.

Groups and parts hold a fixed number of words and n-grams, so a task needs the same memory
at any corpus size; only their number grows. Hashes get longer with the corpus, too: about
one n-gram in a million shares its hash with another one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.text import word_count
from ledgermatch.session import ship_package

BACKOFF = 0.4
GROUP_WORDS = 1_000_000
PART_NGRAMS = 3_000_000
SPARE_BITS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def packed(values: np.ndarray) -> bytes:
    """Integers of eight bytes, all first bytes before all second ones, so that the empty high bytes compress to nothing."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def ngram_hashes(texts: list[str | None], order: int, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``bits`` bits of the n-grams that end at each word, by length, and the document of each word.

    Row ``k`` holds n-grams of ``k + 1`` words; zero where the document begins too late.
    """
    split = [(t or "").encode().split() for t in texts]
    owner = np.repeat(np.arange(len(split)), [len(w) for w in split])
    flat = np.array([w.decode(errors="replace") for words in split for w in words], object)
    single = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    hashes = np.zeros((order, len(flat)), np.uint64)
    hashes[:1] = np.maximum(single, 1)
    for k in range(1, order):
        longer = (hashes[k - 1, :-1] ^ (hashes[k - 1, :-1] >> np.uint64(29))) * MIX + hashes[0, 1:]
        hashes[k, 1:] = np.where((owner[1:] == owner[:-1]) & (hashes[k - 1, :-1] > 0), np.maximum(longer, 1), 0)
    return np.where(hashes > 0, np.maximum(hashes >> np.uint64(64 - bits), 1), 0).astype(np.uint64), owner


def log_scores(hashes: np.ndarray, owner: np.ndarray, totals: np.ndarray, words: int) -> np.ndarray:
    """Natural-log score of every word, given the corpus totals of the distinct n-grams in the order of their hashes."""
    order, n = hashes.shape
    place = np.unique(hashes, return_inverse=True)[1].reshape(hashes.shape)
    _, same, own = np.unique(place * (int(owner.max(initial=0)) + 1) + owner, return_inverse=True, return_counts=True)
    left = np.where(hashes > 0, totals[place] - own[same.reshape(place.shape)], 0)
    others = np.maximum(words - np.bincount(owner)[owner], 1)
    score = np.maximum(left[0], BACKOFF) / others
    for k in range(1, order):
        context = np.concatenate([[0], left[k - 1, :-1]])
        score = np.where(left[k] > 0, left[k] / np.maximum(np.maximum(context, left[k]), 1), BACKOFF * score)
    return np.log(score)


def corpus_scores(docs: DataFrame, order: int = 2) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` of every document under the rest of the corpus.

    The mean is null for texts without words. A repeated row counts as one more document.
    Columns other than the id and the text play no part, whatever their names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    words = docs.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    groups = words // GROUP_WORDS + 1
    parts = order * words // PART_NGRAMS + 1
    bits = min(64, max(40, (order * words).bit_length() + SPARE_BITS))

    def count(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        seen, counts = np.unique(ngram_hashes(group["text"].tolist(), order, bits)[0], return_counts=True)
        seen, counts = seen[seen > 0], counts[seen > 0]
        # Parts own equal ranges of hashes, told by their high 32 bits.
        part = ((seen >> np.uint64(bits - 32)) * np.uint64(parts)) >> np.uint64(32)
        owners, starts = np.unique(part, return_index=True)
        return pd.DataFrame(
            {
                "group": key[0],
                "part": owners.astype(np.int64),
                "hashes": [packed(np.diff(h, prepend=np.uint64(0))) for h in np.split(seen, starts)[1:]],
                "counts": [packed(c) for c in np.split(counts, starts)[1:]],
            }
        )

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        sent = [np.cumsum(unpacked(steps), dtype=np.uint64) for steps in rows["hashes"]]
        ends = np.cumsum([len(h) for h in sent])[:-1]
        _, same = np.unique(np.concatenate(sent), return_inverse=True)
        totals = np.bincount(same, np.concatenate(list(map(unpacked, rows["counts"]))))[same]
        answers = [packed(t) for t in np.split(totals, ends)]
        return pd.DataFrame({"group": rows["group"], "part": rows["part"], "totals": answers})

    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        hashes, owner = ngram_hashes(texts["text"].tolist(), order, bits)
        n_words = np.bincount(owner, minlength=len(texts))
        logs = np.zeros(0)
        if len(owner):
            found = [unpacked(t) for t in answers.sort_values("part")["totals"]]
            absent = [np.zeros(int((hashes == 0).any()), np.uint64)]  # zero stands for no n-gram and sorts first
            logs = log_scores(hashes, owner, np.concatenate(absent + found).astype(np.int64), words)
        return pd.DataFrame(
            {"doc_id": texts["doc_id"], "n_words": n_words, "log_score": np.bincount(owner, logs, minlength=len(texts))}
        )

    grouped = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group"), F.col("doc_id"), F.col("text")
    ).repartition("group")
    sent = grouped.groupBy("group").applyInPandas(count, "group bigint, part bigint, hashes binary, counts binary")
    answers = sent.groupBy("part").applyInPandas(add_up, "group bigint, part bigint, totals binary")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, log_score double"
    scored = grouped.groupBy("group").cogroup(answers.groupBy("group")).applyInPandas(score, schema)
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
