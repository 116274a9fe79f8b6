"""Toxicity scores from a subsequence string-kernel support vector machine.

Two words are alike in this kernel as far as they share ordered triples of
characters; gaps between the characters only lower a triple's weight, so inflected
insults and ones with inserted characters stay close to the plain form. The machine
is trained in the space that a few landmark words span (Nystroem's method). A
sentence is as toxic as its worst words, so each labelled sentence that is toxic
lends its two most suspicious words, chosen anew in every round, against all words
of clean ones. Without sentence labels, whole documents serve as sentences do.

The trained model is a weight per triple of characters, small enough to send to
every task, and each distinct word is weighed once per worker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from heapq import nlargest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECAY = 0.7
SPAN = 7  # triples stretching over more characters are left out
LONG_WORD = 40  # longer runs of characters are read in overlapping windows
SPELLED_OUT = re.compile(r" \w(?:[ .*_-]+\w){2,}(?!\w)")
START = "^"
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~"
REMEMBERED = 500_000
SCORED_TOGETHER = 200
NEGATIVES = 20_000
USUAL_CURVE = (4.0, 3.0, -3.5)


def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all character triples in a word of this length, and their weights (unit length in sum)."""
    places = [
        (i, j, k) for i in range(length) for j in range(i + 1, length) for k in range(j + 1, min(length, i + SPAN))
    ]
    weights = np.array([DECAY ** (k - i - 2) for i, _, k in places])
    return np.array(places).reshape(-1, 3), weights / max(np.sqrt((weights**2).sum()), 1e-9)


def triple_codes(words: list[str]) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By word length: the words' positions in the list, their triples as numbers, and the triples' weights."""
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).append(i)
    for length, rows in by_length.items():
        if length < 3:
            continue
        places, weights = _triples(length)
        letters = np.frombuffer("".join(words[i] for i in rows).encode("utf-32-le", "surrogatepass"), "<u4")
        picked = letters.reshape(-1, length).astype(np.int64)[:, places]
        yield np.array(rows), (picked[..., 0] << 42) | (picked[..., 1] << 21) | picked[..., 2], weights


def _plain(token: str) -> list[str]:
    """A token without punctuation at its ends and with a mark where it starts, in windows if it is very long."""
    word = START + token.strip(EDGES)
    if len(word) <= LONG_WORD:
        return [word]
    return [word[i : i + LONG_WORD] for i in range(0, len(word) - LONG_WORD // 2, LONG_WORD // 2)]


def tokens_of(text: str | None) -> set[str]:
    """Different lower-cased tokens of a text; letters spelled out one by one are joined to a word."""
    lower = " " + (text or "").lower()
    return set(SPELLED_OUT.sub(lambda m: " " + re.sub(r"[\W_]", "", m[0]), lower).split())


def _worst_two(margins: Iterable[float]) -> list[float]:
    return (nlargest(2, margins) + [-1.0, -1.0])[:2]


@dataclass
class ToxicityModel:
    """Weights of character triples with a bias, and the logistic curve over a text's two highest word margins."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def _learn_tokens(self, tokens: list[str]) -> None:
        words, owners = [], []
        for i, token in enumerate(tokens):
            parts = _plain(token)
            words += parts
            owners += [i] * len(parts)
        value = np.full(len(words), self.bias)
        for rows, codes, weights in triple_codes(words):
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            value[rows] = self.bias + np.where(self.codes[at] == codes, self.weights[at], 0.0) @ weights
        best = np.full(len(tokens), -np.inf)
        np.maximum.at(best, owners, value)
        self.known.update(zip(tokens, best.tolist()))

    def worst_margins(self, texts: Iterable[str | None]) -> np.ndarray:
        """The two highest word margins of each text; -1 stands for words that it does not have."""
        documents = [tokens_of(text) for text in texts]
        new = {t for tokens in documents for t in tokens if t not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*documents)
        if new:
            self._learn_tokens(list(new))
        return np.array([_worst_two(map(self.known.__getitem__, tokens)) for tokens in documents]).reshape(-1, 2)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of each text being toxic."""
        return _logistic(self.worst_margins(texts), self.curve)


def _logistic(margins: np.ndarray, curve: Iterable[float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.c_[margins, np.ones(len(margins))] @ np.array(curve), -30, 30)))


def _typical(documents: list[set[str]], toxic: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Tokens in order, how far each is typical of toxic documents, and the number of clean ones that have it."""
    seen = [Counter(), Counter()]
    for tokens, label in zip(documents, toxic):
        seen[int(label)].update(tokens)
    size = [max(1, int((toxic == label).sum())) for label in (0, 1)]
    tokens = sorted(seen[0].keys() | seen[1].keys())
    clean = np.array([seen[0][t] for t in tokens])
    return tokens, np.array([seen[1][t] for t in tokens]) / size[1] - 3 * clean / size[0], clean


def _squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine by Newton steps; the last column of ``x`` is the bias."""
    w = np.zeros(x.shape[1])
    ridge = np.ones(x.shape[1])
    ridge[-1] = 1e-6
    active = np.ones(len(y), bool)
    for _ in range(rounds):
        a, c = x[active], cost[active]
        w = np.linalg.solve((a * c[:, None]).T @ a + np.diag(ridge), a.T @ (c * y[active]))
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def _embed(words: list[str], landmarks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Triples of the landmarks, their projection on the Nystroem features, and the words' features with a last 1."""
    grids = list(triple_codes(landmarks))
    codes = np.unique(np.concatenate([c.ravel() for _, c, _ in grids]))
    base = np.zeros((len(landmarks), len(codes)))
    for rows, found, weights in grids:
        np.add.at(base, (rows[:, None], np.searchsorted(codes, found)), weights)
    values, vectors = np.linalg.eigh(base @ base.T)
    kept = values > 1e-6 * values.max()
    project = base.T @ (vectors[:, kept] / np.sqrt(values[kept]))
    features = np.zeros((len(words), kept.sum() + 1), np.float32)
    features[:, -1] = 1
    for rows, found, weights in triple_codes(words):
        for start in range(0, len(rows), 256):
            part = found[start : start + 256]
            at = np.minimum(np.searchsorted(codes, part), len(codes) - 1)
            row, column = np.nonzero(codes[at] == part)
            dense = np.zeros((len(part), len(codes)), np.float32)
            np.add.at(dense, (row, at[row, column]), weights[column])
            features[rows[start : start + 256], :-1] = dense @ project
    return codes, project, features


def train(
    texts: list[str | None], toxic: list[int], landmarks: int = 200, rounds: int = 5, cost: float = 1.0
) -> ToxicityModel:
    """Fit the machine to texts labelled 0 or 1. Texts of one class only give that class's share as every score.

    Every third text is kept from the machine and only shapes the logistic curve.
    """
    labels = np.array(toxic, int)
    fitted = np.arange(len(labels)) % 3 > 0
    documents = [tokens_of(t) for t, fit in zip(texts, fitted) if fit]
    tokens, typical, clean = _typical(documents, labels[fitted])
    if len(set(labels[fitted].tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.0
        return ToxicityModel(np.zeros(1, np.int64), np.zeros(1), 0.0, (0.0, 0.0, float(np.log((share + 0.01) / (1.01 - share)))))
    words = [_plain(t)[0] for t in tokens]
    half = landmarks // 2
    chosen = dict.fromkeys(words[i] for i in [*np.argsort(-typical, kind="stable")[:half], *np.argsort(-clean, kind="stable")[:half]])
    codes, project, features = _embed(words, [w for w in chosen if len(w) > 2] or ["^" * 3])
    del words
    place = {t: i for i, t in enumerate(tokens)}
    suspects = [np.array([place[t] for t in sorted(d)]) for d, l in zip(documents, labels[fitted]) if l and d]
    margin, innocent = typical, np.flatnonzero(clean)
    hard = innocent[np.random.default_rng(0).permutation(len(innocent))[:NEGATIVES]]
    for _ in range(rounds):
        worst = np.concatenate([s[np.argsort(-margin[s], kind="stable")[:2]] for s in suspects])
        worst = worst[clean[worst] <= 0.01 * len(documents)]
        x = features[np.concatenate([worst, hard])].astype(float)
        y = np.repeat([1.0, -1.0], [len(worst), len(hard)])
        w = _squared_hinge(x, y, np.where(y > 0, cost * len(hard) / max(1, len(worst)) / 4, cost))
        margin = features @ w.astype(np.float32)  # in single precision, as the features fill most of the memory
        hard = innocent[np.argsort(-margin[innocent], kind="stable")[: NEGATIVES // 2]]
        hard = np.union1d(hard, innocent[:: max(1, 2 * len(innocent) // NEGATIVES)])
    model = ToxicityModel(codes, project @ w[:-1], float(w[-1]))
    model.curve = _calibrate(model.worst_margins([t for t, fit in zip(texts, fitted) if not fit]), labels[~fitted])
    return model


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """A logistic curve through the texts' margins; few texts hardly move it from ``USUAL_CURVE``."""
    usual = np.array(USUAL_CURVE)
    x, w = np.c_[margins, np.ones(len(margins))], usual
    for _ in range(50):
        p = _logistic(margins, w)
        slope = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.eye(3)
        w = w - np.clip(np.linalg.solve(slope, x.T @ (p - labels) + (w - usual)), -2, 2)
    return tuple(map(float, w))


def train_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> ToxicityModel:
    """Fit the machine to at most ``per_class`` labelled documents of each class, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows without either are left out.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    sampled = [marked.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(sampled[0].unionByName(sampled[1]))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").toPandas().sort_values(["doc_id", "toxic"])
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null texts score as empty ones do."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.scores(texts[i : i + SCORED_TOGETHER]) for i in range(0, len(texts), SCORED_TOGETHER)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
