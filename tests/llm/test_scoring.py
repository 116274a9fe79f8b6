"""Language-model scores against plain counting, the licence scan, and held-out toxicity."""

from __future__ import annotations

import math
import os
import random
import textwrap
from collections import Counter
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermatch.llm import queries
from ledgermatch.llm.licences import scan_licences
from ledgermatch.llm.ngram_lm import corpus_scores
from ledgermatch.llm.toxicity import toxicity, train
from tests.conftest import data_root


def plain_scores(texts: dict, order: int) -> dict:
    def grams(words):
        return Counter(tuple(words[i - k : i + 1]) for k in range(order) for i in range(k, len(words)))

    split = {i: (t or "").encode().split() for i, t in texts.items()}
    total = sum((grams(w) for w in split.values()), Counter())
    n = sum(map(len, split.values()))
    scores = {}
    for i, words in split.items():
        own, scores[i] = grams(words), 0.0
        for at in range(len(words)):
            s = max(total[(words[at],)] - own[(words[at],)], 0.4) / max(n - len(words), 1)
            for k in range(1, order):
                gram = tuple(words[max(0, at - k) : at + 1])
                left = total[gram] - own[gram] if at >= k else 0
                s = left / max(total[gram[:-1]] - own[gram[:-1]], left) if left > 0 else 0.4 * s
            scores[i] += math.log(s)
    return scores


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_counts(sample_docs, sample, order, monkeypatch):
    monkeypatch.setattr("ledgermatch.llm.ngram_lm.GROUP_WORDS", 5000)
    monkeypatch.setattr("ledgermatch.llm.ngram_lm.PART_NGRAMS", 7000)
    expected = plain_scores({i: t for i, t, *_ in sample}, order)
    rows = corpus_scores(sample_docs, order).collect()
    assert len(rows) == len(sample)
    for r in rows:
        assert r.log_score == pytest.approx(expected[r.doc_id], rel=1e-9, abs=1e-9)
        assert (r.mean_log_score is None) == (r.n_words == 0)


def test_scores_of_texts_without_words_and_repeated_rows(spark, no_docs):
    assert corpus_scores(no_docs, 3).count() == 0
    schema = "doc_id bigint, text string, hashes string"
    blank = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, " \n", "x")], schema)
    assert {(r.doc_id, r.n_words, r.log_score, r.mean_log_score) for r in corpus_scores(blank, 3).collect()} == {
        (i, 0, 0.0, None) for i in (1, 2, 3)
    }
    twice = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, "c", "x")], schema)
    rows = corpus_scores(twice, 2).collect()
    assert [(r.doc_id, r.n_words) for r in sorted(rows)] == [(1, 2), (1, 2), (2, 1)]
    assert len({r.log_score for r in rows if r.doc_id == 1}) == 1


def test_the_scoring_job_sees_two_words_of_context(spark, tmp_path):
    texts = dict(enumerate(["a b c d", "a b c e", "x b d c", "a b c d a b", "b d a c"]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = plain_scores(texts, 3)
    rows = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.log_score for r in rows} == pytest.approx(expected)


def test_licences_by_whole_text_and_line(spark, no_docs):
    texts = [
        "Some code.\nlicensed under the APACHE Licence version 2.0", "Copyright (c) 2020 A. Person\nThe MIT License (MIT)",
        "We never licensed under the Apache License, Version 2.0, anything.", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("licence", F.lit("x"))
    rows = {r.doc_id: (r.licences, r.notices, r.whole_text) for r in scan_licences(docs).collect()}
    assert rows == {
        0: (["Apache-2.0"], 1, False), 1: (["MIT"], 1, True), 2: ([], 0, False), 3: ([], 0, False), 4: ([], 0, False),
    }
    assert scan_licences(no_docs).count() == 0


def test_complete_licence_texts_and_notices_over_several_lines(spark):
    def shipped(name):
        return files("ledgermatch.llm").joinpath("licence_texts", f"{name}.txt").read_text()

    # The holders' names are made up for the test.
    mit = shipped("MIT").replace("<year> <copyright holders>", "(c) 2020 A. Person")
    bsd = shipped("BSD-3-Clause").replace("University", "Example Club").replace("REGENTS", "COPYRIGHT HOLDERS")
    rewrapped = "\n".join(f"# {line}" for line in textwrap.wrap(mit.split("\n\n", 2)[2], 60))
    header = ' * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file'
    texts = {
        mit: (["MIT"], 1, True),
        f"Some code.\n{rewrapped}\nMore code.": (["MIT"], 1, False),
        header: (["Apache-2.0"], 1, False),
        bsd: (["BSD-3-Clause"], 1, True),
        shipped("Apache-2.0"): (["Apache-2.0"], 1, True),
        f"Intro\n{shipped('GPL-3.0-only')}": (["GPL-3.0-only"], 1, False),
        shipped("MPL-2.0").split("\n\n", 1)[1]: (["MPL-2.0"], 1, True),
        mit[: len(mit) // 2].split("\n\n", 1)[1]: ([], 0, False),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: (r.licences, r.notices, r.whole_text) for r in scan_licences(docs).collect()}
    assert rows == dict(enumerate(texts.values()))


def made_up_comments(n: int, seed: int) -> tuple[list[str], list[int]]:
    """Made-up sentences; toxic ones hold two inflected or spaced-out forms of invented insults."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeinorstl", k=rng.randint(2, 8))) for _ in range(500)]
    forms = ["grumblewit", "grumblewits", "grumble-wit", "snarkoid", "snarkoids", "snar*koid"]
    texts, labels = [], []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(5, 60))
        if i % 4 == 0:
            for form in rng.sample(forms, 2):
                words.insert(rng.randrange(len(words)), form)
        texts.append(" ".join(words) + ".")
        labels.append(int(i % 4 == 0))
    return texts, labels


def test_held_out_comments_and_inserted_characters(spark):
    model = train(*made_up_comments(600, 1), landmarks=60)
    texts, labels = made_up_comments(300, 2)
    predicted = model.scores(texts) >= 0.3
    assert np.mean(predicted == np.array(labels)) > 0.95
    assert model.scores(["you g r u m b l e w i t, you sn.ark.oid"])[0] > 0.3 > model.scores(["", None, "x" * 5000]).max()
    rows = spark.createDataFrame([("snarkoids and grumblewits",), (None,)], "text string")
    assert [r[0] > 0.3 for r in rows.select(toxicity(F.col("text"), model)).collect()] == [True, False]


def test_one_class_or_no_labels():
    assert train(["a b", "c"] * 3, [0] * 6).scores(["a"])[0] < 0.3
    assert 0 <= train([], []).scores(["a"])[0] <= 1


def test_held_out_documents_of_the_corpus(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.93
