"""Small documents with the odd rows that every corpus operator must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sample_rows(n: int = 150, seed: int = 7) -> list[tuple]:
    """Made-up prose with copies, near copies, null and empty texts, ties and one very long text."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=words))

    texts: list[str | None] = [prose(rng.randint(1, 200)) for _ in range(n - 40)]
    texts += [texts[3]] * 12 + [texts[4] + " Extra."] * 3 + [texts[4].upper()]
    texts += [None, None, "", "", " \t\n", "one", "Two words", "é ß 漢字 \x0b x y", prose(30_000)]
    texts += [(prose(8) + ".\n") * 9, "a | b | c | d |\n" * 12, "\n\n\n", prose(60).replace(" ", "&&& ")]
    sources = ["web", "web", "web", "books", "code", None]
    rows = [(i, t, "en", rng.choice(sources), len(t or "")) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def sample(spark):
    return sample_rows()


@pytest.fixture(scope="session")
def sample_docs(spark, sample):
    """The sample with extra columns whose names clash with what operators return."""
    from pyspark.sql import functions as F

    extra = ["kept", "size", "fingerprint", "id", "document", "part", "words", "lines", "target", "score", "item"]
    return spark.createDataFrame(sample, SCHEMA).withColumns({name: F.lit("clash") for name in extra})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
