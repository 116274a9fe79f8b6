"""Token ids, pieces and first-fit decreasing."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgermatch.llm.packing import cut_documents, first_fit_decreasing, pack_pieces
from ledgermatch.llm.tokens import id_maker


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks(folder):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


@pytest.fixture(scope="module")
def plain_ids(folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_whole_text(ranks, plain_ids, sample):
    odd = ["a  b", "x \n\n y ", " a<|endoftext|> b", "\x1c\x1d a\x1c b", "\xa0 x \xa0y", "tab\t x\r\n y", "don't I'm 12 34!!"]
    ids_of = id_maker(ranks)
    for text in [t for _, t, *_ in sample if t is not None] + odd:
        assert np.frombuffer(ids_of(text), "<u4").tolist() == plain_ids(text), text[:40]


def test_every_id_lies_in_one_piece_and_sequences_are_gapless(ranks, plain_ids, sample_docs, sample):
    pieces = cut_documents(sample_docs, ranks, 64, 1)
    rows = pack_pieces(pieces.withColumn("crc", F.crc32("ids")), 64).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in sample:
        ids = plain_ids(text) + [1]
        own = sorted(by_document[doc_id], key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids
        assert all(r.doc_tokens == len(ids) and r.crc == zlib.crc32(r.ids) for r in own)
    for held in by_sequence.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0] + [n for _, n in held])[:-1].tolist()
        assert sum(n for _, n in held) <= 64
    assert sum(n for held in by_sequence.values() for _, n in held) > 0.97 * 64 * len(by_sequence)


def test_first_fit_decreasing_matches_a_plain_scan():
    lengths = np.random.default_rng(5).integers(1, 101, 500)
    bins, offsets = first_fit_decreasing(lengths, 100)
    used: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, u in enumerate(used) if u + lengths[i] <= 100), len(used))
        used += [0] * (at == len(used))
        assert (bins[i], offsets[i]) == (at, used[at])
        used[at] += lengths[i]


def test_no_rows(ranks, no_docs):
    assert pack_pieces(cut_documents(no_docs, ranks, 64, 1), 64).count() == 0
