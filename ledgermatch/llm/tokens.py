"""Token ids of documents, made on the executors from a vocabulary of byte-level BPE ranks.

Such vocabularies never merge across the border between a word and the space after
it. A text is therefore cut at its single spaces, and the ids of each piece, which
repeat far more often than texts do, are remembered by the worker process.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space next to a plain space forms one run with it, so the text cannot be cut there.
WIDE_SPACE = re.compile(r" \s|[^\S ] ")
REMEMBERED = 1_000_000


@lru_cache(maxsize=1)
def id_maker(ranks: str) -> Callable[[str], bytes]:
    """A function from text to its ids as little-endian unsigned 32-bit numbers.

    ``ranks`` is the content of a rank file: one base64 token and its id per line. The
    end-of-text mark in a text gets the id after the last rank.
    """
    vocabulary = {base64.b64decode(token): int(i) for token, i in map(str.split, ranks.splitlines())}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={END_OF_TEXT: len(vocabulary)}
    )
    known: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        ids = encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def ids_of(text: str) -> bytes:
        if WIDE_SPACE.search(text):
            return encode(text)
        first, *others = text.split(" ")
        found = list(map(known.get, others))
        if None in found:
            new = {piece for piece, ids in zip(others, found) if ids is None}
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = set(others)
            known.update((piece, encode(" " + piece)) for piece in new)
            found = map(known.__getitem__, others)
        return encode(first) + b"".join(found)

    return ids_of
