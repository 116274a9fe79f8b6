"""Word expressions shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; zero for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def spaced(text: Column) -> Column:
    """The text with every white-space character turned into a plain space; null counts as empty."""
    plain = F.coalesce(text, F.lit(""))
    for white in WHITE_SPACE[1:]:
        plain = F.replace(plain, F.lit(white), F.lit(" "))
    return plain


def words(plain: Column) -> Column:
    """The words of a ``spaced`` text in order; splitting at one plain character needs no pattern matching."""
    return F.array_remove(F.split(plain, " "), "")
