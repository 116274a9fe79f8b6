"""Line-first cleaning with column expressions only.

Every line of a document is judged on its own: by its punctuation, as navigation,
and as boilerplate. Menus with one entry per line are told by their neighbours: a run
of short lines without punctuation, with a usual menu word near its start. Lines that fail are removed, and a document that loses too
many of its words is rejected as a whole. Null, empty and blank texts have no
words and are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.text import WHITE_SPACE, spaced, word_count, words

SYMBOLS = r"[#*$%&|<>]"
#: A line is mostly decoration when over one word in five carries a symbol or doubled marks.
DECORATED_WORD = r"(?:[#*$%&|<>]|[!?]{2})[^\x20\x09-\x0D]*"
MAX_DECORATED = 0.2
#: Menus and breadcrumbs put separators between their entries.
SEPARATOR = r"(?:^|[\x20\x09])[|/>»›•·](?=[\x20\x09]|$)"
MIN_SEPARATORS = 3
#: A menu entry on its own line begins with a capital and has two words, or up to four if the last has a capital too.
ENTRY_WORD = r"[\p{L}\p{N}&'’/+()-]*+"
ENTRY = (
    r"[\x20\x09]*+(?!\p{IsHan}{5})[\p{Lu}\p{Lt}\p{Lo}]" + ENTRY_WORD
    + rf"(?:(?:[\x20\x09]++{ENTRY_WORD}){{0,2}}[\x20\x09]++[\p{{Lu}}\p{{Lt}}\p{{Lo}}]{ENTRY_WORD}|[\x20\x09]++{ENTRY_WORD})?"
    + r"[\x20\x09\r]*+(?=\n|\z)"
)
MENU_WORDS = (
    "home news products services shop contact about imprint login register account search help faq sitemap "
    "startseite produkte kontakt impressum anmelden suche accueil produits connexion recherche inicio productos contacto buscar"
).split()
#: At least three entries in a row, blank lines aside; one or two such lines are headings. Names and other lists
#: have no menu word among their first entries.
ENTRIES = (
    rf"(?=(?:{ENTRY}(?:[\x20\x09\r]*+\n)++){{0,19}}?[\x20\x09]*+(?i:{'|'.join(MENU_WORDS)})\b)"
    rf"{ENTRY}(?:(?:[\x20\x09\r]*+\n)++{ENTRY}){{2,}}+"
)
MENU = rf"\A{ENTRIES}(?:\n|\z)|\n{ENTRIES}"
#: Besides symbols, every failing line holds one of these marks or, in lower case, one of these words.
SUSPECT_MARKS = ("!!", "!?", "?!", "??", "/", "»", "›", "•", "·")
SUSPECT_WORDS = ("reserved", "terms ", "policy", "cookie", "javascript", "skip to", "subscribe", "click here", "lorem")
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "terms and conditions",
    "privacy policy",
    "cookie policy",
    "cookie settings",
    "uses cookies",
    "use cookies",
    "accept cookies",
    "enable javascript",
    "javascript is disabled",
    "skip to content",
    "skip to main content",
    "subscribe to our",
    "click here",
    "lorem ipsum",
)
#: A phrase condemns a sentence or two of furniture, not a paragraph that mentions it.
MAX_FURNITURE_WORDS = 25
MAX_LOST = 0.5
WINDOW = 3


def line_fails(line: Column) -> Column:
    """True where a line breaks a punctuation, navigation or boilerplate rule."""
    decorated = F.regexp_count(line, F.lit(DECORATED_WORD)) > MAX_DECORATED * word_count(line)
    navigation = F.regexp_count(line, F.lit(SEPARATOR)) >= MIN_SEPARATORS
    furniture = F.exists(F.array(F.lower(line)), lambda low: _holds_any(low, BOILERPLATE))  # lower-cases once
    return decorated | navigation | (furniture & (word_count(line) <= MAX_FURNITURE_WORDS))


def _holds_any(text: Column, parts: Sequence[str]) -> Column:
    return reduce(Column.__or__, [F.contains(text, F.lit(part)) for part in parts])


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of three words that the text holds more than once.

    Texts whose window hashes all differ are done. For the others a window becomes one
    number, hash bits above its place in the text, so that sorting brings equal
    windows together with their places. The hashes then keep 64 bits less those
    that the number of words needs.
    """
    following = F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, WINDOW)]))
    hashes = F.when(F.col("n_words") >= WINDOW, F.slice(following, 1, F.col("n_words").cast("int") - WINDOW + 1))

    def shifted(name: str, value: Column) -> Column:
        return F.call_function(name, value, F.col("place_bits"))

    def equals(w: Column, i: Column) -> Column:
        return shifted("shiftright", w) == shifted("shiftright", F.get("windows", i))

    numbered = F.transform("hashes", lambda h, i: shifted("shiftleft", h).bitwiseOR(i.cast("bigint")))
    repeated = F.filter("windows", lambda w, i: equals(w, i - 1) | equals(w, i + 1))
    place = shifted("shiftleft", F.lit(1).cast("bigint")) - 1
    reach = F.transform(
        "repeats", lambda p, i: F.least(F.coalesce(F.get("repeats", i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))
    )
    covered = F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, n: total + n)
    return (
        docs.withColumn("hashes", hashes)
        .withColumn("place_bits", F.length(F.bin("n_words")))
        .withColumn("windows", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(numbered)))
        .withColumn("repeats", F.sort_array(F.transform(repeated, lambda w: w.bitwiseAND(place))))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))
    )


def clean_lines(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """One row per document: its counts, ``clean_text`` without the failing lines, and ``kept``.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_failed_lines, lost_words, clean_text, kept``. A document is kept unless its
    failing lines hold more than ``max_lost`` of its words. Other columns of
    ``docs`` play no part, whatever their names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def filled_lines(text: Column) -> Column:
        return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")

    suspect = (F.col("n_symbols") > 0) | _holds_any(F.col("text"), SUSPECT_MARKS)
    suspect = suspect | F.exists(F.array(F.lower("text")), lambda low: _holds_any(low, SUSPECT_WORDS))
    split = (
        docs.select("doc_id", text.alias("text"), spaced(F.col("text")).alias("plain"))
        .withColumn("words", words(F.col("plain")))
        .withColumn("lines", filled_lines(F.col("text")))
        .withColumn("menus", F.regexp_extract_all("text", F.lit(MENU), F.lit(0)))
        .withColumn("rest", F.when(F.size("menus") == 0, F.col("text")).otherwise(F.regexp_replace("text", MENU, "")))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn("n_symbols", F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint"))
    )
    none = F.array().cast("array<string>")
    entries = F.when(F.size("menus") > 0, filled_lines(F.array_join("menus", "\n"))).otherwise(none)
    failing = F.when(suspect, F.filter(filled_lines(F.col("rest")), line_fails)).otherwise(none)
    judged = _with_repeats(split).withColumn("failed", F.concat(entries, failing))
    lost = F.aggregate("failed", F.lit(0).cast("bigint"), lambda total, line: total + word_count(line))
    clean = F.when(F.size("failed") == 0, F.col("text")).otherwise(
        F.array_join(F.filter(F.split("rest", "\n"), lambda line: ~line_fails(line)), "\n")
    )
    return judged.select(
        "doc_id",
        "n_words",
        F.length(F.replace("plain", F.lit(" "), F.lit(""))).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("failed").cast("bigint").alias("n_failed_lines"),
        lost.alias("lost_words"),
        clean.alias("clean_text"),
    ).withColumn("kept", (F.col("n_words") > 0) & (F.col("lost_words") <= max_lost * F.col("n_words")))
