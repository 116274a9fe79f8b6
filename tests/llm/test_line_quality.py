"""Line-first cleaning against a plain reading of the same rules."""

from __future__ import annotations

import re
from collections import Counter

from ledgermatch.llm.line_quality import clean_lines


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(sample_docs, sample):
    rows = clean_lines(sample_docs).collect()
    assert len(rows) == len(sample)
    found = {r.doc_id: tuple(r[1:6]) for r in rows}
    assert found == {doc_id: plain_counts(text) for doc_id, text, *_ in sample}


def test_failing_lines_go_and_documents_losing_most_are_rejected(spark):
    prose = "The morning train was late again, so we walked along the river instead."
    texts = [
        f"{prose}\nHome | News | Sport | Contact\n{prose}\nAll rights reserved.",
        f"{prose}\n" + "BUY!! NOW!! CHEAP!! DEALS!!\n" * 9,
        f"{prose}\n\n{prose} It was sunny!",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert rows[0].clean_text == f"{prose}\n{prose}" and rows[0].kept and rows[0].n_failed_lines == 2
    assert not rows[1].kept and rows[1].lost_words == 36
    assert rows[2].clean_text == texts[2] and rows[2].kept
    assert not rows[3].kept and rows[3].clean_text == ""


def test_menus_with_one_entry_per_line_go_but_headings_and_verse_stay(spark):
    prose = "The morning train was late again, so we walked along the river instead."
    menu = "Home\nProducts\nContact us\n\nTerms and Conditions"
    verse = "Roses are red\nViolets are blue\nSugar is sweet\nAnd so are you"
    texts = [f"{menu}\n{prose}", f"{prose}\n{menu}", f"The River\n{prose}\nThe Train\n\n{prose}", verse, "Home\nShop\nNews\n" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = [(r.clean_text, r.n_failed_lines, r.lost_words, r.kept) for r in clean_lines(docs).orderBy("doc_id").collect()]
    assert rows == [
        (prose, 4, 7, True), (prose, 4, 7, True), (texts[2], 0, 0, True), (verse, 0, 0, True), ("", 15000, 15000, False),
    ]


def test_paragraphs_that_mention_a_phrase_and_lists_of_names_stay(spark):
    long = "The court read the privacy policy of the company aloud, " + "and nobody in the room objected to it, " * 20
    names = "Anna Berg\nCarlos Diaz\nEmil Fuchs\nGrace Hill"
    docs = spark.createDataFrame([(0, long), (1, f"{names}\n{long}")], "doc_id bigint, text string")
    assert [(r.n_failed_lines, r.kept) for r in clean_lines(docs).collect()] == [(0, True)] * 2


def test_no_rows(no_docs):
    assert clean_lines(no_docs).count() == 0
