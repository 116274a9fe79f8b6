"""Licence scan by canonical digests.

A text is brought to a canonical form: lower case, one spelling of equivalent words,
no copyright lines, names of holders, punctuation or spacing. Every run of
consecutive lines that is as long as a known licence text or notice is then looked
up by its digest. So line breaks play no part, and only complete licence texts and
notices count, never fragments.
"""

from __future__ import annotations

import re
from hashlib import sha256
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import ship_package

APACHE_NOTICE = 'Licensed under the Apache License, Version 2.0 (the "License");'
#: Known notices by SPDX identifier; the complete texts lie in the folder ``licence_texts``.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License, Version 2.0",
        APACHE_NOTICE,
        f"{APACHE_NOTICE} you may not use this file except in compliance with the License. You may obtain a copy of the "
        "License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF '
        "ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["BSD 3-Clause License", "Licensed under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "ISC": ["ISC License", "Licensed under the ISC License."],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "The MIT License (MIT)",
        "The MIT License",
        "MIT License",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
}
#: Licences whose files open with the same notice but for the name and version.
GNU_LICENCES = {
    "GPL-2.0-or-later": ("General", "2"),
    "GPL-3.0-or-later": ("General", "3"),
    "LGPL-2.1-or-later": ("Lesser General", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General", "3"),
    "AGPL-3.0-or-later": ("Affero General", "3"),
}
#: Spellings that licence texts use for the same word.
EQUIVALENT = {"licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "https": "http"}
COPYRIGHT_LINE = re.compile(
    r"^[^\w\n]*(?:(?:copyright|\(c\)|©)[^\n]*(?:\(c\)|©|\d{4}|yyyy|year)[^\n]*|all rights reserved[^\w\n]*)$", re.M
)
#: Sentences in which each project puts its own name.
HOLDER = re.compile(
    r"\b(neither\sthe\sname\sof|software\sis\sprovided\sby|in\sno\sevent\sshall)\s.{1,200}?\s"
    r"(nor\sthe\snames\sof|as\sis|be\sliable)\b",
    re.S,
)
OPENING = 12


def canonical(text: str) -> str:
    """The canonical words of a text, with a line feed between lines and a blank between other words."""
    plain = text.lower()
    if "copyright" in plain or "(c)" in plain or "©" in plain or "all rights" in plain:
        plain = COPYRIGHT_LINE.sub("", plain)
    plain = re.sub(r"[^\w\n]+", " ", plain.replace("_", " "))
    plain = re.sub(r" ?\n[ \n]*", "\n", plain).strip()
    for spelling, chosen in EQUIVALENT.items():
        plain = plain.replace(spelling, chosen).replace(spelling.replace(" ", "\n"), chosen)
    if "neither" in plain or "provided" in plain or "liable" in plain:
        plain = HOLDER.sub(r"\1 holder \2", plain)
    return plain


def known_licences() -> dict[str, list[str]]:
    """All known texts by SPDX identifier.

    A complete text is also known without its title, without what follows its terms,
    and with bullets in place of numbers.
    """
    known = {name: list(texts) for name, texts in NOTICES.items()}
    for name, (kind, version) in GNU_LICENCES.items():
        for work in ("program", "library", "software"):
            known.setdefault(name, []).append(
                f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
                f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
                "(at your option) any later version."
            )
    for file in files("ledgermatch.llm").joinpath("licence_texts").iterdir():
        texts = [file.read_text(encoding="utf-8").strip()]
        texts += [re.split(r"\n\s*\n", texts[0], maxsplit=1)[-1]]
        texts += [t[: end.end()] for t in texts if (end := re.search("END OF TERMS AND CONDITIONS", t))]
        texts += [re.sub(r"(?m)^\s*\d+\.\s", "", t) for t in texts]
        known.setdefault(file.name.removesuffix(".txt").split("_")[0], []).extend(texts)
    for name, texts in known.items():
        texts.append(f"SPDX-License-Identifier: {name}")
    return known


class KnownTexts:
    """Digests of known texts, with what tells quickly that a line cannot begin one."""

    def __init__(self, licences: dict[str, list[str]]) -> None:
        texts = [(canonical(t).replace("\n", " "), name) for name, texts in licences.items() for t in texts]
        self.openings = tuple({t[:OPENING] for t, _ in texts if t})
        self.lengths = sorted({len(t) for t, _ in texts if t}, reverse=True)
        self.names: dict[bytes, set[str]] = {}
        for t, name in texts:
            self.names.setdefault(sha256(t.encode()).digest(), set()).add(name)

    def find(self, text: str | None) -> tuple[list[str], int, bool]:
        """Licences, number of matching runs of lines, and whether these are the whole text; longer runs go first."""
        lines = canonical(text or "")
        flat = lines.replace("\n", " ")
        found: set[str] = set()
        runs, at, whole = 0, 0, True
        while at < len(flat):
            end = self._end_of_match(lines, flat, at) if flat.startswith(self.openings, at) else 0
            if end:
                found |= self.names[sha256(flat[at:end].encode()).digest()]
                runs += 1
            else:
                whole = False
                end = lines.find("\n", at)
            at = end + 1 if end >= 0 else len(flat)
        return sorted(found), runs, whole and runs > 0

    def _end_of_match(self, lines: str, flat: str, at: int) -> int:
        for length in self.lengths:
            end = at + length
            if end == len(lines) or lines[end : end + 1] == "\n":
                if sha256(flat[at:end].encode()).digest() in self.names:
                    return end
        return 0


def scan_licences(docs: DataFrame, licences: dict[str, list[str]] | None = None) -> DataFrame:
    """``doc_id, licences, notices, whole_text`` of every document.

    ``licences`` lists what was found, in order and once each; ``notices`` counts the
    matching runs of lines; ``whole_text`` tells that the document is nothing but
    licence texts and notices. Null and empty texts match nothing. Rows that repeat an
    id share one result row.
    """
    ship_package(docs.sparkSession)
    known = KnownTexts(licences or known_licences())

    @F.pandas_udf("licences array<string>, notices bigint, whole_text boolean")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.find(t) for t in texts], columns=["licences", "notices", "whole_text"])

    return (
        docs.select("doc_id", find("text").alias("found"))
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.licences")))).alias("licences"),
            F.sum("found.notices").alias("notices"),
            F.bool_or("found.whole_text").alias("whole_text"),
        )
    )
