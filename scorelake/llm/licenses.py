"""Finding license notices in documents.

Each template's word shingles are winnowed: of every few neighbouring hashes the smallest is kept,
which still marks any match of some length. The kept ones form an inverted index. Where a document
has one of them, the template is a candidate for that place, and an alignment in a band around it
tells how much of the template is there and from which word to which.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SHINGLE = 3
WINNOW = 2
BAND = 4

WARRANTY = (
    ' THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE'
    " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"
    " AUTHORS"
)
CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met"
)
NOTICES = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided with the"
    " distribution."
)
GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    " software and associated documentation files"
)
FREE = (
    "This {what} is free software{mark} you can redistribute it and/or modify it under the terms of the [GNU {name}General"
    " Public License] as published by the Free Software Foundation, either [version {version}] of the License, or (at"
    " your option) any later version."
)
DOCUMENT = (
    "[GNU {name}GENERAL PUBLIC LICENSE Version {version}], {date} Copyright (C) Free Software Foundation, Inc. Everyone is"
    " permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
)

#: Texts by which a license is known: the notices that name it, and the whole text of short licenses. Words in
#: square brackets tell a license from its relatives, so they have to be there, side by side.
TEMPLATES = {
    "MIT": "Released under the [MIT] License.",
    "MIT-grant": GRANT,
    "MIT-text": GRANT + ' (the "Software"), to deal in the Software without restriction, including without limitation the'
    " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
    " persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice"
    " and this permission notice shall be included in all copies or substantial portions of the Software." + WARRANTY
    + " OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR"
    " OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "ISC": "Licensed under the [ISC] License.",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " hereby granted, [provided that the above copyright notice] and this permission notice appear in all copies.",
    "0BSD-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " [hereby granted. THE SOFTWARE IS PROVIDED] AS IS",
    "Apache-2.0": "Licensed under the [Apache License, Version 2.0].",
    "Apache-2.0-notice": 'Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in'
    " compliance with the License. You may obtain a copy of the License at",
    "BSD": CONDITIONS,
    "BSD-2-Clause-text": CONDITIONS + NOTICES,
    "BSD-3-Clause-text": CONDITIONS + NOTICES + " 3. [Neither the name of] the copyright holder nor the names of its"
    " contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
    "Zlib-text": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be"
    " held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software"
    " for any purpose, including commercial applications, and to alter it and redistribute it freely",
    "Unlicense-text": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
    " publish, use, compile, sell, or distribute this software",
    "CC0-1.0": "Licensed under [CC0 1.0].",
    "CC0-1.0-notice": "To the extent possible under law, the author has waived all copyright and related or neighboring rights",
    "GPL-notice": "This program is free software: you can redistribute it and/or modify it under the"
    " terms of the [GNU General Public License] as published by the Free Software Foundation",
}
for _license, _name, _versions in (
    ("GPL", "", {"2": "June 1991", "3": "29 June 2007"}),
    ("LGPL", "Lesser ", {"2.1": "February 1999", "3": "29 June 2007"}),
    ("AGPL", "Affero ", {"3": "19 November 2007"}),
):
    for _version, _date in _versions.items():
        _key = f"{_license}-{_version if '.' in _version else _version + '.0'}"
        TEMPLATES[_key] = f"This work is licensed under the [GNU {_name}General Public License, version {_version}]."
        TEMPLATES[f"{_key}-notice"] = FREE.format(
            what="library" if _version == "2.1" else "program", mark=":" if _version == "3" else ";", name=_name, version=_version
        )
        TEMPLATES[f"{_key}-text"] = DOCUMENT.format(name=_name, version=_version, date=_date)
for _terms, _words in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_terms}-{_version}"] = f"Licensed under [CC {_terms} {_version}]."
        TEMPLATES[f"CC-{_terms}-{_version}-notice"] = f"licensed under a [Creative Commons {_words} {_version}] International License."


def decisive(template: str) -> list[list[str]]:
    """The word sequences in a template's square brackets."""
    return [WORD.findall(part.lower()) for part in re.findall(r"\[(.*?)\]", template, re.S)]


def shingles(words: list[str]) -> list[tuple[str, ...]]:
    return list(zip(*(words[i:] for i in range(SHINGLE))))


def winnow(words: list[str]) -> list[int]:
    """Places of the kept shingles."""
    hashes = [xxhash.xxh3_64_intdigest(" ".join(s)) for s in shingles(words)]
    windows = range(max(1, len(hashes) - WINNOW + 1))
    return sorted({min(range(i, min(i + WINNOW, len(hashes))), key=lambda j: (hashes[j], -j)) for i in windows if hashes})


def align(template: list[str], words: list[str], offset: int) -> tuple[int, int, int]:
    """The most template words that stand in order in ``words`` within ``BAND`` places of where
    ``offset`` puts them, and the first and last place used."""
    # before[j]: matches so far, the first place negated for the shortest span, and the last place.
    before: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + offset - BAND), min(len(words), i + offset + BAND + 1)):
            best = max(before.get(j, (0, 0, 0)), row.get(j - 1, (0, 0, 0)))
            if words[j] == word:
                n, start, _ = before.get(j - 1, (0, 0, 0))
                best = max(best, (n + 1, start if n else -j, j))
            row[j] = best
        before = row
    matched, start, stop = max(before.values(), default=(0, 0, 0))
    return matched, -start, stop


class Scanner:
    def __init__(self, templates: dict[str, str]):
        self.words = {name: WORD.findall(text.lower()) for name, text in templates.items()}
        self.decisive = {name: decisive(text) for name, text in templates.items()}
        self.index: dict[tuple[str, ...], list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.words.items():
            cut = shingles(words)
            for place in winnow(words):
                self.index[cut[place]].append((name, place))
        self.marked = set(self.index)

    def scan(self, text: str, least: float) -> list[tuple[str, float, int, int]]:
        """Notices with the share of the template found and their span in characters. Of notices
        that overlap, the one with the most template words stays."""
        # Words are lowered one by one: lower-casing can change a text's length, and so their places.
        words = [word.lower() for word in WORD.findall(text)]
        cut = shingles(words)
        if self.marked.isdisjoint(cut):
            return []
        seeds = {
            (name, at - place)
            for at, shingle in enumerate(cut)
            if shingle in self.marked
            for name, place in self.index[shingle]
        }
        found = set()
        for name, offset in seeds:
            matched, start, stop = align(self.words[name], words, offset)
            if matched < least * len(self.words[name]):
                continue
            there = f" {' '.join(words[start : stop + 1])} "
            if all(f" {' '.join(part)} " in there for part in self.decisive[name]):
                found.add((matched, matched / len(self.words[name]), name, start, stop))
        kept: list[tuple] = []
        for hit in sorted(found, key=lambda h: (-h[1] * h[0], h[2:])):
            if all(hit[4] < other[3] or hit[3] > other[4] for other in kept):
                kept.append(hit)
        spans = [m.span() for m in WORD.finditer(text)]
        return [(n, share, spans[a][0], spans[b][1]) for _, share, n, a, b in sorted(kept, key=lambda h: h[3])]


def find_notices(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Every license notice in the texts of ``docs``.

    ``templates`` are texts by name, as :data:`TEMPLATES` has them: ``-notice`` and ``-text`` behind a license's name
    tell a longer notice and the license's own text. Of a license that none of them fits nothing is reported.
    Returns ``doc_id``, ``license``, ``coverage`` (the share of the template's words found, at
    least ``least``) and ``start`` and ``stop`` in characters, once for each notice and row. Null
    texts and texts without words have none.
    """

    @F.pandas_udf("array<struct<license:string,coverage:double,start:int,stop:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(templates)
        names = ("license", "coverage", "start", "stop")
        for texts in batches:
            yield pd.Series([[dict(zip(names, n)) for n in scanner.scan(t or "", least)] for t in texts])

    return docs.select("doc_id", F.explode(scan("text")).alias("r")).select("doc_id", "r.*")
