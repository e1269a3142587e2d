"""License notices in documents, found by patience alignment with templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD_HEAD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)
_BSD_CONDITIONS = (
    f"{_BSD_HEAD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_GNU_TERMS = "This program is free software: you can redistribute it and/or modify it under the terms of the"
_GNU_VERSION = "as published by the Free Software Foundation, either [version {}] of the License, or (at your option) any later version."

#: Notices by license. A license may have several, each a template of its own. Words in square
#: brackets name the license: without them, side by side, a text has no such notice.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the [Apache License, Version 2.0].",
        "Licensed under the [Apache License 2.0].",
        "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "MIT": [
        "Released under the [MIT] License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "ISC": [
        "Released under the [ISC] License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    **{
        f"{short}-{version}": [
            f"This work is licensed under the [{name}, version {version.removesuffix('.0')}].",
            f"This work is licensed under the [{name} {version}].",
            f"This work is licensed under the [{name} v{version}].",
            f"This work is licensed under the [{name} v{version.removesuffix('.0')}].",
            f"{_GNU_TERMS} [{name}] {_GNU_VERSION.format(version.removesuffix('.0'))}",
        ]
        for short, name, versions in (
            ("GPL", "GNU General Public License", ("2.0", "3.0")),
            ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
            ("AGPL", "GNU Affero General Public License", ("3.0",)),
        )
        for version in versions
    },
    "MPL-2.0": [
        "Licensed under the [Mozilla Public License, version 2.0].",
        "Licensed under the [Mozilla Public License 2.0].",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    **{
        f"CC-{short}-4.0": [
            f"Licensed under [CC {short} 4.0].",
            f"This work is licensed under a [Creative Commons {name} 4.0] International License.",
        ]
        for short, name in (
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
    },
    "BSD": ["Released under the [BSD License].", _BSD_HEAD],  # without the number of its clauses
    "BSD-2-Clause": ["Released under the [BSD 2-Clause] License.", _BSD_CONDITIONS],
    "BSD-3-Clause": [
        "Released under the [BSD 3-Clause] License.",
        f"{_BSD_CONDITIONS} 3. [Neither the name] of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ],
    "All-Rights-Reserved": ["[All rights reserved]."],
}

#: Share of a template's words that must align.
MIN_COVERAGE = 0.8

_NAME = re.compile(r"\[([^\]]*)\]")
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def words(text: str | None) -> list[str]:
    """Words in lower case, without punctuation around them; versions such as 2.0 are one word."""
    return _WORD.findall(text.lower()) if text else []


def naming_words(template: str) -> list[tuple[int, int]]:
    """First and last position of the words in each pair of square brackets."""
    spans = [(len(words(template[: m.start()])), len(words(m[1]))) for m in _NAME.finditer(template)]
    return [(first, first + size - 1) for first, size in spans if size]


def _increasing(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [i]
    out = []
    at = piles[-1] if piles else -1
    while at >= 0:
        out.append(at)
        at = before[at]
    return out[::-1]


def patience_alignment(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions at which ``text`` and ``template`` have the same word, both increasing.

    Equal ends are matched first. Words that occur once in either side are anchors if they
    belong to the longest increasing subsequence; the gaps between anchors are aligned alike.
    """
    pairs = []
    open_ = [(0, len(text), 0, len(template))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1}
        shared = [(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in place]
        anchors = [shared[k] for k in _increasing([j for _, j in shared])]
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            pairs += anchors
            open_ += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(pairs)


class Scanner:
    """Templates as numbered words, and the parts of a text where one of them may stand."""

    def __init__(self, templates: Mapping[str, list[str]], min_coverage: float):
        self.min_coverage = min_coverage
        self.templates = [(name, words(t)) for name, texts in templates.items() for t in texts]
        self.names = [naming_words(t) for texts in templates.values() for t in texts]
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(w for _, t in self.templates for w in t), 1)}
        self.member = np.zeros((len(self.templates), len(self.numbers) + 1), bool)
        for k, (_, template) in enumerate(self.templates):
            self.member[k, [self.numbers[w] for w in template]] = True
        self.needed = [
            np.array([self.numbers[w] for first, last in spans for w in template[first : last + 1]], np.int64)
            for spans, (_, template) in zip(self.names, self.templates, strict=True)
        ]

    def regions(self, known: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
        """Parts (start, end) that hold every stretch with enough words of template ``k``."""
        size = len(self.templates[k][1])
        width = min(size + size // 4 + 1, len(known))
        within = np.r_[0, np.cumsum(self.member[k][known])]
        full = np.flatnonzero(within[width:] - within[:-width] >= self.min_coverage * size)
        for group in np.split(full, np.flatnonzero(np.diff(full) > width) + 1) if len(full) else ():
            yield int(group[0]), int(group[-1]) + width

    def named(self, pairs: list[tuple[int, int]], k: int) -> bool:
        """Whether the words that name template ``k`` are aligned and stand side by side."""
        place = {j: i for i, j in pairs}
        return all(
            first in place and all(place.get(j) == place[first] + j - first for j in range(first, last + 1)) for first, last in self.names[k]
        )

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(license, coverage, first word, words) of each notice in the text."""
        said = words(text)
        known = np.array([self.numbers.get(w, 0) for w in said], np.int64)
        present = np.zeros(len(self.numbers) + 1, bool)
        present[known] = True
        found = []
        for k, (name, template) in enumerate(self.templates):
            if not present[self.needed[k]].all():
                continue
            for start, end in self.regions(known, k) if len(said) else ():
                width = len(template) + len(template) // 4 + 1
                while start < end:  # a part may hold the notice several times
                    pairs = patience_alignment(said[start : start + width], template)
                    if len(pairs) >= self.min_coverage * len(template):
                        start += pairs[0][0]  # from its first word on, the whole notice is in reach
                        pairs = patience_alignment(said[start : start + width], template)
                        if not self.named(pairs, k):
                            start += 1
                            continue
                        first, last = start + pairs[0][0], start + pairs[-1][0]
                        found.append((name, len(pairs) / len(template), first, last - first + 1))
                        start = last + 1
                    else:
                        start += 1
        return found


def license_notices(
    docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """License notices in the texts of ``docs`` (doc_id, text).

    A notice is a stretch of text that aligns with at least ``min_coverage`` of a template's
    words, in their order, and has the words that name the license. Punctuation and case do not count. Where notices of several
    templates overlap, the one with the most aligned words is returned, then the first by name.

    Returns a row for each notice: doc_id, license, coverage, first_word (from 0) and n_words.
    Documents without a notice, null and empty texts have no row. Whole texts are scanned.
    """
    scanner = Scanner(templates, min_coverage)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                taken: list[tuple[int, int]] = []
                for name, coverage, first, size in sorted(scanner.find(text.as_py()), key=lambda x: (-x[1] * x[3], x[0], x[2])):
                    if all(first >= b or first + size <= a for a, b in taken):
                        taken.append((first, first + size))
                        rows.append((doc_id, name, coverage, first, size))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["doc_id", "license", "coverage", "first_word", "n_words"]
            )

    schema = "doc_id long, license string, coverage double, first_word long, n_words long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)
