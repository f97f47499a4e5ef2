"""Finds licence notices in documents by patience alignment.

Words that occur once in both the text and a template are anchors.  The longest run of anchors in
the same order in both is kept, and the gaps between them are aligned in the same way.  The part of
the template's words that ends up aligned is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GPL = "This program is free software: you can redistribute it and/or modify it under the terms of the {%s} as published by the Free Software Foundation, either {version %s} of the License, or (at your option) any later version"
_GPL_ONLY = "This program is free software; you can redistribute it and/or modify it under the terms of the {%s} {version %s} as published by the Free Software Foundation"


def _gnu(name: str, version: str) -> tuple[str, ...]:
    return (f"This work is licensed under the {{{name}}}, {{version {version}}}", f"licensed under the {{{name} v{version}}}",
            _GPL % (name, version), _GPL_ONLY % (name, version))


def _creative_commons() -> Iterator[tuple[str, tuple[str, ...]]]:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
        for short, long in kinds.items():
            texts = [f"Licensed under {{CC {short} {version}}}", f"licensed under a {{Creative Commons {long} {version}}} International License",
                     f"licensed under the {{Creative Commons {long} {version}}} License"]
            if version != "4.0":
                texts += [t.replace("NoDerivatives", "NoDerivs") for t in texts[1:] if "NoDerivatives" in t]
            yield f"CC-{short}-{version}", tuple(texts)


# Notices by which common public licences are granted.  The words in braces tell a licence from its
# relatives: they must all be there, one after the other.
NOTICES = {
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3"),
    "Apache-2.0": ("Licensed under the {Apache License}, Version {2.0}", "Licensed under the {Apache 2.0} license"),
    "Artistic-2.0": ("under the terms of the {Artistic License 2.0}", "under the terms of the {Artistic License} version {2.0}"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Use of this source code is governed by a {BSD} style license that can be found in the LICENSE file", "Released under the {BSD} License"),
    "BSL-1.0": ("Distributed under the {Boost Software License}, Version {1.0}",),
    "CC0-1.0": ("To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to this work",
                "Released under {CC0 1.0} Universal", "Licensed under {CC0}", "dedicated to the public domain under {CC0}"),
    **dict(_creative_commons()),
    "EPL-1.0": ("made available under the terms of the {Eclipse Public License v1.0}",),
    "EPL-2.0": ("made available under the terms of the {Eclipse Public License 2.0}", "made available under the terms of the {Eclipse Public License v. 2.0}"),
    "GFDL": ("Permission is granted to copy, distribute and/or modify this document under the terms of the {GNU Free Documentation License}",),
    "GPL-2.0": _gnu("GNU General Public License", "2"),
    "GPL-3.0": _gnu("GNU General Public License", "3"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "Released under the {ISC} License"),
    "LGPL-2.0": _gnu("GNU Library General Public License", "2"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3"),
    "MIT": ("Released under the {MIT} License", "Licensed under the {MIT} License"),
    "MIT-text": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",),
    "MPL-1.1": ("The contents of this file are subject to the {Mozilla Public License} Version {1.1}",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",),
    "Unlicense": ("This is free and unencumbered software released into the {public domain}",),
    "WTFPL": ("under the terms of the {Do What The Fuck You Want To Public License}",),
    "Zlib": ("This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",),
}
_WORDS = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
_VERSION = re.compile(r"v?\.?(\d+(?:\.\d+)*?)(?:\.0)*")


@dataclass(frozen=True)
class Template:
    """A notice's words, and the ranges of them that must be found whole."""
    license: str
    words: tuple[str, ...]
    needed: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, name: str, text: str) -> Template:
        words: list[str] = []
        needed = []
        for k, part in enumerate(re.split(r"[{}]", text)):
            found = split_words(part)[0]
            if k % 2:
                needed.append((len(words), len(words) + len(found)))
            words += found
        return cls(name, tuple(words), tuple(needed))

    @cached_property
    def distinct(self) -> frozenset[str]:
        return frozenset(self.words)

    @cached_property
    def telling(self) -> frozenset[str]:
        return frozenset(w for a, b in self.needed for w in self.words[a:b])

    def holds(self, pairs: Sequence[tuple[int, int]]) -> bool:
        """Whether an alignment has all needed words, those of a range side by side in the text."""
        at = {there: here for here, there in pairs}
        return all(k in at and at[k] - at.get(a, -1) == k - a for a, b in self.needed for k in range(a, b))


def scan_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, coverage: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice found in a row of ``docs``: doc_id, license, coverage, start, end.

    A notice is found where at least the part ``coverage`` of its words is aligned, those in braces
    among them; ``start`` and
    ``end`` are the characters it spans.  Where several fit one place, the best covered and then the
    longest is given.  A notice that repeats is reported each time, in every row that has it.  Null
    and empty texts have none.
    """
    templates = [Template.of(name, text) for name, texts in notices.items() for text in texts]
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *hit) for row, text in enumerate(batch.column("text").to_pylist()) for hit in find_notices(text, templates, coverage)]
            if found:
                rows, names, parts, starts, ends = zip(*found)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(rows)), "license": names, "coverage": parts,
                                                  "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"doc_id {kind}, license string, coverage double, start int, end int")


def split_words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    found = list(_WORDS.finditer(text))
    return [_plain(m[0].lower()) for m in found], [m.span() for m in found]


def _plain(word: str) -> str:
    """Versions are written alike: v3, 3.0 and 3 are 3."""
    version = _VERSION.fullmatch(word)
    return version[1] if version else word


def find_notices(text: str | None, templates: Sequence[Template], coverage: float) -> list[tuple[str, float, int, int]]:
    """(name, coverage, start, end) of the notices in a text, in their order."""
    lower = (text or "").lower()
    # No alignment can cover more of a template than the words that the text has at all.
    here = {w for w in frozenset().union(*(t.distinct for t in templates)) if w in lower}
    possible = [t for t in templates if t.words and t.telling <= here and sum(w in here for w in t.words) >= coverage * len(t.words)]
    if not possible:
        return []
    words, spans = split_words(text)
    hits = []
    for wanted in possible:
        template = wanted.words
        starts = [k for k, w in enumerate(words) if w in wanted.distinct]
        done = 0
        for k, at in enumerate(starts):
            # A notice holds enough template words within one and a half times its length.
            reach = at + len(template) + len(template) // 2
            if at < done or bisect_left(starts, reach) - k < coverage * len(template):
                continue
            window = words[at:reach]
            pairs = align(window, template)
            if len(pairs) >= coverage * len(template) and wanted.holds(pairs):
                first, last = at + pairs[0][0], at + pairs[-1][0]
                hits.append((len(pairs) / len(template), len(template), spans[first][0], spans[last][1], wanted.license))
                done = last + 1
    chosen: list[tuple] = []
    for hit in sorted(hits, key=lambda h: (-h[0], -h[1], h[2], h[4])):
        if all(hit[3] <= c[2] or hit[2] >= c[3] for c in chosen):
            chosen.append(hit)
    return [(name, part, start, end) for part, _, start, end, name in sorted(chosen, key=lambda h: h[2])]


def align(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of equal words (index in text, index in template), rising in both."""
    pairs: list[tuple[int, int]] = []
    waiting = [(0, len(text), 0, len(template))]
    while waiting:
        a, b, c, d = waiting.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        at = {w: k for k, w in enumerate(template[c:d], c) if there[w] == 1}
        anchors = longest_rising([(k, at[w]) for k, w in enumerate(text[a:b], a) if here[w] == 1 and w in at])
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            waiting += [(x + 1, y, v + 1, w) for (x, v), (y, w) in zip(edges, edges[1:])]
    return sorted(pairs)


def longest_rising(pairs: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second members rise, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for k, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [value], [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]
