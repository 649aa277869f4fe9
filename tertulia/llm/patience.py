"""Licence notices in documents, found by patience alignment with template texts.

Words that occur once in the template and once in a stretch of text anchor
the alignment; the longest increasing run of anchors holds, and the gaps
between them are aligned in the same way. The share of the template's words
matched is its coverage.

Only stretches that can reach the wanted coverage are aligned: of the
template's least common words so many are looked up that one must occur in
any such stretch.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tertulia.llm.common import broadcast, in_batches

COVERAGE = 0.8
_TOKEN = re.compile(r"[^\W_]+")

#: Notices by which texts and files commonly state their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}


def tokens(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits."""
    return _TOKEN.findall(text.lower()) if text else []


def longest_rise(values: list[int]) -> list[int]:
    """Places of a longest strictly increasing subsequence, by patience sorting."""
    tops, at, back = [], [], []
    for i, v in enumerate(values):
        pile = bisect_left(tops, v)
        back.append(at[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(v)
            at.append(i)
        else:
            tops[pile], at[pile] = v, i
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched places (in text, in template), rising in both."""
    matched, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1 and here[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place]
        kept = [anchors[i] for i in longest_rise([j for _, j in anchors])]
        matched += kept
        edges = [(a - 1, c - 1), *kept, (b, d)] if kept else []
        todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(matched)


@dataclass
class Templates:
    """Templates as words, and the words that lead to them: word -> (template, place)."""

    words: dict[str, list[str]]
    leads: dict[str, list[tuple[str, int]]]
    coverage: float

    @classmethod
    def of(cls, notices: dict[str, str], coverage: float) -> Templates:
        words = {name: tokens(text) for name, text in notices.items() if tokens(text)}
        leads: dict[str, list[tuple[str, int]]] = {}
        for name, own in words.items():
            missable = len(own) - _needed(len(own), coverage)
            # common words are short; any missable + 1 words would do
            for i in sorted(range(len(own)), key=lambda i: (-len(own[i]), i))[: missable + 1]:
                leads.setdefault(own[i], []).append((name, i))
        return cls(words, leads, coverage)

    def find(self, text: list[str]) -> dict[str, tuple[float, int, int]]:
        """Coverage, first word and one past the last of each template found, at its best place."""
        found: dict[str, tuple[float, int, int]] = {}
        if self.leads.keys().isdisjoint(text):
            return found
        for at, word in enumerate(text):
            for name, place in self.leads.get(word, ()):
                own = self.words[name]
                if name in found and (found[name][0] == 1 or found[name][1] <= at < found[name][2]):
                    continue
                slack = len(own) // 4 + 2
                start = max(0, at - place - slack)
                # the lead is fixed, so that what stands on its two sides can't cross over
                before = align(text[start:at], own[:place])
                after = align(text[at + 1 : at + len(own) - place + slack], own[place + 1 :])
                covered = (len(before) + 1 + len(after)) / len(own)
                if len(before) + 1 + len(after) >= _needed(len(own), self.coverage) and covered > found.get(name, (0.0,))[0]:
                    first = start + before[0][0] if before else at
                    found[name] = (covered, first, at + 2 + after[-1][0] if after else at + 1)
        return found


def _needed(words: int, coverage: float) -> int:
    return max(1, -int(-words * coverage // 1))


def scan_licences(docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """The licence notice of every document: one row each.

    Rows: doc_id; licence, the template covered best (ties: the longer one,
    then by name), null if none reaches ``coverage``; its coverage (0 if
    none), first_word and end_word; and licences, all that were found. A null
    or empty text has none. Repeated rows are scanned each.
    """
    shared = broadcast(docs.sparkSession, Templates.of(NOTICES if notices is None else notices, coverage))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own = shared.value
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("licence", "coverage", "first_word", "end_word", "licences")}
            for text in batch.column(1).to_pylist():
                found = own.find(tokens(text))
                best = min(found, key=lambda n: (-found[n][0], -len(own.words[n]), n), default=None)
                row = (best, *(found[best] if best else (0.0, None, None)), sorted(found))
                for column, value in zip(out.values(), row):
                    column.append(value)
            yield {"doc_id": batch.column(0)} | out

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    schema = "doc_id long, licence string, coverage double, first_word int, end_word int, licences array<string>"
    return in_batches(rows, run, schema)
