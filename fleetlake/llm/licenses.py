"""Find licence texts and notices inside documents.

Lines, paragraphs and whole texts are normalised and compared with licence templates by the
Dice coefficient over their sets of word pairs.  A template is compared only with passages
whose number of pairs allows the wanted coefficient.  Where these leave words over, passages of
about a template's length are compared wherever they begin, across line and paragraph ends.
"""

from __future__ import annotations

import bisect
import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import documents

MIN_PERCENT = 80

# Licence names with their notices or full texts.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
        "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
        "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("all-rights-reserved", "All rights reserved."),
]
# GNU licences: identifier, name in notices, versions.
GNU = [("GPL", "General", ["2.0", "3.0"]), ("LGPL", "Lesser General", ["2.1", "3.0"]), ("AGPL", "Affero General", ["3.0"])]
for short, kind, versions in GNU:
    for version in versions:
        spoken = version.removesuffix(".0")
        TEMPLATES += [
            (f"{short}-{version}", f"This work is licensed under the GNU {kind} Public License, version {spoken}."),
            (
                f"{short}-{version}-or-later",
                f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
                f"License as published by the Free Software Foundation, either version {spoken} of the License, or (at your option) any later version.",
            ),
        ]
# Creative Commons licences: the conditions in their identifiers and in their names.
for short, long in [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    TEMPLATES += [
        (f"CC-{short}-4.0", f"Licensed under CC {short} 4.0."),
        (f"CC-{short}-4.0", f"Licensed under a Creative Commons {long} 4.0 International License."),
        (f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {long} 4.0 International License."),
    ]

WORD = re.compile(r"[^\W_]+")
FOUND = "doc_id long, line int, n_lines int, license string, dice double"


class LicenseMatcher:
    """Compares passages, given as lists of words, with all templates of a fitting size."""

    def __init__(self, templates: list[tuple[str, str]], min_percent: int) -> None:
        split = [(name, WORD.findall(text.lower())) for name, text in templates]
        known = [(len(pairs), name, pairs, len(words)) for name, words in split if (pairs := word_pairs(words))]
        known.sort(key=lambda x: x[:2])
        self.known = [x[:3] for x in known]
        self.lengths = [x[3] for x in known]
        self.sizes = [size for size, _, _ in self.known]
        self.percent = min_percent
        # Fewer shared pairs cannot reach the wanted coefficient, however short the passage.
        self.least = [max(1, -(-size * min_percent // (200 - min_percent))) for size in self.sizes]
        self.holders: dict[tuple[str, str], list[int]] = defaultdict(list)
        for nth, (_, _, pairs) in enumerate(self.known):
            for pair in pairs:
                self.holders[pair].append(nth)

    def best(self, words: list[str]) -> tuple[float, str, int] | None:
        """The highest coefficient, its licence and its gain (see :func:`gain`); ties go to the first name."""
        pairs = word_pairs(words)
        n, percent = len(pairs), self.percent
        # 2 min(a, b) / (a + b) bounds the coefficient from above.
        low = bisect.bisect_left(self.sizes, n * percent / (200 - percent))
        high = bisect.bisect_right(self.sizes, n * (200 - percent) / percent)
        found = [(len(pairs & wanted), size + n, name) for size, name, wanted in self.known[low:high]] if n else []
        found = [(-2 * shared / total, name, gain(shared, total)) for shared, total, name in found if 200 * shared >= percent * total]
        return (-min(found)[0], *min(found)[1:]) if found else None

    def places(self, pairs: list[tuple[str, str]]) -> dict[int, list[int]]:
        """Where the pairs of each template stand, for templates with enough of them in the text."""
        holders, found = self.holders, defaultdict(list)
        for at in [i for i, pair in enumerate(pairs) if pair in holders]:
            for nth in holders[pairs[at]]:
                found[nth].append(at)
        return {nth: own for nth, own in found.items() if len({pairs[at] for at in own}) >= self.least[nth]}

    def best_from(self, pairs: list[tuple[str, str]], nth: int, own: list[int], k: int, limit: int) -> tuple[int, float, int] | None:
        """Gain and coefficient (both negative) and number of words of the best passage from the ``k``-th place on.

        It ends before word ``limit`` with a pair of the template.  The shorter of passage and template
        has at least the wanted percentage of the other's words.
        """
        size, _, wanted = self.known[nth]
        first, length, least = own[k], self.lengths[nth], self.least[nth]
        limit = min(limit, first + length * 100 // self.percent)
        if k + least > len(own) or own[k + least - 1] + 2 > limit:
            return None
        inside: set[tuple[str, str]] = set()
        shared, at, found = 0, first, []
        for i in range(k, len(own)):
            if own[i] + 2 > limit:
                break
            inside.update(pairs[at : own[i]])
            shared += pairs[own[i]] not in inside
            inside.add(pairs[own[i]])
            at, n = own[i] + 1, own[i] + 2 - first
            if 100 * n >= self.percent * length and 200 * shared >= self.percent * (size + len(inside)):
                total = size + len(inside)
                found.append((-2 * shared / total, n, -gain(shared, total)))
        return (min(found)[2], *min(found)[:2]) if found else None

    def scan(self, text: str) -> Iterator[tuple[int, int, str, float]]:
        """First line, number of lines, licence and coefficient of each passage that matches.

        Of passages that overlap, the one with the greatest gain counts, so a licence that continues
        another one's text is told from it; then the best, the shortest and the first.
        Lines, paragraphs and the whole text come before passages that begin or end elsewhere.
        """
        lines = [WORD.findall(line) for line in text.lower().split("\n")]
        words = [w for line in lines for w in line]
        pairs = list(zip(words, words[1:]))
        places = self.places(pairs)
        if not places:
            return
        spans = {(i, i + 1) for i in range(len(lines))} | {(0, len(lines))}
        blank = [-1, *(i for i, line in enumerate(lines) if not line), len(lines)]
        spans |= {(a + 1, b) for a, b in zip(blank, blank[1:]) if b > a + 1}
        begins = [0, *accumulate(map(len, lines))]
        found = []
        for start, end in spans:
            if best := self.best(words[begins[start] : begins[end]]):
                found.append((-best[2], -best[0], end - start, start, best[1]))
        taken = bytearray(len(words))
        for _, less, n, start, name in sorted(found):
            first, end = begins[start], begins[start + n]
            if taken.find(1, first, end) < 0:
                taken[first:end] = b"\1" * (end - first)
                yield start, n, name, -less

        queue = []
        for nth, own in places.items():
            for k, first in enumerate(own):
                if best := self.best_from(pairs, nth, own, k, len(words)):
                    queue.append((*best, first, self.known[nth][1], nth, k))
        heapq.heapify(queue)
        while queue:
            _, less, n, first, name, nth, k = heapq.heappop(queue)
            other = taken.find(1, first, first + n)
            if other < 0:
                taken[first : first + n] = b"\1" * n
                start = bisect.bisect_right(begins, first) - 1
                yield start, bisect.bisect_right(begins, first + n - 1) - start, name, -less
            elif best := self.best_from(pairs, nth, places[nth], k, other):
                heapq.heappush(queue, (*best, first, name, nth, k))


def gain(shared: int, total: int) -> int:
    """Word pairs that a passage shares with a template, less those that only one of them has."""
    return 3 * shared - total


def word_pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


def _scan(batches: Iterator[pa.RecordBatch], matcher: LicenseMatcher) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        rows = [(i, *found) for i, text in zip(ids, texts) for found in matcher.scan(text.as_py() or "")]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64())
        names = ["doc_id", "line", "n_lines", "license", "dice"]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, line, n_lines, license, dice``: each passage that matches, with its best template.

    A passage is a line, a paragraph (lines between those without words), a whole text, or any
    other run of words about as long as the template; ``line`` and ``n_lines`` tell the lines it
    touches, from 0.  Null, empty and one-word texts match nothing; repeated rows are
    each reported.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_scan, matcher=LicenseMatcher(templates or TEMPLATES, min_percent)), FOUND)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return find_licenses(documents(spark, tables_dir))
