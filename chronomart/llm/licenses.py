"""Licence notices in documents, found by comparing word bigrams with licence templates.

A passage matches a template when the Dice coefficient of their word bigrams
reaches a threshold ``t``.  That needs at least ``t / (2 - t)`` of the template's
bigrams inside a passage of at most ``(2 - t) / t`` times its size, so templates
with fewer shared bigrams are dropped and longer passages never tried.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from math import ceil, floor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.frames import utf8, words

#: Short notices by SPDX identifier; full licence texts can be passed instead or as well.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    ],
    "LGPL-2.0": [
        "This work is licensed under the GNU Library General Public License, version 2.",
        "GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    ],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": [
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "EPL-1.0": [
        "Licensed under the Eclipse Public License 1.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "0BSD": [
        "Licensed under the Zero-Clause BSD License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "Released under the Unlicense."],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "This work is licensed under the Creative Commons CC0 1.0 Universal Public Domain Dedication.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
}

#: Clauses that make another licence of a notice when they follow within so many words: notice, clause, licence, words.
CLAUSES = [("BSD-2-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission", "BSD-3-Clause", 200)]


class Templates:
    """Templates as bigram counts, with an index from each bigram to the templates that hold it."""

    def __init__(self, notices: dict[str, list[str]], threshold: float, clauses: Iterable[tuple[str, str, str, int]] = ()):
        self.threshold = threshold
        self.names: list[str] = []
        self.bigrams: list[Counter] = []
        self.of: dict[tuple, list[int]] = defaultdict(list)
        for name, texts in notices.items():
            for text in texts:
                w = words(text.encode())
                grams = Counter(zip(w, w[1:]))
                if grams:
                    for gram in grams:
                        self.of[gram].append(len(self.names))
                    self.names.append(name)
                    self.bigrams.append(grams)
        self.clauses = [(name, Templates({other: [clause]}, threshold), within) for name, clause, other, within in clauses]

    def matches(self, text_words: list[bytes]) -> list[tuple[str, float, int, int]]:
        """(licence, Dice coefficient, first word, words) of the best passages that do not overlap."""
        positions = defaultdict(list)
        for i, gram in enumerate(zip(text_words, text_words[1:])):
            if gram in self.of:
                for template in self.of[gram]:
                    positions[template].append((i, gram))
        passages = []
        for template, hits in positions.items():
            grams = self.bigrams[template]
            size = grams.total()
            least = ceil(self.threshold / (2 - self.threshold) * size - 1e-9)
            longest = floor((2 - self.threshold) / self.threshold * size + 1e-9)
            if len(hits) < least:
                continue
            for a in range(len(hits) - least + 1):
                left, shared = grams.copy(), 0
                for at, gram in hits[a:]:
                    n = at - hits[a][0] + 1
                    if n > longest:
                        break
                    if left[gram] > 0:
                        left[gram] -= 1
                        shared += 1
                    if (dice := 2 * shared / (n + size)) >= self.threshold:
                        passages.append((-dice, -n, hits[a][0], self.names[template]))
        found, taken = [], []
        for dice, n, start, name in sorted(passages):
            end = start - n + 1
            if all(end <= a or b <= start for a, b in taken):
                taken.append((start, end))
                found.append((name, -dice, start, end - start))
        found.sort(key=lambda m: m[2])
        for name, clause, within in self.clauses:
            for i, (notice, dice, start, n) in enumerate(found):
                if notice == name:
                    again = min((m[2] for m in found[i + 1 :] if m[0] == name), default=len(text_words))
                    if follows := clause.matches(text_words[start + n : min(again, start + n + within)]):
                        found[i] = (follows[0][0], dice, start, n)
        return found


def license_matches(
    docs: DataFrame, threshold: float = 0.8, notices: dict[str, list[str]] | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row ``(doc_id, license, dice, first_word, n_words)`` per licence notice in a document.

    Where passages overlap, the one with the highest coefficient stays.  Null
    and empty texts have no notices; repeated rows are reported repeatedly.
    """
    templates = docs.sparkSession.sparkContext.broadcast(Templates(NOTICES, threshold, CLAUSES) if notices is None else Templates(notices, threshold))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, body in enumerate(utf8(batch.column("text"))):
                for match in templates.value.matches(words(body)):
                    rows.append(i)
                    found.append(match)
            names, dice, first, count = zip(*found) if found else ([], [], [], [])
            yield pa.record_batch(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(names, pa.string()),
                    pa.array(dice, pa.float64()),
                    pa.array(first, pa.int32()),
                    pa.array(count, pa.int32()),
                ],
                names=["doc_id", "license", "dice", "first_word", "n_words"],
            )

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(scan, f"doc_id {kind}, license string, dice double, first_word int, n_words int")
