"""Licence notices in documents, by the Dice coefficient over word bigrams.

Stretches of a document's words are compared with the texts of known notices, so
line breaks, comment marks and the sentence around a notice do not matter. Two
sets of bigrams can only reach a coefficient ``t`` if neither is more than
``(2 - t) / t`` times as large as the other, and if they share more than
``t / (2 - t)`` of the template. So some of each template's bigrams, the longest
ones, are its anchors: no stretch without an anchor can be similar enough, and most
documents hold none and are never taken apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NAMES = (
    ("0BSD", "Zero-Clause BSD License"),
    ("AGPL-3.0", "GNU AGPLv3"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License 1.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EUPL-1.2", "EUPL, Version 1.2"),
    ("GPL-2.0", "GNU GPLv2"),
    ("GPL-3.0", "GNU GPLv3"),
    ("ISC", "ISC License"),
    ("LGPL-2.1", "GNU LGPLv2.1"),
    ("LGPL-3.0", "GNU LGPLv3"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("Unlicense", "Unlicense"),
    ("Zlib", "zlib License"),
)
_GNU = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for spdx, name, version in _GNU:
        yield spdx, f"This work is licensed under the GNU {name}, version {version}."
        for subject in ("program", "library"):
            terms = f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
            published = f"{terms} as published by the Free Software Foundation"
            yield f"{spdx}-only", f"{terms} version {version} as published by the Free Software Foundation."
            yield f"{spdx}-only", f"{published}, version {version} of the License."
            yield f"{spdx}-or-later", f"{published}, either version {version} of the License, or (at your option) any later version."


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for code, name in _CREATIVE_COMMONS:
        for version, scope in _CREATIVE_COMMONS_VERSIONS:
            title = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            yield f"CC-{code}-{version}", f"Licensed under CC {code} {version}."
            yield f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {title} {version} {scope} License."


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:"
)
_BSD_2 = (
    f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAME = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation the'
    " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
    " persons to whom the Software is furnished to do so"
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

# Notices as licensors ask for them to be stated, by SPDX identifier; long licences by their operative paragraphs.
TEMPLATES = (
    *((spdx, f"{verb} under the {name}.") for spdx, name in _NAMES for verb in ("Released", "Licensed")),
    *_gnu_notices(),
    *_creative_commons_notices(),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", f"{_MIT}, subject to the following conditions:"),
    ("MIT-0", f"{_MIT}."),
    # The opening alone does not tell which of the BSD licences follows.
    ("LicenseRef-BSD", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} 3. {_BSD_NAME}"),
    (
        "BSD-4-Clause",
        f"{_BSD_2} 3. All advertising materials mentioning features or use of this software must display the following"
        f" acknowledgement: This product includes software developed by the organization. 4. {_BSD_NAME}",
    ),
    ("0BSD", f"{_ISC}."),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use'
        " this file except in compliance with the License.",
    ),
    (
        "CDDL-1.0",
        "The contents of this file are subject to the terms of the Common Development and Distribution License (the"
        ' "License"). You may not use this file except in compliance with the License.',
    ),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"
        " which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"
        " which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely, subject to the following restrictions:",
    ),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is licensed under the CC0 1.0 Universal Public Domain Dedication."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to"
        " this software to the public domain worldwide.",
    ),
    # Without the names of the author and the work, which stand between these words.
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def template_table(spark: SparkSession) -> DataFrame:
    """The known notices as (license, template)."""
    return spark.createDataFrame(list(TEMPLATES), "license string, template string")


_WORD = re.compile(r"[^\W_]+")
_LINE_BREAK = re.compile(r"\r\n|[\n\x0b\x0c\r\x85\u2028\u2029]")
_CLOSING = re.compile(r"[^\w\s]*")


class Notice(NamedTuple):
    """A stretch of a text that states a licence."""

    line: int
    license: str
    similarity: float
    text: str


class _Template(NamedTuple):
    license: str
    bigrams: Counter[tuple[str, str]]
    size: int
    longest: int  # bigrams of the longest stretch that can be similar enough
    least: float  # bigrams that such a stretch shares at least


class _Stretch(NamedTuple):
    """Sorts better stretches first: by shared bigrams less those that only one side has."""

    unlike: int
    distance: float
    license: str
    start: int
    end: int


class NoticeFinder:
    """Finds the notices of ``templates``, pairs of licence and text, at a Dice coefficient of ``similarity`` or more."""

    def __init__(self, templates: Iterable[tuple[str, str]], similarity: float) -> None:
        self.similarity = similarity
        self.anchors: dict[tuple[str, str], list[_Template]] = {}
        for license, text in templates:
            words = _WORD.findall((text or "").lower())
            bigrams = Counter(zip(words, words[1:]))
            size = bigrams.total()
            least = similarity * size / (2 - similarity)
            template = _Template(license, bigrams, size, int(size * (2 - similarity) / similarity + 1e-9), least - 1e-9)
            missed = 0
            for pair in sorted(bigrams, key=lambda x: (-len(x[0]) - len(x[1]), x)):
                if missed > size - template.least:
                    break
                missed += bigrams[pair]
                self.anchors.setdefault(pair, []).append(template)
        self.telling = {max(pair, key=len) for pair in self.anchors}

    def find(self, text: str) -> list[Notice]:
        """The notices of a text in order; of stretches that overlap, the best."""
        plain = _WORD.findall(text.lower())
        if self.telling.isdisjoint(plain) or self.anchors.keys().isdisjoint(zip(plain, plain[1:])):
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        pairs = list(zip(words, words[1:]))
        near: dict[int, tuple[_Template, list[int]]] = {}
        for k, pair in enumerate(pairs):
            for template in self.anchors.get(pair, ()):
                near.setdefault(id(template), (template, []))[1].append(k)
        breaks = [m.start() for m in _LINE_BREAK.finditer(text)]
        lines = [bisect_left(breaks, a) for a, _ in spans]
        found = sorted(x for template, at in near.values() for x in self._stretches(template, at, pairs, lines))
        taken = bytearray(len(words))
        best = []
        for x in found:
            if not any(taken[x.start : x.end + 1]):
                taken[x.start : x.end + 1] = b"\1" * (x.end + 1 - x.start)
                best.append(x)
        return [
            Notice(lines[x.start], x.license, 1 - x.distance, text[spans[x.start][0] : _CLOSING.match(text, spans[x.end][1]).end()])
            for x in sorted(best, key=lambda x: x.start)
        ]

    def _stretches(self, template: _Template, anchors: list[int], pairs: list[tuple[str, str]], lines: list[int]) -> Iterator[_Stretch]:
        """For each place where a notice may begin, the stretch from there that is most like the template."""
        seen = 0
        shared: list[int] = []
        starts: list[int] = []
        for anchor in anchors:
            for k in range(max(seen, anchor - template.longest), min(len(pairs), anchor + template.longest + 1)):
                known = pairs[k] in template.bigrams
                if known:
                    shared.append(k)
                if known or k == 0 or lines[k] != lines[k - 1]:
                    starts.append(k)
                seen = k + 1
        for start in starts:
            first, last = bisect_left(shared, start), bisect_left(shared, start + template.longest)
            if last - first < template.least:
                continue
            left = dict(template.bigrams)
            both = 0
            best = None
            begins_line = start == 0 or lines[start] != lines[start - 1]
            for k in shared[first:last]:
                if not left[pairs[k]]:
                    continue
                left[pairs[k]] -= 1
                both += 1
                if both < template.least:
                    continue
                # A stretch is as long as the template at least, unless it consists of whole lines.
                size = max(k + 1 - start, template.size)
                if begins_line:
                    size = min(size, bisect_left(lines, lines[k + 1] + 1) - 1 - start)
                similarity = 2 * both / (size + template.size)
                if similarity >= self.similarity:
                    found = _Stretch(size + template.size - 3 * both, 1 - similarity, template.license, start, k + 1)
                    best = min(best or found, found)
            if best:
                yield best


def find_notices(docs: DataFrame, templates: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, segment, license, similarity, notice) for each stretch of text that states a licence.

    ``docs`` has ``doc_id`` and ``text``, ``templates`` has ``license`` and
    ``template``. ``segment`` is the line on which the notice begins, counted from
    0. Each stretch takes the template that fits best; between equals, the first
    licence by name. NULL and empty texts have no notices. Rows equal in id and
    text count once.
    """
    finder = NoticeFinder([tuple(x) for x in templates.select("license", "template").collect()], similarity)
    fields = [docs.schema["doc_id"], T.StructField("segment", T.IntegerType()), T.StructField("license", T.StringType())]
    fields += [T.StructField("similarity", T.DoubleType()), T.StructField("notice", T.StringType())]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, notice) for k, text in enumerate(batch.column(1)) for notice in finder.find(text.as_py())]
            if found:
                ids = batch.column(0).take(pa.array([k for k, _ in found]))
                columns = [pa.array(x) for x in zip(*(notice for _, notice in found))]
                columns[0] = columns[0].cast(pa.int32())
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "segment", "license", "similarity", "notice"])

    return docs.where("text IS NOT NULL").select("doc_id", "text").mapInArrow(of, T.StructType(fields)).distinct()
