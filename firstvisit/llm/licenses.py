"""Finds license statements in texts by how much a known statement helps to compress them.

The words around each mention of licensing, across line breaks, form a block.
A block is compressed on its own and again with each template that its words
allow as a raw zstandard dictionary. Templates that save bytes are confirmed by
comparing the wording, word by word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
               "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_GNU_SHORT = "licensed under the GNU {}, version {}"
_CC_NOTICE = "licensed under a Creative Commons {} 4.0 International License."

# Standard notices and common short statements, one or more for each license.
TEMPLATES = {
    "MIT": ("Released under the MIT License.",
            "Licensed under the MIT License.",
            "Distributed under the MIT License.",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under Apache 2.0",
                   "SPDX-License-Identifier: Apache-2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    "GPL-2.0": (_GNU_SHORT.format("General Public License", "2"), _GNU_NOTICE.format("General Public License", "2")),
    "GPL-3.0": (_GNU_SHORT.format("General Public License", "3"), _GNU_NOTICE.format("General Public License", "3")),
    "LGPL-2.1": (_GNU_SHORT.format("Lesser General Public License", "2.1"), _GNU_NOTICE.format("Lesser General Public License", "2.1")),
    "LGPL-3.0": (_GNU_SHORT.format("Lesser General Public License", "3"), _GNU_NOTICE.format("Lesser General Public License", "3")),
    "AGPL-3.0": (_GNU_SHORT.format("Affero General Public License", "3"), _GNU_NOTICE.format("Affero General Public License", "3")),
    "MPL-2.0": ("Licensed under the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "ISC": ("Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    "BSD": ("Licensed under the BSD License.",
            "Released under the BSD 3-Clause License",
            "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", _CC_NOTICE.format("Attribution")),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", _CC_NOTICE.format("Attribution-ShareAlike")),
    "CC-BY-ND-4.0": ("Licensed under CC BY-ND 4.0.", _CC_NOTICE.format("Attribution-NoDerivatives")),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", _CC_NOTICE.format("Attribution-NonCommercial")),
    "CC-BY-NC-SA-4.0": ("Licensed under CC BY-NC-SA 4.0.", _CC_NOTICE.format("Attribution-NonCommercial-ShareAlike")),
    "CC-BY-NC-ND-4.0": ("Licensed under CC BY-NC-ND 4.0.", _CC_NOTICE.format("Attribution-NonCommercial-NoDerivatives")),
    "all-rights-reserved": ("All rights reserved.",),
}

# Every template has a word that contains one of these.
MENTIONS = ("licen", "permission", "redistribution", "reserved")

# Words that may stand between those of a template.
MAX_ADDED = 10

_WORD, _MENTION = re.compile(r"\w+"), re.compile("|".join(MENTIONS))

STATEMENTS = "doc_id long, line_number int, last_line int, license string, saved double, words_missing int, words_added int"
_ARROW = pa.schema([("doc_id", pa.int64()), ("line_number", pa.int32()), ("last_line", pa.int32()), ("license", pa.string()),
                    ("saved", pa.float64()), ("words_missing", pa.int32()), ("words_added", pa.int32())])


class Template:
    """The words of one statement, ready to be looked for."""

    def __init__(self, name: str, statement: str):
        self.name, self.words = name, _WORD.findall(statement.lower())
        self.may_miss = len(self.words) // 10
        self.counts = Counter(self.words)
        self.places = {word: [i for i in reversed(range(len(self.words))) if self.words[i] == word] for word in self.counts}
        known = zstandard.ZstdCompressionDict(" ".join(self.words).encode("utf-8"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known)

    def possible(self, counts: Counter) -> bool:
        """Whether enough of the words occur at all."""
        missing = 0
        for word, n in self.counts.items():
            if (found := counts.get(word, 0)) < n:
                missing += n - found
                if missing > self.may_miss:
                    return False
        return True

    def occurrences(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """Positions of the template's words wherever they stand in order, at most a tenth missing and few words between.

        Numbers must not be missing, as they tell versions apart.
        """
        # For each template word found last and number of words missing before it, the way there that begins latest.
        best: dict[tuple[int, int], tuple[int, ...]] = {}
        for at, word in enumerate(words):
            for i in self.places.get(word, ()):
                for missing in range(min(i, self.may_miss) + 1):
                    ways = []
                    for skipped in range(missing + 1):
                        if any(w.isdigit() for w in self.words[i - skipped : i]):
                            break
                        if skipped == i:
                            ways.append((at,))
                        elif way := best.get((i - 1 - skipped, missing - skipped)):
                            ways.append((*way, at))
                    if not ways:
                        continue
                    way = max(ways, key=lambda w: w[0])
                    if (i, missing) not in best or way[0] > best[i, missing][0]:
                        best[i, missing] = way
                    rest = self.words[i + 1 :]
                    if missing + len(rest) <= self.may_miss and not any(w.isdigit() for w in rest) and at - way[0] + 1 - len(way) <= MAX_ADDED:
                        yield way


_TEMPLATES = [Template(name, statement) for name, statements in TEMPLATES.items() for statement in statements]
_REACH = max(len(t.words) for t in _TEMPLATES) + MAX_ADDED


def block_statements(words: list[str]) -> list[tuple[int, int, str, float, int, int]]:
    """First and last word, license, share of bytes saved, and words missing and added, for each statement in a block of words.

    Statements may share words, as in 'under the MIT License or the Apache
    License'; one that has no word of its own beside a fuller one is left out.
    """
    counts, data = Counter(words), " ".join(words).encode("utf-8")
    alone, found = 0, []
    for template in _TEMPLATES:
        if not template.possible(counts):
            continue
        alone = alone or len(zstandard.ZstdCompressor(level=3).compress(data))
        saved = 1 - len(template.compressor.compress(data)) / alone
        if saved > 0:
            found += [(template, saved, way) for way in template.occurrences(words)]
    kept = []
    for template, saved, way in sorted(found, key=lambda f: (-len(f[2]), len(f[0].words), f[2][-1] - f[2][0], f[2][0])):
        own = {words[i] for i in way}
        if not any(way[0] <= other[-1] and other[0] <= way[-1] and (template.name == t.name or own <= {words[i] for i in other})
                   for t, _, other in kept):
            kept.append((template, saved, way))
    return sorted((way[0], way[-1], t.name, saved, len(t.words) - len(way), way[-1] - way[0] + 1 - len(way)) for t, saved, way in kept)


def text_statements(text: str) -> list[tuple[int, int, str, float, int, int]]:
    """First and last line (from 0) and the other values of ``block_statements`` for each statement in a text."""
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    blocks: list[list[int]] = []
    for at, word in enumerate(words):
        if _MENTION.search(word):
            if blocks and at - _REACH <= blocks[-1][1]:
                blocks[-1][1] = at + _REACH
            else:
                blocks.append([max(at - _REACH, 0), at + _REACH])
    return [(text.count("\n", 0, spans[low + first][0]), text.count("\n", 0, spans[low + last][0]), *values)
            for low, high in blocks for first, last, *values in block_statements(words[low:high])]


def _mentions_license(text: str) -> Column:
    lower = F.lower(F.col(text))
    return reduce(Column.__or__, (lower.contains(word) for word in MENTIONS))


def license_statements(docs: DataFrame) -> DataFrame:
    """One row per statement of a known license: doc_id, line_number and last_line (from 0), license, saved, words_missing, words_added.

    At least nine tenths of a template's words must stand in order, with at
    most ``MAX_ADDED`` others between them; line breaks, case and punctuation
    do not matter. A passage that states several licenses gives a row for
    each. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Null and empty texts state nothing.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").where(_mentions_license("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id.as_py(), *found) for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                    for found in text_statements(text.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_ARROW)], schema=_ARROW)

    return texts.mapInArrow(search, STATEMENTS)
