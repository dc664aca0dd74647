"""Finding license notices in documents by patience alignment.

A document is compared with a notice around each place where the notice's
rarest word stands. Words that occur once in both are anchors; the longest
sequence of anchors in the same order is kept, and the gaps between them are
aligned in the same way. The share of the notice's words that find a partner is
its coverage. Words that tell licenses apart, such as names and versions, must all
find one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.batches import slices, split_words
from sentiflow.llm.common import read_documents

MIN_COVERAGE = 0.8

_GNU = {
    "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Notices by which texts commonly name their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "ISC": "Released under the ISC License.",
    "BSD": "Released under the BSD License.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-2.0": "Licensed under the Eclipse Public License, Version 2.0.",
    "CC0-1.0": "Licensed under CC0 1.0 Universal.",
    **{
        name: f"This work is licensed under the GNU {kind} Public License, version {version}."
        for name, (kind, version) in _GNU.items()
    },
    **{
        f"{name} header": (
            "This program is free software; you can redistribute it and/or modify it under the terms of the "
            f"GNU {kind} Public License as published by the Free Software Foundation; either version {version} "
            "of the License, or (at your option) any later version."
        )
        for name, (kind, version) in _GNU.items()
    },
    "GPL-2.0 only header": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License version 2 as published by the Free Software Foundation."
    ),
    **{f"CC-{k}-{v}": f"Licensed under CC {k} {v}." for k in _CREATIVE_COMMONS for v in _VERSIONS},
    **{
        f"CC-{k}-{v} full name": f"Licensed under a Creative Commons {name} {v} International License."
        for k, name in _CREATIVE_COMMONS.items()
        for v in _VERSIONS
    },
    "ISC permission notice": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies."
    ),
    "MIT permission notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "BSD redistribution notice": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
}

_EDGES = re.compile(r"^\W+|\W+$")
_VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)?")
_TELLING = re.compile(
    r".*\d.*|by-.*|attribution.*|apache|mit|isc|bsd|mozilla|eclipse|gnu|general|library|lesser|affero|cc|creative|commons"
)
_SPDX = "spdx-license-identifier"
_SPDX_NAME = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?")


def normal_word(word: str) -> str:
    """A word without regard to case and to punctuation at its ends. Versions
    such as v2.0 and 2 are the same."""
    word = _EDGES.sub("", word).lower()
    version = _VERSION.fullmatch(word)
    return version[1] if version else word


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by the first number, in which the
    second rises too."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        before.append(piles[at - 1] if at else -1)
        tops[at : at + 1] = [j]
        piles[at : at + 1] = [k]
    chain, k = [], piles[-1] if piles else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def align(text: list, notice: list) -> list[tuple[int, int]]:
    """Matching positions of two word lists, in order."""
    found, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(notice[c:d])
        place = {w: j for j, w in enumerate(notice[c:d], c) if there[w] == 1}
        anchors = _in_order([(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in place])
        found += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, j, k + 1, m) for (i, k), (j, m) in zip(edges, edges[1:])]
    return sorted(found)


def find_notice(
    text: list, notice: list, min_coverage: float, telling: frozenset = frozenset()
) -> list[tuple[int, int, float]]:
    """Where a notice stands in a text: first word, end (excluded) and coverage.
    Places do not overlap. All ``telling`` words of the notice must be matched."""
    count = Counter(text)
    found: list[tuple[int, int, float]] = []
    # The tolerance keeps 0.8 * 5 from rounding up to 5 words.
    enough = ceil(min_coverage * len(notice) - 1e-9)
    # Of so many words, one at least is matched wherever the coverage suffices.
    needed = 1 if telling else len(notice) - enough + 1
    seeds = set(sorted(telling or set(notice), key=lambda w: (notice.count(w) > 1, count[w], w))[:needed])
    offsets = {w: notice.index(w) for w in seeds}
    slack = len(notice) // 4 + 1
    end = 0
    for i, word in enumerate(text):
        if word not in seeds or i < end:
            continue
        start = max(end, i - offsets[word] - slack)
        stop = min(len(text), i - offsets[word] + len(notice) + slack)
        matched = align(text[start:stop], notice)
        if len(matched) >= max(enough, 1) and telling <= {notice[j] for _, j in matched}:
            end = start + matched[-1][0] + 1
            found.append((start + matched[0][0], end, len(matched) / len(notice)))
    return found


def _best_places(text: list, places: list[tuple], telling: dict[str, frozenset]) -> list[tuple]:
    """Of notices that share a telling word in the text, the one that has most of
    them, then the one covered best. Notices without such words share any word."""
    taken: set[int] = set()
    best = []
    for place in sorted(places, key=lambda p: (-len(telling[p[0]]), -p[3], p[1] - p[2], p[0])):
        name, start, stop, _ = place
        marks = {i for i in range(start, stop) if not telling[name] or text[i] in telling[name]}
        if not marks & taken:
            taken |= marks
            best.append(place)
    return sorted(best, key=lambda p: p[1:])


def _spdx_names(words: list[str]) -> Iterator[tuple[str, int]]:
    """The licenses that an SPDX expression names, and how many words it takes up
    to each. What follows WITH is an exception, not a license."""
    joined = "OR"
    for k in range(0, len(words), 2):
        name = _SPDX_NAME.search(words[k])
        if not name:
            return
        if joined != "WITH":
            yield name[0], k + 1
        joined = words[k + 1] if k + 1 < len(words) else ""
        if joined not in ("AND", "OR", "WITH"):
            return


def _scanner(notices: dict[str, str], min_coverage: float):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = {k: [w for w in map(normal_word, v.split()) if w] for k, v in notices.items()}
        templates = {k: v for k, v in templates.items() if v}
        number = {w: i for i, w in enumerate(sorted({_SPDX, *(w for v in templates.values() for w in v)}))}
        coded = {k: [number[w] for w in v] for k, v in templates.items()}
        telling = {k: frozenset(number[w] for w in v if _TELLING.fullmatch(w)) for k, v in templates.items()}
        share = np.zeros((len(number), len(coded)))
        for t, (name, codes) in enumerate(coded.items()):
            np.add.at(share[:, t], codes, 1 / len(codes))
            # A document without one of these words stays below any coverage.
            share[list(telling[name]), t] += 2
        least = np.array([2 * len(telling[k]) for k in coded]) + min_coverage - 1e-9
        for part in slices(batches):
            words = split_words(part["text"])
            known = [number.get(normal_word(w), -1) for w in words.distinct.to_pylist()]
            codes = np.array(known, np.int64)[words.codes]
            doc = np.repeat(np.arange(len(part)), np.diff(words.starts))
            # What a document can cover of each notice at best, by the words it has.
            pairs = np.unique(doc[codes >= 0] * len(number) + codes[codes >= 0])
            best = np.zeros((len(part), len(coded)))
            np.add.at(best, pairs // len(number), share[pairs % len(number)])
            rows = []
            likely = best >= least
            for d in np.flatnonzero(likely.any(axis=1)):
                text = codes[words.starts[d] : words.starts[d + 1]].tolist()
                names = [list(coded)[t] for t in np.flatnonzero(likely[d])]
                places = [(k, *m) for k in names for m in find_notice(text, coded[k], min_coverage, telling[k])]
                rows += [(d, *place) for place in _best_places(text, places, telling)]
            for i in np.flatnonzero(codes == number[_SPDX]):
                d, at = doc[i], i - words.starts[doc[i]]
                after = words.distinct.take(pa.array(words.codes[i + 1 : words.starts[d + 1]])).to_pylist()
                rows += [(d, name, at, at + 1 + k, 1.0) for name, k in _spdx_names(after)]
            docs, names, starts, stops, coverage = zip(*rows) if rows else ([],) * 5
            yield pa.record_batch(
                [
                    part["doc_id"].take(pa.array(docs, pa.int64())), pa.array(names, pa.string()),
                    pa.array(starts, pa.int64()), pa.array(stops, pa.int64()), pa.array(coverage, pa.float64()),
                ],
                ["doc_id", "license", "start_word", "end_word", "coverage"],
            )

    return scan


def scan_licenses(
    docs: DataFrame, notices: dict[str, str] = NOTICES, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """License notices in all documents, one row for each place where one stands:
    ``doc_id``, ``license``, ``start_word``, ``end_word`` (excluded) and
    ``coverage``. Words are counted from 0 and separated by ASCII white space.
    Where several notices match one place, the best one is returned. Lines with an
    SPDX-License-Identifier have a row for each license they name, as written.
    Documents without a notice, with a null or an empty text have no rows; rows
    that repeat a document are scanned as often as they occur."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, license string, start_word long, end_word long, coverage double"
    return texts.mapInArrow(_scanner(notices, min_coverage), schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the documents table."""
    return scan_licenses(read_documents(spark, tables_dir))
