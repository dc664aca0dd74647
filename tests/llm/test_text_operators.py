"""Languages, repeated passages and license notices. All texts are made up."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sentiflow.llm import language_id, license_scan, passage_dedup


def words(dice, letters: str, n: int) -> str:
    return " ".join("".join(dice.choice(letters) for _ in range(dice.randint(1, 8))) for _ in range(n))


def test_held_out_languages(spark):
    dice = random.Random(5)
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop", "dd": "äöüabcd", "ee": "жзий"}
    rows = [(i, words(dice, alphabets[k], 30), k) for i in range(600) for k in [dice.choice(list(alphabets))]]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(made.filter("doc_id < 400"), sample_per_language=50)
    found = {r.doc_id: r for r in language_id.identify_languages(made, model).collect()}
    right = [found[i].lang_pred == lang for i, _, lang in rows if i >= 400]
    assert np.mean(right) > 0.98
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_of_odd_rows(spark, docs, rows, no_docs):
    model = language_id.fit(docs)
    found = language_id.identify_languages(docs, model).collect()
    assert len(found) == len(rows)
    text = {r[0]: r[1] for r in rows}
    for r in found:
        has_letter = any(c.isalpha() for c in text[r.doc_id] or "")
        assert r.lang_pred == ("en" if has_letter else "und")
    untrained = language_id.identify_languages(docs, language_id.fit(no_docs)).collect()
    assert {(r.lang_pred, r.score) for r in untrained} == {("und", 0.0)}


def test_codewords_differ_in_a_third_of_their_positions():
    for n in range(2, 40):
        code = language_id.codewords(n)
        apart = [(code[i] != code[j]).mean() for i in range(n) for j in range(i)]
        assert min(apart) > 0.3


def test_repeated_passages(spark):
    dice = random.Random(8)
    letters = "abcdefghijklmnop"
    sentence = lambda: words(dice, letters, 12).capitalize()
    passage = ". ".join(sentence() for _ in range(5)) + "."
    own = [". ".join(sentence() for _ in range(4)) for _ in range(6)]
    rows = [
        (1, f"{own[0]}. {passage}"), (2, f"{own[1]} é. {passage.upper()} {own[2]}"),
        (3, f"{own[3]}. Of. The."), (4, f"{own[4]}. Of. The."), (5, None), (6, ""),
        (7, f"{passage}\n{own[5]}"), (7, f"{passage}\n{own[5]}"),
    ]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    found = {r.doc_id: r for r in passage_dedup.repeated_passages(made).collect()}
    assert sorted(found) == [2, 7]
    for r in found.values():
        assert texts[r.doc_id][r.start : r.stop].strip().lower() == passage.lower()
        assert (r.n_words, r.first_doc_id) == (60, 1)
    left = {r.doc_id: r.text for r in passage_dedup.remove_passages(made).collect()}
    for i, text in texts.items():
        cut = found.get(i)
        assert left[i] == (text if cut is None else text[: cut.start] + text[cut.stop :])


def test_passages_of_odd_rows(docs, rows, no_docs):
    left = passage_dedup.remove_passages(docs)
    assert left.columns == docs.columns
    assert left.count() == len(rows)
    assert passage_dedup.remove_passages(no_docs).count() == 0


@pytest.mark.parametrize("name", license_scan.NOTICES)
def test_license_notices_are_found_anywhere(spark, name):
    dice = random.Random(1)
    filler = words(dice, "theofand", 300)
    notice = license_scan.NOTICES[name]
    rows = [(1, f"{filler}\n{notice}"), (2, f"{notice.upper()}\n{filler} the of\n{notice}"), (3, filler), (4, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r for r in license_scan.scan_licenses(made).collect() if r.license == name]
    n = len(notice.split())
    assert sorted((r.doc_id, r.start_word) for r in found) == [(1, 300), (2, 0), (2, n + 302)]
    assert all(r.end_word - r.start_word == n and r.coverage == 1 for r in found)


def test_licenses_are_told_apart(spark):
    gnu = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
        "License as published by the Free Software Foundation; either version {} of the License, or (at your "
        "option) any later version."
    )
    expected = {
        "Distributed under the MIT License.": ["MIT"],
        "Released under the Foo License.": [],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, v3.0.": ["LGPL-3.0"],
        gnu.format("program", "General", "2"): ["GPL-2.0 header"],
        gnu.format("library", "Lesser General", "2.1"): ["LGPL-2.1 header"],
        gnu.format("library", "Library General", "2"): ["LGPL-2.0 header"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC 3.0.": ["CC-BY-NC-3.0"],
        "Licensed under the Apache License, Version 2.0. Released under the MIT License.": ["Apache-2.0", "MIT"],
        "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR MIT) */ int": ["GPL-2.0-only", "MIT"],
        "SPDX-License-Identifier:": [],
    }
    made = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = license_scan.scan_licenses(made).collect()
    for i, (text, names) in enumerate(expected.items()):
        assert sorted(r.license for r in found if r.doc_id == i) == names, text


@pytest.mark.parametrize("n", [5, 10, 15, 20, 35])
def test_notices_with_just_enough_words_are_found(n):
    notice = list(range(n))
    for first in range(n // 5 + 1):
        text = [-1] * 50 + [-1 if first <= w < first + n // 5 else w for w in notice] + [-1] * 50
        assert [c for *_, c in license_scan.find_notice(text, notice, 0.8)] == [0.8]
        text[text.index(n - 1)] = -1
        assert license_scan.find_notice(text, notice, 0.8) == []


@given(st.lists(st.integers(0, 12), max_size=30), st.lists(st.integers(0, 12), max_size=12))
def test_alignment_is_in_order_and_never_beats_the_best(text, notice):
    found = license_scan.align(text, notice)
    assert all(text[i] == notice[j] for i, j in found)
    assert all(a < c and b < d for (a, b), (c, d) in zip(found, found[1:]))
    longest = [0] * (len(notice) + 1)
    for x in text:
        diagonal = 0
        for j, y in enumerate(notice, 1):
            diagonal, longest[j] = longest[j], diagonal + 1 if x == y else max(longest[j], longest[j - 1])
    assert len(found) <= longest[-1]
    if text == notice:
        assert len(found) == len(text) == SequenceMatcher(None, text, notice, False).ratio() * len(text)


def test_scan_of_empty_table(no_docs):
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_passages_end_within_the_text(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"{passage}. first"), (2, f"Second. {passage}"), (3, passage)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.start, r.stop) for r in passage_dedup.repeated_passages(made).collect()}
    assert found == {2: (7, 8 + len(passage)), 3: (0, len(passage))}
