"""Near-copies against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sentiflow.llm import batches, components, similarity_join


def plain_components(rows, size, percent):
    sets = []
    for _, text in rows:
        w = [x.lower() if x.isascii() else x for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if x and sets[j] and 100 * both >= percent * (len(x) + len(sets[j]) - both):
                root[find(i)] = find(j)
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            low[find(i)] = min(doc_id, low.get(find(i), doc_id))
    return Counter((d, len(sets[i]), low.get(find(i))) for i, (d, _) in enumerate(rows))


def near_copies():
    dice = random.Random(11)
    word = lambda: "".join(dice.choice("abcdefgh") for _ in range(4))
    boilerplate = " ".join(word() for _ in range(60))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(dice.choice([2, 30, 150, 400]))]
        for _ in range(dice.choice([1, 2, 40])):
            copy = [word() if dice.random() < 0.012 else w for w in base]
            rows.append(" ".join(copy).upper() if dice.random() < 0.3 else " ".join(copy))
    rows += [f"{boilerplate} {' '.join(word() for _ in range(90))}" for _ in range(60)]
    rows += [None, "", " \n", "one", "ONE", "one two", "one two", "a b c", "a b c d"]
    rows = [(5 * i - 20, t) for i, t in enumerate(rows)]
    dice.shuffle(rows)
    return [*rows, rows[3], (None, rows[5][1])]


def test_ngram_sets_do_not_depend_on_the_batch(monkeypatch):
    texts = [text for _, text in near_copies()]
    rows = pa.record_batch([pa.array(range(len(texts)))] * 2 + [pa.array(texts)], ["doc_id", "text_key", "text"])

    class Common:
        value = np.zeros(0, np.uint64)

    def found():
        return pa.Table.from_batches(similarity_join._prefixes(3, 90, Common)([rows])).to_pylist()

    together = found()
    monkeypatch.setattr(batches, "SLICE_BYTES", 1)
    assert found() == together
    sets = list(similarity_join.ngram_sets(pa.array(texts), 3))
    assert [s.tolist() for s in sets] == [sorted(set(s.tolist())) for s in sets]
    # The same set has the same hash, and only the same set.
    nodes = {(r["node"], r["check"]) for r in together}
    assert len(nodes) == len({r["node"] for r in together}) == len({tuple(s.tolist()) for s in sets})


def test_texts_are_hashed_together(monkeypatch):
    class Common:
        value = np.zeros(0, np.uint64)

    def calls(n):
        texts = pa.array([f"text number {i} of many" for i in range(n)])
        rows = pa.record_batch([pa.array(range(n))] * 2 + [texts], ["doc_id", "text_key", "text"])
        made = []
        monkeypatch.setattr(similarity_join, "mix", lambda h: made.append(h) or batches.mix(h))
        list(similarity_join._prefixes(3, 90, Common)([rows]))
        return len(made)

    assert calls(500) == calls(5)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates(spark, size, percent):
    rows = near_copies()
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = similarity_join.near_duplicates(made, size, percent).drop("text_key").collect()
    assert Counter(map(tuple, found)) == plain_components(rows, size, percent)


def test_tokens_common_for_one_node_and_rare_for_another(spark):
    rows = [(1, 11, [10, 20], 1), (2, 12, [20, 30], 2), (3, 13, [40], 1)]
    sets = spark.createDataFrame(rows, "node long, n long, prefix array<long>, n_rare int")
    found = {(r.token, r.node) for r in similarity_join._shared_tokens(sets).collect()}
    assert found == {(20, 1), (20, 2)}


def test_short_near_copies_full_of_boilerplate(spark):
    dice = random.Random(4)
    word = lambda: "".join(dice.choice("abcdefgh") for _ in range(5))
    rows = []
    for _ in range(40):
        shared = [word() for _ in range(9)]
        for _ in range(12):
            text = [*shared, *(word() for _ in range(4))]
            rows += [" ".join(text), " ".join([*text, word()])]
    rows = list(enumerate(rows))
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = similarity_join.near_duplicates(made, 3, 90).drop("text_key").collect()
    assert Counter(map(tuple, found)) == plain_components(rows, 3, 90)


def test_drop_near_duplicates(docs, no_docs):
    left = similarity_join.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    groups = {r.component_id for r in similarity_join.near_duplicates(docs).collect()}
    assert {r.doc_id for r in left.collect()} == groups
    assert similarity_join.drop_near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    links = [*zip(order, order[1:]), (100, 101), (102, 101)]
    made = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in components.connected_components(made).collect()}
    assert found == dict.fromkeys(order, 0) | dict.fromkeys([100, 101, 102], 100)


def test_common_tokens_are_counted_in_all_documents(spark):
    n = similarity_join.COMMON
    rows = [("One two three" + " " * i,) for i in range(n)] + [("four five six" + " " * i,) for i in range(n - 1)]
    common = similarity_join._common_tokens(spark.createDataFrame(rows, "text string"), 3, 90)
    assert common.count() == 1
