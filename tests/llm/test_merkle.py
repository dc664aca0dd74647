"""The manifest's proofs against a plain rebuild of every tree. All texts are made up."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from sentiflow.llm import merkle


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    fields = [None if x is None else str(x) for x in row]
    return h(*("-" if x is None else f"{len(x.encode())}:{x}" for x in fields))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The top, and beside each leaf the other hashes of each run on its way up."""
    beside = [[] for _ in leaves]
    nodes = [(x, [i]) for i, x in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for k, (_, members) in enumerate(run):
                before, after = (h_ for h_ in (run[:k], run[k + 1 :]))
                for i in members:
                    beside[i].append(("".join(x for x, _ in before), "".join(x for x, _ in after)))
            above.append((h(*(x for x, _ in run)), [i for _, m in run for i in m]))
        nodes = above
    return nodes[0][0], beside


def plain_proofs(rows: list[tuple], changed: dict[int, tuple]) -> Counter:
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append(row)
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    tops = {}
    for name in order:
        trees[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        tops[name] = plain_tree([leaf(r) for r in trees[name]])
    root, upper = plain_tree([tops[name][0] for name in order])
    found = Counter()
    for name, further in zip(order, upper):
        for row, own in zip(trees[name], tops[name][1]):
            way = own + further
            folded = leaf(changed.get(row[0], row))
            for before, after in way:
                folded = h(before, folded, after)
            proof = h(*(before + after for before, after in way))
            found[(row[0], leaf(row), tops[name][0], root, proof, folded, folded == root)] += 1
    return found


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, at int"


def documents(count: int) -> list[tuple]:
    langs = ["en"] * 6 + ["de", None, "été"]
    rows = [(i * 7 % count, f"s{i % 5}", langs[i % 9], i if i % 4 else None, f"Text {i}" if i % 11 else None)
            for i in range(count)]
    return [*rows, (count, "", "lone", 0, "")]


def test_verify_copy(spark):
    rows = documents(1100)
    changed = {r[0]: (*r[:4], (r[4] or "").lower() or None) for r in rows if r[0] % 3 == 0}
    made = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(7)
    copy = made.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    found = merkle.verify_copy(made, copy.repartition(3)).collect()
    assert Counter(map(tuple, found)) == plain_proofs(rows, changed)
    assert {r.verified for r in found} == {True, False}


def test_small_trees_and_repeated_rows(spark):
    for rows in ([(1, "a", "en", 1, "One")], documents(8), [*documents(20), documents(20)[3], (None,) * 5]):
        made = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
        assert Counter(map(tuple, merkle.verify_copy(made, made).collect())) == plain_proofs(rows, {})


def test_rows_that_the_copy_lacks_are_not_verified(spark):
    made = spark.createDataFrame([(*r, None, None) for r in documents(30)], SCHEMA)
    found = merkle.verify_copy(made, made.filter("doc_id <> 4")).collect()
    assert [r.doc_id for r in found if not r.verified] == [4]
    assert [r.doc_id for r in found if r.folded_root is None] == [4]
    assert merkle.verify_copy(made.limit(0), made).count() == 0


def test_versions_share_all_nodes_but_the_ancestors():
    top, height = merkle.block_tree([str(i) for i in range(512)], 5000)
    changed = merkle.with_leaf(top, height, 100, "new")
    assert height == 3 and changed.hash != top.hash
    assert sum(a is b for a, b in zip(top.children, changed.children)) == 7
    assert sum(a is b for a, b in zip(top.children[1].children, changed.children[1].children)) == 7
