"""A Merkle manifest of a document table, and checks of copies against it.

Every row is a leaf: the hash of its fields. The leaves of a language, in order
of their ids, form a tree in which every eight consecutive nodes have their hash
as parent; the trees' tops, in order of the languages, form one more such tree,
whose top is the root. Whoever knows the root can check any row with the few
hashes beside its way up.

The trees are built in aligned blocks of three levels, each by one task, and the
tops of the blocks are the next table of nodes. No tree is ever held as a whole.
A changed leaf makes a version of its block that copies the leaf's ancestors and
shares all other nodes, and goes on through the blocks above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.common import same, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS

_NODES = "tree long, at long, total long, hash string"
_WAY = "array<struct<before: string, after: string>>"
_WAYS = f"tree long, at long, way {_WAY}, subroot string, root string"
_WAYS_TABLE = pa.schema(
    {
        "tree": pa.int64(), "at": pa.int64(),
        "way": pa.list_(pa.struct({"before": pa.string(), "after": pa.string()})),
        "subroot": pa.string(), "root": pa.string(),
    }
)
_PROVED = (
    "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
    "folded_root string, verified boolean"
)


def leaf_hash(fields: Iterable[str]) -> Column:
    """The hash of a row: each field as its length in bytes, a colon and its value,
    or as ``-`` if it is null, so that no two different rows read alike."""

    def framed(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class Node(NamedTuple):
    """A node that never changes; versions of a tree share the nodes they agree on."""

    hash: str
    children: tuple[Node, ...] = ()


def _parent(children: tuple[Node, ...]) -> Node:
    return Node(digest(c.hash for c in children), children)


def block_tree(hashes: list[str], total: int) -> tuple[Node, int]:
    """The top of a block and its height. ``total`` counts the nodes of the whole
    tree: where they are fewer than a block, the tree ends as soon as one is left."""
    nodes, height = [Node(h) for h in hashes], 0
    while total > 1 and height < BLOCK_LEVELS:
        nodes = [_parent(tuple(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
        total, height = -(-total // FANOUT), height + 1
    return nodes[0], height


def with_leaf(top: Node, height: int, at: int, leaf: str) -> Node:
    """The version of a block in which another leaf stands at ``at``."""
    if not height:
        return Node(leaf)
    i, rest = divmod(at, FANOUT ** (height - 1))
    changed = with_leaf(top.children[i], height - 1, rest, leaf)
    return _parent((*top.children[:i], changed, *top.children[i + 1 :]))


def way_up(top: Node, height: int, at: int) -> list[tuple[str, str]]:
    """The hashes left and right of each node from a leaf to the top, lowest first."""
    way = []
    for level in range(height - 1, -1, -1):
        i, at = divmod(at, FANOUT**level)
        hashes = [c.hash for c in top.children]
        way.append(("".join(hashes[:i]), "".join(hashes[i + 1 :])))
        top = top.children[i]
    return way[::-1]


def _columns(table: pa.Table, *names: str) -> list[list]:
    return [table[name].to_pylist() for name in names]


def _top(block: pa.Table) -> pa.Table:
    block = block.sort_by("at")
    tree, at, total = (block[c][0].as_py() for c in ("tree", "at", "total"))
    top, _ = block_tree(block["hash"].to_pylist(), total)
    row = {"tree": tree, "at": at // BLOCK, "total": -(-total // BLOCK), "hash": top.hash}
    return pa.Table.from_pylist([row])


def _ways(block: pa.Table, above: pa.Table) -> pa.Table:
    """Ways to the root from a block's nodes, given the way from the block's top."""
    block = block.sort_by("at")
    trees, places, totals, hashes = _columns(block, "tree", "at", "total", "hash")
    top, height = block_tree(hashes, totals[0])
    upper = above.to_pylist()[0]
    further = [(x["before"], x["after"]) for x in upper["way"]]
    rows = [
        {
            "tree": tree, "at": at, "subroot": upper["subroot"], "root": upper["root"],
            "way": [{"before": b, "after": a} for b, a in way_up(top, height, at % BLOCK) + further],
        }
        for tree, at in zip(trees, places)
    ]
    return pa.Table.from_pylist(rows, _WAYS_TABLE)


def _proofs(block: pa.Table, above: pa.Table) -> pa.Table:
    """Prove a block's leaves, and fold those that are now different up to the root."""
    block = block.sort_by("at")
    ids, places, totals, hashes, now = _columns(block, "doc_id", "at", "total", "hash", "now")
    top, height = block_tree(hashes, totals[0])
    upper = above.to_pylist()[0]
    further = [(x["before"], x["after"]) for x in upper["way"]]
    shared = "".join(before + after for before, after in further)
    proofs, folded = [], []
    for at, old, new in zip(places, hashes, now):
        own = way_up(top, height, at % BLOCK)
        proofs.append(digest([*(before + after for before, after in own), shared]))
        if new is None or new == old:
            folded.append(upper["root"] if new else None)
            continue
        changed = with_leaf(top, height, at % BLOCK, new).hash
        for before, after in further:
            changed = digest((before, changed, after))
        folded.append(changed)
    rows = len(ids)
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()), "leaf": hashes,
            "subroot": [upper["subroot"]] * rows, "root": [upper["root"]] * rows,
            "proof_sha256": proofs, "folded_root": pa.array(folded, pa.string()),
            "verified": [x == upper["root"] for x in folded],
        }
    )


def _numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add each row's place in its group (``at``, from 0), the group's size
    (``total``) and a number that rises with ``group`` (``tree``).

    The rows are sorted across the cluster and stored; places follow from the
    row counts of the sorted parts, so a large group is no single task's work.
    """
    keys = [group, *order]
    placed = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("place", F.monotonically_increasing_id()),
        "ordered-nodes",
    )
    part = F.shiftright("place", 33)  # the id of a row is its part's number and its place there
    by_group = Window.partitionBy("of")
    runs = (
        placed.groupBy(F.col(group).alias("of"), part.alias("part"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
        .withColumn("before", F.sum("n").over(by_group.orderBy("part")) - F.col("n"))
        .withColumn("total", F.sum("n").over(by_group))
        .withColumn("tree", F.min("first").over(by_group))
    )
    return (
        placed.join(stored(runs, "ordered-runs"), same(F.col(group), F.col("of")) & (part == F.col("part")))
        .withColumn("at", F.col("before") + F.col("place") - F.col("first"))
        .drop("of", "part", "n", "first", "before", "place")
    )


def _block() -> Column:
    return F.floor(F.col("at") / BLOCK).alias("block")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of some trees, the tops of their blocks and so on, to the trees' tops."""
    levels = [nodes]
    while levels[-1].filter("total > 1").take(1):
        tops = levels[-1].select("tree", "at", "total", "hash").groupBy("tree", _block())
        levels.append(stored(tops.applyInArrow(_top, _NODES), "block-tops"))
    return levels


def _down(levels: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The ways to the root from the nodes of the lowest level, given those of the highest."""
    for nodes in levels[-2::-1]:
        blocks = nodes.select("tree", "at", "total", "hash").groupBy("tree", _block())
        ways = stored(blocks.cogroup(ways.groupBy("tree", "at")).applyInArrow(_ways, _WAYS), "ways-up")
    return ways


def _leaves(docs: DataFrame, fields: Iterable[str]) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), leaf_hash(fields).alias("hash"))


def verify_copy(docs: DataFrame, copy: DataFrame, tree: str = "lang", fields: Iterable[str] = FIELDS) -> DataFrame:
    """Prove every row of ``docs`` against the root of its manifest, with the row
    that ``copy`` has under the same id.

    Returns per row of ``docs``: ``doc_id``, ``leaf`` (its hash), ``subroot`` (the
    top of its tree), ``root``, ``proof_sha256`` (the hash of all hashes beside its
    way up, left to right), ``folded_root`` (the root that follows from the copy's
    row and those hashes) and ``verified``. A row that the copy lacks has no
    ``folded_root`` and is not verified; rows that only the copy has are ignored.
    Rows of one id are ordered by their hashes; each counts as unchanged if the
    copy has an equal row, else it is held against the copy's first row of that id.
    Null ids and null trees come first. No rows in, no rows out.
    """
    received = stored(_leaves(copy, fields).toDF("copy_id", "copy_hash"), "leaves-of-copy")
    equal = received.distinct()
    firsts = received.groupBy("copy_id").agg(F.min("copy_hash").alias("first_hash"))
    leaves = docs.select(F.col("doc_id").cast("long"), F.col(tree).alias("group"), leaf_hash(fields).alias("hash"))
    now = (
        leaves.join(equal, same(F.col("doc_id"), F.col("copy_id")) & (F.col("hash") == F.col("copy_hash")), "left")
        .drop("copy_id")
        .join(firsts, same(F.col("doc_id"), F.col("copy_id")), "left")
        .select("group", "doc_id", "hash", F.coalesce("copy_hash", "first_hash").alias("now"))
    )
    levels = _levels(stored(_numbered(now, "group", "doc_id", "hash"), "leaves"))

    subroots = levels[-1].select(F.lit(0).alias("all"), F.col("tree").alias("of_tree"), "hash")
    tops = _levels(stored(_numbered(subroots, "all", "of_tree"), "subroots"))
    root = tops[-1].select(
        "tree", "at", F.array().cast(_WAY).alias("way"), F.lit("").alias("subroot"), F.col("hash").alias("root")
    )
    ways = (
        _down(tops, root).drop("tree", "subroot")
        .join(tops[0].select("at", F.col("of_tree").alias("tree"), F.col("hash").alias("subroot")), "at")
        .select("tree", F.lit(0).cast("long").alias("at"), "way", "subroot", "root")
    )
    if len(levels) == 1:  # every tree is a single leaf
        above = ways
    else:
        above = _down(levels[1:], ways)
    return levels[0].groupBy("tree", _block()).cogroup(above.groupBy("tree", "at")).applyInArrow(_proofs, _PROVED)
