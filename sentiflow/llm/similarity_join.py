"""Joining near-copies: documents whose sets of word n-grams have a high Jaccard
similarity, by prefix filtering under two global token orders.

Two similar sets must share a token among the first few tokens of each, under
any order of all tokens. One order sorts tokens by hash, the other backwards;
both put the tokens that many documents share last, so that boilerplate brings
no documents together. Candidates share a token under the first order, must
then share enough of a longer beginning under the second, and only what passes
both is verified on the texts.

A group of near-copies is not expanded into all pairs. Every list of documents
that share a token is first compared with one central document only, and the
links found so form components. Documents with the same center are then compared
in blocks, by their differences from it, and all others pair by pair, each time
only across components. This leaves no link between components unseen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.batches import hash_strings, mix, slices, sorted_set, split_words
from sentiflow.llm.common import kept_rows, read_documents, release_shuffles, same, stored
from sentiflow.llm.components import connected_components

# Tokens that so many documents share go last in both orders. At most MAX_COMMON of
# them (the most frequent ones) are sent to every task, 8 bytes each. Which ones are
# chosen affects the work, never the result.
COMMON = 12
MAX_COMMON = 1 << 20
# Lists of common tokens are dealt into so many parts by document.
PARTS = 64
# The beginning compared under the second order is so many prefixes long.
SECOND_PREFIXES = 2
# ... or so many tokens, which compares short texts almost whole.
SECOND_AT_LEAST = 32
# Texts to verify are picked with a bitmap of so many bits (4 MB).
PICK_BITS = 1 << 25
# Documents around one center are compared in blocks of about so many.
BLOCK = 500

_SETS = (
    "doc_id long, text_key long, n long, node long, check long, "
    "prefix array<long>, n_rare int, second array<int>, spare int"
)


def _table(rows: DataFrame, label: str) -> DataFrame:
    """Store a table that grows with the corpus. Joins with it are sort-merge joins
    at every size, so that small runs show what large ones will shuffle."""
    table = stored(rows, label).hint("merge")
    release_shuffles(table.sparkSession)
    return table


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams. A text of fewer
    words has one n-gram, all its words; one without words has none."""
    words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = hash_strings(words.distinct)[words.codes]

    def rolled(h: np.ndarray, length: int) -> np.ndarray:
        count = max(len(h) - length + 1, 0)
        total = np.full(count, length, np.uint64)
        for k in range(length):
            total = mix(total + h[k : k + count])
        return total

    whole = rolled(hashes, size)
    for start, stop in zip(words.starts, words.starts[1:]):
        n = stop - start
        yield sorted_set(whole[start : stop - size + 1] if n >= size else rolled(hashes[start:stop], n)[:n])


def prefix_length(n: int, percent: int) -> int:
    """Of two sets with a Jaccard similarity of ``percent`` or more, the one with
    ``n`` tokens has one of the other's among its first so many, in any order."""
    return n + (-percent * n // 100) + 1 if n else 0


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _early_tokens(size: int, percent: int):
    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [s[: 2 * prefix_length(len(s), percent)] for s in ngram_sets(part["text"], size)]
            yield pa.record_batch([pa.array(_signed(np.concatenate(found)))], ["token"])

    return tokens


def _common_tokens(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Tokens that many documents have among their first ones, counted in all documents."""
    return (
        texts.select("text")
        .mapInArrow(_early_tokens(size, percent), "token long")
        .groupBy("token")
        .count()
        .filter(F.col("count") >= COMMON)
        .orderBy(F.desc("count"), "token")
        .limit(MAX_COMMON)
        .select("token")
    )


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values), kind))


def _set_hashes(tokens: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One hash per set of tokens; set ``i`` stands at ``ends[i]`` to ``ends[i + 1]``."""
    # Running sums may overflow; their differences are right all the same.
    total = np.append(np.uint64(0), np.cumsum(mix(tokens)))
    return pa.array(_signed(mix(np.diff(total[ends]))))


def _prefixes(size: int, percent: int, shared):
    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for part in slices(batches):
            sets = list(ngram_sets(part["text"], size))
            ends = np.cumsum([0, *map(len, sets)])
            tokens = np.concatenate(sets)
            at = np.searchsorted(common, tokens)
            known = common[np.minimum(at, len(common) - 1)] == tokens if len(common) else np.zeros(len(tokens), bool)
            first, n_rare, second, spare = [], [], [], []
            for s, often in zip(sets, np.split(known, ends[1:-1])):
                p = prefix_length(len(s), percent)
                # Only the first 2 * p tokens were counted; any later one may be common.
                n_rare.append(min(np.count_nonzero(~often[: 2 * p]), p))
                rare, often = s[~often], s[often]
                first.append(_signed(np.concatenate([rare[:p], often[: max(p - len(rare), 0)]])))
                length = max(SECOND_PREFIXES * p, SECOND_AT_LEAST)
                backwards = np.concatenate([rare[::-1][:length], often[::-1]])[:length]
                second.append(backwards.astype(np.uint32).view(np.int32))
                spare.append(len(backwards) - p)
            yield pa.record_batch(
                [
                    part["doc_id"], part["text_key"], pa.array(np.diff(ends)),
                    _set_hashes(tokens, ends), _set_hashes(tokens ^ np.uint64(1), ends),
                    _lists(first, pa.int64()), pa.array(n_rare, pa.int32()), _lists(second, pa.int32()), pa.array(spare, pa.int32()),
                ],
                ["doc_id", "text_key", "n", "node", "check", "prefix", "n_rare", "second", "spare"],
            )

    return prefixes


def _comparer(size: int, percent: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            linked, gaps = [], []
            for x, y in zip(ngram_sets(part["text"], size), ngram_sets(part["other"], size)):
                gap = np.setxor1d(x, y, True)
                # Twice the intersection and twice the union.
                linked.append(100 * (len(x) + len(y) - len(gap)) >= percent * (len(x) + len(y) + len(gap)))
                gaps.append(_signed(gap))
            columns = [part["a"], part["b"], pa.array(linked), _lists(gaps, pa.int64())]
            yield pa.record_batch(columns, ["a", "b", "linked", "gap"])

    return compare


def _picker(shared):
    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            slot = part["text_key"].to_numpy() % PICK_BITS
            yield part.filter(pa.array((shared.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0))

    return pick


def _rows_of(wanted: DataFrame, rows: DataFrame) -> DataFrame:
    """``node`` and the other columns of ``rows`` (``doc_id``, ``text_key``, ...) for
    wanted nodes (``node``, ``node_id``, ``node_key``).

    A bitmap of fixed size, one bit per row wanted, is sent to every task first
    and keeps most other rows from being shuffled. It may let some pass; the
    join is exact.
    """
    slot = F.pmod("node_key", F.lit(PICK_BITS)) + 1  # Spark's bitmaps count from 1
    maps = (
        wanted.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    bitmap = np.zeros(PICK_BITS // 8 + 8192, np.uint8)
    for bucket, bits in maps:
        start = (bucket - 1) * len(bits)
        bitmap[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    picked = rows.mapInArrow(_picker(rows.sparkSession.sparkContext.broadcast(bitmap)), rows.schema)
    return picked.join(
        wanted, same(F.col("doc_id"), F.col("node_id")) & (F.col("text_key") == F.col("node_key"))
    ).drop("doc_id", "text_key", "node_id", "node_key")


def _ends(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes that occur in some pairs."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    return _table(nodes.select("node", "node_id", "node_key").join(ends, "node"), "ends-of-pairs")


def _compared(
    pairs: DataFrame, nodes: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int
) -> DataFrame:
    """Compare the texts of pairs (``a``, ``b`` and their sizes) that are ``common``
    or that the second order lets pass: whether they are ``linked``, and the tokens
    that only one has (``gap``).

    Under the second order, similar sets share one token among their prefixes,
    and one more for each token by which both prefixes are made longer. (Tokens
    are compared by 32 bits there, hence the allowance of one.)
    """
    similar_size = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    sized = stored(
        pairs.filter(F.col("common") | similar_size).select("a", "b", "common"), "pairs-of-similar-size"
    )
    open_pairs = sized.filter(~F.col("common")).select("a", "b")
    brief = _table(
        _rows_of(_ends(open_pairs, nodes), sets.select("doc_id", "text_key", "second", "spare")), "second-prefixes"
    )
    close = F.size(F.array_intersect("second_a", "second_b")) >= F.least("spare_a", "spare_b")
    passed = (
        open_pairs.join(brief.select("node", "second", "spare").toDF("a", "second_a", "spare_a"), "a")
        .join(brief.select("node", "second", "spare").toDF("b", "second_b", "spare_b"), "b")
        .filter(close)
        .select("a", "b")
    )
    likely = stored(sized.filter("common").select("a", "b").union(passed).distinct(), "likely-pairs")
    found = _table(_rows_of(_ends(likely, nodes), texts).select("node", "text"), "compared-texts")
    both = likely.join(found.toDF("a", "text"), "a").join(found.toDF("b", "other"), "b")
    schema = "a long, b long, linked boolean, gap array<long>"
    return both.select("a", "b", "text", "other").mapInArrow(_comparer(size, percent), schema)


def _shared_tokens(sets: DataFrame) -> DataFrame:
    """``token``, ``part``, ``node`` and ``n`` of prefix tokens that more than one
    node has. Tokens that are common enough to matter are dealt into parts.

    The original of some near-copies has few tokens that no other document has, so
    a node with many shared tokens for its size is central (``centrality``).

    A token may be dealt out for one node and stand in part 0 for another. A row
    without a node, one per token dealt out, tells part 0 that others have it.
    """
    listed = sets.select("node", "n", "n_rare", F.posexplode("prefix").alias("pos", "token")).select(
        "token",
        F.when(F.col("pos") < F.col("n_rare"), 0)
        .otherwise(1 + F.pmod(F.xxhash64("node"), F.lit(PARTS)))
        .cast("int")
        .alias("part"),
        "node",
        "n",
    )
    dealt = sets.select(F.explode(F.expr("slice(prefix, n_rare + 1, size(prefix))")).alias("token")).distinct()
    signs = dealt.select(
        "token", F.lit(0).alias("part"), F.lit(None).cast("long").alias("node"), F.lit(0).cast("long").alias("n")
    )
    by_token = Window.partitionBy("token", "part").orderBy(F.col("node").asc_nulls_first())
    return (
        listed.union(signs)
        .withColumn("before", F.lag("node").over(by_token))
        .withColumn("alone", F.lag("n").over(by_token).isNull() & F.lead("n").over(by_token).isNull())
        .filter("node is not null and (part > 0 or not alone) and not (node <=> before)")
        .drop("before", "alone")
        .withColumn("centrality", F.count(F.lit(1)).over(Window.partitionBy("node")) / F.col("n"))
    )


def _central_pairs(shared: DataFrame) -> DataFrame:
    """Every node (``a``) with the most central node (``b``) that has a token of it.
    Near-copies share most tokens, so most meet the same center through each.
    ``common`` tells whether one of the tokens is common: then many documents meet
    there, and each is compared with the center even if it is unlikely to be
    linked with it, so that they need not be compared in pairs."""
    centers = _table(
        shared.groupBy("token")
        .agg(F.max_by(F.struct("node", "n"), F.struct("centrality", "node")).alias("center"))
        .select("token", F.col("center.node").alias("b"), F.col("center.n").alias("n_b")),
        "token-centers",
    )
    pairs = shared.select("token", "part", F.col("node").alias("a"), F.col("n").alias("n_a"))
    return (
        pairs.join(centers, "token").filter("a <> b")
        .groupBy("a", "b")
        .agg(F.max(F.col("part") > 0).alias("common"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    )


def _apart(one: str, other: str) -> Column:
    """The tokens by which two sets differ, from those by which each differs from a third."""
    return F.concat(F.array_except(one, other), F.array_except(other, one))


def _handed_on(homes: DataFrame, steps: DataFrame) -> DataFrame:
    """Move nodes on while ``steps`` lead from their ``center`` to a ``further`` one,
    ``step`` being the tokens by which the two differ."""
    while homes.select("center").join(steps, "center", "left_semi").take(1):
        gap = F.when(F.col("further").isNull(), F.col("gap")).otherwise(_apart("gap", "step"))
        moved = homes.join(steps, "center", "left").select(
            "node", F.coalesce("further", "center").alias("center"), gap.alias("gap"), "n"
        )
        homes = _table(moved, "further-centers")
    return homes


def _next_steps(crossing: DataFrame, homes: DataFrame, centrality: DataFrame) -> DataFrame:
    """From a ``center`` to the most central one (``further``) that it resembles.

    Where a node was compared with one of another center (``crossing``), the gap
    between the two centers follows. If it is small, they stand for copies of one text.
    """
    place = homes.select("node", "center", "gap", "n")
    bridges = (
        crossing.join(place.toDF("a", "center_a", "gap_a", "n_a"), "a")
        .join(place.toDF("b", "center_b", "gap_b", "n_b"), "b")
        .filter("center_a <> center_b")
        .withColumn("gap", _apart("gap", "gap_a"))
        .withColumn("gap", _apart("gap", "gap_b"))
        .filter("size(gap) <= least(n_a, n_b)")
    )
    bridges = stored(
        bridges.groupBy("center_a", "center_b").agg(F.first("gap").alias("step")), "bridges"
    )
    ways = bridges.union(bridges.select("center_b", "center_a", "step")).toDF("center", "further", "step")
    rank = F.struct("centrality", F.col("node").alias("id"))
    return (
        ways.join(centrality.select(F.col("node").alias("center"), rank.alias("here")), "center")
        .join(centrality.select(F.col("node").alias("further"), rank.alias("there")), "further")
        .filter("there > here")
        .groupBy("center")
        .agg(F.max_by(F.struct("further", "step"), "there").alias("x"))
        .select("center", "x.further", "x.step")
    )


def _steps_between_centers(compared: DataFrame, homes: DataFrame, centrality: DataFrame) -> DataFrame:
    """From every ``center`` that resembles a more central one to the last center
    (``further``) that such steps lead to.

    Nodes of one center move together, so comparisons within a center never come
    to cross centers later. Only those that cross at first, and the nodes in them,
    are looked at again after each step; all others move once, at the end.
    """
    # Places and sizes tell where to look; only there the tokens are needed.
    place = homes.select("node", "center", "n")
    pairs = stored(
        compared.select("a", "b", F.size("gap").alias("width"))
        .join(place.toDF("a", "center_a", "n_a"), "a")
        .join(place.toDF("b", "center_b", "n_b"), "b")
        .filter("center_a <> center_b and width <= n_a + n_b")
        .select("a", "b"),
        "crossing-comparisons",
    )
    crossing = _table(pairs.join(compared.select("a", "b", "gap"), ["a", "b"]), "crossing-gaps")
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    movers = _table(homes.join(ends, "node", "left_semi"), "crossing-nodes")
    # Centers that hand their nodes on, as rows like those of the nodes.
    left = homes.limit(0)
    while True:
        steps = stored(_next_steps(crossing, movers, centrality), "center-steps")
        if not steps.take(1):
            return left.select(F.col("node").alias("center"), F.col("center").alias("further"), F.col("gap").alias("step"))
        movers = _handed_on(movers, steps)
        leaving = steps.select(
            F.col("center").alias("node"), F.col("further").alias("center"), F.col("step").alias("gap"),
            F.lit(0).cast("long").alias("n"),
        )
        left = _handed_on(_table(left.select("node", "center", "gap", "n").union(leaving), "left-centers"), steps)


def _around_centers(compared: DataFrame, centrality: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each compared ``node`` with one ``center``, the ``gap`` between them and ``n``.

    A node prefers a center that it resembles. A center that resembles a more
    central one hands its nodes on, so that copies of one text end up around one
    center. Every step leads to a more central node, so this ends. Last centers
    belong to themselves.
    """
    sizes = nodes.select("node", "n")
    ranked = (
        compared.join(centrality.toDF("b", "centrality"), "b")
        .join(sizes.toDF("a", "n"), "a")
        .withColumn("near", F.size("gap") <= F.col("n"))
    )
    best = F.max_by(F.struct("b", "gap", "near"), F.struct("near", "centrality", "b"))
    nearest = ranked.groupBy(F.col("a").alias("node"), "n").agg(best.alias("x"))
    homes = _table(
        nearest.select("node", F.col("x.b").alias("center"), "x.gap", "n", "x.near"), "nearest-centers"
    )
    near, far = homes.filter("near").drop("near"), homes.filter("not near").drop("near")
    alone = far.join(homes.select(F.col("center").alias("node")), "node", "left_anti")
    steps = near.select("node", "center", "gap").toDF("center", "further", "step")
    homes = _handed_on(near.union(alone), steps)
    last = homes.select(F.col("center").alias("node")).distinct().select(
        "node", F.col("node").alias("center"), F.array().cast("array<long>").alias("gap")
    )
    homes = _table(homes.union(last.join(sizes, "node")), "centers")
    return _handed_on(homes, _steps_between_centers(compared, homes, centrality))


def _block_linker(percent: int):
    def link(table: pa.Table) -> pa.Table:
        """Links between components in one block, none that would close a circle."""
        n, gap = (table[c].combine_chunks() for c in ("n", "gap"))
        n, node = n.to_numpy(), table["node"].to_numpy()
        visits = table["visits"].to_numpy(zero_copy_only=False)
        label = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        width = pc.list_value_length(gap).to_numpy()
        owner = np.repeat(np.arange(len(n)), width)
        distinct, token = np.unique(gap.flatten().to_numpy(), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(width)])
        links = []
        for i in np.flatnonzero(visits):
            mark = np.zeros(len(distinct), bool)
            mark[token[starts[i] : starts[i + 1]]] = True
            apart = width + width[i] - 2 * np.bincount(owner[mark[token]], minlength=len(n))
            close = 100 * (n + n[i] - apart) >= percent * (n + n[i] + apart)
            for j in np.flatnonzero(close & ~visits):
                if label[i] != label[j]:
                    links.append((node[i], node[j]))
                    label[label == label[j]] = label[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _links_around_centers(homes: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links across components between nodes that have the same center.

    The tokens by which two sets differ follow from those by which each differs
    from the center, so the short gaps are compared instead of the texts. The
    nodes around a center are dealt into parts. Only those outside its largest
    component visit all parts, again in parts of their own, so that no task gets
    more than two parts and a large group of linked copies costs its size.
    """
    placed = stored(
        homes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")),
        "placed-nodes",
    )
    # Stored, so that the join below need not gather the nodes of one center.
    groups = stored(
        placed.groupBy("center", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("center")
        .agg(
            F.max_by("component", F.struct("n", "component")).alias("largest"),
            F.sum("n").alias("all"),
            F.max("n").alias("linked"),
        )
        .filter("linked < all")
        .select(
            "center", "largest", F.ceil(F.col("all") / BLOCK).alias("parts"),
            F.ceil((F.col("all") - F.col("linked")) / BLOCK).alias("visitors"),
        ),
        "open-centers",
    )
    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    own = F.xxhash64("node")
    around = placed.join(groups, "center")
    at_home = around.withColumn("at", F.pmod(own, F.col("parts"))).withColumn("by", each("visitors"))
    visiting = (
        around.filter("component <> largest")
        .withColumn("at", each("parts"))
        .withColumn("by", F.pmod(own, F.col("visitors")))
    )
    # One column, or all blocks of a center would stay in the task that joined them.
    block = F.struct("center", "at", "by").alias("block")
    rows = ["node", "n", "component", "gap"]
    blocks = at_home.select(block, F.lit(False).alias("visits"), *rows).union(
        visiting.select(block, F.lit(True), *rows)
    )
    return blocks.groupBy("block").applyInArrow(_block_linker(percent), "a long, b long")


def _pairs_across(shared: DataFrame, homes: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that share a token but neither component nor center."""
    placed = _table(
        shared.join(labels, "node", "left")
        .join(homes.select("node", "center"), "node", "left")
        .select(
            "token", "node", "n",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("center", "node").alias("center"),
        ),
        "placed-tokens",
    )
    mixed = (
        placed.groupBy("token")
        .agg(
            F.min("component").alias("a"), F.max("component").alias("b"),
            F.min("center").alias("c"), F.max("center").alias("d"),
        )
        .filter("a < b and c < d")
        .select("token")
    )
    lists = _table(placed.join(mixed, "token"), "open-lists")
    one = lists.toDF("token", "a", "n_a", "component_a", "center_a")
    other = lists.toDF("token", "b", "n_b", "component_b", "center_b")
    crossing = (
        "component_a < component_b and center_a <> center_b and a <> center_b and b <> center_a "
        f"and 100 * n_a >= {percent} * n_b and 100 * n_b >= {percent} * n_a"
    )
    return one.join(other, "token").filter(crossing).select("a", "b", "n_a", "n_b", F.lit(False).alias("common")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams are similar.

    Two documents are linked when the Jaccard similarity of their sets is at
    least ``percent`` / 100. Returns per document: ``doc_id``, ``text_key``,
    ``n_shingles`` (the size of its set) and ``component_id``, the smallest id
    that links lead to. Words are separated by ASCII white space and compared
    without regard to the case of A-Z. A text of fewer words is one n-gram; a
    null text or one without words is linked with nothing. Null ids are never
    the smallest. Rows that repeat an id are documents of their own.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    common = _common_tokens(texts, size, percent).toPandas()["token"]
    often = spark.sparkContext.broadcast(np.sort(common.to_numpy(np.int64).view(np.uint64)))
    sets = _table(texts.mapInArrow(_prefixes(size, percent, often), _SETS), "ngram-sets")

    shared = _table(_shared_tokens(sets), "shared-tokens")
    # One document stands for all that have the same set.
    nodes = _table(
        sets.join(shared.select("node").distinct(), "node", "left_semi")
        .groupBy("node")
        .agg(F.min_by(F.struct("doc_id", "text_key", "n"), "text_key").alias("s"))
        .select("node", F.col("s.doc_id").alias("node_id"), F.col("s.text_key").alias("node_key"), "s.n"),
        "involved-nodes",
    )
    centrality = _table(shared.select("node", "centrality").distinct(), "centrality")
    compared = _table(
        _compared(_central_pairs(shared), nodes, sets, texts, size, percent), "central-comparisons"
    )
    links = compared.filter("linked").select("a", "b")
    labels = connected_components(links)
    homes = _around_centers(compared, centrality, nodes)
    around = stored(_links_around_centers(homes, labels, percent), "links-around-centers")
    if around.take(1):
        links = links.union(around)
        labels = connected_components(links)
    across = _compared(_pairs_across(shared, homes, labels, percent), nodes, sets, texts, size, percent)
    across = stored(across.filter("linked").select("a", "b"), "links-across-centers")
    if across.take(1):
        labels = connected_components(links.union(across))

    placed = sets.select("doc_id", "text_key", "n", "node", "check").join(labels, "node", "left")
    group = F.coalesce("component", "node")
    smallest = _table(
        placed.filter("n > 0").groupBy(group.alias("group")).agg(F.min("doc_id").alias("smallest")),
        "smallest-ids",
    )
    return placed.join(smallest, (group == F.col("group")) & (F.col("n") > 0), "left").select(
        "doc_id",
        "text_key",
        F.col("n").alias("n_shingles"),
        F.coalesce("smallest", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group that :func:`near_duplicates` finds, the one with
    the smallest id, and all documents that have no near-copy; all columns kept."""
    found = near_duplicates(docs, size, percent)
    first = same(F.col("doc_id"), F.col("component_id")).alias("kept")
    return kept_rows(docs, stored(found.select("doc_id", "text_key", first), "judged-documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies in the documents table: three-word shingles, similarity 0.9."""
    return near_duplicates(read_documents(spark, tables_dir), size=3, percent=90).drop("text_key")
