"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A target of 2.4 times the source's
size takes each document twice for certain, and a sample of them a third time.
The sample is drawn by Pareto order sampling: documents are ranked by their
random odds divided by their inclusion odds, and the first ones are taken until
the target is reached, past those that are too long for what is missing. The size
of the sample is thus fixed in words.

The choice comes down to one threshold per source and the few long documents
passed over before it, which a small table holds.
Documents are matched with that table and never shuffled themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.common import WORD, read_documents, same, stored

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
# Ranks are added up in this many steps per source, then one by one within the
# step that holds the threshold.
STEPS = 10_000
# Documents are passed over while more than this share of the target is missing.
# They are longer than that, so a source has only so many of them.
NEAR = 0.01


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, weigh as ``weights`` says, over and
    over. They share the size of all of them by weight; a target that exceeds
    three times its source stops there, and the others share the excess. With
    sources sorted by limit over weight, the limited ones come first, so a
    running total finds the level at which the rest is shared.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source here, so a window over all of them is small.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    weight = F.array(*(F.lit(float(w)) for w in weights))[place]
    limited = totals.withColumn("weight", weight).withColumn("cap", MAX_REPEATS * F.col("source_size"))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(after)
    shared = F.when(F.col("cap") / F.col("weight") > F.col("level"), F.col("level"))
    return (
        limited.withColumn("level", level)
        .withColumn("level", F.first(shared, ignorenulls=True).over(everywhere))
        .select(
            "source",
            "source_size",
            F.least(
                F.col("cap").cast("double"),
                F.coalesce(F.col("level") * F.col("weight"), F.col("cap").cast("double")),
            ).alias("target"),
        )
    )


def _uniform(seed: int) -> Column:
    """A number in (0, 1) that depends on the document's id alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11).cast("double")
    return (bits + 0.5) / float(2**53)


def _rank(seed: int, share: Column, preference: Column) -> Column:
    """Pareto rank: random odds over inclusion odds, mapped from (0, inf) to (0, 1).
    Null where nothing is to be included."""
    chance = _uniform(seed)
    ratio = F.try_divide(chance / (1 - chance), share / (1 - share) * preference)
    return ratio / (1 + ratio)


def _thresholds(ranked: DataFrame) -> DataFrame:
    """``last_rank`` up to which documents fit into the ``missing`` words of their
    ``source``, and the ``total`` of their words."""
    running = Window.partitionBy("source").orderBy("step")
    steps = (
        ranked.groupBy("source", "step")
        .agg(F.sum("size").alias("words"), F.max("missing").alias("missing"), F.max("rank").alias("top"))
        .withColumn("reached", F.sum("words").over(running))
    )
    fits = F.col("reached") <= F.col("missing")
    whole = stored(
        steps.groupBy("source").agg(
            F.max(F.when(fits, F.col("reached"))).alias("reached"),
            F.max(F.when(fits, F.col("top"))).alias("top"),
            F.min(F.when(~fits, F.col("step"))).alias("cut"),
        ),
        "rank-steps",
    )
    one_by_one = (
        Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    )
    cut = _with_source(ranked, whole.select("source", "cut", "reached"), "inner").filter("step = cut")
    within = (
        cut.withColumn("total", F.coalesce("reached", F.lit(0)) + F.sum("size").over(one_by_one))
        .filter("total <= missing")
        .groupBy("source")
        .agg(F.max("rank").alias("cut_rank"), F.max("total").alias("total"))
    )
    return _with_source(whole, within, "left").select(
        "source",
        F.coalesce("cut_rank", "top", F.lit(-1.0)).alias("last_rank"),
        F.coalesce("total", "reached", F.lit(0)).alias("total"),
    )


def mixing_plan(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7
) -> DataFrame:
    """How to take each source: ``source``, ``source_size``, ``target``, ``copies``
    (of each document, for certain), ``share`` (of the documents taken once
    more), ``last_rank`` (up to which they are), ``passed`` (ranks before it
    whose documents were too long) and ``closing_id``.

    The document ``closing_id``, not taken so far, is taken too: it is the one
    whose size best fills what is still missing to the target.
    """
    targets = stored(source_targets(sized, weights), "source-targets")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # A target of exactly three copies needs no sample.
    copies = F.least(F.floor(ratio + 1e-12), F.lit(MAX_REPEATS))
    goals = targets.select(
        "source",
        "source_size",
        "target",
        copies.alias("copies"),
        F.greatest(ratio - copies, F.lit(0.0)).alias("share"),
        F.greatest(F.col("target") - copies * F.col("source_size"), F.lit(0.0)).alias("missing"),
    )
    far = F.col("gap") > NEAR * F.col("target")
    # Rows of one id share a rank and are taken together.
    ranked = stored(
        _with_source(sized, goals.filter("share > 0").select("source", "share", "missing", "target"), "inner")
        .withColumn("rank", _rank(seed, F.col("share"), F.col("preference")))
        .groupBy("source", "rank", "missing", "target")
        .agg(F.sum("size").alias("size"), F.min("doc_id").alias("doc_id"))
        .withColumn("step", F.floor(F.col("rank") * STEPS))
        .withColumn("gap", F.col("missing"))
        .withColumn("fits", ~(far & (F.col("size") > F.col("gap"))))
        .drop("gap"),
        "ranked-sizes",
    )
    while True:
        reached = stored(_thresholds(ranked.filter("fits")), "rank-thresholds")
        placed = (
            _with_source(ranked, reached, "left")
            .withColumn("last_rank", F.coalesce("last_rank", F.lit(-1.0)))
            .withColumn("gap", F.col("missing") - F.coalesce("total", F.lit(0)))
        )
        beyond = F.col("fits") & (F.col("rank") > F.col("last_rank"))
        if not placed.filter(beyond & far & F.col("size").between(1, F.col("gap"))).take(1):
            break
        # Each time, the document that ended the last sum is passed over at least.
        fits = F.col("fits") & ~(beyond & far & (F.col("size") > F.col("gap")))
        ranked = stored(placed.withColumn("fits", fits).select(ranked.columns), "ranked-sizes")
    off = F.abs(F.col("size") - F.col("gap"))
    left = ~F.col("fits") | beyond
    rest = placed.groupBy("source").agg(
        F.collect_list(F.when(~F.col("fits") & (F.col("rank") <= F.col("last_rank")), F.col("rank"))).alias("passed"),
        F.min_by(
            F.when(left & (off < F.col("gap")), F.col("doc_id")),
            F.when(left & (off < F.col("gap")), F.struct(off, "rank")),
        ).alias("closing_id"),
    )
    plan = _with_source(goals, reached.drop("total"), "left")
    return stored(_with_source(plan, rest, "left").drop("missing"), "mixing-plan")


def _with_source(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``source``, null included. The right side has one row per source;
    being stored, or computed from a stored table, its size is known."""
    key = right.withColumnRenamed("source", "right_source")
    return left.join(key, same(left["source"], key["right_source"]), how).drop("right_source")


def times_taken(seed: int = 7) -> Column:
    """How often a document is taken, on rows matched with :func:`mixing_plan`."""
    rank = _rank(seed, F.col("share"), F.col("preference"))
    again = ((rank <= F.col("last_rank")) & ~F.array_contains("passed", rank)) | same(
        F.col("doc_id"), F.col("closing_id")
    )
    extra = F.when((F.col("share") > 0) & F.coalesce(again, F.lit(False)), 1).otherwise(0)
    return (F.col("copies") + extra).cast("int")


def _preference(docs: DataFrame, preference: str | None) -> Column:
    return F.coalesce(docs[preference].cast("double"), F.lit(1.0)) if preference else F.lit(1.0)


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    preference: str | None = None,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``times`` (0 to 3).

    ``preference`` names a positive column that multiplies a document's odds of
    being taken once more; null counts as 1. A null text has size 0. A source
    without words gets none. Rows that repeat an id are taken or left together,
    and the same ids and seed always give the same mix.
    """
    sized = stored(
        docs.select(
            "doc_id", "source", count_words(F.col("text")).alias("size"),
            _preference(docs, preference).alias("preference"),
        ),
        "document-sizes",
    )
    plan = mixing_plan(sized, weights, seed)
    return _with_source(sized, plan, "inner").select(
        "doc_id", "source", "size", "source_size", "target", times_taken(seed).alias("times")
    )


def take_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    preference: str | None = None,
    seed: int = 7,
) -> DataFrame:
    """The mix itself: each document as often as it is taken, all columns kept."""
    sized = stored(
        docs.select(
            "doc_id", "source", count_words(F.col("text")).alias("size"),
            _preference(docs, preference).alias("preference"),
        ),
        "document-sizes",
    )
    carried = docs.select(
        F.struct("*").alias("doc"), "doc_id", "source", _preference(docs, preference).alias("preference")
    )
    taken = _with_source(carried, mixing_plan(sized, weights, seed), "inner")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), times_taken(seed)))).select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes from each document, beside its source's target."""
    return mix_documents(read_documents(spark, tables_dir)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("times") * F.col("size")).alias("taken"),
    )
