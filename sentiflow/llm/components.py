"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``).

    Each pass joins every node to the smallest node next to it, follows that
    choice one step further and contracts the graph, until no link is left
    between different nodes. A node with very many links is no single task's
    work: minima are combined before the shuffle, and joins may split its rows.
    """
    left = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    both = left.select("a").union(left.select("b"))
    labels = both.distinct().select(F.col("a").alias("node"), F.col("a").alias("component"))
    while left.take(1):
        ends = left.union(left.select("b", "a"))
        nearest = stored(
            ends.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "nearest-nodes"
        )
        further = nearest.select(F.col("a").alias("to"), F.col("to").alias("root"))
        roots = stored(nearest.join(further, "to").select("a", "root"), "roots")
        labels = stored(
            labels.join(roots, F.col("component") == F.col("a"), "left").select(
                "node", F.coalesce("root", "component").alias("component")
            ),
            "component-labels",
        )
        start, end = roots.toDF("a", "x"), roots.toDF("b", "y")
        left = stored(
            left.join(start, "a").join(end, "b").filter("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "links",
        )
    return labels
