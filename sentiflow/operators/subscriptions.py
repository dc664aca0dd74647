"""Delivering posts to many subscriptions at once.

A subscription names a language and a box or a keyword. Testing each post against
each of them grows with the product of both, so posts meet only subscriptions of
the same grid cell or the same mentioned name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow import session
from sentiflow.functions.arrays import explode_rows

# A box spans at most so many cells a side, besides the one it ends in.
CELLS_A_SIDE = 3
# Cells are at least a degree wide; larger boxes take cells of 2, 4, 8, ... degrees.
WIDEST_BOX = 1e6


def _lower_ascii(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def mentioned_names(text: Column | str) -> Column:
    """Distinct names mentioned in a text ('@' and ASCII letters, digits or '_'), A-Z lower-cased."""
    c = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.regexp_extract_all(_lower_ascii(c), F.lit("@([a-z0-9_]+)"), F.lit(1)))


def _inside() -> Column:
    inside = F.col("lon").between(F.col("west"), F.col("east")) & F.col("lat").between(F.col("south"), F.col("north"))
    return F.coalesce(inside, F.lit(False))


def _cell(size: Column, x: Column, y: Column) -> Column:
    return F.struct(size.alias("size"), x.alias("x"), y.alias("y"))


def match_subscriptions(posts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row per subscription and post that meets it: ``handle``, ``line_id``,
    ``post_id``, and whether the post is ``nearby`` and the keyword ``mentioned``.

    ``posts`` has ``line_id``, ``post_id``, ``text``, ``lang``, ``lon`` and ``lat``;
    ``subscriptions`` has ``handle``, ``lang``, ``keyword`` and the box ``west``,
    ``east``, ``south``, ``north`` (ends included; null for none). A post meets a
    subscription in its language if it lies in the box or mentions the keyword,
    whatever the case of A-Z. Both joins are equi-joins, so a cell or name that
    many posts share is split by adaptive skew handling.
    """
    spark = posts.sparkSession
    # Stored, so that posts are parsed once for both joins, and without their text.
    path = session.new_run_folder(spark, "posts_to_deliver")
    names = F.coalesce(mentioned_names("text"), F.array().cast("array<string>")).alias("names")
    posts.where(F.col("lang").isNotNull()).select(
        "line_id", "post_id", "lang", "lon", "lat", names
    ).write.parquet(path)
    posts = spark.read.parquet(path)
    wanted = subscriptions.select(
        "handle", "lang", _lower_ascii(F.col("keyword")).alias("keyword"), "west", "east", "south", "north"
    )

    width, height = F.col("east") - F.col("west"), F.col("north") - F.col("south")
    size = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(width, height, F.lit(1.0)) / CELLS_A_SIDE)))
    boxes = wanted.where(width.between(0, WIDEST_BOX) & height.between(0, WIDEST_BOX)).withColumn(
        "size", F.greatest(size, F.lit(1.0))
    )
    sizes = [r.size for r in boxes.select("size").distinct().collect()]  # powers of 2: at most 20

    def span(low: str, high: str) -> Column:
        return F.sequence(F.floor(F.col(low) / F.col("size")), F.floor(F.col(high) / F.col("size")))

    boxes = boxes.withColumn("x", F.explode(span("west", "east"))).withColumn("y", F.explode(span("south", "north")))
    boxes = boxes.select("*", _cell(F.col("size"), F.col("x"), F.col("y")).alias("cell")).drop("size", "x", "y")
    cells = F.array(
        *[_cell(F.lit(s), F.floor(F.col("lon") / s), F.floor(F.col("lat") / s)) for s in sizes]
    ).cast("array<struct<size:double,x:bigint,y:bigint>>")
    placed = posts.where("lon is not null and lat is not null").withColumn("cell", F.explode(cells))
    mentioned = F.coalesce(F.array_contains("names", F.col("keyword")), F.lit(False)).alias("mentioned")
    nearby = placed.join(boxes, ["lang", "cell"]).where(_inside()).select(
        "handle", "line_id", "post_id", F.lit(True).alias("nearby"), mentioned
    )

    kept = ("line_id", "post_id", "lang", "lon", "lat")
    named = explode_rows(posts, F.col("names"), "keyword", kept)
    elsewhere = named.join(wanted, ["lang", "keyword"]).where(~_inside()).select(
        "handle", "line_id", "post_id", F.lit(False).alias("nearby"), F.lit(True).alias("mentioned")
    )
    return nearby.unionByName(elsewhere)
