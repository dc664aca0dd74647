"""Filters and reports over parsed feed posts.

Inputs are rows of :func:`sentiflow.sources.feed.ingest_json_posts` (or the
validated lines). Caps and previews order by ``line_id``, the receiver's
arrival order, so results repeat exactly; Spark evaluates ``orderBy + limit``
as a per-partition top-n followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow import settings as S
from sentiflow.functions.text import encode_frame


def filter_subscription(
    posts: DataFrame,
    language: str = S.SUBSCRIPTION_LANGUAGE,
    box: tuple[float, float, float, float] = S.SUBSCRIPTION_BOX,
    keyword: str = S.SUBSCRIPTION_KEYWORD,
    require_all: bool = False,
) -> DataFrame:
    """Language AND (inside the lon/lat box OR text contains the keyword).

    ``require_all`` asks for all three conditions instead. Null language never
    matches; the keyword is matched on the Unicode-lowercased text.
    """
    west, south, east, north = box
    in_box = (
        F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").between(west, east)
        & F.col("lat").between(south, north)
    )
    has_keyword = F.lower(F.col("text")).contains(keyword.lower())
    lang_ok = F.col("lang") == F.lit(language)
    where = lang_ok & in_box & has_keyword if require_all else lang_ok & (in_box | has_keyword)
    return posts.where(F.coalesce(where, F.lit(False)))


def filter_accepted(
    posts: DataFrame,
    country: str = S.ACCEPTED_COUNTRY,
    client_substring: str = S.ACCEPTED_CLIENT_SUBSTRING,
) -> DataFrame:
    """US posts from a client whose name contains 'tter', with single-line text."""
    return posts.where(
        (F.col("country_code") == F.lit(country))
        & F.col("client").isNotNull()
        & F.col("client").contains(client_substring)
        & ~F.col("text").contains("\n")
    )


def first_n(df: DataFrame, n: int, order_col: str = "line_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` (all if fewer)."""
    return df.orderBy(F.col(order_col).asc()).limit(n)


def search_topic(posts: DataFrame, topic: str = S.SUBSCRIPTION_KEYWORD, n: int = 30) -> DataFrame:
    """Text of the first ``n`` posts mentioning ``topic`` (case-insensitive)."""
    hits = posts.where(F.lower(F.col("text")).contains(F.lower(F.lit(topic))))
    return first_n(hits.select("line_id", "text"), n)


def relay_frames(accepted: DataFrame, cap: int = S.ACCEPTED_CAP) -> DataFrame:
    """First ``cap`` accepted posts in arrival order, framed for the receiver."""
    return first_n(accepted, cap).select("line_id", "post_id", encode_frame("text").alias("value"))


def client_share(checked: DataFrame) -> DataFrame:
    """Per client: parsed posts, distinct post ids and accepted lines."""
    return checked.groupBy("client").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("post_id").alias("n_posts"),
        F.count_if(F.col("status") == "accepted").cast("long").alias("n_accepted"),
    )


def late_arrivals(posts: DataFrame, lag_seconds: float = 60.0) -> DataFrame:
    """Per client: posts, posts received more than ``lag_seconds`` after creation,
    and the largest lag in seconds."""
    lag = (
        F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("created_at"))
    ).cast("double") / 1e6
    return posts.groupBy("client").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("created_at").isNotNull() & (lag > lag_seconds)).cast("long").alias("n_late"),
        F.max(F.when(F.col("created_at").isNotNull(), lag)).alias("max_lag_seconds"),
    )


def feed_redeliveries(posts: DataFrame) -> DataFrame:
    """Posts delivered on two or more lines, with first and last arrival."""
    return (
        posts.groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("n_lines") >= 2)
    )


def first_delivery(posts: DataFrame, columns: tuple[str, ...] = ("line_id", "text", "received_at")) -> DataFrame:
    """One row per post_id: the delivery with the smallest line_id.

    ``min`` over a struct led by ``line_id`` combines map-side, so a post
    delivered very often still costs one small row per partition.
    """
    first = posts.groupBy("post_id").agg(F.min(F.struct(*columns)).alias("first"))
    return first.select("post_id", *[F.col(f"first.{c}").alias(c) for c in columns])
