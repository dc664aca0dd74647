"""Parsing and validating raw JSON feed lines.

Each line is parsed once with a declared narrow schema. Every line gets a
status: accepted, or rejected with the first reason that applies, so nothing is
silently dropped and rejected lines can be quarantined. Works on batch tables
and on streams alike (only column expressions, no aggregation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow import settings as S
from sentiflow.functions.text import extract_client
from sentiflow.schemas import FEED_PLACE, FEED_POST, FEED_USER

# Rejection reasons, in the order they are checked.
REASONS = (
    "blank",
    "malformed",
    "no_text",
    "no_source",
    "no_place",
    "no_client",
    "country",
    "client",
    "newline",
)

POST_COLUMNS = (
    "line_id",
    "received_at",
    "post_id",
    "created_at",
    "text",
    "source",
    "country_code",
    "handle",
    "lang",
    "lon",
    "lat",
)


def _is_blank(line: Column) -> Column:
    return line.rlike(r"(?U)\A[\s\x1c-\x1f]*\z")


def parse_feed_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``post`` (the parsed object, null unless the line is a JSON object)
    and the flattened post fields plus ``client``."""
    # The parser ignores what follows the first value, so a line is read as the
    # first element of an array that ends with a known object. A line that holds
    # more or less than one object gives another array, or none.
    values = F.from_json(
        F.concat(F.lit("["), F.col(line_col), F.lit(',{"_end":"1"}]')),
        T.ArrayType(T.StructType([*FEED_POST.fields, T.StructField("_end", T.StringType())])),
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"},
    )
    blank = _is_blank(F.col(line_col))
    one = (F.size(values) == 2) & F.get(values, F.lit(0)).isNotNull() & (F.get(values, F.lit(1))["_end"] == "1")
    obj = F.when(~blank & one, F.get(values, F.lit(0)))
    # The parsed object comes out of a one-row generator, so filters on its
    # fields stay above it: each line is parsed once, after any repartition.
    with_post = df.select(
        "*", blank.alias("__blank"), F.inline_outer(F.array(F.struct(obj.alias("post"))))
    )
    return (
        with_post
        .withColumn("place", F.from_json(F.col("post.place"), FEED_PLACE))
        .withColumn("post_id", F.col("post.post_id").try_cast("long"))
        .withColumn("created_at", F.try_to_timestamp(F.col("post.created_at")))
        .withColumn("text", F.col("post.text"))
        .withColumn("source", F.col("post.source"))
        .withColumn("country_code", F.col("place.country_code"))
        .withColumn("handle", F.from_json(F.col("post.user"), FEED_USER)["handle"])
        .withColumn("lang", F.col("post.lang"))
        .withColumn("lon", F.col("post.lon").try_cast("double"))
        .withColumn("lat", F.col("post.lat").try_cast("double"))
        .withColumn("client", extract_client(F.col("post.source")))
    )


def with_status(
    parsed: DataFrame,
    country: str = S.ACCEPTED_COUNTRY,
    client_substring: str = S.ACCEPTED_CLIENT_SUBSTRING,
) -> DataFrame:
    """Add ``status`` ('accepted' or 'rejected') and the first failing ``reason``."""
    post = F.col("post")
    reason = (
        F.when(F.col("__blank"), "blank")
        .when(post.isNull(), "malformed")
        .when(F.col("text").isNull(), "no_text")
        .when(F.col("source").isNull(), "no_source")
        .when(F.col("place").isNull() | F.col("country_code").isNull(), "no_place")
        .when(F.col("client").isNull(), "no_client")
        .when(F.col("country_code") != F.lit(country), "country")
        .when(~F.col("client").contains(client_substring), "client")
        .when(F.col("text").contains("\n"), "newline")
    )
    return parsed.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    )


def validate_feed_lines(
    df: DataFrame,
    country: str = S.ACCEPTED_COUNTRY,
    client_substring: str = S.ACCEPTED_CLIENT_SUBSTRING,
) -> DataFrame:
    """Parse raw lines and give each its status, reason and post fields."""
    return with_status(parse_feed_lines(df), country, client_substring)


def is_post(parsed: DataFrame) -> Column:
    """A line that is a JSON object with text, source and place present."""
    return (
        F.col("post").isNotNull()
        & F.col("text").isNotNull()
        & F.col("source").isNotNull()
        & F.col("place").isNotNull()
    )


def ingest_json_posts(df: DataFrame, keep_client: bool = False) -> DataFrame:
    """Typed posts of the lines that have text, source and place."""
    parsed = parse_feed_lines(df)
    cols = list(POST_COLUMNS) + (["client"] if keep_client else [])
    return parsed.where(is_post(parsed)).select(*cols)


def accepted_posts(
    df: DataFrame,
    country: str = S.ACCEPTED_COUNTRY,
    client_substring: str = S.ACCEPTED_CLIENT_SUBSTRING,
) -> DataFrame:
    """Posts of the lines accepted by :func:`validate_feed_lines`."""
    checked = validate_feed_lines(df, country, client_substring)
    return checked.where(F.col("status") == "accepted").select(*POST_COLUMNS, "client")
