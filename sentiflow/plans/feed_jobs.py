"""Jobs over the raw JSON post feed (``feed_lines``) and relay lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow import session
from sentiflow.functions import text as X
from sentiflow.functions.arrays import posexplode_rows
from sentiflow.operators import feed as OF
from sentiflow.sinks.files import write_text_lines
from sentiflow.sources import feed as SF
from sentiflow.sources.tables import read_spread, read_table


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed lines, spread over the cluster for JSON parsing."""
    return read_spread(spark, tables_dir, "feed_lines")


def _checked_table(spark: SparkSession, tables_dir: str, label: str) -> str:
    """Parse and check every feed line once and store the outcome, partitioned
    by status; the ``status=rejected`` partition is the quarantine table (raw
    line and reason), the accepted and other parsed lines keep their post."""
    checked = SF.validate_feed_lines(feed_lines(spark, tables_dir))
    target = session.new_run_folder(spark, label)
    checked.select(
        "line_id",
        "received_at",
        "line",
        "reason",
        SF.is_post(checked).alias("is_post"),
        *[c for c in SF.POST_COLUMNS if c not in ("line_id", "received_at")],
        "status",
    ).write.partitionBy("status").parquet(target)
    return target


def ingest_json_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts of the feed lines that have text, source and place; every
    line is stored with its status, so lines that give no post stay in the
    quarantine partition with their reason."""
    stored = spark.read.parquet(_checked_table(spark, tables_dir, "ingested_feed"))
    return stored.where(F.col("is_post")).select(*SF.POST_COLUMNS)


def validate_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and first rejection reason of every feed line; rejected lines
    land with their reason in the quarantine partition of the stored table."""
    stored = spark.read.parquet(_checked_table(spark, tables_dir, "checked_feed"))
    return stored.select("line_id", "status", "reason")


def extract_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client application name of each parsed post."""
    return SF.ingest_json_posts(feed_lines(spark, tables_dir), keep_client=True).select(
        "line_id", "client"
    )


def filter_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts matching the subscription: language and (location box or keyword)."""
    posts = SF.ingest_json_posts(feed_lines(spark, tables_dir))
    return OF.filter_subscription(posts).select("line_id", "post_id", "text")


def filter_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US posts from an accepted client with single-line text."""
    posts = SF.ingest_json_posts(feed_lines(spark, tables_dir), keep_client=True)
    return OF.filter_accepted(posts).select("line_id", "post_id", "client", "text")


def cap_accepted(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` accepted posts in arrival order."""
    posts = SF.ingest_json_posts(feed_lines(spark, tables_dir), keep_client=True)
    return OF.first_n(OF.filter_accepted(posts).select("line_id", "post_id", "text"), n)


def relay_feed(
    spark: SparkSession, tables_dir: str, cap: int = 1000, target: str | None = None
) -> DataFrame:
    """The relay's data work: accepted posts in arrival order, capped, framed
    for the stream receiver and written as text, one line per post. ``target``
    is the text folder, replaced on a rerun; by default each run has its own."""
    accepted = SF.accepted_posts(feed_lines(spark, tables_dir))
    run = session.new_run_folder(spark, "relay_frames")
    framed = OF.relay_frames(accepted, cap)
    framed.write.parquet(f"{run}/frames")
    framed = spark.read.schema(framed.schema).parquet(f"{run}/frames")
    write_text_lines(framed.orderBy("line_id"), target or f"{run}/text", "value")
    return framed


PREVIEW_SQL = "SELECT line_id, received_at, line FROM feed_lines ORDER BY line_id LIMIT 5"


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw feed lines by line_id."""
    return OF.first_n(read_table(spark, tables_dir, "feed_lines"), n)


def search_topic(spark: SparkSession, tables_dir: str, topic: str = "iphone", n: int = 30) -> DataFrame:
    """Text of the first ``n`` posts mentioning ``topic``."""
    return OF.search_topic(SF.ingest_json_posts(feed_lines(spark, tables_dir)), topic, n)


def client_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: parsed posts, distinct posts and accepted lines."""
    checked = SF.validate_feed_lines(feed_lines(spark, tables_dir))
    return OF.client_share(checked.where(SF.is_post(checked)))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: posts arriving more than a minute after creation."""
    posts = SF.ingest_json_posts(feed_lines(spark, tables_dir), keep_client=True)
    return OF.late_arrivals(posts)


def feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts the feed delivered more than once, with first and last arrival."""
    return OF.feed_redeliveries(SF.ingest_json_posts(feed_lines(spark, tables_dir)))


# -- relay lines ------------------------------------------------------------------

FRAME_LINES_SQL = """
SELECT line_id,
       len(string_split(value, '|~|')) >= 6 AS framed,
       CASE WHEN len(string_split(value, '|~|')) >= 6
            THEN array_to_string(string_split(value, '|~|')[6:], '|~|') END AS text
FROM relay_lines
"""


def frame_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded text of every relay line and whether it was framed."""
    relay = read_table(spark, tables_dir, "relay_lines")
    return relay.select("line_id", X.is_framed("value").alias("framed"), X.decode_frame("value").alias("text"))


EXPLODE_WORDS_SQL = """
WITH framed AS (
  SELECT line_id, array_to_string(string_split(value, '|~|')[6:], '|~|') AS text
  FROM relay_lines WHERE len(string_split(value, '|~|')) >= 6
)
SELECT line_id, (u.pos - 1)::INTEGER AS pos, u.word
FROM framed, LATERAL (SELECT unnest(string_split(text, ' ')) AS word,
                             generate_subscripts(string_split(text, ' '), 1) AS pos) u
"""


def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per single-space-separated word of each decoded relay line."""
    relay = read_table(spark, tables_dir, "relay_lines")
    text = relay.select("line_id", X.decode_frame("value").alias("text")).where(F.col("text").isNotNull())
    return posexplode_rows(text, X.split_on_spaces("text"), "pos", "word", ("line_id",))


def filter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decoded relay line: its words lowercased, with URLs, mentions,
    stop words, lone punctuation and numbers removed."""
    relay = read_table(spark, tables_dir, "relay_lines")
    text = relay.select("line_id", X.decode_frame("value").alias("text")).where(F.col("text").isNotNull())
    return text.select("line_id", X.filter_tokens(X.split_on_spaces("text")).alias("words"))


def feed_rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines per status and rejection reason: how much of the feed is
    lost to each rule, for monitoring the quarantine."""
    checked = SF.validate_feed_lines(feed_lines(spark, tables_dir))
    return checked.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("n_lines"))
