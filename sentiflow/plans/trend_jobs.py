"""Jobs over the whole history of the feed: archived and recent lines together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow import session
from sentiflow.functions import text as X
from sentiflow.functions.arrays import explode_rows
from sentiflow.operators.scoring import score_text
from sentiflow.plans.model_jobs import fit_standard_model, prepared_table, train_file_rows
from sentiflow.sources import feed as SF
from sentiflow.sources.tables import read_table

# Posts of so many days before a day are what the day is compared with.
DAYS_BEFORE = 7


def feed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived and recent feed lines; which table holds a line does not matter."""
    return read_table(spark, tables_dir, "feed_archive").unionByName(read_table(spark, tables_dir, "feed_lines"))


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def rising_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per day the ``k`` hashtags whose share of posts rose most against the week before.

    ``posts`` has ``created_at`` and ``text``. A post counts once per tag. Shares
    are compared as exact fractions; ties go to the tag first in code-point order.
    """
    tagged = posts.where(F.col("created_at").isNotNull()).select(
        utc_day("created_at").alias("day"), F.array_distinct(X.hashtags("text")).alias("tags")
    )
    # Stored, so that posts are parsed once for their days and their tags.
    run = session.new_run_folder(posts.sparkSession, "tagged_posts")
    tagged.write.parquet(run)
    tagged = posts.sparkSession.read.parquet(run)
    per_day = tagged.groupBy("day").agg(F.count(F.lit(1)).alias("n_day"))
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", DAYS_BEFORE)))
    week = per_day.select(later.alias("day"), "n_day").groupBy("day").agg(F.sum("n_day").alias("n_week"))

    per_tag = explode_rows(tagged, F.col("tags"), "tag", ("day",)).groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("n_posts")
    )
    before = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    counted = (
        per_tag.withColumn("n_before", F.coalesce(F.sum("n_posts").over(before), F.lit(0)))
        .join(per_day, "day")
        .join(week, "day")
    )

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    # All tags of a day have the same denominator, so the numerators decide.
    counted = counted.withColumn("gain", exact("n_posts") * exact("n_week") - exact("n_before") * exact("n_day"))
    best = Window.partitionBy("day").orderBy(F.desc("gain"), "tag")
    return (
        counted.where("gain > 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(
            "day", "rank", "tag", "n_posts", "n_before",
            (F.col("n_posts") / F.col("n_day") - F.col("n_before") / F.col("n_week")).alias("rise"),
        )
    )


def trending_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hashtags that rose most on each day of the feed against the week before."""
    return rising_tags(SF.ingest_json_posts(feed_history(spark, tables_dir)))


def prediction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day (UTC) of the scored feed: the share of positive predictions against
    the share of positive labels in the training files."""
    model = fit_standard_model(spark, tables_dir)
    labels = train_file_rows(prepared_table(spark, tables_dir)).agg(
        F.try_divide(F.count_if(F.col("score") == 4), F.count("score")).alias("share")
    )
    training_share = F.lit(labels.first().share).cast("double")
    scored = score_text(SF.accepted_posts(feed_history(spark, tables_dir)), model)
    return (
        scored.groupBy(utc_day("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("prediction") == 4).cast("long").alias("n_positive"),
        )
        .withColumn("share_positive", F.col("n_positive") / F.col("n"))
        .withColumn("training_share", training_share)
        .withColumn("drift", F.col("share_positive") - F.col("training_share"))
    )


def tag_sentiment(scored: DataFrame) -> DataFrame:
    """Per hashtag the share of positive posts, and the share expected from all posts
    of the same days. ``scored`` has ``day``, ``tags`` and ``positive`` (0 or 1)."""
    days = scored.groupBy(F.col("day").alias("of")).agg(F.avg("positive").alias("expected"))
    placed = scored.where(F.size("tags") > 0).join(days, F.col("day").eqNullSafe(F.col("of")))
    return (
        explode_rows(placed, F.col("tags"), "tag", ("positive", "expected"))
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("positive").cast("long").alias("n_positive"),
            F.avg("positive").alias("share_positive"),
            F.avg("expected").alias("expected_share"),
        )
    )


def topic_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How positive the posts of each hashtag are, against all posts of the same days."""
    scored = score_text(SF.accepted_posts(feed_history(spark, tables_dir)), fit_standard_model(spark, tables_dir))
    run = session.new_run_folder(spark, "tagged_posts")
    # Stored, so that posts are scored once for their days and their tags.
    scored.select(
        utc_day("created_at").alias("day"),
        F.array_distinct(X.hashtags("text")).alias("tags"),
        (F.col("prediction") == 4).cast("int").alias("positive"),
    ).write.parquet(run)
    return tag_sentiment(spark.read.parquet(run))
