"""Structured Streaming jobs of the sentiment workload.

Every job reads a streaming DataFrame, runs with a checkpoint, and writes
through a sink that is idempotent per micro-batch: either Spark's file sink
(exactly-once through its commit log) or ``foreachBatch`` overwriting one
folder per batch id, so a batch replayed after a failure replaces its earlier
output instead of adding to it. Each job returns the result read back from its
sink as a batch DataFrame.

Scoring loads a saved model and applies it row by row on executors, so every
post is scored on its own words and one micro-batch can carry any mix of labels.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow import settings as S
from sentiflow.functions import text as X
from sentiflow.functions.arrays import explode_rows
from sentiflow.operators.batches import piece_counts
from sentiflow.operators.documents import result_documents
from sentiflow.operators.naive_bayes import NaiveBayesModel
from sentiflow.operators.scoring import decode_relay, score_text
from sentiflow.session import list_children
from sentiflow.sinks import documents as store
from sentiflow.sinks.files import read_batch_text, write_batch_text
from sentiflow.sources import feed as SF
from sentiflow.streaming import runner

log = logging.getLogger(__name__)


def _overwrite_parquet(root: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All per-batch parquet folders under ``root`` with their ``batch_id``."""
    return spark.read.parquet(root).withColumn("batch_id", F.col("batch_id").cast("long"))


def latest_per_key(updates: DataFrame, keys: list[str], value: str = "n") -> DataFrame:
    """Final value per key from update-mode outputs written batch by batch."""
    return updates.groupBy(*keys).agg(F.max_by(F.col(value), F.col("batch_id")).alias(value))


# -- capture and text batches -----------------------------------------------------


def capture_lines(
    spark: SparkSession,
    lines: DataFrame,
    out_root: str,
    checkpoint: str,
    batch_seconds: float = S.BATCH_INTERVAL_SECONDS,
    max_seconds: float | None = None,
) -> DataFrame:
    """Store raw lines per micro-batch (fixed interval, checkpointed), with their
    ``line_id`` if they have one; socket and text lines do not.

    Each batch is written to ``<out_root>/batch_id=<n>``, replaced on replay.
    Stopping at ``max_seconds`` keeps the checkpoint; a rerun continues.
    """
    raw = lines.select(*[c for c in lines.columns if c == "line_id"], "value")
    writer = raw.writeStream.foreachBatch(_overwrite_parquet(out_root))
    runner.run(writer, checkpoint, processing_seconds=batch_seconds, max_seconds=max_seconds)
    if not _has_batches(spark, out_root):
        return spark.createDataFrame([], raw.withColumn("batch_id", F.lit(0).cast("long")).schema)
    return read_batches(spark, out_root).select(*raw.columns, "batch_id")


def write_text_batches(
    spark: SparkSession, lines: DataFrame, out_root: str, checkpoint: str, column: str = "value"
) -> DataFrame:
    """Write each micro-batch's lines as text under ``<out_root>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_text(batch, out_root, batch_id, column)

    runner.run(lines.writeStream.foreachBatch(write), checkpoint)
    return read_batch_text(spark, out_root)


def stream_to_table(
    spark: SparkSession,
    stream: DataFrame,
    out: str,
    checkpoint: str,
    processing_seconds: float | None = None,
    run_seconds: float | None = None,
) -> DataFrame:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", out).outputMode("append")
    runner.run(writer, checkpoint, processing_seconds=processing_seconds, run_seconds=run_seconds)
    if run_seconds and not list_children(spark, out):
        return spark.createDataFrame([], stream.schema)
    return spark.read.parquet(out)


def batch_piece_counts(
    spark: SparkSession, lines: DataFrame, out_root: str, checkpoint: str
) -> DataFrame:
    """Comma-separated piece counts per folder, computed inside each batch.

    A folder whose files arrive over several batches is summed at the end.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        piece_counts(batch, ("folder",)).write.mode("overwrite").parquet(
            f"{out_root}/batch_id={batch_id}"
        )

    runner.run(lines.writeStream.foreachBatch(write), checkpoint)
    if not _has_batches(spark, out_root):
        return spark.createDataFrame([], "folder string, piece string, n long")
    return (
        read_batches(spark, out_root)
        .groupBy("folder", "piece")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def _has_batches(spark: SparkSession, root: str) -> bool:
    return any(name.startswith("batch_id=") for name in list_children(spark, root))


def cap_stream(
    spark: SparkSession, stream: DataFrame, n: int, out: str, checkpoint: str, order_col: str = "line_id"
) -> DataFrame:
    """Keep the first ``n`` rows of a stream in arrival order.

    Each batch keeps its rows with the smallest ``order_col``, as many as the
    batches before it left to take. A replayed batch counts only those too, so
    it keeps the same rows again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = 0
        if _has_batches(spark, out):
            kept = read_batches(spark, out).where(F.col("batch_id") < batch_id).count()
        rows = batch.orderBy(order_col).limit(max(n - kept, 0))
        rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    runner.run(stream.writeStream.foreachBatch(write), checkpoint)
    if not _has_batches(spark, out):
        return spark.createDataFrame([], stream.schema)
    return read_batches(spark, out).drop("batch_id")


def console_preview(stream: DataFrame, n: int = 5, checkpoint: str | None = None):
    """Print the first ``n`` rows of every micro-batch (a running preview)."""
    writer = stream.writeStream.format("console").option("numRows", n).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


# -- scoring ----------------------------------------------------------------------


def score_relay_stream(
    spark: SparkSession,
    lines: DataFrame,
    model_path: str,
    out: str,
    checkpoint: str,
    batch_seconds: float = S.BATCH_INTERVAL_SECONDS,
    run_seconds: float | None = None,
) -> DataFrame:
    """Score every relay line with the saved model; append-only with a checkpoint.

    Returns line_id (if the lines have one; socket and text lines do not), text,
    n_tokens and prediction; null text scores as []. Runs until the input is
    drained, or for ``run_seconds`` in batches of ``batch_seconds``.
    """
    model = NaiveBayesModel.load(spark, model_path)
    ids = [c for c in lines.columns if c == "line_id"]
    scored = score_text(decode_relay(lines), model).select(*ids, "text", "n_tokens", "prediction")
    interval = batch_seconds if run_seconds else None
    return stream_to_table(spark, scored, out, checkpoint, interval, run_seconds)


def score_relay_idempotent(
    spark: SparkSession,
    lines: DataFrame,
    model_path: str,
    out_root: str,
    checkpoint: str,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Score relay lines into one overwritten folder per batch.

    With ``stop_after_batches`` the query stops once that many batches are
    committed; running the job again with the same checkpoint and saved model
    resumes, and the union of all runs holds each line once.
    """
    model = NaiveBayesModel.load(spark, model_path)
    scored = score_text(decode_relay(lines), model, null_text_scored=False).select(
        "line_id", "text", "prediction"
    )
    writer = scored.writeStream.foreachBatch(_overwrite_parquet(out_root))
    if stop_after_batches:
        runner.run_batches(writer, checkpoint, stop_after_batches)
    else:
        runner.run(writer, checkpoint)
    return read_batches(spark, out_root).select("line_id", "text", "prediction")


def running_counts(
    spark: SparkSession, keys: DataFrame, key: str, out_root: str, checkpoint: str
) -> DataFrame:
    """Running count per key over a stream, kept in checkpointed state.

    State holds one counter per distinct key. Each batch writes the keys it
    updated; the final count per key is the latest written.
    """
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_overwrite_parquet(out_root))
    runner.run(writer, checkpoint)
    if not _has_batches(spark, out_root):
        return spark.createDataFrame([], keys.select(key).schema.add("n", T.LongType()))
    return latest_per_key(read_batches(spark, out_root), [key])


def prediction_counts(
    spark: SparkSession, lines: DataFrame, model_path: str, out_root: str, checkpoint: str
) -> DataFrame:
    """Running count of predicted labels over the scored relay stream."""
    model = NaiveBayesModel.load(spark, model_path)
    scored = score_text(decode_relay(lines), model).select("prediction")
    return running_counts(spark, scored, "prediction", out_root, checkpoint)


def hashtag_counts(spark: SparkSession, feed: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Running total per lowercased hashtag over the parsed feed stream."""
    posts = SF.ingest_json_posts(feed)
    tags = explode_rows(posts, X.hashtags("text"), "tag")
    return running_counts(spark, tags, "tag", out_root, checkpoint)


def post_windows(
    spark: SparkSession,
    feed: DataFrame,
    out_root: str,
    checkpoint: str,
    window: str = "5 minutes",
) -> DataFrame:
    """Posts per client in event-time windows of ``created_at``.

    Each batch writes the counts of its own posts, and the batches are summed on
    reading. So nothing is kept in state, and a post counts however late it is.
    """
    posts = SF.ingest_json_posts(feed, keep_client=True).where(F.col("created_at").isNotNull())
    keys = ["window_start", "window_end", "client"]

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.groupBy(F.window("created_at", window).alias("w"), "client")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "client", "n")
        )
        counts.write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

    runner.run(posts.select("created_at", "client").writeStream.foreachBatch(write), checkpoint)
    if not _has_batches(spark, out_root):
        return spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, client string, n long"
        )
    return read_batches(spark, out_root).groupBy(*keys).agg(F.sum("n").cast("long").alias("n"))


# -- de-duplication -----------------------------------------------------------------

# Posts that a task gathers before it keeps only the earliest line of each.
GATHERED = 100_000


def _earliest_lines(rows: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    posts = pa.Table.from_batches(rows).sort_by("line_id")
    post = posts["post_id"].combine_chunks().dictionary_encode("encode").indices
    return posts.take(pa.array(np.unique(post.to_numpy(), return_index=True)[1])).to_batches()


def _earliest_of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n, limit = [], 0, GATHERED
    for batch in batches:
        rows.append(batch)
        n += len(batch)
        if n >= limit:
            rows = _earliest_lines(rows)
            n = sum(map(len, rows))
            limit = 2 * n + GATHERED
    if rows:
        yield from _earliest_lines(rows)


def first_deliveries(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep each post's first delivery (smallest line_id) from the feed stream.

    Seen post ids live in checkpointed state, so a restart never emits a post
    again. State grows with the number of distinct posts. Of a post that comes
    several times in a micro-batch, the state gets the earliest line only; lines
    are thinned out before they are dealt by post, so that one post with very many
    deliveries (or posts without an id) is no single task's work.
    """
    posts = SF.ingest_json_posts(feed).select("post_id", "line_id", "text", "received_at")
    thinned = posts.mapInArrow(_earliest_of_partition, posts.schema).repartition("post_id")
    firsts = thinned.mapInArrow(_earliest_of_partition, posts.schema).dropDuplicates(["post_id"])
    return stream_to_table(spark, firsts, out, checkpoint)


# -- delivery with fallback -----------------------------------------------------------

StoreWriter = Callable[[DataFrame, int], None]


def json_store_writer(location: str) -> StoreWriter:
    """Write a batch's documents as JSON under ``<location>/batch_id=<n>``."""

    def write(docs: DataFrame, batch_id: int) -> None:
        docs.write.mode("overwrite").options(**store.JSON_OPTIONS).json(
            f"{location}/batch_id={batch_id}"
        )

    return write


def deliver_with_fallback(root: str, store_write: StoreWriter) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: store each batch's documents; if that fails,
    log the error and write the batch's raw and scored text instead.

    The batch is persisted once for both outputs. A delivery log per batch
    (line_id, destination, line) records where every line went; after a partial
    store write a line may appear in both paths, and line_id deduplicates.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            docs = batch.select(
                "line_id",
                "original",
                F.struct("words", F.col("prediction").cast("int").alias("prediction")).alias("result"),
                F.current_timestamp().alias("scored_at"),
            )
            try:
                store_write(docs, batch_id)
                delivered = batch.select(
                    "line_id", F.lit("store").alias("destination"), F.col("original").alias("line")
                )
            except Exception as error:
                log.error("store write failed for batch %s: %s", batch_id, error)
                batch.select("raw").write.mode("overwrite").text(f"{root}/raw/batch_id={batch_id}")
                scored_text = X.annotate_score(F.col("original"), F.col("prediction"))
                batch.select(scored_text.alias("value")).where(F.col("value").isNotNull()).write.mode(
                    "overwrite"
                ).text(f"{root}/out/batch_id={batch_id}")
                delivered = batch.select(
                    "line_id", F.lit("raw").alias("destination"), F.col("raw").alias("line")
                ).unionByName(
                    batch.select(
                        "line_id", F.lit("out").alias("destination"), scored_text.alias("line")
                    )
                )
            delivered.write.mode("overwrite").parquet(f"{root}/deliveries/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return deliver


def score_with_fallback(
    spark: SparkSession,
    lines: DataFrame,
    model_path: str,
    root: str,
    checkpoint: str,
    store_write: StoreWriter | None = None,
) -> DataFrame:
    """Score relay lines and deliver each batch to the store, falling back to
    raw and scored text folders when the store write fails."""
    model = NaiveBayesModel.load(spark, model_path)
    scored = score_text(decode_relay(lines), model, null_text_scored=False).select(
        "line_id", F.col("value").alias("raw"), F.col("text").alias("original"), "words", "prediction"
    )
    write = store_write or json_store_writer(f"{root}/store")
    runner.run(scored.writeStream.foreachBatch(deliver_with_fallback(root, write)), checkpoint)
    return read_batches(spark, f"{root}/deliveries").select("line_id", "destination", "line")


def score_feed(
    spark: SparkSession,
    feed: DataFrame,
    model_path: str,
    root: str,
    checkpoint: str,
    store_write: StoreWriter | None = None,
) -> str:
    """Validate, score and store the live post feed; returns the store folder.

    Per batch: rejected lines go with their reason to a quarantine folder;
    accepted lines are scored and stored as one result document each, falling
    back to raw and scored text if the store write fails.
    """
    model = NaiveBayesModel.load(spark, model_path)
    checked = SF.validate_feed_lines(feed).select(
        "line_id", "received_at", "line", "status", "reason", "post_id", "text"
    )
    store_root = f"{root}/store"
    write_docs = store_write or json_store_writer(store_root)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(F.col("status") == "rejected").select(
                "line_id", "received_at", "line", "reason"
            ).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
            accepted = batch.where(F.col("status") == "accepted")
            scored = score_text(accepted, model)
            docs = result_documents(scored)
            try:
                write_docs(docs, batch_id)
            except Exception as error:
                log.error("store write failed for batch %s: %s", batch_id, error)
                accepted.select("line").write.mode("overwrite").text(f"{root}/raw/batch_id={batch_id}")
                scored.select(X.annotate_score("text", "prediction").alias("value")).write.mode(
                    "overwrite"
                ).text(f"{root}/out/batch_id={batch_id}")
        finally:
            batch.unpersist()

    runner.run(checked.writeStream.foreachBatch(deliver), checkpoint)
    return store_root


def stored_documents(spark: SparkSession, store_root: str) -> DataFrame:
    """Result documents written by :func:`score_feed`, one per accepted line."""
    schema = T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("post_id", T.LongType()),
            T.StructField("original", T.StringType()),
            T.StructField("result", T.StructType([
                T.StructField("words", T.ArrayType(T.StringType())),
                T.StructField("prediction", T.IntegerType()),
            ])),
            T.StructField("scored_at", T.TimestampType()),
        ]
    )
    return (
        spark.read.schema(schema).options(**store.JSON_OPTIONS).json(store_root)
        .select(*[f.name for f in schema.fields])
    )

