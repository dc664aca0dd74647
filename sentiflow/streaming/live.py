"""Live jobs that end in the document store: scoring plain text lines, and
merging the scored feed into the stored documents."""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow import settings as S
from sentiflow.functions import text as X
from sentiflow.operators.naive_bayes import NaiveBayesModel
from sentiflow.operators.scoring import decode_relay, score_text
from sentiflow.session import list_children
from sentiflow.sinks import documents as store
from sentiflow.sources import feed as SF
from sentiflow.streaming import runner
from sentiflow.streaming.jobs import StoreWriter

log = logging.getLogger(__name__)

# A document id holds the batch id, a position and one of so many groups of lines.
GROUPS = 256
IDS_PER_BATCH = 1 << 36

_TEXT_DOCUMENTS = "doc_id long, value string, text string, words array<string>, prediction int"


def parquet_store_writer(location: str) -> StoreWriter:
    """Write a batch's documents under ``<location>/batch_id=<n>``, replaced on replay."""

    def write(docs: DataFrame, batch_id: int) -> None:
        docs.write.mode("overwrite").parquet(f"{location}/batch_id={batch_id}")

    return write


def numbered_lines(lines: DataFrame, batch_id: int) -> DataFrame:
    """Distinct lines (``value``) of a batch with how often each came (``n``) and
    the position of its first copy (``first``) in its group.

    Positions follow from the lines alone, not from their order or partitions,
    so a replayed batch gets the same ids on any cluster.
    """
    counted = lines.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    group = F.pmod(F.xxhash64("value"), F.lit(GROUPS))
    before = Window.partitionBy("group").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("group", group).withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))


def score_text_feed(
    spark: SparkSession,
    lines: DataFrame,
    model_path: str,
    root: str,
    checkpoint: str,
    batch_seconds: float = S.BATCH_INTERVAL_SECONDS,
    run_seconds: float | None = 60.0,
    store_write: StoreWriter | None = None,
) -> DataFrame:
    """Score framed text lines without ids and store one document per line.

    Runs for ``run_seconds`` in batches of ``batch_seconds``, also while the input
    is quiet; without ``run_seconds``, until the input is drained. Lines left over
    go to the next run from the same checkpoint. If the store fails, the batch's
    raw and scored text is written instead. Returns all documents stored so far.
    """
    model = NaiveBayesModel.load(spark, model_path)
    write_docs = store_write or parquet_store_writer(f"{root}/store")
    stopping = threading.Event()

    def deliver(batch: DataFrame, batch_id: int) -> None:
        # Equal lines get equal scores, so each distinct line is scored once.
        scored = score_text(decode_relay(numbered_lines(batch, batch_id)), model)
        copy = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("position")
        doc_id = F.lit(batch_id * IDS_PER_BATCH) + F.col("position") * GROUPS + F.col("group")
        docs = (
            scored.select("value", "text", "words", "prediction", "group", copy)
            .select(doc_id.alias("doc_id"), "value", "text", "words", "prediction")
            .persist()
        )
        try:
            write_docs(docs, batch_id)
        except Exception as error:
            if stopping.is_set():
                raise  # not the store's failure: the next run delivers the batch
            log.error("store write failed for batch %s: %s", batch_id, error)
            docs.select("value").write.mode("overwrite").text(f"{root}/raw/batch_id={batch_id}")
            line = X.annotate_score("text", "prediction").alias("value")
            docs.where(F.col("text").isNotNull()).select(line).write.mode("overwrite").text(
                f"{root}/out/batch_id={batch_id}"
            )
        finally:
            docs.unpersist()

    writer = lines.select("value").writeStream.foreachBatch(deliver)
    interval = batch_seconds if run_seconds else None
    runner.run(
        writer, checkpoint, processing_seconds=interval, run_seconds=run_seconds, stopping=stopping
    )
    if not list_children(spark, f"{root}/store"):
        return spark.createDataFrame([], _TEXT_DOCUMENTS)
    return spark.read.schema(_TEXT_DOCUMENTS).parquet(f"{root}/store").drop("batch_id")


def merge_scored_feed(
    spark: SparkSession, feed: DataFrame, target: str, model_path: str, root: str, checkpoint: str
) -> DataFrame:
    """Score the feed and merge each batch into the document store at ``target``,
    where others see the scored posts as soon as the batch is merged.

    Documents from the feed are newer than all others, and the largest ``line_id``
    of a post wins whatever the order of the batches, so merging a batch again
    changes nothing. Accepted posts without a ``post_id`` are set aside under
    ``<root>/without_post_id``. Returns the store's current documents.
    """
    model = NaiveBayesModel.load(spark, model_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        scored = score_text(batch, model).select(
            F.lit(None).cast("long").alias("doc_id"), "post_id", "line_id", F.col("text").alias("original"),
            F.struct("words", F.col("prediction").cast("int").alias("prediction")).alias("result"),
            F.col("received_at").alias("scored_at"),
        ).persist()
        try:
            scored.where(F.col("post_id").isNull()).write.mode("overwrite").parquet(
                f"{root}/without_post_id/batch_id={batch_id}"
            )
            store.merge_documents(spark, target, scored.where(F.col("post_id").isNotNull()))
        finally:
            scored.unpersist()

    runner.run(SF.accepted_posts(feed).writeStream.foreachBatch(merge), checkpoint)
    return store.current_view(spark, target).select(
        "post_id", "original", "result", F.col("line_id").isNotNull().alias("from_feed")
    )
