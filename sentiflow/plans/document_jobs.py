"""Jobs over stored result documents (``result_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow import session
from sentiflow.operators import documents as D
from sentiflow.operators.naive_bayes import NaiveBayesModel
from sentiflow.operators.scoring import score_text
from sentiflow.plans.model_jobs import fit_standard_model
from sentiflow.sinks import documents as store
from sentiflow.sources import feed as SF
from sentiflow.sources.tables import read_table


def result_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_docs")


ANNOTATE_SCORE_SQL = """
SELECT doc_id, original || '  SENTIMENT SCORE: ' || CAST(result.prediction AS VARCHAR) || '.0' AS line
FROM result_docs
"""


def annotate_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored result as a text line with its score suffix."""
    return D.annotate_documents(result_docs(spark, tables_dir))


UPSERT_RESULT_DOCUMENTS_SQL = """
SELECT post_id, doc_id, original, result, scored_at, n_copies FROM (
  SELECT *, count(*) OVER (PARTITION BY post_id) AS n_copies,
         row_number() OVER (PARTITION BY post_id ORDER BY scored_at DESC, doc_id DESC) AS rn
  FROM result_docs) WHERE rn = 1
"""


def upsert_result_documents(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the stored documents into a keyed table and return the current
    document per post with the number of stored copies. ``target`` names a table
    that earlier merges made; by default a new one is started."""
    target = target or session.new_run_folder(spark, "documents")
    store.merge_documents(spark, target, result_docs(spark, tables_dir))
    columns = ("post_id", "doc_id", "original", "result", "scored_at", "n_copies")
    return store.current_view(spark, target).select(*columns)


def rescore_documents(spark: SparkSession, target: str, model: NaiveBayesModel) -> DataFrame:
    """Score the current document of every post in the store anew and store what changes.

    Returns per post: ``old_prediction``, the ``result`` now stored and whether the
    prediction ``changed``. Documents without text keep their result. Only buckets
    with a new result are rewritten, so a second run with the same model writes none.
    """
    scored = score_text(store.current_view(spark, target).withColumnRenamed("result", "old"), model, "original")
    new = F.struct("words", F.col("prediction").cast("int").alias("prediction"))
    report = session.new_run_folder(spark, "rescored")
    scored.withColumn("result", F.when(F.col("original").isNull(), F.col("old")).otherwise(new)).select(
        *store.STORED_DOC.names, "old"
    ).write.parquet(report)
    rescored = spark.read.parquet(report)
    store.merge_documents(spark, target, rescored.where(~F.col("result").eqNullSafe(F.col("old"))))
    old = F.col("old.prediction")
    return rescored.select(
        "post_id",
        old.alias("old_prediction"),
        "result",
        (~old.eqNullSafe(F.col("result.prediction"))).alias("changed"),
    )


def rescore_store(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Score every stored document again with the standard model and report which
    posts change their label. ``target`` names an existing store; by default one is
    made from the stored documents."""
    if target is None:
        target = session.new_run_folder(spark, "documents")
        upsert_result_documents(spark, tables_dir, target)
    return rescore_documents(spark, target, fit_standard_model(spark, tables_dir))


def append_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every stored document to an empty collection and read it back."""
    location = session.new_run_folder(spark, "collection")
    store.append_documents(result_docs(spark, tables_dir), location)
    return store.read_documents(spark, location)


def attach_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed post (first delivery) with the prediction of its current
    stored document, if any."""
    posts = SF.ingest_json_posts(read_table(spark, tables_dir, "feed_lines"))
    return D.attach_scores(posts, result_docs(spark, tables_dir)).select(
        "post_id", "text", F.col("prediction").cast("int")
    )
