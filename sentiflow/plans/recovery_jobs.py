"""Loading what the fallback wrote during a store failure back into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow import session
from sentiflow import settings as S
from sentiflow.functions import text as X
from sentiflow.operators.batches import batch_ms
from sentiflow.operators.naive_bayes import NaiveBayesModel
from sentiflow.operators.scoring import score_text
from sentiflow.plans.model_jobs import fit_standard_model
from sentiflow.sources.tables import read_table

DOCUMENT = ["batch_ms", "text", "prediction", "rescored"]
_DOCUMENTS = "batch_ms long, text string, prediction int, rescored boolean"


def fallback_lines(files: DataFrame) -> DataFrame:
    """Lines of ``out-`` and ``raw-`` folders with the ``text`` they hold (null if
    a line has neither form) and, for scored lines, its ``prediction``."""
    scored, raw = batch_ms("folder", "out-"), batch_ms("folder", "raw-")
    ending = r"(?s)\A(.*)" + S.SCORE_MARKER + r"([04])\.0\z"
    fits = F.col("line").rlike(ending)
    return (
        files.where(
            F.coalesce(scored, raw).isNotNull()
            & F.col("line").isNotNull()
            & ~F.coalesce(F.col("file_name").rlike(r"\A[_.]"), F.lit(False))
        )
        .withColumn("batch_ms", F.coalesce(scored, raw))
        .withColumn("is_scored", scored.isNotNull())
        .withColumn(
            "text",
            F.when(~F.col("is_scored"), X.decode_frame("line")).when(fits, F.regexp_extract("line", ending, 1)),
        )
        .withColumn("prediction", F.when(F.col("is_scored") & fits, F.regexp_extract("line", ending, 2).cast("int")))
    )


def recovered_documents(lines: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Distinct documents and how often each is due (``n``).

    Every scored line gives one. Where a batch has more raw than scored lines of
    a text, the rest are scored now, each distinct text once.
    """
    read = lines.where(F.col("text").isNotNull())
    scored = (
        read.where("is_scored")
        .groupBy("batch_ms", "text", "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("batch_ms", "text", "prediction", F.lit(False).alias("rescored"), "n")
    )
    missing = (
        read.groupBy("batch_ms", "text")
        .agg(F.sum(F.when(F.col("is_scored"), -1).otherwise(1)).alias("n"))
        .where("n > 0")
    )
    late = score_text(missing, model).select("batch_ms", "text", "prediction", F.lit(True).alias("rescored"), "n")
    return scored.unionByName(late)


def load_documents(spark: SparkSession, due: DataFrame, store: str) -> None:
    """Append the documents that ``store`` does not hold as often as they are due,
    so loading the same folders again, or after a broken load, adds no copy."""
    if session.list_children(spark, store):
        held = spark.read.schema(_DOCUMENTS).parquet(store).groupBy(*DOCUMENT).agg(F.count(F.lit(1)).alias("held"))
        due = due.join(held, DOCUMENT, "left").withColumn("n", F.col("n") - F.coalesce("held", F.lit(0)))
    copies = due.where("n > 0").select(*DOCUMENT, F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
    copies.select(*DOCUMENT).write.mode("append").parquet(store)


def recover_batch_folders(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the raw and scored text of a store failure into ``store`` and return
    its documents; lines that cannot be read are stored apart."""
    run = session.new_run_folder(spark, "recovered")
    store = store or f"{run}/store"
    lines = fallback_lines(read_table(spark, tables_dir, "fallback_files"))
    lines.where(F.col("text").isNull()).select("folder", "file_name", "line_no", "line").write.parquet(
        f"{run}/quarantine"
    )
    load_documents(spark, recovered_documents(lines, fit_standard_model(spark, tables_dir)), store)
    return spark.read.schema(_DOCUMENTS).parquet(store)
