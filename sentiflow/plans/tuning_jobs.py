"""Jobs that choose how texts are prepared and how strongly models are smoothed."""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow import session
from sentiflow.functions import stemming
from sentiflow.functions import text as X
from sentiflow.functions.features import hash_tokens, non_null_tokens
from sentiflow.operators.corpus import posted_day
from sentiflow.operators.logistic import train_logistic
from sentiflow.operators.naive_bayes import train_naive_bayes
from sentiflow.plans.corpus_jobs import corpus_for_text_work
from sentiflow.plans.model_jobs import STANDARD_RECIPE, accuracy_of, training_rows

PREPARATIONS = ("batch", "batch_stemmed", "stream", "stream_stemmed")
FOLDS = 5
SMOOTHINGS = (0.1, 1.0, 10.0)
REGULARISATIONS = (0.001, 0.01, 0.1)


def compare_preparations(spark: SparkSession, tables_dir: str, cut: str = "2021-12-01") -> DataFrame:
    """Held-out accuracy of Naive Bayes under the batch and the streaming text
    preparation, each with and without stemming.

    Posts from the day ``cut`` on are held out; all others, also those without a
    readable time, are trained on. The prepared words are stored once, and each
    model reads only its own column.
    """
    raw = corpus_for_text_work(spark, tables_dir).where(F.col("_c0").isin(0, 4))
    run = session.new_run_folder(spark, "preparations")
    (
        raw.select(
            F.col("_c0").alias("score"),
            F.coalesce(posted_day("_c2") >= F.lit(cut).cast("date"), F.lit(False)).alias("held_out"),
            non_null_tokens(X.clean_tokens(F.col("_c5"))).alias("batch"),
            non_null_tokens(X.filter_tokens(X.split_on_spaces("_c5"))).alias("stream"),
        )
        .withColumn("batch_stemmed", stemming.stem_tokens("batch"))
        .withColumn("stream_stemmed", stemming.stem_tokens("stream"))
        .write.parquet(run)
    )
    rows = spark.read.parquet(run)
    results = None
    for name in PREPARATIONS:
        model = train_naive_bayes(rows.where(~F.col("held_out")), words_col=name)
        found = accuracy_of(model.predict(rows.where("held_out"), name)).select(F.lit(name).alias("preparation"), "*")
        results = found if results is None else results.unionByName(found)
    return results


def _hits(predicted: DataFrame, names: list[str]) -> list[int]:
    """Rows whose label each of the prediction columns ``names`` gives."""
    return list(predicted.agg(*[F.count_if(F.col(n) == F.col("score")).alias(n) for n in names]).first())


def tune_models(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Choose the smoothing of Naive Bayes and the regularisation of logistic
    regression by five-fold cross-validation on the training files.

    Each model's best setting (the smaller one of equals) is fitted again on all
    training rows and saved under ``target``. One row per setting tried.
    """
    target = target or session.new_run_folder(spark, "tuned_models")
    fold = F.coalesce(F.pmod(F.col("row_id"), F.lit(FOLDS)), F.lit(0)).alias("fold")
    rows = hash_tokens(training_rows(spark, tables_dir), "words", "features").select("score", "features", fold)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        correct = {("naive_bayes", s): 0 for s in SMOOTHINGS} | {("logistic", r): 0 for r in REGULARISATIONS}
        for k in range(FOLDS):
            fitted, held_out = rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)
            # Smoothing enters only when a model scores, so one fit serves all three.
            counts = train_naive_bayes(fitted, features_col="features")
            predicted = held_out
            for i, s in enumerate(SMOOTHINGS):
                model = replace(counts, smoothing=s)
                predicted = predicted.withColumn(f"p{i}", model.predict_vector("features"))
            for i, r in enumerate(REGULARISATIONS, len(SMOOTHINGS)):
                model = train_logistic(fitted, features_col="features", reg_param=r)
                predicted = model.predict_features(predicted, "features", f"p{i}")
            for setting, hits in zip(correct, _hits(predicted, [f"p{i}" for i in range(len(correct))])):
                correct[setting] += hits
        best = {}
        for (model, parameter), hits in correct.items():
            if model not in best or hits > correct[model, best[model]]:
                best[model] = parameter
        train_naive_bayes(
            rows, features_col="features", smoothing=best["naive_bayes"], recipe=STANDARD_RECIPE
        ).save(f"{target}/naive_bayes")
        train_logistic(
            rows, features_col="features", reg_param=best["logistic"], recipe=STANDARD_RECIPE
        ).save(f"{target}/logistic", spark)
        total = rows.count()
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(m, p, hits, total, hits / total, best[m] == p) for (m, p), hits in correct.items()],
        "model string, parameter double, correct long, total long, accuracy double, best boolean",
    )
