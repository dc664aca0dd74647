"""Jobs that train, evaluate and apply the classifiers on the prepared corpus.

The prepared corpus (``prepared_rows``) holds printed token lists from
``train_*`` files (labels 0/4) and ``test_*`` files (0/2/4). Training uses the
train files with a known label; evaluation uses the test files without neutral
or unlabelled rows. Models are saved with their label list and preprocessing
settings so scoring jobs load them instead of retraining.
"""

from __future__ import annotations

import json
import logging
import math
import time

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow import session
from sentiflow.functions import text as X
from sentiflow.functions.arrays import explode_rows
from sentiflow.functions.features import hash_features as hash_feature_arrays
from sentiflow.functions.features import hash_tokens, non_null_tokens
from sentiflow.operators import corpus as C
from sentiflow.operators.logistic import LogisticModel, train_logistic
from sentiflow.operators.naive_bayes import NaiveBayesModel, label_list, train_naive_bayes
from sentiflow.operators.scoring import score_text
from sentiflow.plans.feed_jobs import feed_lines
from sentiflow.sources.feed import accepted_posts
from sentiflow.sources.tables import read_table

log = logging.getLogger(__name__)

# Preprocessing applied to raw text before scoring with the standard model:
# clean the text, then split it on whitespace (no stemming).
STANDARD_RECIPE = {"text": "clean_text", "tokens": "whitespace", "stem": False}


def prepared_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared corpus rows as stored.

    Training passes carry dense per-bucket arrays per partition, so the stored
    partitioning is kept rather than spread further.
    """
    return read_table(spark, tables_dir, "prepared_rows")


# -- prepared corpus rows -------------------------------------------------------

DROP_NEUTRAL_SQL = """
SELECT file_name, row_id, score, words FROM prepared_rows
WHERE file_name LIKE 'test\\_%' ESCAPE '\\' AND score IS NOT NULL AND score <> 2
"""


def test_file_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("file_name").startswith("test_"))


def train_file_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("file_name").startswith("train_"))


def drop_neutral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out test rows without neutral or unlabelled rows (words as printed)."""
    rows = test_file_rows(prepared_table(spark, tables_dir))
    return C.drop_neutral(rows).select("file_name", "row_id", "score", "words")


def restore_token_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with the printed token list parsed into an array."""
    df = prepared_table(spark, tables_dir)
    return df.select("file_name", "row_id", "score", X.restore_token_list("words").alias("words"))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train-file rows with a label; null lists count as empty."""
    df = train_file_rows(prepared_table(spark, tables_dir)).where(F.col("score").isNotNull())
    return df.select(
        "file_name", "row_id", "score", non_null_tokens(X.restore_token_list("words")).alias("words")
    )


def heldout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-file rows labelled 0 or 4 (neutral and unlabelled removed)."""
    df = C.drop_neutral(test_file_rows(prepared_table(spark, tables_dir)))
    return df.select(
        "file_name", "row_id", "score", non_null_tokens(X.restore_token_list("words")).alias("words")
    )


def hash_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts (bucket indices and counts) of every prepared row."""
    df = prepared_table(spark, tables_dir).select(
        "file_name", "row_id", "score", X.restore_token_list("words").alias("words")
    )
    return hash_feature_arrays(df, "words")


# -- models ---------------------------------------------------------------------


def fit_standard_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> NaiveBayesModel:
    """Train the standard Naive Bayes model on the train files and save it."""
    path = path or session.new_run_folder(spark, "naive_bayes")
    model = train_naive_bayes(training_rows(spark, tables_dir), recipe=STANDARD_RECIPE)
    model.save(path)
    return NaiveBayesModel.load(spark, path)


def train_naive_bayes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save Naive Bayes; one row per class with its totals and prior."""
    model = fit_standard_model(spark, tables_dir)
    return model.class_table(spark)


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How class indexes map back to labels for the standard model."""
    labels = label_list(train_file_rows(prepared_table(spark, tables_dir)), "score")
    return spark.createDataFrame(
        [(float(i), label) for i, label in enumerate(labels)], "index double, label int"
    )


DECODE_LABELS_SQL = """
SELECT (row_number() OVER (ORDER BY score) - 1)::DOUBLE AS index, score AS label
FROM (SELECT DISTINCT score FROM prepared_rows
      WHERE file_name LIKE 'train\\_%' ESCAPE '\\' AND score IS NOT NULL)
"""


def predict_batch(spark: SparkSession, tables_dir: str, model: NaiveBayesModel | None = None) -> DataFrame:
    """Predicted label of every held-out test row with the standard model."""
    model = model or fit_standard_model(spark, tables_dir)
    rows = heldout_rows(spark, tables_dir)
    return model.predict(rows, "words").select("file_name", "row_id", "words", "score", "prediction")


def heldout_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows per (true label, predicted label)."""
    return (
        predict_batch(spark, tables_dir)
        .groupBy("score", "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def accuracy_of(predictions: DataFrame, label_col: str = "score", prediction_col: str = "prediction") -> DataFrame:
    """One row: correct predictions, total rows and their ratio (null if none)."""
    return predictions.agg(
        F.count_if(F.col(prediction_col) == F.col(label_col)).cast("long").alias("correct"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total")))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the standard Naive Bayes model."""
    return accuracy_of(predict_batch(spark, tables_dir))


def train_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save logistic regression; per-label training accuracy."""
    rows = training_rows(spark, tables_dir)
    model = train_logistic(rows, recipe=STANDARD_RECIPE)
    path = session.new_run_folder(spark, "logistic")
    model.save(path, spark)
    reloaded = LogisticModel.load(spark, path)
    scored = reloaded.predict(rows, "words")
    return scored.groupBy(F.col("score").alias("label")).agg(
        F.avg((F.col("prediction") == F.col("score")).cast("double")).alias("train_accuracy")
    )


def _fit_both(spark: SparkSession, train: DataFrame, run: str) -> tuple[NaiveBayesModel, LogisticModel]:
    """Fit both models on hashed training rows and save them under ``run``; training
    times are logged and stored next to them."""
    timings = {}
    start = time.perf_counter()
    nb = train_naive_bayes(train, features_col="features", recipe=STANDARD_RECIPE)
    nb.save(f"{run}/naive_bayes")
    timings["naive_bayes_seconds"] = time.perf_counter() - start
    start = time.perf_counter()
    lr = train_logistic(train, features_col="features", recipe=STANDARD_RECIPE)
    lr.save(f"{run}/logistic", spark)
    timings["logistic_seconds"] = time.perf_counter() - start
    log.info("training times: %s", timings)
    session.write_json_settings(spark, f"{run}/timings", json.dumps(timings))
    return nb, lr


def _judged_by_both(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Held-out rows and whether each model predicts them right: ``nb``, ``lr``."""
    train = hash_tokens(training_rows(spark, tables_dir), "words", "features").select("score", "features")
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nb, lr = _fit_both(spark, train, run)
    finally:
        train.unpersist()
    test = hash_tokens(heldout_rows(spark, tables_dir), "words", "features").select("score", "features")
    scored = lr.predict_features(test, "features").withColumn("by_nb", nb.predict_vector("features"))
    return scored.select((F.col("by_nb") == F.col("score")).alias("nb"), (F.col("prediction") == F.col("score")).alias("lr"))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit both models on one persisted feature table and compare held-out
    accuracy; both models are saved, and training times are logged and stored
    next to them rather than returned."""
    judged = _judged_by_both(spark, tables_dir, session.new_run_folder(spark, "compare_models"))
    found = judged.agg(
        F.count_if("nb").alias("naive_bayes"), F.count_if("lr").alias("logistic"), F.count(F.lit(1)).alias("total")
    ).first()
    rows = [
        (name, found[name], found.total, found[name] / found.total if found.total else None)
        for name in ("naive_bayes", "logistic")
    ]
    return spark.createDataFrame(rows, "model string, correct long, total long, accuracy double")


# How many test sets are drawn to see how far chance moves a difference.
DRAWS = 200_000


def difference_interval(first_only: int, second_only: int, total: int) -> tuple[float, float]:
    """The middle 95% of (first_only - second_only) / total over test sets of the same
    size drawn with replacement. Of a drawn row only matters which model alone is
    right, so the draws follow from the three counts; the same counts give the same
    interval."""
    shares = np.array([first_only, second_only, total - first_only - second_only]) / total
    drawn = np.random.default_rng(0).multinomial(total, shares, DRAWS)
    low, high = np.quantile((drawn[:, 0] - drawn[:, 1]) / total, [0.025, 0.975])
    return float(low), float(high)


def model_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the difference in held-out accuracy between both models is real: its
    95% interval over redrawn test sets, and whether that leaves out zero."""
    judged = _judged_by_both(spark, tables_dir, session.new_run_folder(spark, "model_difference"))
    total, nb, lr = judged.agg(
        F.count(F.lit(1)), F.count_if(F.col("nb") & ~F.col("lr")), F.count_if(F.col("lr") & ~F.col("nb"))
    ).first()
    low, high = difference_interval(nb, lr, total) if total else (None, None)
    row = (total, nb, lr, (nb - lr) / total if total else None, low, high, (low > 0 or high < 0) if total else None)
    return spark.createDataFrame(
        [row],
        "total long, naive_bayes_only long, logistic_only long, difference double, "
        "lower double, upper double, is_real boolean",
    )


# Training rows are judged by models fitted without their fold.
FOLDS = 5
# A label is contradicted when another one is so many times as likely.
CONTRADICTED = 20


def find_label_errors(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Training rows whose label the other folds clearly contradict, with the label
    they suggest and by how much (``margin``, natural logarithm). The training rows
    without them are stored at ``target``. A row whose label does not occur in the
    other folds cannot be judged and stays."""
    run = session.new_run_folder(spark, "label_errors")
    rows = hash_tokens(training_rows(spark, tables_dir), "words", "features")
    rows = rows.withColumn("fold", F.pmod("row_id", F.lit(FOLDS))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for fold in range(FOLDS):
            others, held = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
            if others.take(1):
                model = train_naive_bayes(others, features_col="features")
                labels = F.array(*map(F.lit, model.labels))
                held = held.withColumn("weights", model.label_weights("features"))
                best = F.array_max("weights")
                own = F.try_element_at("weights", F.nullif(F.array_position(labels, F.col("score")), F.lit(0)).cast("int"))
                held = held.withColumn("prediction", labels[(F.array_position("weights", best) - 1).cast("int")])
                held = held.withColumn("margin", best - own)
            else:
                held = held.selectExpr("*", "int(null) as prediction", "double(null) as margin")
            columns = ("file_name", "row_id", "score", "words", "prediction", "margin")
            held.select(*columns).write.parquet(f"{run}/judged/fold={fold}")
    finally:
        rows.unpersist()
    judged = spark.read.parquet(f"{run}/judged")
    contradicted = F.coalesce(F.col("margin") >= math.log(CONTRADICTED), F.lit(False))
    judged.where(~contradicted).select("file_name", "row_id", "score", "words").write.parquet(target or f"{run}/clean")
    return judged.where(contradicted).select("file_name", "row_id", "score", "prediction", "margin")


def score_token_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score unlabelled token lists (used as given) with the standard model."""
    model = fit_standard_model(spark, tables_dir)
    lists = read_table(spark, tables_dir, "token_lists")
    scored = model.predict(lists.withColumn("words", non_null_tokens("words")), "words")
    return scored.select(
        "list_id", F.size("words").cast("int").alias("n_tokens"), "prediction"
    )


TERM_POLARITY_SQL = """
WITH rows AS (
  SELECT score,
         list_transform(regexp_extract_all(words, '''[^'']*''|"[^"]*"'), lambda t: t[2:-2]) AS w
  FROM prepared_rows
  WHERE file_name LIKE 'train\\_%' ESCAPE '\\' AND score IN (0, 4)),
terms AS (SELECT score, unnest(w) AS term FROM rows),
per AS (SELECT term, count_if(score = 4)::BIGINT AS n_pos, count_if(score = 0)::BIGINT AS n_neg
        FROM terms GROUP BY term),
tot AS (SELECT sum(n_pos) AS tp, sum(n_neg) AS tn, count(*) AS v FROM per)
SELECT term, n_pos, n_neg,
       ln((n_pos + 1) / (tp + v)) - ln((n_neg + 1) / (tn + v)) AS log_odds
FROM per, tot
"""


def term_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term of the training files: occurrences in positive and negative
    posts and the smoothed log-odds ln((n_pos+1)/(T_pos+V)) - ln((n_neg+1)/(T_neg+V)),
    with T the class token totals and V the number of distinct terms; the
    readable counterpart of the hashed Naive Bayes model."""
    rows = training_rows(spark, tables_dir).where(F.col("score").isin(0, 4))
    per = (
        explode_rows(rows, F.col("words"), "term", ("score",))
        .groupBy("term")
        .agg(
            F.count_if(F.col("score") == 4).cast("long").alias("n_pos"),
            F.count_if(F.col("score") == 0).cast("long").alias("n_neg"),
        )
    )
    # Stored, so that the terms are counted once for the totals and the result.
    run = session.new_run_folder(spark, "term_counts")
    per.write.parquet(run)
    per = spark.read.parquet(run)
    totals = per.agg(
        F.sum("n_pos").alias("tp"), F.sum("n_neg").alias("tn"), F.count(F.lit(1)).alias("v")
    ).first()
    tp, tn, v = (totals.tp or 0), (totals.tn or 0), totals.v
    return per.select(
        "term",
        "n_pos",
        "n_neg",
        (
            F.log((F.col("n_pos") + 1) / F.lit(float(tp + v)))
            - F.log((F.col("n_neg") + 1) / F.lit(float(tn + v)))
        ).alias("log_odds"),
    )


def client_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client application: accepted feed posts scored with the standard
    model, how many were predicted positive, and that share."""
    model = fit_standard_model(spark, tables_dir)
    scored = score_text(accepted_posts(feed_lines(spark, tables_dir)), model)
    return scored.groupBy("client").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("prediction") == 4).cast("long").alias("n_positive"),
    ).withColumn("share_positive", F.col("n_positive") / F.col("n_posts"))


def corpus_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit both classifiers end to end from the raw corpus.

    The raw labelled corpus is cleaned, tokenized and stemmed, its negative
    and positive rows hashed once into a persisted feature table, and Naive
    Bayes and logistic regression fitted on it and saved. One row per model:
    training rows, correct training predictions and training accuracy.
    """
    from sentiflow.plans.corpus_jobs import corpus_for_text_work, prepared_rows

    run = session.new_run_folder(spark, "corpus_models")
    rows = prepared_rows(corpus_for_text_work(spark, tables_dir)).where(F.col("score").isin(0, 4))
    feats = hash_tokens(rows, "words", "features").select("score", "features")
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nb = train_naive_bayes(feats, features_col="features", recipe=STANDARD_RECIPE | {"stem": True})
        nb.save(f"{run}/naive_bayes")
        lr = train_logistic(feats, features_col="features", recipe=STANDARD_RECIPE | {"stem": True})
        lr.save(f"{run}/logistic", spark)
        results = (
            accuracy_of(feats.withColumn("prediction", nb.predict_vector("features")))
            .select(F.lit("naive_bayes").alias("model"), "*")
            .unionByName(
                accuracy_of(lr.predict_features(feats, "features")).select(F.lit("logistic").alias("model"), "*")
            )
            .collect()
        )
    finally:
        feats.unpersist()
    return spark.createDataFrame(
        [(r.model, r.total, r.correct, r.accuracy) for r in results],
        "model string, n_train long, correct long, accuracy double",
    )
