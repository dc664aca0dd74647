"""A Naive Bayes model that is tested on each new day of posts and then learns it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow import session
from sentiflow import settings as S
from sentiflow.functions import text as X
from sentiflow.functions.features import hash_tokens, non_null_tokens, sparse_parts
from sentiflow.operators import corpus as C
from sentiflow.operators.naive_bayes import NaiveBayesModel
from sentiflow.sources.tables import read_spread

_REPORT = "day date, n_train long, total long, correct long, accuracy double"


def labelled_days(corpus: DataFrame) -> DataFrame:
    """``day``, ``score``, ``n_tokens``, hashed ``features`` and their non-zero ``parts``
    of the negative and positive corpus rows whose posting day is known."""
    rows = corpus.where(F.col("_c0").isin(S.NEGATIVE, S.POSITIVE)).select(
        C.posted_day("_c2").alias("day"),
        F.col("_c0").alias("score"),
        non_null_tokens(X.tokenize(X.clean_text("_c5"))).alias("words"),
    )
    hashed = hash_tokens(rows.where(F.col("day").isNotNull()), "words", "features")
    return hashed.select(
        "day", "score", F.size("words").alias("n_tokens"), "features", sparse_parts("features").alias("parts")
    )


def saved_model(spark: SparkSession, root: str) -> NaiveBayesModel | None:
    """The model after the last day learned; a save that broke off does not count."""
    for name in reversed(session.list_children(spark, root)):
        if "_SUCCESS" in session.list_children(spark, f"{root}/{name}/settings"):
            return NaiveBayesModel.load(spark, f"{root}/{name}")
    return None


def learn_day(model: NaiveBayesModel | None, rows: DataFrame, day: dt.date, root: str) -> NaiveBayesModel:
    """Test the saved model (none before the first day) on the rows of one day, let
    it learn them, and save it with the outcome under ``root``.

    Counts are added to the stored ones, so the model equals one fitted at once on
    all days, and only this day's rows are read. A day that the model has learned
    before changes nothing.
    """
    days = model.recipe["days"] if model else []
    if day.isoformat() in [d[0] for d in days]:
        return model
    predicted = model.predict_vector("features") if model else F.lit(None).cast("int")
    per_label = (
        rows.select("score", "n_tokens", (predicted == F.col("score")).alias("right"))
        .groupBy("score")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("tokens"), F.count_if("right").alias("right"))
        .collect()
    )
    totals = {label: (n, tokens) for label, n, tokens in (model.class_rows if model else [])}
    n_train = sum(n for n, _ in totals.values())
    for r in per_label:
        n, tokens = totals.get(r.score, (0, 0.0))
        totals[r.score] = (n + r.n, tokens + float(r.tokens))
    terms = (
        rows.select(F.col("score").alias("label"), F.explode(F.arrays_zip("parts.indices", "parts.counts")).alias("t"))
        .select("label", F.col("t.indices").alias("bucket"), F.col("t.counts").alias("count"))
    )
    if model:
        terms = terms.unionByName(model.terms)
    outcome = [day.isoformat(), n_train, sum(r.n for r in per_label), sum(r.right for r in per_label)]
    learned = NaiveBayesModel(
        labels=sorted(totals),
        class_rows=[(label, *totals[label]) for label in sorted(totals)],
        terms=terms.groupBy("label", "bucket").agg(F.sum("count").alias("count")),
        recipe={"text": "clean_text", "tokens": "whitespace", "stem": False, "days": [*days, outcome]},
    )
    learned.save(f"{root}/{day.isoformat()}")
    return learned


def retrain_daily(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Accuracy on each day of the corpus of the model that learned all days before it.

    With ``root``, a folder of saved models, the job goes on after the last day
    that was learned there.
    """
    run = session.new_run_folder(spark, "retrain_daily")
    root = root or f"{run}/models"
    # Days are split or joined into files of a useful size, whatever their rows.
    rows = labelled_days(read_spread(spark, tables_dir, "corpus_raw")).hint("rebalance", "day")
    rows.write.partitionBy("day").parquet(f"{run}/days")
    outcomes = []
    if [name for name in session.list_children(spark, f"{run}/days") if name.startswith("day=")]:
        stored = spark.read.parquet(f"{run}/days")
        model = saved_model(spark, root)
        for r in stored.select("day").distinct().orderBy("day").collect():
            model = learn_day(model, stored.where(F.col("day") == r.day), r.day, root)
        outcomes = model.recipe["days"]
    report = [(dt.date.fromisoformat(d), n, total, right, right / total) for d, n, total, right in outcomes[1:]]
    return spark.createDataFrame(report, _REPORT)
