"""Learning day by day gives the model that is fitted at once, also if days come again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentiflow.operators.naive_bayes import train_naive_bayes
from sentiflow.plans import daily_jobs as dj
from sentiflow.schemas import RAW_CORPUS

# made-up posts: (label, day of December, text)
POSTS = [
    (4, 1, "love this great phone"), (4, 1, "great day"), (4, 2, "love it"), (0, 2, "hate this awful bus"),
    (0, 3, "awful"), (4, 3, None), (0, 3, "great bus"), (0, 3, "great bus"), (2, 3, "neutral"), (None, 3, "none"),
    (0, 4, "hate"), (4, 4, "phone"), (0, None, "no day"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (label, str(i), f"{dt.date(2021, 12, day):%a %b %d} 10:00:00 UTC 2021" if day else "unknown", "q", "h", text)
        for i, (label, day, text) in enumerate(POSTS)
    ]
    spark.createDataFrame(rows, RAW_CORPUS).write.parquet(f"{folder}/corpus_raw.parquet")
    return folder


def test_each_day_is_predicted_by_a_model_of_all_days_before(spark, tables):
    got = [tuple(r) for r in dj.retrain_daily(spark, tables).orderBy("day").collect()]
    rows = dj.labelled_days(spark.read.parquet(f"{tables}/corpus_raw.parquet")).persist()
    want = []
    for day in (2, 3, 4):
        date = dt.date(2021, 12, day)
        before, today = rows.where(F.col("day") < date), rows.where(F.col("day") == date)
        model = train_naive_bayes(before, features_col="features")
        right = today.where(model.predict_vector("features") == F.col("score")).count()
        want.append((date, before.count(), today.count(), right, right / today.count()))
    assert got == want


def test_a_day_delivered_again_changes_nothing(spark, tables, tmp_path):
    root = str(tmp_path / "models")
    first = dj.retrain_daily(spark, tables, root).collect()
    before = dj.saved_model(spark, root)
    assert dj.retrain_daily(spark, tables, root).collect() == first
    after = dj.saved_model(spark, root)
    assert after.class_rows == before.class_rows
    assert sorted(after.terms.collect()) == sorted(before.terms.collect())


def test_a_corpus_without_labelled_days_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], RAW_CORPUS).write.parquet(f"{tmp_path}/corpus_raw.parquet")
    assert dj.retrain_daily(spark, str(tmp_path)).collect() == []
