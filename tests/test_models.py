"""Feature hashing, Naive Bayes and logistic regression on the prepared corpus."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

import brute_force as B
from sentiflow import session
from sentiflow.operators.logistic import LogisticModel, train_logistic
from sentiflow.operators.naive_bayes import NaiveBayesModel, train_naive_bayes
from sentiflow.plans import model_jobs as mj


def test_buckets_match_murmur3(spark):
    hasher = HashingTF(numFeatures=262144)
    # made-up tokens covering empty, multi-byte and odd lengths
    for term in ["", "a", "ab", "abc", "abcd", "abcde", "sun", "café", "😀", "phon", "don't", "#win"]:
        assert hasher.indexOf(term) == B.bucket(term), term


def test_hash_features_laws(spark, odd):
    rows = mj.hash_features(spark, odd).collect()
    parsed = {(r.file_name, r.row_id): r for r in mj.restore_token_lists(spark, odd).collect()}
    assert len(rows) == len(parsed)
    for r in rows:
        words = parsed[(r.file_name, r.row_id)].words or []
        assert sum(r.counts) == len(words)
        assert list(r.indices) == sorted(set(r.indices))
        want = {}
        for w in words:
            want[B.bucket(w)] = want.get(B.bucket(w), 0) + 1
        assert dict(zip(r.indices, r.counts)) == want


@pytest.fixture(scope="module")
def brute_model(spark, sf01):
    rows = [(r.score, r.words) for r in mj.training_rows(spark, sf01).collect()]
    return B.BruteNaiveBayes(rows)


@pytest.fixture(scope="module")
def model(spark, sf01):
    return mj.fit_standard_model(spark, sf01)


def test_class_table_formulas(spark, model, brute_model):
    table = {r.label: r for r in model.class_table(spark).collect()}
    assert sorted(table) == brute_model.labels
    for c in brute_model.labels:
        assert table[c].n_rows == brute_model.n_rows[c]
        assert table[c].n_tokens == brute_model.tokens[c]
        assert math.isclose(table[c].log_prior, brute_model.prior[c], rel_tol=1e-12)


def test_predictions_match_formulas(spark, sf01, model, brute_model):
    scored = mj.predict_batch(spark, sf01, model).collect()
    assert scored
    for r in scored:
        if brute_model.margin(r.words) > 1e-9:
            assert r.prediction == brute_model.predict(r.words)


def test_empty_list_gets_prior_class(spark, model, brute_model):
    df = spark.createDataFrame([([],), (None,), (["zzzz-unseen-token"],)], "words array<string>")
    got = [r.prediction for r in model.predict(df, "words").collect()]
    best = max(brute_model.prior.values())
    prior_class = min(c for c in brute_model.labels if brute_model.prior[c] == best)
    assert got[0] == prior_class and got[1] == prior_class


def test_heldout_accuracy_and_both_classes(spark, sf01):
    confusion = mj.heldout_confusion(spark, sf01).collect()
    predicted = {r.prediction for r in confusion}
    assert predicted == {0, 4}
    total = sum(r.n for r in confusion)
    right = sum(r.n for r in confusion if r.score == r.prediction)
    assert right / total > 0.70
    acc = mj.accuracy(spark, sf01).first()
    assert acc.total == total and acc.correct == right


def test_save_and_load_gives_identical_predictions(spark, sf01, model):
    rows = mj.heldout_rows(spark, sf01)
    before = {(r.file_name, r.row_id): r.prediction for r in model.predict(rows).collect()}
    path = session.new_run_folder(spark, "nb-test")
    model.save(path)
    again = NaiveBayesModel.load(spark, path)
    after = {(r.file_name, r.row_id): r.prediction for r in again.predict(rows).collect()}
    assert before == after
    assert again.labels == model.labels and again.recipe == mj.STANDARD_RECIPE


def test_score_token_lists_match_formulas(spark, sf01, brute_model):
    got = {r.list_id: r for r in mj.score_token_lists(spark, sf01).collect()}
    lists = spark.read.parquet(f"{sf01}/token_lists.parquet").collect()
    assert len(got) == len(lists)
    for r in lists:
        words = r.words or []
        assert got[r.list_id].n_tokens == len(words)
        if brute_model.margin(words) > 1e-9:
            assert got[r.list_id].prediction == brute_model.predict(words)


def test_decode_labels(spark, sf01):
    got = sorted((r["index"], r["label"]) for r in mj.decode_labels(spark, sf01).collect())
    assert got == [(0.0, 0), (1.0, 4)]


def test_naive_bayes_with_skewed_labels(spark):
    # made-up rows: one label holds most rows; training is a grouped sum
    rows = [(4, ["good", "day"])] * 50 + [(0, ["bad", "day"])] * 3 + [(2, [])]
    df = spark.createDataFrame(rows, "score int, words array<string>")
    model = train_naive_bayes(df)
    brute = B.BruteNaiveBayes(rows)
    test = spark.createDataFrame([(["bad"],), (["good"],), ([],)], "words array<string>")
    got = [r.prediction for r in model.predict(test).collect()]
    assert got == [brute.predict(["bad"]), brute.predict(["good"]), brute.predict([])]


def test_logistic_accuracy_and_reload(spark, sf01):
    rows = mj.training_rows(spark, sf01)
    model = train_logistic(rows)
    path = session.new_run_folder(spark, "lr-test")
    model.save(path, spark)
    again = LogisticModel.load(spark, path)
    a = {(r.file_name, r.row_id): r.prediction for r in model.predict(rows).collect()}
    b = {(r.file_name, r.row_id): r.prediction for r in again.predict(rows).collect()}
    assert a == b
    train_acc = sum(1 for r in rows.collect() if a[(r.file_name, r.row_id)] == r.score) / len(a)
    assert train_acc > 0.70
    per_label = mj.train_logistic_job(spark, sf01).collect()
    assert sorted(r.label for r in per_label) == [0, 4]


def test_compare_models(spark, sf01):
    got = {r.model: r for r in mj.compare_models(spark, sf01).collect()}
    assert set(got) == {"naive_bayes", "logistic"}
    for r in got.values():
        assert r.accuracy > 0.70 and r.correct <= r.total
    assert got["naive_bayes"].total == mj.heldout_rows(spark, sf01).count()


def test_scoring_plan_has_no_shuffle(spark, sf01, model):
    scored = model.predict(mj.heldout_rows(spark, sf01))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert scored.where(F.col("prediction").isNull()).count() == 0


def test_client_sentiment(spark, sf01, model):
    from sentiflow.operators.scoring import score_text
    from sentiflow.sources.feed import accepted_posts

    feed = spark.read.parquet(f"{sf01}/feed_lines.parquet")
    scored = score_text(accepted_posts(feed), model).collect()
    want = {}
    for r in scored:
        n, pos = want.get(r.client, (0, 0))
        want[r.client] = (n + 1, pos + (r.prediction == 4))
    got = {r.client: (r.n_posts, r.n_positive) for r in mj.client_sentiment(spark, sf01).collect()}
    assert got == want


def test_corpus_model_fit(spark, sf01):
    rows = {r.model: r for r in mj.corpus_model_fit(spark, sf01).collect()}
    labelled = spark.read.parquet(f"{sf01}/corpus_raw.parquet").where("_c0 IN (0, 4)").count()
    assert set(rows) == {"naive_bayes", "logistic"}
    for r in rows.values():
        assert r.n_train == labelled and r.accuracy > 0.7


def test_gradient_tree_depth():
    from sentiflow.operators.logistic import tree_depth

    assert [tree_depth(n) for n in (1, 4096, 4097, 262144, 262145)] == [2, 2, 3, 3, 4]
