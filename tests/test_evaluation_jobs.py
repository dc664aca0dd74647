"""Label errors, model differences, period terms and tag sentiment against plain Python."""

from __future__ import annotations

import datetime
import math
from collections import Counter, defaultdict

import numpy as np

from sentiflow.functions import text as X
from sentiflow.functions.features import hash_features
from sentiflow.operators import corpus as C
from sentiflow.operators import sketches
from sentiflow.plans import corpus_jobs as cj
from sentiflow.plans import model_jobs as mj
from sentiflow.plans import trend_jobs as tj


def plain_margins(rows, buckets=262_144):
    """(prediction, margin) of each row by counts of the other folds."""
    found = {}
    for fold in range(5):
        others = [r for r in rows if r.row_id % 5 != fold]
        labels = sorted({r.score for r in others})
        n, tokens, counts = Counter(), Counter(), defaultdict(Counter)
        for r in others:
            n[r.score] += 1
            tokens[r.score] += sum(r.counts)
            for i, c in zip(r.indices, r.counts):
                counts[r.score][i] += c
        for r in rows:
            if r.row_id % 5 == fold and r.score in labels:
                weight = {
                    k: math.log((n[k] + 1) / (len(others) + len(labels)))
                    + sum(c * math.log((counts[k][i] + 1) / (tokens[k] + buckets)) for i, c in zip(r.indices, r.counts))
                    for k in labels
                }
                best = max(labels, key=lambda k: (weight[k], -k))
                found[(r.file_name, r.row_id)] = (best, weight[best] - weight[r.score])
    return found


def test_find_label_errors(spark, sf001, tmp_path):
    rows = hash_features(mj.training_rows(spark, sf001), "words").collect()
    want = {k: v for k, v in plain_margins(rows).items() if v[1] >= math.log(20)}
    found = mj.find_label_errors(spark, sf001, f"{tmp_path}/clean").collect()
    assert want and {(r.file_name, r.row_id) for r in found} == want.keys()
    for r in found:
        prediction, margin = want[(r.file_name, r.row_id)]
        assert r.prediction == prediction and math.isclose(r.margin, margin, rel_tol=1e-9)
    assert spark.read.parquet(f"{tmp_path}/clean").count() == len(rows) - len(found)


def test_difference_interval_matches_redrawn_rows():
    a, b, total = 40, 22, 500
    rows = np.array([1] * a + [-1] * b + [0] * (total - a - b))
    drawn = np.random.default_rng(9).choice(rows, (20_000, total)).mean(1)
    low, high = np.quantile(drawn, [0.025, 0.975])
    found = mj.difference_interval(a, b, total)
    assert np.allclose(found, (low, high), atol=2 / total)
    assert found == mj.difference_interval(a, b, total)
    assert mj.difference_interval(0, 0, 10) == (0, 0)


def test_period_terms(spark, sf001, tmp_path):
    posts = spark.read.parquet(f"{sf001}/corpus_raw.parquet").select(
        C.posted_day().alias("day"), X.clean_tokens("_c5").alias("words")
    )
    counts = defaultdict(Counter)
    for r in posts.where("day is not null").collect():
        for period, first in (("month", r.day.replace(day=1)), ("week", r.day - datetime.timedelta(r.day.weekday()))):
            counts[period, first].update(r.words or [])
    found = defaultdict(dict)
    for r in cj.period_terms(spark, sf001, f"{tmp_path}/daily").collect():
        found[r.period, r.first_day][r.term] = r.n_est
    assert found.keys() == {k for k, c in counts.items() if c}
    for key, terms in found.items():
        total = sum(counts[key].values())
        assert len(terms) <= 100
        assert {t for t, n in counts[key].items() if n > total / 100} <= terms.keys()
        assert all(counts[key][t] >= total / 1000 and abs(counts[key][t] - n) <= total / 1000 for t, n in terms.items())
    # A day that comes again replaces its summary, all others stay.
    one_day = posts.where("day = '2021-10-05'")
    before = spark.read.parquet(f"{tmp_path}/daily").groupBy("day").sum("total").collect()
    sketches.store_daily_terms(one_day, f"{tmp_path}/daily")
    assert set(spark.read.parquet(f"{tmp_path}/daily").groupBy("day").sum("total").collect()) == set(before)


def test_tag_sentiment(spark):
    day = datetime.date(2021, 12, 1)
    rows = [(day, ["#a", "#b"], 1), (day, [], 0), (day, ["#a"], 0), (None, ["#a"], 1), (None, None, 0)]
    found = tj.tag_sentiment(spark.createDataFrame(rows, "day date, tags array<string>, positive int")).collect()
    got = {r.tag: (r.n, r.n_positive, r.share_positive, round(r.expected_share, 9)) for r in found}
    assert got == {"#a": (3, 2, 2 / 3, round((1 / 3 + 1 / 3 + 1 / 2) / 3, 9)), "#b": (1, 1, 1.0, round(1 / 3, 9))}
