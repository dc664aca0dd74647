"""Feed history, recovery after a store failure, merging and text scoring, on
small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sentiflow.functions.text import hashtags
from sentiflow.operators.naive_bayes import train_naive_bayes
from sentiflow.plans import recovery_jobs as rj
from sentiflow.plans import trend_jobs as tj
from sentiflow.plans import tuning_jobs as uj
from sentiflow.schemas import BATCH_FILES
from sentiflow.sources import feed as SF
from sentiflow.streaming import live


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rows = [(4, ["love", "great"])] * 5 + [(0, ["hate", "awful"])] * 6
    fitted = train_naive_bayes(spark.createDataFrame(rows, "score int, words array<string>"))
    fitted.save(str(tmp_path_factory.mktemp("model") / "nb"))
    return fitted


def test_trending_tags_equal_plain_counts(spark, odd):
    posts = SF.ingest_json_posts(tj.feed_history(spark, odd)).where("created_at is not null")
    per_day, per_tag = Counter(), Counter()
    for r in posts.select(tj.utc_day("created_at").alias("day"), hashtags("text").alias("tags")).collect():
        per_day[r.day] += 1
        per_tag.update((r.day, t) for t in set(r.tags))
    want = set()
    for day, n in per_day.items():
        week = [day - dt.timedelta(days=k) for k in range(1, 8)]
        m = sum(per_day[d] for d in week)
        if not m:
            continue
        rises = []
        for tag in {t for d, t in per_tag if d == day}:
            before = sum(per_tag[d, tag] for d in week)
            rise = Fraction(per_tag[day, tag], n) - Fraction(before, m)
            if rise > 0:
                rises.append((-rise, tag, per_tag[day, tag], before))
        want |= {(day, i, *r[1:]) for i, r in enumerate(sorted(rises)[:10], 1)}
    got = tj.trending_tags(spark, odd).collect()
    assert {(r.day, r.rank, r.tag, r.n_posts, r.n_before) for r in got} == want and len(got) == len(want) > 0


def test_utc_day_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        row = spark.range(1).select(tj.utc_day(F.timestamp_micros(F.lit(-1))).alias("day")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.day == dt.date(1969, 12, 31)


def test_recovery_loads_each_document_once(spark, model, tmp_path):
    frame, mark = "0|~|0|~|0|~|0|~|0|~|", "  SENTIMENT SCORE: "
    rows = [
        ("out-1", "part-0", 0, f"love{mark}0.0"),  # keeps its stored label
        ("raw-1", "part-0", 0, frame + "love"),
        ("raw-1", "part-0", 1, frame + "love"),
        ("raw-1", "part-0", 2, frame + "love"),
        ("raw-2", "part-0", 0, frame + "hate\nthis"),
        ("out-2", "part-0", 0, f"great{mark}4.0"),
        ("out-2", "part-0", 1, f"great{mark}2.0"),
        ("out-2", "part-0", 2, None),
        ("raw-2", "_SUCCESS", 0, frame + "love"),
        ("other-2", "part-0", 0, frame + "love"),
        ("raw-2", "part-0", 1, "not framed"),
    ]
    lines = rj.fallback_lines(spark.createDataFrame(rows, BATCH_FILES))
    assert {r.line for r in lines.where("text is null").collect()} == {f"great{mark}2.0", "not framed"}
    store = str(tmp_path / "store")
    for _ in range(2):
        rj.load_documents(spark, rj.recovered_documents(lines, model), store)
        assert Counter(map(tuple, spark.read.parquet(store).select(*rj.DOCUMENT).collect())) == {
            (1, "love", 0, False): 1, (1, "love", 4, True): 2,
            (2, "hate\nthis", 0, True): 1, (2, "great", 4, False): 1,
        }


def test_line_ids_do_not_depend_on_order_or_partitions(spark):
    lines = spark.createDataFrame([("a",), ("",), ("b",), ("",), (None,), ("",)], "value string")
    one = live.numbered_lines(lines, 3).collect()
    other = live.numbered_lines(lines.orderBy(F.desc("value")).repartition(5), 3).collect()
    assert set(map(tuple, one)) == set(map(tuple, other)) and sum(r.n for r in one) == 6
    ids = [(r.group, r.first + i) for r in one for i in range(r.n)]
    assert len(set(ids)) == 6


def test_drift_and_preparations_cover_all_rows(spark, sf001):
    drift = tj.prediction_drift(spark, sf001).collect()
    assert sum(r.n for r in drift) == SF.accepted_posts(tj.feed_history(spark, sf001)).count()
    assert all(abs(r.n_positive / r.n - r.training_share - r.drift) < 1e-12 for r in drift)
    found = uj.compare_preparations(spark, sf001).collect()
    assert [r.preparation for r in found] == list(uj.PREPARATIONS) and len({r.total for r in found}) == 1
