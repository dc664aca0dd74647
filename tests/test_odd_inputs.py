"""Inputs that the stored tables do not contain. All are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from sentiflow.functions import text as X
from sentiflow.operators.corpus import posted_day
from sentiflow.operators.naive_bayes import label_list
from sentiflow.sinks import documents as store
from sentiflow.sinks.files import read_batch_text, write_batch_text, write_csv
from sentiflow.schemas import RAW_CORPUS, RESULT_DOC
from sentiflow.sources.csv import read_raw_csv
from sentiflow.sources.feed import validate_feed_lines

POST = '{"text":"hi","source":"<a>Chatter</a>","place":{"country_code":"US"}}'


@pytest.mark.parametrize("join", ["{0} {0}", "{0},{0}", "{0}}}", "{0}],[{0}", "[{0}]", "null", "{0},", "1"])
def test_a_line_must_hold_one_object(spark, join):
    line = join.format(POST)
    rows = [(1, None, line), (2, None, f"  {POST} ")]
    made = spark.createDataFrame(rows, "line_id long, received_at timestamp, line string")
    reasons = {r.line_id: r.reason for r in validate_feed_lines(made).collect()}
    assert reasons == {1: "malformed", 2: None}


def test_carriage_returns_stay_in_text(spark, tmp_path):
    texts = ["a\rb", "a\r\nb", "\r", "plain"]
    rows = [(0, str(i), None, None, None, t) for i, t in enumerate(texts)]
    write_csv(spark.createDataFrame(rows, RAW_CORPUS), str(tmp_path / "csv"))
    assert {r._c1: r._c5 for r in read_raw_csv(spark, str(tmp_path / "csv")).collect()} == {
        str(i): t for i, t in enumerate(texts)
    }
    lines = spark.createDataFrame([("a\rb",), ("c",)], "value string")
    write_batch_text(lines, str(tmp_path / "text"), 0)
    assert sorted(r.value for r in read_batch_text(spark, str(tmp_path / "text")).collect()) == ["a\rb", "c"]


def test_only_printed_lists_of_strings_are_restored(spark):
    cases = {
        "['a'] x": None, "[1, 2]": None, "'a'": None, "['a', \"it's\", '']": ["a", "it's", ""],
        "[]": [], "['a]', ',']": ["a]", ","], "": None,
    }
    made = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.w for r in made.select("t", X.restore_token_list("t").alias("w")).collect()} == cases


def test_posting_days_are_utc(spark):
    cases = {
        "Mon Apr 06 22:19:45 PDT 2009": dt.date(2009, 4, 7), "Thu Dec 09 06:50:13 UTC 2021": dt.date(2021, 12, 9),
        "Xxx Dec 09 06:50:13 UTC 2021": None, "2021-12-09": None,
    }
    made = spark.createDataFrame([(k,) for k in cases], "_c2 string")
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = {r._c2: r.day for r in made.select("_c2", posted_day().alias("day")).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == cases


def test_many_labels(spark):
    assert label_list(spark.range(40).selectExpr("id as score")) == list(range(40))


def test_a_later_version_of_a_document_replaces_it(spark, tmp_path):
    def docs(text, hour):
        row = (1, 7, text, (["a"], 4), dt.datetime(2021, 12, 20, hour))
        return spark.createDataFrame([row], RESULT_DOC)

    target = str(tmp_path / "docs")
    for text, hour in (("old", 1), ("new", 5), ("older", 0)):
        store.merge_documents(spark, target, docs(text, hour))
    assert [r.original for r in store.current_view(spark, target).collect()] == ["new"]
