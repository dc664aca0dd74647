"""Text cleaning, tokenising and framing against plain-Python rules."""

from __future__ import annotations

import pytest

import brute_force as B
from sentiflow.functions import text as X
from sentiflow.plans import corpus_jobs as cj

# made-up post texts with the cleaned text each must give
CASES = [
    ("I LOVE my phone!", "love phone"),
    ("go http://t.co/abc now is fun", "go now fun"),
    ("http://t.co/abc hi", "hi"),
    ("see https://t.co/x", "see"),
    ("www.example.com good day", "good day"),
    ("awww that hurt me", "awww that hurt me"),
    ("@john_doe hi", "hi"),
    ("love it, really", "love it really"),
    ("good - 2 go", "good   go"),
    ("don't b4 #Win", "dont b win"),
    ("so so café…", "so so café…"),
    ("the a an", ""),
    ("HTTPS://EXAMPLE.COM/X ok", "ok"),
    ("mail me@home.com now", "mail mecom now"),
    ("  tabs\tand　wide  ", "tabs wide"),
    (None, None),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", X.clean_text("t").alias("c")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]


def test_tokenize_drops_empty_tokens(spark):
    df = spark.createDataFrame([("good   go",), ("",), ("   ",), (None,), ("A b\tC",)], "t string")
    got = [r.w for r in df.select(X.tokenize("t").alias("w")).collect()]
    assert got == [["good", "go"], [], [], None, ["a", "b", "c"]]


@pytest.mark.parametrize(
    "job,rule",
    [
        (cj.strip_urls, B.strip_urls),
        (cj.strip_mentions, B.strip_mentions),
        (cj.lowercase, B.lowercase),
        (cj.drop_stopwords, B.drop_stopwords),
        (cj.strip_punctuation, B.strip_punctuation),
        (cj.strip_digits, B.strip_digits),
    ],
)
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_cleaning_steps_match_rules(spark, request, job, rule, which):
    tables = request.getfixturevalue(which)
    raw = cj.raw_corpus(spark, tables).select("_c1", "_c5").toPandas()
    got = job(spark, tables).toPandas()
    assert len(got) == len(raw)
    want = sorted((str(a), str(rule(b))) for a, b in zip(raw["_c1"], raw["_c5"].where(raw["_c5"].notna(), None)))
    have = sorted((str(a), str(b)) for a, b in zip(got["post_ref"], got["text"].where(got["text"].notna(), None)))
    assert have == want


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_clean_text_and_tokenize_whole_corpus(spark, request, which):
    tables = request.getfixturevalue(which)
    raw = cj.raw_corpus(spark, tables).select("_c0", "_c5").collect()
    cleaned = cj.clean_text(spark, tables).collect()
    tokens = cj.tokenize(spark, tables).collect()
    want_clean = sorted(repr((r._c0, B.clean_text(r._c5))) for r in raw)
    assert sorted(repr((r.score, r.tweet)) for r in cleaned) == want_clean
    want_tokens = sorted(repr((r._c0, B.tokenize(B.clean_text(r._c5)))) for r in raw)
    assert sorted(repr((r.score, r.words)) for r in tokens) == want_tokens


def test_frame_round_trip_and_decoding(spark):
    rows = [("love my iphone",), ("a|~|b",), ("",)]
    df = spark.createDataFrame(rows, "t string")
    back = df.select(X.decode_frame(X.encode_frame("t")).alias("t")).collect()
    assert [r.t for r in back] == [r[0] for r in rows]
    values = spark.createDataFrame(
        [("0|~|0|~|0|~|0|~|0|~|x|~|y",), ("0|~|0|~|x",), ("",), (None,)], "v string"
    )
    got = values.select(X.decode_frame("v").alias("t"), X.is_framed("v").alias("f")).collect()
    assert [(r.t, r.f) for r in got] == [("x|~|y", True), (None, False), (None, False), (None, False)]


def test_frame_lines_match_rules(spark, odd):
    from sentiflow.plans import feed_jobs as fj

    got = {r.line_id: (r.framed, r.text) for r in fj.frame_lines(spark, odd).collect()}
    relay = spark.read.parquet(f"{odd}/relay_lines.parquet").collect()
    for r in relay:
        text = B.decode_frame(r.value)
        assert got[r.line_id] == (text is not None, text)


def test_filter_tokens_rules(spark, odd):
    from sentiflow.plans import feed_jobs as fj

    got = {r.line_id: r.words for r in fj.filter_tokens(spark, odd).collect()}
    relay = spark.read.parquet(f"{odd}/relay_lines.parquet").collect()
    want = {r.line_id: B.filter_tokens(B.decode_frame(r.value)) for r in relay if B.decode_frame(r.value) is not None}
    assert got == want


def test_filter_tokens_cases(spark):
    # made-up streamed words covering every drop rule
    words = ["HTTPS://x", "wwwow", "@a_b", "The", "!", "()", "12", "", "I", "you", "!!", ":)", "3.5", "b4", "good!", "Running", "١٢"]
    df = spark.createDataFrame([(words,)], "w array<string>")
    got = df.select(X.filter_tokens("w").alias("k")).first().k
    assert got == ["i", "you", "!!", ":)", "3.5", "b4", "good!", "running"]


def test_restore_token_list(spark, odd):
    df = spark.createDataFrame(
        [("['love', \"don't\", '']",), ("[]",), (None,), ("['a\\\\b', 'c\\'d']",), ("not a list",)], "w string"
    )
    got = [r.x for r in df.select(X.restore_token_list("w").alias("x")).collect()]
    assert got == [["love", "don't", ""], [], None, ["a\\b", "c'd"], None]
    prepared = spark.read.parquet(f"{odd}/prepared_rows.parquet").select("words", X.restore_token_list("words").alias("x"))
    for r in prepared.collect():
        assert r.x == B.parse_printed_list(r.words)


def test_extract_client_cases(spark):
    # made-up HTML source fields
    sources = [
        '<a href="https://x.example" rel="nofollow">Chatter for iPhone</a>',
        '<a href="https://x.example">Old Client</a> via <A HREF="y">Natter Lite</A>',
        '<a href="z">Chatter Web App &amp; <b>Co</b></a>',
        "no anchor here",
        None,
    ]
    df = spark.createDataFrame([(s,) for s in sources], "s string")
    got = [r.c for r in df.select(X.extract_client("s").alias("c")).collect()]
    assert got == ["Chatter for iPhone", "Natter Lite", "Chatter Web App & Co", None, None]
    # made-up sources with entities a decoder may reject; they must not fail the job
    odd_sources = ['<a>it&apos;s</a>', '<a>bad &#x110000; ref</a>', '<a>&copy; A&amp;B</a>']
    df = spark.createDataFrame([(s,) for s in odd_sources], "s string")
    got = [r.c for r in df.select(X.extract_client("s").alias("c")).collect()]
    assert got == ["it's", "bad &#x110000; ref", "© A&B"]


def test_annotate_and_hashtags(spark):
    df = spark.createDataFrame([("good day", 4), ("bad", 0), (None, 4), ("x", None)], "t string, p int")
    got = [r.l for r in df.select(X.annotate_score("t", "p").alias("l")).collect()]
    assert got == ["good day  SENTIMENT SCORE: 4.0", "bad  SENTIMENT SCORE: 0.0", None, None]
    tags = spark.createDataFrame([("#Win and #café_2 #, #ΟΔΟΣ!",)], "t string")
    assert tags.select(X.hashtags("t").alias("h")).first().h == ["#win", "#café_2", "#οδος"]


def test_cleaning_stays_in_the_jvm(spark, sf001):
    from sentiflow.operators.corpus import clean_corpus

    narrow = clean_corpus(cj.raw_corpus(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in narrow and "ArrowEvalPython" not in narrow and "Exchange" not in narrow
    job = cj.clean_text(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in job and "hashpartitioning" not in job
