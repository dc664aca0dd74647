"""Property tests: random texts and token lists against plain-Python rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_force as B
from sentiflow.functions import text as X

# Made-up text pieces that exercise every cleaning rule, mixed with arbitrary
# characters.
PIECES = st.sampled_from(
    [
        "http://t.co/x", "HTTPS://A.B/c", "www.site.org", "awww", "@user_1", "@",
        "mail@home.com", "The", "the", "it,", "a", "YOU", "i", "don't", "b4", "12",
        "#Win", "café", "ΟΔΟΣ", "İ", "ｗｉｄｅ", "½", "٣", "😀", "!!", ":)", "good!",
        " ", "  ", "\t", "\n", " ", "　", " ", "\x1c", "-", "_", ".",
    ]
)
TEXT = st.lists(st.one_of(PIECES, st.text(max_size=3)), max_size=12).map("".join)
FAST = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_cleaning_and_tokenizing_match_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select(
        "i", X.clean_text("t").alias("c"), X.tokenize(X.clean_text("t")).alias("w")
    ).collect()
    for r in got:
        want = B.clean_text(texts[r.i])
        assert r.c == want, texts[r.i]
        assert r.w == B.tokenize(want), texts[r.i]


WORD = st.text(
    alphabet=st.characters(
        blacklist_categories=("Cs",), max_codepoint=0xFFFF, blacklist_characters="\x00"
    ),
    max_size=6,
)


@FAST
@given(st.lists(st.lists(WORD, max_size=5), min_size=1, max_size=40))
def test_printed_lists_round_trip(spark, lists):
    df = spark.createDataFrame([(i, repr(x)) for i, x in enumerate(lists)], "i int, w string")
    got = {r.i: r.x for r in df.select("i", X.restore_token_list("w").alias("x")).collect()}
    for i, x in enumerate(lists):
        assert got[i] == x, repr(x)


VOCAB = st.sampled_from(["good", "bad", "phon", "", "café", "😀", "a b", "#win", "x1", "z"])


@FAST
@given(
    st.lists(st.tuples(st.sampled_from([0, 4]), st.lists(VOCAB, max_size=6)), min_size=2, max_size=40),
    st.lists(st.lists(st.one_of(VOCAB, st.text(max_size=4)), max_size=6), min_size=1, max_size=20),
)
def test_naive_bayes_matches_formulas(spark, train, score):
    from sentiflow.operators.naive_bayes import train_naive_bayes

    model = train_naive_bayes(spark.createDataFrame(train, "score int, words array<string>"))
    brute = B.BruteNaiveBayes(train)
    df = spark.createDataFrame([(i, w) for i, w in enumerate(score)], "i int, words array<string>")
    for r in model.predict(df).collect():
        words = score[r.i]
        if brute.margin(words) > 1e-9:
            assert r.prediction == brute.predict(words), words


@FAST
@given(st.lists(st.integers(min_value=0, max_value=60), min_size=50, max_size=400))
def test_frequent_terms_are_exact_below_the_tracked_number(spark, picks):
    from collections import Counter

    from sentiflow.operators.sketches import approx_top_terms

    # skewed made-up terms: small numbers repeat far more often
    terms = [f"t{p % 7 if p < 40 else p}" for p in picks]
    rows = [(terms[i: i + 5],) for i in range(0, len(terms), 5)]
    df = spark.createDataFrame(rows, "words array<string>").repartition(3)
    got = {r.term: r.n_est for r in approx_top_terms(df).collect()}
    assert got == {t: n for t, n in Counter(terms).items() if n >= len(terms) / 500}


@FAST
@given(st.lists(st.lists(st.sampled_from(["|~|", "|", "~", "0", "x", " ", "", "\t", "é"]), max_size=8).map("".join), min_size=1, max_size=50))
def test_frame_round_trip(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.d, r.f) for r in df.select(
        "i", X.decode_frame(X.encode_frame("t")).alias("d"), X.is_framed(X.encode_frame("t")).alias("f")
    ).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (t, True), t
        assert B.decode_frame("0|~|0|~|0|~|0|~|0|~|" + t) == t
