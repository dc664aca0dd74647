"""Term statistics, estimates and corpus files against exact brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import brute_force as B
from sentiflow.plans import corpus_jobs as cj
from sentiflow.sources.csv import read_raw_csv


@pytest.fixture(scope="module")
def corpus_tokens(spark, sf01):
    rows = cj.raw_corpus(spark, sf01).select("_c0", "_c4", "_c5").collect()
    return [(r._c0, r._c4, B.tokenize(B.clean_text(r._c5))) for r in rows]


def test_top_terms(spark, sf01, corpus_tokens):
    counts = Counter(t for _, _, words in corpus_tokens if words for t in words)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:500]
    got = [(r.term, r.n) for r in cj.top_terms(spark, sf01).collect()]
    assert sorted(got) == sorted(want)


def test_label_term_counts(spark, sf01, corpus_tokens):
    n, posts = Counter(), Counter()
    for score, _, words in corpus_tokens:
        if score in (0, 4) and words:
            for t in words:
                n[(score, t)] += 1
            for t in set(words):
                posts[(score, t)] += 1
    got = {(r.score, r.term): (r.n, r.n_posts) for r in cj.label_term_counts(spark, sf01).collect()}
    assert got == {k: (n[k], posts[k]) for k in n}


def test_approx_top_terms_error_bounds(spark, sf01, corpus_tokens):
    counts = Counter(t for _, _, words in corpus_tokens if words for t in words)
    total = sum(counts.values())
    got = {r.term: r.n_est for r in cj.approx_top_terms(spark, sf01).collect()}
    assert len(got) <= 100
    for term, c in counts.items():
        if c > total / 100:
            assert term in got
    for term, est in got.items():
        assert counts[term] >= total / 1000
        assert abs(est - counts[term]) <= total / 1000


def test_token_count_quantiles(spark, sf01, corpus_tokens):
    lengths = defaultdict(list)
    for score, _, words in corpus_tokens:
        if words is not None and score in (0, 2, 4):
            lengths[score].append(len(words))
    got = cj.token_count_quantiles(spark, sf01).collect()
    assert len(got) == 3 * len(lengths)
    for r in got:
        values = sorted(lengths[r.score])
        assert r.n == len(values)
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        target = r.q * len(values)
        assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_approx_distinct_handles(spark, sf01, corpus_tokens):
    handles, rows = defaultdict(set), Counter()
    for score, handle, _ in corpus_tokens:
        rows[score] += 1
        if handle is not None:
            handles[score].add(handle)
    got = {r.score: r for r in cj.approx_distinct_handles(spark, sf01).collect()}
    assert set(got) == set(rows)
    for score, r in got.items():
        exact = len(handles[score])
        assert r.n_rows == rows[score]
        if exact < 100:
            assert r.n_handles == exact
        else:
            assert abs(r.n_handles - exact) <= 0.05 * exact


def test_write_csv_round_trip(spark, odd):
    raw = cj.raw_corpus(spark, odd)
    back = cj.write_csv(spark, odd)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, raw.collect()))


def test_write_csv_refuses_existing_target(spark, odd, tmp_path):
    from sentiflow.sinks.files import write_csv

    df = cj.raw_corpus(spark, odd).limit(3)
    target = str(tmp_path / "out")
    write_csv(df, target)
    with pytest.raises(Exception):
        write_csv(df, target)
    write_csv(df, target, overwrite=True)
    assert read_raw_csv(spark, target).count() == 3


def test_write_prepared_round_trip(spark, odd):
    from sentiflow import session
    from sentiflow.sinks.files import read_prepared_copy, write_prepared

    rows = cj.prepared_rows(cj.raw_corpus(spark, odd), stem=False)
    run = session.new_run_folder(spark, "prepared-test")
    write_prepared(rows, f"{run}/table", f"{run}/csv")
    table = spark.read.parquet(f"{run}/table")
    copy = read_prepared_copy(spark, f"{run}/csv", ["post_ref", "score", "words"])
    want = sorted(map(repr, rows.collect()))
    assert sorted(map(repr, table.collect())) == want
    assert sorted(map(repr, copy.select("post_ref", "score", "words").collect())) == want


def test_prepare_corpus_keeps_every_row(spark, odd):
    from sentiflow.functions.stemming import porter_stem

    got = cj.prepare_corpus(spark, odd).collect()
    raw = cj.raw_corpus(spark, odd).collect()
    assert len(got) == len(raw)
    want = sorted(
        repr((r._c1, r._c0, None if (w := B.tokenize(B.clean_text(r._c5))) is None else [porter_stem(t) for t in w]))
        for r in raw
    )
    assert sorted(repr((r.post_ref, r.score, r.words)) for r in got) == want


def test_prepare_corpus_from_csv_matches_table_job(spark, odd):
    from sentiflow import session
    from sentiflow.sinks.files import write_csv

    run = session.new_run_folder(spark, "prepare-csv-test")
    write_csv(cj.raw_corpus(spark, odd), f"{run}/csv")
    from_csv = cj.prepare_corpus_csv(spark, f"{run}/csv", f"{run}/prepared")
    from_table = cj.prepare_corpus(spark, odd)
    assert sorted(map(repr, from_csv.collect())) == sorted(map(repr, from_table.collect()))
