"""Feed parsing, validation, filters and reports against plain-Python rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute_force as B
from sentiflow.plans import feed_jobs as fj
from sentiflow.sources import feed as SF


def _lines(spark, tables):
    return spark.read.parquet(f"{tables}/feed_lines.parquet").collect()


@pytest.fixture(scope="module")
def expected(spark, odd):
    out = {}
    for r in _lines(spark, odd):
        status, reason, post, client = B.validate(r.line)
        out[r.line_id] = (r, status, reason, post, client)
    return out


def _is_post(post):
    return (
        post is not None
        and post.get("text") is not None
        and post.get("source") is not None
        and post.get("place") is not None
    )


def test_validate_feed_lines(spark, odd, expected):
    got = {r.line_id: (r.status, r.reason) for r in fj.validate_feed_lines(spark, odd).collect()}
    assert got == {k: (v[1], v[2]) for k, v in expected.items()}


def test_ingest_json_posts(spark, odd, expected):
    got = {r.line_id: r for r in fj.ingest_json_posts(spark, odd).collect()}
    want = {k: v for k, v in expected.items() if _is_post(v[3])}
    assert set(got) == set(want)
    for line_id, (row, _, _, post, _) in want.items():
        g = got[line_id]
        assert g.post_id == post.get("post_id")
        assert g.text == post["text"] and g.source == post["source"]
        assert g.country_code == post["place"].get("country_code")
        assert g.handle == (post.get("user") or {}).get("handle")
        assert g.lang == post.get("lang") and g.lon == post.get("lon") and g.lat == post.get("lat")
        created = dt.datetime.fromisoformat(post["created_at"].replace("Z", "+00:00"))
        assert g.created_at.replace(tzinfo=dt.timezone.utc) == created


def test_extract_client_never_inherits(spark, odd, expected):
    got = {r.line_id: r.client for r in fj.extract_client(spark, odd).collect()}
    for line_id, client in got.items():
        assert client == expected[line_id][4]


def test_filter_accepted_and_cap(spark, odd, expected):
    want = sorted(k for k, v in expected.items() if v[1] == "accepted")
    got = sorted(r.line_id for r in fj.filter_accepted(spark, odd).collect())
    assert got == want
    capped = [r.line_id for r in fj.cap_accepted(spark, odd, n=25).collect()]
    assert sorted(capped) == want[:25]
    framed = fj.relay_feed(spark, odd, cap=10).collect()
    assert sorted(r.line_id for r in framed) == want[:10]
    for r in framed:
        assert r.value == "0|~|0|~|0|~|0|~|0|~|" + expected[r.line_id][3]["text"]


def test_filter_subscription(spark, odd, expected):
    want = []
    for k, (_, _, _, post, _) in expected.items():
        if not _is_post(post) or post.get("lang") != "en":
            continue
        lon, lat = post.get("lon"), post.get("lat")
        in_box = lon is not None and lat is not None and -160 <= lon <= -65 and 17 <= lat <= 50
        if in_box or "iphone" in post["text"].lower():
            want.append(k)
    assert sorted(r.line_id for r in fj.filter_subscription(spark, odd).collect()) == sorted(want)


def test_search_topic_and_preview(spark, odd, expected):
    hits = sorted(k for k, v in expected.items() if _is_post(v[3]) and "iphone" in v[3]["text"].lower())
    assert [r.line_id for r in fj.search_topic(spark, odd).collect()] == hits[:30]
    assert [r.line_id for r in fj.preview(spark, odd).collect()] == sorted(expected)[:5]


def test_client_share_and_late_arrivals(spark, odd, expected):
    share = defaultdict(lambda: [0, set(), 0])
    late = defaultdict(lambda: [0, 0, None])
    for k, (row, status, _, post, client) in expected.items():
        if not _is_post(post):
            continue
        s = share[client]
        s[0] += 1
        s[1].add(post.get("post_id"))
        s[2] += status == "accepted"
        entry = late[client]
        entry[0] += 1
        created = dt.datetime.fromisoformat(post["created_at"].replace("Z", "+00:00"))
        lag = (row.received_at.replace(tzinfo=dt.timezone.utc) - created).total_seconds()
        entry[1] += lag > 60
        entry[2] = lag if entry[2] is None else max(entry[2], lag)
    got = {r.client: (r.n_lines, r.n_posts, r.n_accepted) for r in fj.client_share(spark, odd).collect()}
    assert got == {c: (v[0], len(v[1]), v[2]) for c, v in share.items()}
    got_late = {r.client: r for r in fj.late_arrivals(spark, odd).collect()}
    for c, (n, n_late, max_lag) in late.items():
        assert got_late[c].n_lines == n and got_late[c].n_late == n_late
        assert abs(got_late[c].max_lag_seconds - max_lag) < 1e-6


def test_feed_redeliveries(spark, odd, expected):
    per = defaultdict(list)
    for k, (row, _, _, post, _) in expected.items():
        if _is_post(post):
            per[post["post_id"]].append(row)
    want = {
        p: (len(rs), min(r.line_id for r in rs))
        for p, rs in per.items()
        if len(rs) >= 2
    }
    got = {r.post_id: (r.n_lines, r.first_line_id) for r in fj.feed_redeliveries(spark, odd).collect()}
    assert got == want


def test_validation_handles_made_up_lines(spark):
    # made-up feed lines, one per rejection reason
    src = '<a href=\\"x\\">Chatter for iPhone</a>'
    lines = [
        "   ",
        '{"text": "truncated',
        "[1, 2]",
        '{"source": "' + src + '", "place": {"country_code": "US"}}',
        '{"text": "hi", "place": {"country_code": "US"}}',
        '{"text": "hi", "source": "' + src + '", "place": null}',
        '{"text": "hi", "source": "no anchor", "place": {"country_code": "US"}}',
        '{"text": "hi", "source": "' + src + '", "place": {"country_code": "us"}}',
        '{"text": "hi", "source": "<a href=\\"x\\">Other App</a>", "place": {"country_code": "US"}}',
        '{"text": "two\\nlines", "source": "' + src + '", "place": {"country_code": "US"}}',
        '{"text": "fine", "source": "' + src + '", "place": {"country_code": "US"}} trailing',
        '{"text": "fine", "source": "' + src + '", "place": {"country_code": "US"}}',
        "{'text': 'single', 'source': '<a>Chatter</a>', 'place': {'country_code': 'US'}}",
        '{/* note */ "text": "x", "source": "' + src + '", "place": {"country_code": "US"}}',
    ]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    df = df.withColumn("received_at", F.current_timestamp())
    got = [(r.status, r.reason) for r in SF.validate_feed_lines(df).orderBy("line_id").collect()]
    want = [B.validate(line)[:2] for line in lines]
    assert got == want


def test_feed_rejection_reasons(spark, odd, expected):
    want = {}
    for _, status, reason, _, _ in expected.values():
        want[(status, reason)] = want.get((status, reason), 0) + 1
    got = {(r.status, r.reason): r.n_lines for r in fj.feed_rejection_reasons(spark, odd).collect()}
    assert got == want


def test_subscription_can_require_all_conditions(spark):
    from sentiflow.operators.feed import filter_subscription

    # made-up posts: language, box and keyword in different combinations
    posts = spark.createDataFrame(
        [
            (1, "en", -74.0, 40.7, "new iPhone"),
            (2, "en", -74.0, 40.7, "no keyword"),
            (3, "en", None, None, "IPHONE only"),
            (4, "fr", -74.0, 40.7, "iphone"),
            (5, None, -74.0, 40.7, "iphone"),
            (6, "en", 10.0, 40.7, "nothing"),
        ],
        "line_id long, lang string, lon double, lat double, text string",
    )
    either = sorted(r.line_id for r in filter_subscription(posts).collect())
    both = sorted(r.line_id for r in filter_subscription(posts, require_all=True).collect())
    assert either == [1, 2, 3]
    assert both == [1]


def test_fields_of_unexpected_type_null_only_that_field(spark):
    # made-up feed lines whose fields carry unexpected JSON types
    src = '<a href=\\"x\\">Chatter for iPhone</a>'
    lines = [
        '{"post_id": "12", "text": "a", "source": "' + src + '", "place": {"country_code": "US"}, "lon": "40.5", "lat": 10}',
        '{"post_id": 13, "text": "b", "source": "' + src + '", "place": "US"}',
        '{"post_id": 14, "text": "c", "source": "' + src + '", "place": {"country_code": "US"}, "user": "someone", "lon": "east"}',
    ]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    df = df.withColumn("received_at", F.current_timestamp())
    got = {r.line_id: r for r in SF.validate_feed_lines(df).collect()}
    assert (got[0].status, got[0].post_id, got[0].lon, got[0].lat) == ("accepted", 12, 40.5, 10.0)
    assert (got[1].status, got[1].reason) == ("rejected", "no_place")
    assert (got[2].status, got[2].handle, got[2].lon) == ("accepted", None, None)
