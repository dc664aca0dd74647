"""Matching by cells and names equals testing every post against every subscription."""

from __future__ import annotations

import random
import re

from sentiflow.operators.subscriptions import match_subscriptions

POST = "line_id long, post_id long, text string, lang string, lon double, lat double"
SUBSCRIPTION = "handle string, lang string, keyword string, west double, east double, south double, north double"


def _meets(post, sub):
    _, _, text, lang, lon, lat = post
    _, wanted, keyword, west, east, south, north = sub
    nearby = None not in (lon, lat, west, east, south, north) and west <= lon <= east and south <= lat <= north
    names = {m.lower() for m in re.findall(r"@([A-Za-z0-9_]+)", text or "")}
    mentioned = keyword is not None and keyword.lower() in names
    return lang is not None and lang == wanted and (nearby or mentioned), nearby, mentioned


def test_equals_testing_all_pairs(spark):
    rng = random.Random(5)
    # made-up posts and subscriptions, among them missing places, texts and languages
    names = ["ann", "Bob_1", "cy", "ANN", "d"]
    posts = [
        (i, rng.choice([None, i]), rng.choice([None, "", "hi @ann @Ann", "@bob_1x no", "x@BOB_1, @cy"]),
         rng.choice(["en", "en", "fr", None]), rng.choice([None, -0.5, 1.0, 2.0, 3.5, 179.9, float("nan")]),
         rng.choice([None, -1.0, 0.0, 2.5, 60.0]))
        for i in range(150)
    ]
    subs = []
    for i, name in enumerate(names * 3):
        west, south, side = rng.randint(-2, 3), rng.randint(-2, 2), rng.choice([0, 1, 3, 3, 10, 200])
        box = (float(west), float(west + side), float(south), float(south + side)) if i % 6 else (None,) * 4
        subs.append((f"{name}-{i}", rng.choice(["en", "fr"]), None if i % 7 == 3 else name, *box))
    got = match_subscriptions(spark.createDataFrame(posts, POST), spark.createDataFrame(subs, SUBSCRIPTION))
    want = [
        (s[0], p[0], p[1], nearby, mentioned)
        for p in posts for s in subs
        for met, nearby, mentioned in [_meets(p, s)] if met
    ]
    assert len(want) > 100
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_without_boxes_or_posts(spark):
    subs = spark.createDataFrame([("a", "en", "a", None, None, None, None)], SUBSCRIPTION)
    posts = spark.createDataFrame([(1, 1, "@A", "en", 1.0, 1.0)], POST)
    assert [tuple(r) for r in match_subscriptions(posts, subs).collect()] == [("a", 1, 1, False, True)]
    assert match_subscriptions(posts.limit(0), subs).collect() == []
