"""Personal data: patterns against plain regular expressions, and what the field
adds. All texts, addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sentiflow.llm import personal_data as pd_


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (1 + i % 2)
        total += x - 9 if x > 9 else x
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (rule, fits) in enumerate(rules, 1) for m in re.finditer(rule, text) if fits(m))


PIECES = ["a.b", "@", "@x.de", "4111 1111-11111111", "4111111111111111", "7", "255.1.", "10.0.0.1", "+1 (377) 555-0271",
          " ", "-", ".", "+", "é", "\n", "00000000000000", "300.2.3.4", "_%", "ab", "@a.b@c.d"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12))
def test_patterns(pieces):
    text = "".join(pieces)
    assert [tuple(s) for s in pd_.written_in_full(text)] == plain_spans(text)


def test_long_texts_take_no_longer_than_their_length():
    for text in ("a" * 2_000_000 + "@", "1" * 2_000_000, "1 " * 1_000_000, "+1 " * 500_000, "@a.b" * 300_000):
        pd_.telling_words(text, pd_.written_in_full(text))


def full_mentions(dice):
    digits = lambda n: "".join(dice.choice("0123456789") for _ in range(n))
    card = next(c for c in iter(lambda: digits(16), None) if luhn(c))
    return {
        1: f"{dice.choice(['tom', 'ida', 'max'])}.{digits(3)}@mail.example",
        2: ".".join(str(dice.randint(0, 255)) for _ in range(4)),
        3: card,
        4: f"+1 ({digits(3)}) {digits(3)}-{digits(4)}",
    }


def prose(dice, n):
    return " ".join(dice.choice(["tree", "sea", "Haus", "été", "of", "chapter 7", "in 1984", "v4.0"]) for _ in range(n))


@pytest.fixture(scope="module")
def field(spark):
    dice = random.Random(1)
    rows = [(f"{prose(dice, 20)} {m} {prose(dice, 9)} {dice.getrandbits(50):016}",) for _ in range(300) for m in full_mentions(dice).values()]
    return pd_.train(spark.createDataFrame(rows, "text string").selectExpr("1L as doc_id", "text"))


def test_repeated_mentions_are_found_and_clean_texts_left_alone(spark, field):
    dice = random.Random(2)
    rows, hidden = [], {}
    for i in range(400):
        kind, full = dice.choice([*full_mentions(dice).items()])
        partial = full
        if kind == 1:
            partial = full.split("@")[0]
        if kind == 3:  # a slip in one digit
            partial = full[:11] + str((int(full[11]) + 1) % 10) + full[12:]
        if kind == 4:
            partial = full[3:]
        start = prose(dice, 30)
        rows.append((i, f"{start} {partial}, {prose(dice, 200)} {full} {prose(dice, 10)}"))
        hidden[i] = (kind, len(start) + 1, len(start) + 1 + len(partial))
    rows += [(1000 + i, prose(dice, 300) + f" {dice.randint(1, 9999)} 999.1.2.3") for i in range(100)]
    found = pd_.personal_data(spark.createDataFrame(rows, "doc_id long, text string"), field).collect()
    texts, right = dict(rows), 0
    for r in found:
        assert [(s.start, 1 + pd_.KINDS.index(s.kind), s.stop) for s in r.base] == plain_spans(texts[r.doc_id])
        if r.doc_id >= 1000:
            assert not r.base and not r.added
        else:
            kind, start, stop = hidden[r.doc_id]
            right += any((s.start, s.kind, s.stop) == (start, pd_.KINDS[kind - 1], stop) for s in [*r.base, *r.added])
    assert right >= 0.97 * len(hidden)


def test_messages_match_the_exact_marginals_of_a_chain():
    dice = np.random.default_rng(3)
    nodes, pair = dice.normal(size=(4, pd_.LABELS)), dice.normal(size=(pd_.LABELS,) * 2)
    every = nodes[0][:, None, None, None] + nodes[1][:, None, None] + nodes[2][:, None] + nodes[3]
    every = every + pair[:, :, None, None] + pair[:, :, None] + pair
    exact = [np.exp(every).sum(tuple({0, 1, 2, 3} - {i})).argmax() for i in range(4)]
    edges = np.array([(i, i + 1, 0) for i in range(3)])
    assert pd_.pass_messages(nodes, edges, [pair, pair]).tolist() == exact


def test_odd_rows(docs, no_docs, rows):
    found = pd_.personal_data(docs).collect()
    assert sorted(r.doc_id or 0 for r in found) == sorted(r[0] or 0 for r in rows)
    assert not any(r.base or r.added for r in found)
    assert pd_.personal_data(no_docs).count() == 0
