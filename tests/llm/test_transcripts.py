"""Turns recovered from transcripts. All transcripts are made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from sentiflow.llm import transcripts

MARKS = {"user": ["User: ", "Q: ", ""], "assistant": ["Assistant: ", "**AI**: ", ""], "system": ["System: "]}


def made_up(n_conversations: int) -> list[tuple]:
    dice = random.Random(4)
    rows = []
    for conv in range(n_conversations):
        line_no = 0
        roles = ["system"] * (conv % 4 == 0) + ["user", "assistant"] * dice.randint(1, 6)
        for role in roles:
            n = 1 if role != "assistant" else dice.randint(1, 4)
            for k in range(n):
                text = "Why is that so?" if role == "user" else "It is " + "long " * 40
                rows.append((conv, line_no, (dice.choice(MARKS[role]) if k == 0 else "") + text, role, k == 0))
                line_no += 1
    return rows


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        made_up(60), "conv_id long, line_no long, line string, role string, opens boolean"
    ).cache()


def test_turns_are_recovered(lines):
    model = transcripts.fit(lines.filter("conv_id >= 30"))
    found = Counter((r.conv_id, r.start_line, r.role) for r in transcripts.recover_turns(lines, model).collect())
    truth = Counter((c, n, role) for c, n, _, role, opens in made_up(60) if opens and c < 30)
    assert sum((truth & found).values()) / sum(truth.values()) > 0.85


def test_blocks_give_the_same_turns(lines):
    model = transcripts.fit(lines)
    whole = transcripts.recover_turns(lines, model).collect()
    cut = transcripts.recover_turns(lines, model, block_span=3).collect()
    assert Counter(map(tuple, cut)) == Counter(map(tuple, whole))


def test_viterbi_finds_the_best_path():
    dice = np.random.default_rng(3)
    n = transcripts.N_STATES
    model = transcripts.Model(dice.normal(size=n), dice.normal(size=(n, n)), dice.normal(size=(n, transcripts.N_SEEN)))
    seen = dice.integers(0, transcripts.N_SEEN, 4)

    def score(path):
        total = model.first[path[0]] + model.seen[path[0], seen[0]]
        return total + sum(model.step[a, b] + model.seen[b, o] for a, b, o in zip(path, path[1:], seen[1:]))

    best = max(itertools.product(range(n), repeat=4), key=score)
    assert tuple(transcripts.viterbi(model, seen, -1, -1)) == best


def test_odd_rows(spark, lines):
    model = transcripts.fit(lines)
    rows = [(1, 0, None), (1, 0, None), (None, 3, "User: hi"), (2, None, "x"), (3, 5, "User: hi\tthere")]
    made = spark.createDataFrame(rows, "conv_id long, line_no long, line string")
    found = transcripts.recover_turns(made, model).collect()
    assert {r.conv_id for r in found} == {1, 3}
    assert [r.text for r in found if r.conv_id == 3] == ["hi\tthere"]
    assert transcripts.recover_turns(made.filter("false"), model).count() == 0
    assert transcripts.fit(lines.filter("false")).first.shape == (transcripts.N_STATES,)
