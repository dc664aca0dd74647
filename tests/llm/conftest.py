"""Small document tables that the tests build.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, kept_id int"


def made_up_rows() -> list[tuple]:
    """Documents with copies, shared lines, repeats, odd white space, nulls,
    repeated rows, a hot source and extra columns whose names operators use."""
    dice = random.Random(3)
    vocabulary = ["Wort", "été", "Tree", "sea", "ROCK", "a", "İ", "Σας", "ab#", "x|y", "née", "Ünd"]

    def prose(n: int) -> str:
        return "".join(
            dice.choice(vocabulary) + dice.choice([" ", " ", " ", ". ", "\n", " \t", "\x0b", " "])
            for _ in range(n)
        )

    texts = [prose(dice.randint(1, 400)) for _ in range(60)]
    texts += [texts[0], texts[0].swapcase(), texts[1].upper(), texts[2]]
    texts += ["Shared line \n" + t for t in texts[:12]] + ["  sHARED LINE\nend"]
    texts += [None, None, "", " ", "\n\n", "word", "one two\nthree", "ha " * 500, "x" * 4_000]
    rows = []
    for i, text in enumerate(texts):
        source = None if i % 17 == 0 else "hot" if i % 3 else f"s{i % 5}"
        rows.append((i * 3 - 5, text, "en", source, None, "clash", i))
    rows.append(rows[7])
    rows.append(rows[7])
    rows.append((None, "no id", None, None, None, None, None))
    return rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
