"""Reading CSV files in splits. All texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from sentiflow.functions.text import restore_token_list
from sentiflow.sinks.files import write_csv
from sentiflow.sources.csv import FORMAT, _records, read_raw_csv


def made_up_rows() -> list[tuple]:
    dice = random.Random(8)
    pieces = ["a", '"', '""', "\n", "\n\n", ",", "\r", "é", " ", "long " * 40, '",\n"']
    text = lambda: dice.choice([None, "", "".join(dice.choice(pieces) for _ in range(dice.randint(1, 9)))])
    return [(dice.choice([0, 4, None]), str(i), text(), None, text(), text()) for i in range(400)]


@pytest.mark.parametrize("split_bytes", [97, 1000, 1 << 27])
def test_records_are_the_same_at_any_split_size(spark, tmp_path, split_bytes):
    rows = made_up_rows()
    schema = "_c0 int, _c1 string, _c2 string, _c3 string, _c4 string, _c5 string"
    write_csv(spark.createDataFrame(rows, schema).repartition(2), f"{tmp_path}/corpus")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        found = read_raw_csv(spark, f"{tmp_path}/corpus").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    order = lambda rows: sorted(map(tuple, rows), key=lambda r: int(r[1]))
    assert order(found) == order(rows)
    whole = spark.read.schema(schema).options(multiLine="true", **FORMAT).csv(f"{tmp_path}/corpus")
    assert order(found) == order(whole.collect())


def test_lists_with_very_long_tokens_are_restored(spark):
    tokens = ["x" * 100_000, "it's " * 20_000, '"' * 1000]
    made = spark.createDataFrame([(repr(tokens),), ("['" + "a" * 100_000,)], "words string")
    assert [r[0] for r in made.select(restore_token_list("words")).collect()] == [tokens, None]


def test_files_are_scanned_again_only_for_records_across_splits(spark, tmp_path):
    schema = "_c0 int, _c1 string, _c2 string, _c3 string, _c4 string, _c5 string"
    rows = [(4, str(i), 'a "quoted" word', None, "", "") for i in range(50)]
    split = [(0, "50", "line\n" * 40, None, None, "end")]
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        scans = []
        for name, made in (("short", rows), ("long", rows + split)):
            write_csv(spark.createDataFrame(made, schema).coalesce(1), f"{tmp_path}/{name}")
            found = read_raw_csv(spark, f"{tmp_path}/{name}")
            assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, made))
            plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
            scans.append(plan.count("MapInArrow"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert scans == [1, 2]


def test_bytes_that_are_not_utf8_do_not_stop_the_reader(spark, tmp_path):
    # Made-up lines in Latin-1, one of them with a line break in its text.
    (tmp_path / "latin.csv").write_bytes('4,1,,,,café\n0,2,,,,"é\né"\n'.encode("latin-1"))
    found = read_raw_csv(spark, str(tmp_path / "latin.csv")).collect()
    assert [(r[0], r[1]) for r in found] == [(4, "1"), (0, "2")]
    assert [r[5] for r in found] == ["caf\ufffd", "\ufffd\n\ufffd"]


def test_records_do_not_depend_on_how_lines_are_batched():
    lines = ["a", '"b', "", 'c"', '"d""', '"', "", '"e', "f"]
    places = [("one", 0, False)] * 6 + [("one", 90, True)] * 2 + [("two", 0, False)]
    names = ["file", "start", "inside", "value"]
    batch = pa.RecordBatch.from_pylist([dict(zip(names, (*p, v))) for p, v in zip(places, lines)])
    expected = [
        ("one", 0, "a", True, True, True),
        ("one", 0, '"b\n\nc"', True, True, False),
        ("one", 0, '"d""\n"', True, True, False),
        ("one", 90, '\n"e', False, False, False),
        ("two", 0, "f", True, True, True),
    ]
    for size in (1, 2, 4, 9):
        parts = [batch.slice(0, 0), *(batch.slice(i, size) for i in range(0, len(lines), size))]
        assert [tuple(r.values()) for b in _records(parts) for r in b.to_pylist()] == expected
