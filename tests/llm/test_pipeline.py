"""The whole corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_on_odd_rows(spark, docs, tmp_path):
    dice = random.Random(6)
    text = lambda: " ".join("".join(dice.choice("abcdefgh") for _ in range(5)) for _ in range(120))
    texts = {1000 + i: text() for i in range(20)}
    texts |= {2000: texts[1000].upper(), 2001: texts[1001] + " more", 2002: "too short"}
    good = spark.createDataFrame([(i, t, "en", "hot", len(t), "x", 1) for i, t in texts.items()], docs.schema)
    docs.union(good).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in found.select("doc_id").distinct().collect()}
    # Of copies one stays: the largest id of exact ones, the smallest of near ones.
    assert not ids & {1000, 2001, 2002}
    assert ids & set(range(1002, 1020))


def test_pipeline_on_an_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
