"""Command-line runner."""

from __future__ import annotations

from sentiflow.cli import available_jobs, main


def test_jobs_are_listed(capsys):
    jobs = available_jobs()
    assert {"prepare_corpus", "compare_models", "validate_feed_lines", "train_naive_bayes"} <= set(jobs)
    assert main(["--list"]) == 0
    assert "corpus_shape" in capsys.readouterr().out


def test_job_writes_its_result(spark, sf001, tmp_path):
    out = str(tmp_path / "shape")
    assert main(["corpus_shape", sf001, out]) == 0
    row = spark.read.parquet(out).first()
    assert row.n_rows == spark.read.parquet(f"{sf001}/corpus_raw.parquet").count()
