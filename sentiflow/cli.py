"""Command line: run one batch job over a tables folder and store its result.

    spark-submit --py-files sentiflow.zip sentiflow/cli.py JOB TABLES_DIR OUTPUT
    python -m sentiflow JOB TABLES_DIR OUTPUT
    python -m sentiflow --list

The result is written as Parquet to OUTPUT, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sentiflow.plans import (
    batch_jobs,
    corpus_jobs,
    daily_jobs,
    document_jobs,
    feed_jobs,
    model_jobs,
    recovery_jobs,
    trend_jobs,
    tuning_jobs,
)

MODULES = (
    corpus_jobs, model_jobs, feed_jobs, document_jobs, batch_jobs, trend_jobs, tuning_jobs, recovery_jobs, daily_jobs
)


# Functions of the plans that only read or prepare an input table.
INPUT_READERS = {
    "raw_corpus", "corpus_for_text_work", "prepared_table", "training_rows",
    "heldout_rows", "feed_lines", "feed_history", "result_docs", "batch_files",
}


def available_jobs() -> dict:
    """Batch jobs of ``sentiflow.plans``: functions of ``(spark, tables_dir)``
    that return a DataFrame."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in INPUT_READERS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__ or fn.__annotations__.get("return") != "DataFrame":
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name.removesuffix("_job")] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sentiflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:28s} {summary}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sentiflow-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables_dir).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
