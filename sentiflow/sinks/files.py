"""File sinks: CSV, prepared tables, per-batch text folders, merged output.

Writers run in parallel, one file per partition. A single output file is an
explicit opt-in because it funnels all rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(
    df: DataFrame, path: str, overwrite: bool = False, single_file: bool = False
) -> None:
    """Write headerless CSV; fails if ``path`` exists unless ``overwrite``.

    Quotes are escaped by doubling, so embedded quotes, commas and line breaks
    read back unchanged with :func:`sentiflow.sources.csv.read_raw_csv`. Null
    and empty strings stay distinct (empty strings are written quoted).
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite" if overwrite else "errorifexists")
        .option("header", "false")
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_prepared(
    df: DataFrame, table_path: str, csv_path: str | None = None, overwrite: bool = False
) -> None:
    """Store a prepared corpus as Parquet with a real token array, and
    optionally a CSV copy with a header and the tokens as JSON text."""
    mode = "overwrite" if overwrite else "errorifexists"
    df.write.mode(mode).parquet(table_path)
    if csv_path is not None:
        as_text = df.withColumn("words", F.to_json(F.col("words")))
        (
            as_text.write.mode(mode)
            .option("header", "true")
            .option("escape", '"')
            .option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(csv_path)
        )


def read_prepared_copy(spark, csv_path: str, columns: list[str]) -> DataFrame:
    """Read the CSV copy written by :func:`write_prepared`, decoding the words."""
    schema = ", ".join(
        f"{c} {'int' if c == 'score' else 'string'}" for c in columns
    )
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("lineSep", "\n")
        .option("multiLine", "true")
        .csv(csv_path)
    )
    return df.withColumn("words", F.from_json(F.col("words"), "array<string>"))


def write_text_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Overwrite ``path`` with one text line per row, in the frame's order."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_batch_text(batch: DataFrame, root: str, batch_id: int, column: str = "value") -> str:
    """Write one micro-batch's lines to ``<root>/batch_id=<n>``, replacing any
    earlier write of the same batch, so replaying a batch adds no lines."""
    target = f"{root}/batch_id={batch_id}"
    batch.select(F.col(column).alias("value")).write.mode("overwrite").text(target)
    return target


def read_batch_text(spark, root: str) -> DataFrame:
    """All lines written by :func:`write_batch_text`, with their ``batch_id``."""
    return spark.read.text(root, lineSep="\n").select(F.col("batch_id").cast("long"), "value")
