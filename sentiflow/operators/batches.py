"""Per-batch text folders: merging, gap reports, score counts, field splits.

Batch folders are named ``out-<epoch ms>`` (scored lines) or ``raw-<epoch
ms>`` (framed raw lines). Inputs have the shape (folder, file_name, line_no,
line), with a null line for an empty marker file. Folder and file names come
from the listing, so batch membership needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCORED_LINE = r"  SENTIMENT SCORE: (-?[0-9]+(?:\.[0-9]+)?)\z"


def batch_ms(folder: Column | str, prefix: str = "out-") -> Column:
    """Epoch milliseconds of a ``<prefix><digits>`` folder name, else null."""
    c = F.col(folder) if isinstance(folder, str) else folder
    pattern = r"\A" + prefix.replace("-", r"\-") + r"([0-9]+)\z"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1).try_cast("long"))


def in_run(ms: Column, lo: int, hi: int, step: int) -> Column:
    """Whether a batch time lies in [lo, hi] on the ``step`` grid from ``lo``."""
    return ms.between(lo, hi) & (((ms - F.lit(lo)) % F.lit(step)) == 0)


def compact_batches(files: DataFrame, lo: int, hi: int, step: int = 2000) -> DataFrame:
    """Scored lines of ``out-`` batches in the run, ordered for one merged output.

    Marker rows and hidden files are skipped; missing batches simply have no
    rows. Ordered by batch time, file name and line number.
    """
    ms = batch_ms("folder")
    rows = files.where(
        in_run(ms, lo, hi, step)
        & F.col("line").isNotNull()
        & ~F.col("file_name").startswith("_")
        & ~F.col("file_name").startswith(".")
    )
    return rows.select(ms.alias("batch_ms"), "file_name", "line_no", "line").orderBy(
        "batch_ms", "file_name", "line_no"
    )


def expected_batches(spark: SparkSession, lo: int, hi: int, step: int = 2000) -> DataFrame:
    """One row per expected batch time lo, lo+step, ..., up to hi."""
    return spark.range(lo, hi + 1, step).select(F.col("id").alias("batch_ms"))


def batch_gap_report(files: DataFrame, lo: int, hi: int, step: int = 2000) -> DataFrame:
    """Per expected batch: 'missing', 'empty' (markers only) or 'data', and lines.

    The expected grid has ``(hi - lo) / step + 1`` rows, fixed by the run's
    parameters.
    """
    ms = batch_ms("folder")
    per_folder = (
        files.where(ms.isNotNull() & in_run(ms, lo, hi, step))
        .groupBy(ms.alias("batch_ms"))
        .agg(F.count(F.col("line")).alias("n_lines"))
    )
    grid = expected_batches(files.sparkSession, lo, hi, step)
    joined = per_folder.join(grid, "batch_ms", "right")
    return joined.select(
        "batch_ms",
        F.when(F.col("n_lines").isNull(), "missing")
        .when(F.col("n_lines") == 0, "empty")
        .otherwise("data")
        .alias("status"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
    )


def score_of_line(line: Column | str) -> Column:
    """The score suffix of a scored line as a double, else null."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.rlike(_SCORED_LINE), F.regexp_extract(c, _SCORED_LINE, 1).try_cast("double"))


def prediction_counts_by_batch(files: DataFrame) -> DataFrame:
    """Scored lines per (batch time, score) from ``out-`` folders."""
    ms = batch_ms("folder")
    score = score_of_line("line")
    return (
        files.where(ms.isNotNull() & score.isNotNull())
        .groupBy(ms.alias("batch_ms"), score.alias("score"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def split_fields(files: DataFrame) -> DataFrame:
    """Each non-marker line split on every comma (no quote handling)."""
    return files.where(F.col("line").isNotNull()).select(
        "folder", "file_name", "line_no", F.split(F.col("line"), ",", -1).alias("fields")
    )


def piece_counts(lines: DataFrame, group_cols: tuple[str, ...] = ("folder",)) -> DataFrame:
    """Occurrences of each comma-separated piece per group (case and spaces kept)."""
    return (
        lines.where(F.col("line").isNotNull())
        .select(*group_cols, F.explode(F.split(F.col("line"), ",", -1)).alias("piece"))
        .groupBy(*group_cols, "piece")
        .agg(F.count(F.lit(1)).alias("n"))
    )
