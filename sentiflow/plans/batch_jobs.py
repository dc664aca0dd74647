"""Jobs over per-batch text folders (``batch_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiflow import session
from sentiflow.operators import batches as B
from sentiflow.sinks.files import write_text_lines
from sentiflow.sources.tables import read_table

# Capture run of the stored folders: first and last batch time, interval (ms).
RUN_FIRST_MS = 1640035972000
RUN_LAST_MS = 1640036030000
RUN_STEP_MS = 2000


def batch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "batch_files")


COMPACT_BATCHES_SQL = """
SELECT CAST(substr(folder, 5) AS BIGINT) AS batch_ms, file_name, line_no, line
FROM batch_files
WHERE regexp_full_match(folder, 'out-[0-9]+') AND line IS NOT NULL
  AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
  AND CAST(substr(folder, 5) AS BIGINT) BETWEEN 1640035972000 AND 1640036030000
  AND (CAST(substr(folder, 5) AS BIGINT) - 1640035972000) % 2000 = 0
"""


def compact_batches(
    spark: SparkSession, tables_dir: str,
    lo: int = RUN_FIRST_MS, hi: int = RUN_LAST_MS, step: int = RUN_STEP_MS,
    target: str | None = None,
) -> DataFrame:
    """Merge the scored lines of the run's batches into one ordered text output
    and return the merged rows. ``target`` is the text folder, replaced on a
    rerun; by default each run has its own."""
    run = session.new_run_folder(spark, "compacted")
    merged = B.compact_batches(batch_files(spark, tables_dir), lo, hi, step)
    merged.write.parquet(f"{run}/rows")
    merged = spark.read.schema(merged.schema).parquet(f"{run}/rows")
    write_text_lines(merged.orderBy("batch_ms", "file_name", "line_no"), target or f"{run}/text", "line")
    return merged


BATCH_GAP_REPORT_SQL = """
WITH grid AS (SELECT range AS batch_ms FROM range(1640035972000, 1640036030001, 2000)),
per AS (
  SELECT CAST(substr(folder, 5) AS BIGINT) AS batch_ms, count(line)::BIGINT AS n_lines
  FROM batch_files WHERE regexp_full_match(folder, 'out-[0-9]+') GROUP BY 1)
SELECT g.batch_ms,
       CASE WHEN p.batch_ms IS NULL THEN 'missing' WHEN p.n_lines = 0 THEN 'empty' ELSE 'data' END AS status,
       coalesce(p.n_lines, 0)::BIGINT AS n_lines
FROM grid g LEFT JOIN per p USING (batch_ms)
"""


def batch_gap_report(
    spark: SparkSession, tables_dir: str,
    lo: int = RUN_FIRST_MS, hi: int = RUN_LAST_MS, step: int = RUN_STEP_MS,
) -> DataFrame:
    """Whether each expected batch's scored folder is missing, empty or has lines."""
    return B.batch_gap_report(batch_files(spark, tables_dir), lo, hi, step)


PREDICTION_COUNTS_BY_BATCH_SQL = """
SELECT CAST(substr(folder, 5) AS BIGINT) AS batch_ms,
       CAST(regexp_extract(line, '  SENTIMENT SCORE: (-?[0-9]+(\\.[0-9]+)?)$', 1) AS DOUBLE) AS score,
       count(*)::BIGINT AS n
FROM batch_files
WHERE regexp_full_match(folder, 'out-[0-9]+')
  AND regexp_matches(line, '  SENTIMENT SCORE: -?[0-9]+(\\.[0-9]+)?$')
GROUP BY 1, 2
"""


def prediction_counts_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored lines per batch and score from the stored output folders."""
    return B.prediction_counts_by_batch(batch_files(spark, tables_dir))


SPLIT_FIELDS_SQL = """
SELECT folder, file_name, line_no, string_split(line, ',') AS fields
FROM batch_files WHERE line IS NOT NULL
"""


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored line split into comma-separated fields."""
    return B.split_fields(batch_files(spark, tables_dir))
