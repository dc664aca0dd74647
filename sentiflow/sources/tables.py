"""Reading the stored input tables of the workload by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sentiflow import schemas

# Declared schema of each stored input table; reads never infer.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "corpus_raw": schemas.RAW_CORPUS,
    "prepared_rows": schemas.PREPARED_ROWS,
    "feed_archive": schemas.FEED_LINES,
    "feed_lines": schemas.FEED_LINES,
    "relay_lines": schemas.RELAY_LINES,
    "batch_files": schemas.BATCH_FILES,
    "fallback_files": schemas.BATCH_FILES,
    "result_docs": schemas.RESULT_DOC,
    "token_lists": schemas.TOKEN_LISTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table with its declared schema; filters and
    projections push into the scan."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow scan over the cluster before heavy per-row work.

    A table stored as one file (or one row group) scans in a single task;
    text cleaning, stemming and hashing would then run on one core. When the
    scan has fewer partitions than the default parallelism, rows are dealt
    round-robin to that many partitions. Large multi-file inputs already have
    enough partitions and are left as they are, so they pay no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_spread(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table, spread over the cluster for heavy per-row work."""
    return spread(read_table(spark, tables_dir, name))
