"""Streaming sources with declared schemas.

File sources are replayable, so a query restarted from its checkpoint resumes
exactly where it stopped; a socket source is not, so it makes no exactly-once
claim across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Stream rows of files arriving in a folder (oldest files first)."""
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def socket_lines(spark: SparkSession, host: str, port: int = 5555) -> DataFrame:
    """UTF-8 text lines received on a TCP socket, as ``value``."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", port).load()
    )


def text_folder_stream(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines of text files appearing in the sub-folders of ``root``.

    Returns ``folder`` (the sub-folder name), ``file_name`` and ``line``. Hidden
    and marker files (names starting with '_' or '.') are never read.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(f"{root.rstrip('/')}/*/*")
    path = F.col("_metadata.file_path")
    return df.select(
        F.element_at(F.split(path, "/"), -2).alias("folder"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )


def read_batch_folders(spark: SparkSession, root: str, folders: str = "*") -> DataFrame:
    """Lines of the per-batch text folders under ``root`` as a batch table.

    Returns (folder, file_name, line_no, line), the shape the batch-folder
    operators take. Each file is read whole so its line numbers are exact;
    batch files are one micro-batch each, so files stay small. Marker and
    hidden files (names starting with '_' or '.') are skipped by the reader.
    """
    files = spark.read.text(f"{root.rstrip('/')}/{folders}/*", wholetext=True)
    path = F.col("_metadata.file_path")
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select(
        F.element_at(F.split(path, "/"), -2).alias("folder"),
        F.col("_metadata.file_name").alias("file_name"),
        F.when(F.col("value") != "", F.split(body, "\n", -1)).otherwise(F.array().cast("array<string>")).alias("lines"),
    ).select("folder", "file_name", F.posexplode("lines").alias("line_no", "line")).select(
        "folder", "file_name", F.col("line_no").cast("int"), "line"
    )
