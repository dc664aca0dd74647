"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.session import new_run_folder

# ASCII white space: the characters that separate words and pad lines.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    This cuts the lineage (a lost executor costs no recomputation of earlier
    steps), evaluates ``df`` once however often the result is read, and gives
    the planner the true size of the table, so that it broadcasts it only when
    it is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored by now.

    It does so when the driver's JVM collects garbage. On a large heap that may be
    long after, and the files of all steps would add up on the executors' disks.
    """
    gc.collect()  # Python's references to finished tables keep theirs in the JVM
    spark.sparkContext._jvm.System.gc()


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. ``lower`` does that on pure ASCII text
    and is several times as fast there as ``translate``."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often
    ``body`` uses it, also inside lambda functions."""
    return F.transform(F.array(value), body)[0]


def same(left: Column, right: Column) -> Column:
    """Equality that also holds between two nulls."""
    return left.eqNullSafe(right)


def kept_rows(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are ``kept`` by their ``doc_id`` and hashed text
    (``text_key``) in ``judged``, all columns as they were; of rows that repeat
    both, one. ``judged`` has a row for each of ``docs``."""
    release_shuffles(docs.sparkSession)
    kept = judged.filter("kept").select(F.struct("doc_id", "text_key").alias("kept"))
    rows = docs.select(F.struct("*").alias("row")).join(
        kept,
        same(F.col("row.doc_id"), F.col("kept.doc_id")) & (F.xxhash64("row.text") == F.col("kept.text_key")),
        "left_semi",
    )
    # A row that repeats both passes the join as often as it occurs.
    repeated = judged.groupBy("doc_id", "text_key").count().filter("count > 1").take(1)
    return rows.select("row.*").dropDuplicates(["doc_id", "text"]) if repeated else rows.select("row.*")
