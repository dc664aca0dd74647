"""Removing lines that many documents share.

Only hashes of lines are compared. They are range-partitioned and sorted by
line, document and position, so that one pass over each sorted range finds the
first occurrence of a line in each document. The result for a document is a
compressed bitmap of the lines it loses; its text is read again only to apply
it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.common import BLANKS, let, lower_ascii, read_documents, same, stored

# A line's occurrences are dealt into this many ranges by document, so that a
# line found in a third of all documents is not one task's work.
SLICES = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row per line of at least ``min_chars`` characters: its 128-bit hash
    (``a``, ``b``), its document (``doc_id``, ``text_key``) and position."""
    folded = _lines(lower_ascii(F.col("text")))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(folded))
        .select("doc_id", "text_key", "pos", F.btrim("col", F.lit(BLANKS)).alias("line"))
        .filter(F.length("line") >= min_chars)
        .select(
            F.xxhash64("line").alias("a"),
            F.xxhash64(F.lit(1), "line").alias("b"),
            F.pmod(F.col("text_key"), F.lit(SLICES)).cast("int").alias("slice"),
            "doc_id",
            "text_key",
            "pos",
        )
    )


def common_lines(hashes: DataFrame, min_docs: int) -> DataFrame:
    """Lines (``a``, ``b``) that stand in at least ``min_docs`` documents."""
    sliced = Window.partitionBy("a", "b", "slice").orderBy("doc_id", "text_key", "pos")
    before = F.lag(F.struct("doc_id", "text_key")).over(sliced)
    return (
        hashes.repartitionByRange("a", "b", "slice")
        .withColumn("first", ~same(before, F.struct("doc_id", "text_key")))
        .groupBy("a", "b", "slice")
        .agg(F.count_if("first").alias("n_docs"))
        .groupBy("a", "b")
        .agg(F.sum("n_docs").alias("n_docs"))
        .filter(F.col("n_docs") >= min_docs)
    )


def dropped_line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """For each document that loses lines: ``doc_id``, ``text_key`` and ``dropped``.

    ``dropped`` is a compressed bitmap: for each run of 64 lines with a loss, its
    number and a 64-bit mask. Lines are compared without ASCII white space at
    their ends and without regard to the case of A-Z. Those of at least
    ``min_chars`` characters that stand in ``min_docs`` documents or more are
    lost everywhere. A null text is one empty line. Rows that repeat an id and
    its text count as one document.
    """
    hashes = stored(line_hashes(docs, min_chars), "line-hashes")
    # Stored, so that the join may split a line that many documents have.
    common = stored(common_lines(hashes, min_docs), "common-lines")
    lost = hashes.join(common, ["a", "b"])
    return (
        lost.groupBy("doc_id", "text_key", F.shiftright("pos", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
        .groupBy("doc_id", "text_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Apply :func:`dropped_line_bitmaps`: one row per document with ``doc_id``,
    ``text`` (its other lines, joined by newlines), ``n_lines`` and ``n_dropped``."""
    maps = dropped_line_bitmaps(docs, min_docs, min_chars).select(
        F.col("doc_id").alias("map_id"), "text_key", "dropped"
    )
    lines = _lines(F.col("text"))
    none = F.create_map().cast("map<int,bigint>")

    def keep(mask: Column) -> Column:
        return F.filter(
            lines,
            lambda _, i: F.getbit(F.coalesce(mask[F.shiftright(i, 6)], F.lit(0).cast("long")), i % 64) == 0,
        )

    def dense(found: Column) -> Column:
        last = F.shiftright(F.size(lines) - 1, 6)
        return F.transform(F.sequence(F.lit(0), last), lambda w: F.try_element_at(found, w))

    kept = F.when(F.col("dropped").isNull(), lines).otherwise(
        let(dense(F.coalesce("dropped", none)), keep)
    )
    return (
        docs.select("doc_id", "text")
        .join(
            maps,
            same(F.col("doc_id"), F.col("map_id")) & (F.xxhash64("text") == F.col("text_key")),
            "left",
        )
        .select("doc_id", F.size(lines).cast("long").alias("n_lines"), kept.alias("kept"))
        .select(
            "doc_id",
            F.array_join("kept", "\n").alias("text"),
            "n_lines",
            (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        )
    )


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document and lines lost because ten documents or more share
    them, with the SHA-256 of the text that remains."""
    return drop_common_lines(read_documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
