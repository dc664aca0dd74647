"""Result documents: building, merging, attaching and rendering.

A result document holds a post's original text with its processed tokens and
predicted label. Documents may be stored more than once per post; the current
one is the latest by ``scored_at`` (ties to the larger ``doc_id``). Picking it
is a ``max`` over a struct led by those two fields, which combines map-side,
so a post stored very many times does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.text import annotate_score

DOC_COLUMNS = ("doc_id", "post_id", "original", "result", "scored_at")


def result_documents(scored: DataFrame, text_col: str = "text") -> DataFrame:
    """One document per scored row: original text, result struct, build time."""
    return scored.select(
        "line_id",
        "post_id",
        F.col(text_col).alias("original"),
        F.struct(
            F.col("words").alias("words"), F.col("prediction").cast("int").alias("prediction")
        ).alias("result"),
        F.current_timestamp().alias("scored_at"),
    )


def current_documents(docs: DataFrame) -> DataFrame:
    """The latest document per post_id plus ``n_copies`` stored for it.

    Where documents have a ``line_id``, those made from a feed line are newer than
    all others, and the largest ``line_id`` is the latest.
    """
    order = [c for c in ("line_id", "scored_at", "doc_id") if c in docs.columns]
    columns = [*order, "original", "result"]
    latest = docs.groupBy("post_id").agg(
        F.max(F.struct(*columns)).alias("d"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return latest.select("post_id", "d.*", "n_copies")


def attach_scores(posts: DataFrame, docs: DataFrame) -> DataFrame:
    """Each post (first delivery) with the prediction of its current document."""
    first = posts.groupBy("post_id").agg(F.min(F.struct("line_id", "text")).alias("f"))
    current = current_documents(docs).select(
        "post_id", F.col("result.prediction").alias("prediction")
    )
    return first.join(current, "post_id", "left").select(
        "post_id", F.col("f.text").alias("text"), "prediction"
    )


def annotate_documents(docs: DataFrame) -> DataFrame:
    """Each document rendered as a text line with its score suffix."""
    return docs.select(
        "doc_id", annotate_score(F.col("original"), F.col("result.prediction")).alias("line")
    )
