"""Exact de-duplication of documents by content-defined chunk recipes.

Each text is cut into chunks at places that its content decides (the first
sentence or line end after 1,024 characters), and every chunk is replaced by an
identifier. A text is then the ordered list of its identifiers, its recipe, and
equal texts are those with equal recipes. Only recipes are shuffled, some 64
bytes for each few thousand characters, so long documents never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.common import kept_rows, lower_ascii, read_documents, stored

# At least 1,024 characters, then up to the next sentence or line end; texts
# without such ends are cut every 16,384 characters.
CHUNK = r"(?s).{1023,16383}?(?:[.!?]\s|\n)|.{1,16384}"

_LOWEST = -(2**63)


def recipes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``text_sha256`` and the ``recipe`` of every document."""
    text = F.coalesce("text", F.lit(""))
    chunks = F.regexp_extract_all("folded", F.lit(CHUNK), F.lit(0))
    return docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        lower_ascii(text).alias("folded"),
    ).select(
        "doc_id",
        "text_key",
        F.sha2("folded", 256).alias("text_sha256"),
        F.transform(
            chunks,
            lambda c: F.struct(
                F.sha2(c, 256).alias("id"), F.xxhash64(c).alias("check"), F.length(c).alias("size")
            ),
        ).alias("recipe"),
    )


def verify_chunks(found: DataFrame) -> None:
    """De-duplicate the chunks to their identifiers and make sure that each
    identifier stands for one content: all its occurrences must agree in length
    and in a second, unrelated hash. A disagreement stops the job, since it
    would merge different documents."""
    chunk = found.select(F.explode("recipe").alias("c")).select("c.*")
    unlike = (
        chunk.groupBy("id")
        .agg(
            F.min("check").alias("a"), F.max("check").alias("b"),
            F.min("size").alias("m"), F.max("size").alias("n"),
        )
        .filter("a <> b or m <> n")
    )
    clash = unlike.take(1)
    if clash:
        raise ValueError(f"chunk identifier {clash[0]['id']} stands for different contents")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id of its
    group), ``group_size``, ``kept``, ``text_sha256`` of the folded text, and
    ``text_key``. A null text counts as empty, and empty texts equal each other.
    Null ids rank below all others. Rows that repeat an id and its text are
    copies too: of those that could stay, one does. No rows in, no rows out.
    """
    found = stored(recipes(docs).withColumn("row", F.monotonically_increasing_id()), "recipes")
    verify_chunks(found)
    recipe = F.transform("recipe", lambda c: c["id"]).alias("recipe")
    listed = found.select("doc_id", "row", "text_key", "text_sha256", recipe)
    # Stored, so that the join below may split a recipe that many documents share.
    groups = stored(
        listed.groupBy(F.col("recipe").alias("shared")).agg(
            F.max("doc_id").alias("keep_id"),
            F.max_by("row", F.coalesce("doc_id", F.lit(_LOWEST))).alias("keep_row"),
            F.count(F.lit(1)).alias("group_size"),
        ),
        "recipe-groups",
    )
    return listed.join(groups, F.col("recipe") == F.col("shared")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that :func:`exact_duplicates` keeps, with all their columns."""
    return kept_rows(docs, stored(exact_duplicates(docs), "exact-duplicates"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies in the documents table: which document of each group stays."""
    return exact_duplicates(read_documents(spark, tables_dir)).drop("text_key")


DOCUMENT_COPIES_SQL = """
with folded as (
  select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz') as t from documents)
select doc_id, max(doc_id) over g as keep_id, count(*) over g as group_size,
  doc_id = max(doc_id) over g as kept, sha256(t) as text_sha256
from folded window g as (partition by t)
"""
