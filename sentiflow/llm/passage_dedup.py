"""Removing passages that repeat across documents.

Texts are cut into units at sentence and line ends. Digests of the normalised
units are grouped over the whole corpus; the occurrence with the smallest
document id and position stays, the others are repeats. Only runs of repeated
units that are long enough to be a passage are removed, so that common short
sentences stay. Spans refer to the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.batches import slices
from sentiflow.llm.common import read_documents, same, stored

# A passage's first and last sentence may be joined to other text and so differ;
# what repeats of a passage of 50 words is then about half of it.
MIN_WORDS = 25

_UNITS = "doc_id long, text_key long, unit int, start int, stop int, n_words int, a long, b long"


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh3_128_digest
    for part in slices(batches):
        lists = pc.split_pattern_regex(pc.fill_null(part["text"], ""), r"[.!?\n]")
        units = lists.flatten()
        if not len(units):
            continue
        bounds = lists.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        doc = np.repeat(np.arange(len(part)), np.diff(bounds))
        stops = np.cumsum(pc.utf8_length(units).to_numpy().astype(np.int64) + 1)
        first = np.concatenate([[0], stops])[bounds[:-1]]
        starts = np.concatenate([[0], stops[:-1]]) - first[doc]
        stops = stops - first[doc]
        stops[bounds[1:] - 1] -= 1  # no separator follows a text's last unit
        folded = pc.ascii_trim_whitespace(pc.ascii_lower(units))
        filled = pc.not_equal(folded, "").to_numpy(zero_copy_only=False)
        number = np.cumsum(filled)
        number -= np.concatenate([[0], number])[bounds[:-1]][doc]
        folded = folded.filter(pa.array(filled))
        n_words = pc.list_value_length(pc.ascii_split_whitespace(folded))
        hashes = np.frombuffer(b"".join(digest(x) for x in folded.to_pylist()), np.int64).reshape(-1, 2)
        rows = pa.array(doc[filled])
        yield pa.record_batch(
            [
                part["doc_id"].take(rows),
                part["text_key"].take(rows),
                *(pa.array(x[filled].astype(np.int32)) for x in (number, starts, stops)),
                n_words,
                pa.array(hashes[:, 0].copy()),
                pa.array(hashes[:, 1].copy()),
            ],
            ["doc_id", "text_key", "unit", "start", "stop", "n_words", "a", "b"],
        )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages that already stand in an earlier document, or earlier in the same.

    Returns a row per passage to remove: ``doc_id``, ``text_key``, ``start`` and
    ``stop`` (characters of the original text, from 0, stop excluded),
    ``n_words`` and ``first_doc_id``, where its first sentence stays. Documents
    without repeats have no rows. Units are compared without white space at
    their ends and without regard to the case of A-Z. Null ids rank first. Rows
    that repeat an id and its text are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    units = stored(texts.mapInArrow(_cut, _UNITS), "text-units")
    place = F.struct("doc_id", "text_key", "unit")
    repeated = stored(
        units.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("a", "b"),
        "repeated-units",
    )
    candidates = stored(units.join(repeated, ["a", "b"]), "repeated-occurrences")
    firsts = stored(candidates.groupBy("a", "b").agg(F.min(place).alias("first")), "first-occurrences")
    by_doc = Window.partitionBy("doc_id", "text_key").orderBy("unit")
    return (
        candidates.join(firsts, ["a", "b"])
        .filter(place != F.col("first"))
        .repartition("doc_id", "text_key")
        .dropDuplicates(["doc_id", "text_key", "unit"])
        .withColumn("run", F.col("unit") - F.row_number().over(by_doc))
        .groupBy("doc_id", "text_key", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.sum("n_words").alias("n_words"),
            F.min_by("first", "unit")["doc_id"].alias("first_doc_id"),
        )
        .filter(F.col("n_words") >= min_words)
        .drop("run")
    )


def remove_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without their repeated passages, all columns kept."""
    spans = repeated_passages(docs, min_words)
    cuts = spans.groupBy(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key")).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cuts")
    )

    def rest(text: Column, found: Column) -> Column:
        """What stands before each cut, and after the last one."""
        begins = F.concat(F.array(F.lit(0)), found["stop"])
        ends = F.concat(found["start"], F.array(F.length(text)))
        pieces = F.transform(
            F.arrays_zip(begins.alias("b"), ends.alias("e")),
            lambda x: F.substring(text, x["b"] + 1, F.greatest(x["e"] - x["b"], F.lit(0))),
        )
        return F.array_join(pieces, "")

    carried = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text")
    joined = carried.join(
        cuts,
        same(F.col("doc.doc_id"), F.col("cut_id")) & (F.xxhash64(text) == F.col("cut_key")),
        "left",
    )
    left = F.when(F.col("cuts").isNull(), text).otherwise(rest(text, F.col("cuts")))
    return joined.select(F.col("doc").withField("text", left).alias("doc")).select("doc.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages to remove from the documents table because they repeat others."""
    return repeated_passages(read_documents(spark, tables_dir)).drop("text_key")
