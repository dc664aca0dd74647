"""CSV corpora with declared schemas, read in splits.

The raw corpus is headerless with six fields; the prepared corpus has a header,
an unnamed index column, a label and a printed token list. Schemas are always
declared. A doubled quote inside a quoted field is one quote (``escape='"'``).
Only a newline ends a line, so carriage returns in text stay as they are.

Quoted fields may hold line breaks. Spark's own reader then reads each file in
one task, so batch reads go another way: a line starts a record if an even number
of quotes stands before it in its file. One pass counts the quotes of each split,
a second one joins the lines of each record within its split. Only splits with a
border inside a record are read once more, to put those records together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sentiflow.schemas import PREPARED_CSV, RAW_CORPUS

# Only an unquoted empty field is null; a quoted empty field ("") is an empty
# string. The reader's null marker is set to a character that does not occur
# in text so that the two stay distinct.
NULL_MARKER = "\u0000"
FORMAT = {"escape": '"', "nullValue": NULL_MARKER, "lineSep": "\n"}

_SPLIT = ["file", "start"]
# A record, or a piece of one that crosses splits: ``opens`` where it begins in this
# split, ``first`` where it is the first of its file.
_RECORDS = "file string, start long, record string, whole boolean, opens boolean, first boolean"
_RECORD_ROWS = pa.schema(
    {
        "file": pa.string(), "start": pa.int64(), "record": pa.string(),
        "whole": pa.bool_(), "opens": pa.bool_(), "first": pa.bool_(),
    }
)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record. Splits come one after the other, each with its
    lines in order; ``inside`` tells whether a split begins within quotes."""
    # ``left`` has the lines of a record that has not ended yet.
    split, left, odd, opens, first = None, [], False, False, False

    def rows(lines: list[pa.Array], ends: list[int], ended: bool) -> pa.RecordBatch:
        """Records of one split, by where they end. Only the first may have begun before it."""
        lists = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.concat_arrays(lines))
        later = np.arange(len(ends)) > 0
        opened = later | opens
        file, start = (pa.repeat(pa.scalar(x), len(ends)) for x in split)
        flags = [pa.array(x) for x in (opened & ended, opened, ~later & first)]
        return pa.RecordBatch.from_arrays([file, start, pc.binary_join(lists, "\n"), *flags], schema=_RECORD_ROWS)

    for batch in batches:
        quotes = pc.count_substring(batch["value"], '"').to_numpy(zero_copy_only=False)
        files = batch["file"].dictionary_encode().indices.to_numpy()
        moves = np.flatnonzero(np.diff(files) | np.diff(batch["start"].to_numpy())) + 1
        for i, j in pairwise([0, *moves.tolist(), len(batch)] if len(batch) else []):
            file, start, inside = (batch[c][i].as_py() for c in ("file", "start", "inside"))
            if (file, start) != split:
                if left:
                    yield rows(left, [sum(map(len, left))], False)
                split, left, odd, opens, first = (file, start), [], inside, not inside, start == 0
            lines = batch["value"].slice(i, j - i)
            open_after = (np.cumsum(quotes[i:j]) + odd) % 2
            odd = bool(open_after[-1])
            ends = (np.flatnonzero(open_after == 0) + 1).tolist()
            if ends:
                before = sum(map(len, left))
                yield rows([*left, lines], [before + end for end in ends], True)
                left, opens, first = [], True, False
                lines = lines.slice(ends[-1])
            if len(lines):
                left.append(lines)
    if left:
        yield rows(left, [sum(map(len, left))], False)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text: ``file``, ``record`` and whether it is the
    ``first`` of its file. Quoted fields may hold line breaks."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    up_to_end = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    counted = lines.groupBy(*_SPLIT).agg(F.sum(quotes).alias("quotes"))
    splits = counted.withColumn("before", F.sum("quotes").over(up_to_end) - F.col("quotes")).select(
        *_SPLIT, (F.col("before") % 2 == 1).alias("inside"), ((F.col("before") + F.col("quotes")) % 2 == 1).alias("cut")
    )

    def records_in(some: DataFrame) -> DataFrame:
        # One row per split. A shuffle would lose the order of the lines.
        placed = lines.join(F.broadcast(some), _SPLIT)
        return placed.select(*_SPLIT, "inside", "value").mapInArrow(_records, _RECORDS)

    # Mostly there are no such splits, and then Spark leaves out this scan.
    pieces = records_in(splits.where("inside or cut")).where("not whole")
    up_to_here = Window.partitionBy("file").orderBy("start", "opens")
    joined = (
        pieces.withColumn("number", F.count_if("opens").over(up_to_here))
        .groupBy("file", "number")
        .agg(
            F.array_sort(F.collect_list(F.struct("start", "opens", "record"))).alias("pieces"),
            F.bool_or("first").alias("first"),
        )
        .select("file", F.array_join("pieces.record", "\n").alias("record"), "first")
    )
    return records_in(splits).where("whole").select("file", "record", "first").unionByName(joined)


def _source_name(path: str) -> Column:
    """The name of a file; of one stored in parts, that of its folder ``file_name=...``."""
    folder = F.regexp_extract(path, "/file_name=([^/]+)/", 1)
    return F.when(folder != "", folder).otherwise(F.element_at(F.split(path, "/"), -1)).alias("file_name")


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = False) -> DataFrame:
    """Read CSV files with a declared schema, large ones in many tasks; adds ``file_name``."""
    records = csv_records(spark, path).where(F.trim("record") != "")
    if header:
        records = records.where(~F.col("first"))
    fields = F.from_csv("record", schema.simpleString()[len("struct<") : -1].replace(":", " "), FORMAT)
    return records.select(_source_name("file"), fields.alias("row")).select(
        "file_name", "row.*"
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless labelled corpus as ``_c0 int, _c1 .. _c5 string``."""
    return read_csv(spark, path, RAW_CORPUS).drop("file_name")


def read_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read prepared corpus files: file_name, row_id, score and printed words."""
    return read_csv(spark, path, PREPARED_CSV, header=True)


def stream_prepared_csv(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream prepared corpus files arriving in a folder (schema declared).

    A stream reads each arriving file in one task, so large ones should arrive in parts.
    """
    reader = spark.readStream.schema(PREPARED_CSV).options(header="true", multiLine="true", **FORMAT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.csv(path)
    return df.select(_source_name("_metadata.file_path"), "row_id", "score", "words")
