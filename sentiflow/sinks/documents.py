"""Document-store sinks and sources.

The store is addressed by format, location and options, so a document
database connector can be plugged in where one is installed; without one,
JSON files in a folder serve as the collection. Appends never merge.

The merged store keeps every distinct document (a set union, so merging the same
input twice or in any order gives the same store) and exposes the current one of
each post. Posts are dealt into buckets by a hash. A merge reads and writes only
the buckets that new documents fall into, then publishes a list of where each
bucket now lies. Readers follow one such list, so they see the store before a
merge or after it, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sentiflow import session
from sentiflow.operators.documents import current_documents
from sentiflow.schemas import RESULT_DOC

# JSON collections keep timestamps to the microsecond.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Merges rewrite whole buckets. Another number needs a new store.
BUCKETS = 32
# A bucket is written in so many parts at most, by a hash of the post.
BUCKET_PARTS = 16
STORED_DOC = StructType([*RESULT_DOC.fields, StructField("line_id", LongType())])
CURRENT_DOC = StructType([*STORED_DOC.fields, StructField("n_copies", LongType())])


def _options(fmt: str, options: dict | None) -> dict:
    base = dict(JSON_OPTIONS) if fmt == "json" else {}
    base.update(options or {})
    return base


def append_documents(
    docs: DataFrame, location: str, fmt: str = "json", options: dict | None = None
) -> None:
    """Append documents to a collection; rows are added, never merged."""
    writer = docs.write.format(fmt).mode("append").options(**_options(fmt, options))
    if location:
        writer.save(location)
    else:
        writer.save()


def read_documents(
    spark: SparkSession, location: str, fmt: str = "json", options: dict | None = None,
    schema=RESULT_DOC,
) -> DataFrame:
    """Read a document collection with its declared schema."""
    reader = spark.read.format(fmt).schema(schema).options(**_options(fmt, options))
    return reader.load(location) if location else reader.load()


def stream_documents(
    spark: SparkSession, location: str, fmt: str = "json", options: dict | None = None,
    schema=RESULT_DOC, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a document collection as a stream with its declared schema."""
    reader = spark.readStream.format(fmt).schema(schema).options(**_options(fmt, options))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(location) if location else reader.load()


def _latest_version(spark: SparkSession, target: str) -> int | None:
    """The last published version. A list that was not written to its end does not count."""
    for version in sorted(map(int, session.list_children(spark, f"{target}/versions")), reverse=True):
        if "_SUCCESS" in session.list_children(spark, f"{target}/versions/{version}"):
            return version
    return None


def _buckets(spark: SparkSession, target: str) -> dict[int, str]:
    """The folder that holds each bucket in the latest version."""
    version = _latest_version(spark, target)
    if version is None:
        return {}
    listed = spark.read.schema("bucket int, folder string").parquet(f"{target}/versions/{version}")
    return {r.bucket: r.folder for r in listed.collect()}


def _read_buckets(spark: SparkSession, buckets: dict[int, str], table: str, schema: StructType) -> DataFrame:
    paths = [f"{folder}/{table}/bucket={bucket}" for bucket, folder in sorted(buckets.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("post_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def _write_buckets(rows: DataFrame, path: str) -> None:
    # Dealt by hash, as ranges would first be sampled, which computes all rows twice.
    part = F.pmod(F.hash("post_id"), F.lit(BUCKET_PARTS))
    rows.select("*", _bucket()).repartition("bucket", part).write.partitionBy("bucket").parquet(path)


def merge_documents(spark: SparkSession, target: str, docs: DataFrame) -> int:
    """Merge documents into the store at ``target``; returns its new version.

    Documents are the same if they agree in ``post_id``, ``doc_id`` and
    ``line_id`` (the feed line that a document was made from, if any). One that
    comes again replaces the earlier one, unless its ``scored_at`` is older.
    Merging nothing publishes no version and returns the latest (-1 if none). Of two merges at the same time, one fails.
    """
    latest = _latest_version(spark, target)
    if "line_id" not in docs.columns:
        docs = docs.withColumn("line_id", F.lit(None))
    fields = [F.col(f.name).cast(f.dataType) for f in STORED_DOC.fields]
    new_version = 0 if latest is None else latest + 1
    folder = f"{target}/data/{new_version}-{uuid.uuid4().hex[:8]}"
    docs.select(*fields).write.parquet(f"{folder}/incoming")
    incoming = spark.read.schema(STORED_DOC).parquet(f"{folder}/incoming")
    touched = {r.bucket for r in incoming.select(_bucket()).distinct().collect()}
    if not touched:
        return new_version - 1

    buckets = _buckets(spark, target)
    earlier = _read_buckets(spark, {b: buckets[b] for b in touched & buckets.keys()}, "docs", STORED_DOC)
    both = earlier.withColumn("new", F.lit(0)).unionByName(incoming.withColumn("new", F.lit(1)))
    whole = F.struct(*STORED_DOC.names)
    merged = both.groupBy("post_id", "doc_id", "line_id").agg(
        F.max_by(whole, F.struct("scored_at", "new")).alias("latest")
    )
    _write_buckets(merged.select("latest.*"), f"{folder}/docs")
    now = dict.fromkeys(touched, folder)
    _write_buckets(current_documents(_read_buckets(spark, now, "docs", STORED_DOC)), f"{folder}/current")
    listed = spark.createDataFrame(sorted((buckets | now).items()), "bucket int, folder string")
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{target}/versions/{new_version}")
    return new_version


def current_view(spark: SparkSession, target: str) -> DataFrame:
    """The current document per post of the latest version, with ``n_copies`` stored
    for the post and the ``line_id`` it was made from, if any."""
    buckets = _buckets(spark, target)
    if not buckets:
        raise FileNotFoundError(f"no merged documents under {target}")
    return _read_buckets(spark, buckets, "current", CURRENT_DOC)
