"""Whitening of embeddings: projection on the leading principal components, each
scaled to unit variance.

The covariance is added up over the cluster from rows that are centred first. It
has as many rows and columns as an embedding has entries, whatever the number of
embeddings, and only this matrix is decomposed in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.common import stored
from sentiflow.llm.spectrum import leading_eigenpairs

COMPONENTS = 8
# Entries become whole numbers in steps of 1/1024, all of them positive.
STEPS = 1024
OFFSET = 100_000
# Entries are cut off here, far beyond any embedding, so that they fit into a long.
LARGEST = 2.0**31


class Whitening(NamedTuple):
    """What a fit leaves: ``projection`` turns a centred vector into a white one,
    ``explained`` is each component's share of the whole variance."""

    count: int
    sums: list
    mean: np.ndarray
    projection: np.ndarray
    explained: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), size)


def covariance(vectors: DataFrame, mean: np.ndarray, count: int) -> np.ndarray:
    """The covariance (divisor ``count``) of the column ``vector``, centred at ``mean``."""
    size = len(mean)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch["vector"], size) - mean
            total += centred.T @ centred
        yield pa.record_batch([pa.array(range(size)), pa.array(list(total))], ["line", "entries"])

    def added(lines: pa.Table) -> pa.Table:
        total = _matrix(lines["entries"].combine_chunks(), size).sum(0)
        return pa.table({"line": lines["line"][:1], "entries": [total]})

    schema = "line long, entries array<double>"
    lines = vectors.select("vector").mapInArrow(products, schema).groupBy("line").applyInArrow(added, schema)
    result = np.zeros((size, size))
    for line, entries in lines.collect():
        result[line] = entries
    return result / max(count, 1)


def totals(vectors: DataFrame) -> tuple[int, list, np.ndarray]:
    """How many vectors there are, the sums of their entries and their mean."""
    entries = vectors.select(F.posexplode("vector").alias("at", "x"))
    rows = entries.groupBy("at").agg(F.sum("x").alias("total"), F.count("x").alias("n")).orderBy("at").collect()
    count, sums = rows[0]["n"] if rows else 0, [r["total"] for r in rows]
    return count, sums, np.array([x / count for x in sums], np.float64)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit to the column ``vector``, an array of numbers of one length in every row."""
    count, sums, mean = totals(vectors)
    spread = covariance(vectors, mean, count)
    values, directions = leading_eigenpairs(spread, components)
    return Whitening(count, sums, mean, directions / np.sqrt(values), values / max(np.trace(spread), 1e-300))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Replace the column ``vector`` by its white projection; other columns stay."""
    size = len(model.mean)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = (_matrix(batch["vector"], size) - model.mean) @ model.projection
            at = batch.schema.get_field_index("vector")
            yield batch.set_column(at, "vector", pa.array(list(white), pa.list_(pa.float64())))

    fields = [f"`{c}` {'array<double>' if c == 'vector' else t}" for c, t in vectors.dtypes]
    return vectors.mapInArrow(project, ", ".join(fields))


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, the embedding in whole steps, of usable rows.

    Embeddings of another length than most are unusable too.
    """
    steps = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda c: F.floor(F.greatest(F.least(STEPS * c, F.lit(LARGEST)), F.lit(-LARGEST))) + OFFSET,
    )
    rows = embeddings.filter(usable(F.col("embedding"))).select("vec_id", steps.alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").take(1)
    return rows.filter(F.size("vector") == (lengths[0]["length"] if lengths else 0))


def whitened_components(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``embedding``, in whole steps, and report how well that went.

    Returns a row per usable embedding and component: ``vec_id``, ``component``
    (from 1, by falling variance), ``n`` (embeddings fitted), ``deviation`` (the
    squared distance from the mean, times n squared; null beyond a long),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``, by how much the covariance of the whitened rows differs
    from the identity at most. Null embeddings and those with null or non-finite
    entries have no rows; components without variance have none either, so equal
    embeddings alone give none. Rows that repeat an id are embeddings of their own.
    """
    rows = stored(whole_numbers(embeddings), "embeddings-in-steps")
    model = fit(rows, components)

    exact = "decimal(38,0)"
    sums = F.array(*map(F.lit, model.sums)).cast("array<long>")
    apart = F.zip_with("vector", sums, lambda x, s: (x * model.count - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast(exact), lambda total, x: (total + x * x).cast(exact))
    measured = rows.select("vec_id", deviation.try_cast("long").alias("deviation"), "vector")
    white = stored(whiten(measured, model), "whitened-embeddings")

    _, _, mean = totals(white)
    error = np.abs(covariance(white, mean, model.count) - np.eye(len(mean))).max(initial=0.0)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("vector").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored embeddings on their eight leading components."""
    return whitened_components(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
