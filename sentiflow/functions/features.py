"""Hashed term-count features.

Tokens are hashed by Spark ML's ``HashingTF`` (MurmurHash3 x86 32-bit, seed
42, over UTF-8 bytes, non-negative modulo the bucket count), giving a sparse
vector of raw counts with no weighting or normalisation. ``sparse_parts``
exposes a vector's buckets and counts as plain arrays so that aggregations
over buckets can run as ordinary DataFrame operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow import settings as S

SPARSE_PARTS_TYPE = T.StructType(
    [
        T.StructField("indices", T.ArrayType(T.IntegerType())),
        T.StructField("counts", T.ArrayType(T.DoubleType())),
    ]
)


def non_null_tokens(words: Column | str) -> Column:
    """Token array with null lists read as empty ones."""
    c = F.col(words) if isinstance(words, str) else words
    return F.coalesce(c, F.array().cast("array<string>"))


def hash_tokens(
    df: DataFrame,
    words_col: str,
    output_col: str = "features",
    num_features: int = S.NUM_FEATURES,
) -> DataFrame:
    """Add a sparse term-count vector of ``words_col`` (null lists are empty)."""
    tmp = f"__{output_col}_tokens"
    hasher = HashingTF(inputCol=tmp, outputCol=output_col, numFeatures=num_features)
    return hasher.transform(df.withColumn(tmp, non_null_tokens(words_col))).drop(tmp)


def as_sparse(v: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Index and value lists of a batch of vectors (Arrow struct array).

    Sparse vectors pass through as they are; dense ones (rare here) are
    converted to their non-zero entries.
    """
    kinds, _size, indices, values = v.flatten()
    dense = np.asarray(kinds.to_numpy(zero_copy_only=False)) == 1
    if not dense.any():
        return indices.cast(pa.list_(pa.int32())), values.cast(pa.list_(pa.float64()))
    idx_rows, val_rows = [], []
    for is_dense, idx, vals in zip(dense, indices.to_pylist(), values.to_pylist()):
        if is_dense:
            arr = np.asarray(vals, dtype=np.float64)
            nz = np.flatnonzero(arr)
            idx_rows.append(nz.astype(np.int32).tolist())
            val_rows.append(arr[nz].tolist())
        else:
            idx_rows.append(idx)
            val_rows.append(vals)
    return pa.array(idx_rows, pa.list_(pa.int32())), pa.array(val_rows, pa.list_(pa.float64()))


def _sparse_parts(v: pa.Array) -> pa.Array:
    indices, counts = as_sparse(v)
    return pa.StructArray.from_arrays([indices, counts], names=["indices", "counts"])


_sparse_parts_udf = F.arrow_udf(_sparse_parts, SPARSE_PARTS_TYPE)


def sparse_parts(vector: Column | str) -> Column:
    """Struct of a vector's non-zero bucket indices (ascending) and counts."""
    c = F.col(vector) if isinstance(vector, str) else vector
    return _sparse_parts_udf(c)


def hash_features(
    df: DataFrame, words_col: str = "words", num_features: int = S.NUM_FEATURES
) -> DataFrame:
    """Replace ``words_col`` by hashed ``indices`` and ``counts`` arrays."""
    hashed = hash_tokens(df, words_col, "__features", num_features)
    others = [c for c in df.columns if c != words_col]
    return hashed.select(
        *others,
        sparse_parts("__features").alias("__parts"),
    ).select(*others, "__parts.indices", "__parts.counts")
