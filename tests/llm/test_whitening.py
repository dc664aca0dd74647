"""Whitening against a plain decomposition. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sentiflow.llm import spectrum, whitening


def spread(values, seed=0):
    """A symmetric matrix with these eigenvalues."""
    turned = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))[0]
    return turned * values @ turned.T


@pytest.mark.parametrize(
    "values",
    [
        np.arange(20.0),
        1 + 1e-9 * np.arange(12),
        np.array([5.0, 5, 5, 2, 2, 0, 0]),
        np.array([1e12, 3e4, 1e3, 1e-6, 1e-9]),
        np.geomspace(1e-8, 1, 64),
        np.full(5, 2.0),
        np.array([3.0]),
        np.zeros(4),
    ],
)
def test_leading_eigenpairs(values):
    matrix = spread(values)
    matrix = (matrix + matrix.T) / 2
    scale = max(np.abs(values).max(), 1e-300)
    found, vectors = spectrum.leading_eigenpairs(matrix, 8)
    expected = np.sort(values)[::-1][: len(found)]
    assert len(found) == min(8, np.count_nonzero(values > 1e-12 * scale))
    assert np.allclose(found, expected, rtol=0, atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-12 * scale


def test_counts_match_the_eigenvalues():
    matrix = spread(np.arange(10.0))
    parts = spectrum.tridiagonal(matrix)
    assert [spectrum.count_above(*parts, x + 0.5, 1e-30) for x in range(10)] == list(range(9, -1, -1))


def plain_components(rows):
    kept = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    x = np.array([[math.floor(1024 * np.float64(np.float32(c))) + 100_000 for c in v] for _, v in kept], object)
    n, sums = len(x), x.sum(0)
    deviations = ((n * x - sums) ** 2).sum(1)
    centred = x.astype(float) - (sums / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(values)[::-1][:8]
    white = centred @ vectors[:, order] / np.sqrt(values[order])
    return [i for i, _ in kept], deviations, white, values[order] / values.sum()


def test_whitened_components(spark):
    dice = np.random.default_rng(5)
    matrix = dice.standard_normal((700, 12)) * np.linspace(0.1, 1, 12) + 3
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    rows += [rows[3], (-1, None), (-2, [None] * 12), (-3, [math.nan] + [0.0] * 11), (-4, [math.inf] * 12)]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as vector", "'x' as n")
    found = whitening.whitened_components(made.repartition(5)).collect()
    ids, deviations, white, explained = plain_components(rows)
    assert len(found) == 8 * len(ids)
    at = {}
    for k, i in enumerate(ids):
        at.setdefault(i, k)
    signs = [0] * 8
    for r in found:
        k, c = at[r.vec_id], r.component - 1
        assert r.n == len(ids) and r.deviation == deviations[k]
        assert math.isclose(r.explained, explained[c], rel_tol=1e-9)
        assert r.identity_error < 1e-9
        signs[c] = signs[c] or (1 if r.whitened * white[k, c] > 0 else -1)
        assert math.isclose(r.whitened, signs[c] * white[k, c], abs_tol=1e-8)


def test_embeddings_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])] * 3, [(1, [])]):
        assert whitening.whitened_components(spark.createDataFrame(rows, schema)).count() == 0
    few = spark.createDataFrame([(1, [1.0, 0.0, 5.0]), (2, [2.0, 0.0, 5.0]), (3, [0.0])], schema)
    assert {(r.vec_id, r.component, abs(round(r.whitened, 9))) for r in whitening.whitened_components(few).collect()} == {
        (1, 1, 1.0), (2, 1, 1.0)
    }
