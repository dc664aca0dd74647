"""Leading eigenvalues of a symmetric matrix by slicing its spectrum.

For a shift s, the signs of D in the factors LDLᵀ of V - sI tell how many
eigenvalues of V lie above s. Such counts isolate one eigenvalue after the other
in an interval of its own, Rayleigh quotient iteration then finds it to the last
digits in a few steps, and counts on both sides of the result certify its number.
"""

from __future__ import annotations

import math

import numpy as np

EPSILON = np.finfo(np.float64).eps


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and the off-diagonal of a tridiagonal matrix with the same
    eigenvalues, by Householder reflections. Its factors take one pass per shift."""
    a = np.array(v, np.float64)
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        reach = math.copysign(np.linalg.norm(mirror), -mirror[0])
        mirror[0] -= reach
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            rest = a[k + 1 :, k + 1 :]
            pull = rest @ mirror
            pull -= (mirror @ pull) * mirror
            rest -= 2 * (np.outer(mirror, pull) + np.outer(pull, mirror))
        a[k + 1, k] = reach
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float, tiny: float) -> int:
    """How many eigenvalues of the tridiagonal matrix exceed ``shift``."""
    count, pivot = 0, 1.0
    for entry, square in zip(diagonal.tolist(), [0.0, *(beside**2).tolist()]):
        pivot = entry - shift - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def _rayleigh(v: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to ``found``."""
    size = len(v)
    vector = np.random.default_rng(size).standard_normal(size)
    scale = np.abs(v).sum(1).max()
    best = (math.inf, shift, vector)
    for step in range(20):
        try:
            vector = np.linalg.solve(v - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(v - (shift + EPSILON * scale) * np.eye(size), vector)
        for _ in range(2):
            vector /= np.linalg.norm(vector)
            vector -= found @ (vector @ found)
        vector /= np.linalg.norm(vector)
        value = float(vector @ v @ vector)
        miss = float(np.linalg.norm(v @ vector - value * vector))
        if miss < best[0]:
            best = (miss, value, vector)
        elif step > 3 and best[0] < 1e-10 * scale:
            break
        if step > 1:  # the first steps keep the shift, to settle on its nearest eigenvalue
            shift = value
    return best[1], best[2]


def leading_eigenpairs(v: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above zero, falling, and their unit vectors
    as columns. Eigenvalues that are zero up to rounding are left out."""
    size = len(v)
    values, vectors = [], np.empty((size, 0))
    bound = float(np.abs(v).sum(1).max()) if size else 0.0
    if not bound:
        return np.array(values), vectors
    margin = 8 * size * EPSILON * bound
    parts = tridiagonal(v)

    def above(shift: float) -> int:
        return count_above(*parts, shift, EPSILON * EPSILON * bound)

    for number in range(1, min(count, above(margin)) + 1):
        low, high = 0.0, bound + margin
        while True:
            # Halve until the eigenvalue is alone, or equal to its neighbours.
            alone = False
            while not alone and high - low > margin:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= number else (low, middle)
                alone = above(low) - above(high) == 1
            value, vector = _rayleigh(v, (low + high) / 2, vectors)
            certain = above(value - margin) >= number > above(value + margin)
            if certain or high - low <= margin:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors
