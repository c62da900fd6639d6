"""Whitening of embeddings by their leading principal components, found by spectrum slicing.

The covariance is summed over all vectors on Spark; only its square matrix, which
depends on the dimension alone, reaches the driver. There an orthogonal change of
basis makes it tridiagonal. For any shift, the LDLᵀ factors of the shifted matrix
have as many negative pivots as there are eigenvalues below it (its inertia).
Such counts close in on each leading eigenvalue until it is alone in an interval,
Rayleigh quotient iteration converges to it from there, and two more counts
certify that it is the one wanted.

Entries are put on a grid of whole numbers first, so all sums are exact and
reruns agree to the last bit. Vectors that are null or hold null or non-finite
entries are left out; the others have equal length and entries below 2**40 in
magnitude. Components without variance are left out as well, so an empty table,
one vector or equal vectors give no rows. Repeated rows count each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.sources.store import materialize

GRID, OFFSET = 1024, 100_000
ROUNDING = 1e-12  # of the trace; eigenvalues below it are no variance


def on_grid(vectors: pa.ListArray) -> np.ndarray:
    """Arrow vectors as a matrix of whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) and np.abs(flat).max() >= 2.0 ** 40:
        raise ValueError("an entry is too large for the grid")
    return (np.floor(GRID * flat).astype(np.int64) + OFFSET).reshape(len(vectors), -1)


def finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``matrix``."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if size := np.linalg.norm(mirror):
            mirror /= size
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: positive pivots of the shifted matrix's LDLᵀ factors."""
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), 1e-300)
    above, pivot = 0, 1.0
    for d, b in zip(diagonal.tolist(), [0.0, *(beside ** 2).tolist()]):
        pivot = d - shift - b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows; at most ``most``, all with variance."""
    size = len(covariance)
    trace = np.trace(covariance) if size else 0.0
    if not trace > 0:
        return np.empty(0), np.empty((0, size))
    diagonal, beside = tridiagonal(covariance)
    slack = 1e-13 * trace
    values, vectors = [], np.empty((0, size))
    rng = np.random.default_rng(3)
    for nth in range(1, min(most, size) + 1):
        low, high = 0.0, 1.001 * trace
        while True:
            # Halve the interval until this eigenvalue is alone in it, or equal to others up to rounding.
            while high - low > slack and (count_above(diagonal, beside, low) - count_above(diagonal, beside, high) > 1 or high - low > 0.1 * high):
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(diagonal, beside, middle) >= nth else (low, middle)
            value, vector = iterate(covariance, (low + high) / 2, vectors, rng)
            if high - low <= slack or (count_above(diagonal, beside, value - slack) >= nth > count_above(diagonal, beside, value + slack)):
                break
            middle = (low + high) / 2  # it went to a neighbour: start from nearer
            low, high = (middle, high) if count_above(diagonal, beside, middle) >= nth else (low, middle)
        if value <= ROUNDING * trace:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def iterate(matrix: np.ndarray, shift: float, found: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept orthogonal to the vectors ``found``."""
    vector, value, best = rng.standard_normal(len(matrix)), shift, np.inf
    identity, nudge = np.eye(len(matrix)), np.finfo(float).eps * np.trace(matrix)
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - value * identity, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + nudge) * identity, vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        if step < 2:
            continue  # two steps with the shift as it is turn the random start towards the nearest eigenvector
        value = vector @ matrix @ vector
        rest = np.linalg.norm(matrix @ vector - value * vector)
        if rest >= best / 2:
            break
        best = rest
    return value, vector


def whiten(vectors: DataFrame, most: int, folder: str, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A row for each usable vector and leading component, at most ``most``.

    Gives the id, ``component`` (from 1, by falling variance), ``n`` (usable
    vectors), ``deviation`` (exact sum of squares of n times the vector less the
    sum of all; null beyond 64 bits), ``whitened`` (the centred vector on the
    component in units of its standard deviation), ``explained`` (share of the
    variance) and ``identity_error`` (how far the covariance of all ``whitened``
    is from the identity). Intermediate tables go to ``folder``.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector")).filter(finite(F.col("vector")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums = on_grid(b.column(0)).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], ["cell", "total"])

    n = rows.count()
    sums = rows.select("vector").mapInArrow(add, "cell int, total long").groupBy("cell").agg(F.sum("total")).orderBy("cell").collect()
    sums = np.array([r[1] for r in sums], np.int64)
    centre = (2 * sums + n) // (2 * n) if n else sums  # the nearest whole numbers to the means

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            away = (on_grid(b.column(0)) - centre).astype(np.float64)
            products = (away.T @ away).ravel()  # whole numbers, so exact below 2**53 in any order
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(products))), pa.array(products)], ["cell", "total"])

    products = (rows.select("vector").mapInArrow(multiply, "cell long, total double").groupBy("cell").agg(F.sum("total")).orderBy("cell").collect())
    size = len(sums)
    rest = (sums - n * centre) / max(n, 1)
    covariance = np.array([r[1] for r in products], float).reshape(size, size) / max(n, 1) - np.outer(rest, rest)
    values, components = leading_components(covariance, most)
    scaled = components / np.sqrt(values)[:, None]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = on_grid(b.column("vector"))
            out = (x - centre - rest) @ scaled.T
            far = n * x - sums
            if size * float(np.abs(far).max(initial=0)) ** 2 < 2.0 ** 62:
                deviation = (far ** 2).sum(axis=1).tolist()
            else:
                deviation = [d if (d := sum(v * v for v in r)) < 1 << 63 else None for r in far.tolist()]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(deviation, pa.int64()), pa.array(list(out), pa.list_(pa.float64()))],
                                             ["id", "deviation", "whitened"])

    key = rows.schema["id"].dataType.simpleString()
    projected = rows.mapInArrow(project, f"id {key}, deviation long, whitened array<double>") if len(values) else (
        rows.limit(0).select("id", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened")))
    projected = materialize(projected, folder, "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i, j in pairs]
    error = projected.agg(F.array_max(F.array(*errors))).first()[0] if errors else None
    explained = F.array(*(F.lit(float(v / np.trace(covariance))) for v in values)).cast("array<double>")
    return (projected.select("id", "deviation", F.posexplode("whitened").alias("nth", "whitened"))
            .select(F.col("id").alias(id), (F.col("nth") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("nth")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))
