"""Whitening against numpy's eigenvectors and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from carepath.llm import whitening
from carepath.sources.store import run_folder

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((700, 12)) @ rng.standard_normal((12, 12)) / 9).astype(np.float32)
    # Made-up vectors that must be left out.
    odd = [(-1, None, ""), (-2, [None] + [0.5] * 11, ""), (-3, [float("nan")] * 12, ""), (-4, [float("-inf")] * 12, "")]
    rows = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)] + odd, SCHEMA)
    found = whitening.whiten(rows, 5, run_folder(spark, "test")).collect()
    assert len(found) == 700 * 5

    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    away = x - x.mean(axis=0)
    values, components = np.linalg.eigh(away.T @ away / 700)
    got = np.empty((700, 5))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == int(((700 * x[r["vec_id"]] - x.sum(axis=0)) ** 2).sum()) and r["n"] == 700
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9) and r["identity_error"] < 1e-9
    for k in range(5):
        want = away @ components[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(got[:, k], want * np.sign(want @ got[:, k]), atol=1e-8)


@pytest.mark.parametrize("values", [[9.0, 9.0, 9.0, 4.0, 4.0, 1.0], [5.0, 5.0 - 1e-9, 2.0, 1e-3, 0.0, 0.0], [1e6, 3.0, 3.0, 3.0, 2.0, 1e-3], [7.0, 0.0, 0.0, 0.0, 0.0, 0.0]])
def test_equal_and_missing_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((6, 6)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 6)
    kept = [v for v in values if v > 0]
    assert np.allclose(found, kept, atol=1e-9 * sum(values))
    assert np.allclose(vectors @ matrix @ vectors.T, np.diag(kept), atol=1e-7 * sum(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(kept)), atol=1e-12)


def test_tables_without_variance(spark):
    for rows in ([], [(1, [0.5, 0.25], "")], [(1, [0.5, 0.25], "")] * 3, [(1, None, "")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA), 8, run_folder(spark, "test")).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(i, [float(i % 2) * 4e6, 0.0], "") for i in range(4)]
    assert {r["deviation"] for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA), 1, run_folder(spark, "test")).collect()} == {None}
