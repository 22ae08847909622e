"""Singular values and whitened vectors against numpy and exact sums."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelscope.llm import singular, whitening

RNG = np.random.default_rng(3)


def _with_values(values):
    n = len(values)
    left, right = (np.linalg.qr(RNG.normal(size=(n, n)))[0] for _ in range(2))
    return left * np.asarray(values, float) @ right.T


@pytest.mark.parametrize("matrix", [
    np.triu(RNG.normal(size=(64, 64))), _with_values(np.linspace(1, 1.001, 40)), _with_values([3, 2, 2, 2, 1, 1e-3]),
    _with_values([5, 4, 0, 0, 0]), np.diag([2.0, 2.0, 1.0, 0.0]), np.eye(5), np.ones((3, 3)), np.array([[2.0]]), np.diag([1e-8, 1.0, 1e8])])
def test_singular_values_and_vectors(matrix):
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    values, vectors = singular.right_singular(matrix, len(matrix))
    assert len(values) == np.linalg.matrix_rank(matrix)
    assert np.allclose(values, want[:len(values)], rtol=1e-12 * want[0] / values[-1] if values[-1] < 1e-3 else 1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-9 * want[0])


def test_graded_values_keep_their_digits():
    diagonal, upper = 10.0 ** -np.arange(12), 10.0 ** -np.arange(11) / 3
    values = singular.squared_singular_values(diagonal, upper)
    assert math.isclose(np.prod(values), np.prod(diagonal**2), rel_tol=1e-12)  # the determinant


@pytest.fixture(scope="module")
def table(spark):
    rows = (RNG.normal(size=(900, 12)) @ RNG.normal(size=(12, 12)) * 40).astype(int) + 1_000_000
    rows[:300] = rows[0]  # many equal vectors
    made = [(i, [int(x) for x in v], "x") for i, v in enumerate(rows)]
    odd = [(-1, None, None), (-2, [1, None], None), (-3, [1, 2], None), (-4, [], None)]
    return rows, spark.createDataFrame(made + odd, "vec_id long, vector array<long>, count string").repartition(40)


def test_whitened_vectors(table):
    rows, frame = table
    model = whitening.fit_whitening(frame, components=8)
    assert model.count == len(rows) and model.sums.tolist() == rows.sum(axis=0).tolist()
    centred = rows - rows.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    assert np.allclose(model.variances, variances[::-1][:8], rtol=1e-9)
    assert math.isclose(model.total, variances.sum(), rel_tol=1e-9)
    out = frame.withColumn("whitened", model("vector")).cache()
    got = {r.vec_id: r.whitened for r in out.collect()}
    assert all(got.pop(i) is None for i in (-1, -2, -3, -4))
    want = centred @ directions[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    found = np.array([got[i] for i in range(len(rows))])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-8)
    assert whitening.identity_error(out, "whitened", 8) < 1e-9


def test_doubles_and_missing_variation(spark):
    frame = spark.createDataFrame([([float(i), 1.0, 2.0 * i], ) for i in range(9)] + [([math.nan, 1.0, 1.0],)], "vector array<double>")
    model = whitening.fit_whitening(frame)
    assert model.count == 9 and len(model.variances) == 1
    out = frame.withColumn("whitened", model("vector"))
    assert whitening.identity_error(out, "whitened", 1) < 1e-12
    nothing = whitening.fit_whitening(frame.where("size(vector) = 9"))
    assert nothing.count == 0 and frame.select(nothing("vector").alias("w")).where("w IS NOT NULL").count() == 0
