"""Whitening against numpy's eigenvectors, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm.eigen import count_above, leading_eigenpairs
from airshed.llm.embedding_whitening import whiten


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [7, 7, 7, 1, 0], [3, 3 - 1e-13, 2, 0, 0], [0] * 5, [1e9, 1, 1e-3, 0, 0]])
def test_eigenpairs(values):
    turned = np.linalg.qr(np.random.default_rng(1).standard_normal((5, 5)))[0]
    matrix = turned @ np.diag(np.array(values, dtype=float)) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, axes = leading_eigenpairs(matrix, 4)
    real = [v for v in values[:4] if v > 0]
    assert len(found) == len(real)
    assert np.allclose(found, real, rtol=1e-9, atol=1e-13 * max(values))
    assert np.allclose(axes @ axes.T, np.eye(len(real)))
    assert np.allclose(matrix @ axes.T, axes.T * found, atol=1e-12 * max(*values, 1))


def test_counts_with_indefinite_pivots():
    matrix = np.array([[0.0, 2, 0], [2, 0, 1], [0, 1, 0]])
    for shift in (-3, -1, -0.5, 0.5, 3):
        assert count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


@pytest.fixture(scope="module")
def rows():
    """Ids with correlated vectors, repeated and constant entries, and vectors that can't be used."""
    rng = np.random.default_rng(5)
    mixed = rng.standard_normal((12, 12)) * np.linspace(2, 0.1, 12)
    made = [v.tolist() for v in rng.standard_normal((300, 12)) @ mixed + 40]
    odd = [None, [], [None] * 12, [math.nan] + [1.0] * 11, [math.inf] * 12, [1.0] * 11, made[0], made[0]]
    return list(enumerate(made + odd))


def test_whitening(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("vector", F.lit(1)).withColumn("id", F.lit("x"))
    found = whiten(frame.repartition(5)).toPandas().sort_values(["vec_id", "component"])
    usable = [(i, v) for i, v in rows if v and len(v) == 12 and None not in v and np.isfinite(v).all()]
    x = np.floor(1024 * np.array([v for _, v in usable])).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    expected = (x - total / n) @ axes / np.sqrt(values)
    assert found["vec_id"].tolist() == [i for i, _ in usable for _ in range(8)]
    assert found["component"].tolist() == list(range(1, 9)) * n
    assert set(found["n"]) == {n}
    assert found["deviation"].tolist()[::8] == [sum(int(d) ** 2 for d in n * row - total) for row in x]
    white = found["whitened"].to_numpy().reshape(n, 8)
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found["explained"][:8], values / np.trace(np.cov(x.T, bias=True)))
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).count() == 0


def test_deviation_beyond_a_long(spark):
    frame = spark.createDataFrame([(1, [1e12]), (2, [-1e12]), (3, [0.0])], "vec_id long, embedding array<double>")
    assert {r["vec_id"]: r["deviation"] for r in whiten(frame).collect()} == {1: None, 2: None, 3: 0}
