"""Whitening against numpy's eigenvectors of the same covariance."""

from __future__ import annotations

import numpy as np
import pytest

from shopframe.llm import whitening


def grid(vectors):
    return np.floor(np.asarray(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000


def test_leading_components_of_clustered_eigenvalues():
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.standard_normal((30, 30)))[0]
    values = np.array([9.0, 9.0, 9.0 - 1e-9, 4, 4, 1, *np.linspace(0.5, 0, 24)])
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 8)
    assert np.allclose(found, values[:8], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


@pytest.mark.parametrize("size", [1, 2, 3])
def test_small_matrices(size):
    matrix = np.diag(np.arange(size, dtype=float)) + 1
    found, vectors = whitening.leading_components(matrix, size)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1])
    assert np.allclose(matrix @ vectors, vectors * found)


def test_whitened_rows(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((300, 20)) @ draw.standard_normal((20, 20)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), "copy") for i in range(200)]
    bad = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0] * 3]
    rows += [(2000 + i, v, None) for i, v in enumerate(bad)] + [(None, vectors[1].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, line string")
    model = whitening.fit_whitening(table.repartition(6))
    found = whitening.whiten(table, model).collect()
    assert len(found) == 501 and found[0].line == "own"

    x = np.unique(grid(vectors), axis=0)
    mean, covariance = x.mean(axis=0), np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    assert model.n == len(x) == 300 and np.allclose(model.explained, values / np.trace(covariance)) and model.identity_error < 1e-10
    white = np.array([r._whitened for r in found])
    right = (grid([r.embedding for r in found]) - mean) @ directions / np.sqrt(values)
    assert np.allclose(white * np.sign((white * right).sum(axis=0)), right, atol=1e-8)
    for r, entries in zip(found, grid([r.embedding for r in found])):
        assert r._deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(entries, x.sum(axis=0)))


def test_vectors_without_variance(spark):
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    model = whitening.fit_whitening(flat)
    assert model.n == 1 and [r._whitened for r in whitening.whiten(flat, model).collect()] == [[], []]
    assert whitening.fit_whitening(flat.limit(0)) is None
    assert whitening.fit_whitening(flat.selectExpr("vec_id", "cast(null as array<float>) AS embedding")) is None
