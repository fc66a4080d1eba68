"""Whitened vectors against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm.spectrum_slices import count_above, largest_eigenpairs
from salesmart.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n long, total long"


def table(spark, rows):
    return spark.createDataFrame([(i, v, None, 1, 2) for i, v in rows], SCHEMA).repartition(5)


def symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return (turn * values) @ turn.T


@pytest.mark.parametrize("values", [
    np.geomspace(1, 1e6, 60), np.append(np.full(20, 3.0), np.arange(1, 20)), np.append(np.zeros(30), [4.0, 4 + 1e-9, 5]), [2.0], np.zeros(3),
    np.linspace(1, 1.0001, 50),
])
def test_the_largest_eigenvalues_are_all_found(values):
    matrix = symmetric(values)
    found, vectors = largest_eigenpairs(matrix, 16)
    expected = np.sort(np.asarray(values)[np.asarray(values) > 0])[::-1][:16]
    assert np.allclose(found, expected, rtol=1e-12, atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) <= 1e-12 * max(values)


def test_inertia_counts_eigenvalues():
    for seed in range(30):
        matrix = symmetric(np.random.default_rng(seed).normal(size=12), seed)
        for shift in np.random.default_rng(seed + 1000).normal(size=5):
            assert count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()
    assert count_above(np.array([[0.0, 1, 0], [1, 0, 0], [0, 0, 0]]), 0) == 1


def test_whitened_vectors_match_a_plain_eigendecomposition(spark):
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(700, 40)) @ np.diag(np.linspace(0.1, 3, 40)) + 5).astype(np.float32)
    vectors[100:400] = vectors[0]
    odd = [(-1, None), (-2, [1.0, None]), (-3, [float("nan")] * 40), (-4, [float("inf")] * 40)]
    got = whiten(table(spark, [*enumerate(vectors.tolist()), *odd])).collect()
    assert sorted(r.vec_id for r in got) == list(range(700))
    got.sort(key=lambda r: r.vec_id)

    whole = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    exact = 700 * whole - whole.sum(axis=0)
    assert [r.deviation for r in got] == (exact**2).sum(axis=1).tolist()
    centred = exact / 700
    values, axes = np.linalg.eigh(centred.T @ centred / 700)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :32] / np.sqrt(values[:32])
    whitened = np.array([r.whitened for r in got])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(got[0].explained, values[:32] / values.sum(), rtol=1e-12)
    measured = np.abs(whitened.T @ whitened / 700 - np.eye(32)).max()
    assert {r.n for r in got} == {700} and measured < 1e-9 and got[0].identity_error < 1e-9


def test_odd_tables(spark):
    """Two lengths, a missing id, equal vectors, an enormous entry, and no rows at all."""
    rows = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (None, [1.0, 5.0]), (4, [1.0]), (4, [1.0]), (5, [1e30, 0.0, 1.0]), (6, [0.0, 0.0, 1.0]), (7, [])]
    got = {(r.vec_id, len(r.whitened), r.n) for r in whiten(table(spark, rows)).collect()}
    assert got == {(1, 2, 3), (2, 2, 3), (None, 2, 3), (4, 0, 2), (5, 1, 2), (6, 1, 2), (7, 0, 1)}
    assert whiten(table(spark, [])).count() == 0
