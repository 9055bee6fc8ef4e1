"""Exact eigenvalues against known ones, and whitened vectors against numpy and plain integers."""

from __future__ import annotations

import numpy as np
import pytest

from listingmesh.llm.exact_eigen import BITS, combine, eigenvectors, largest_roots, polynomial_modulo, primes
from listingmesh.llm.whitening import whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>"


def roots_of(matrix: list[list[int]], n: int) -> list[int]:
    exact = np.array(matrix, object)
    moduli = primes(2 * (int(np.trace(exact)) // len(exact) + 2) ** len(exact))
    return largest_roots(combine([polynomial_modulo((exact % p).astype(np.int64), p) for p in moduli], moduli), n)


@pytest.mark.parametrize("values", [[7], [5, 5, 3, 3, 3, 0], [0, 0], [10**15 + 1, 10**15, 1, 0, 0]])
def test_roots_of_diagonal_matrices(values):
    found = roots_of(np.diag(np.array(values, object)).tolist(), 4)
    assert found == [v << BITS for v in values if v][:4]


def test_equal_roots_get_different_vectors():
    rotation = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = rotation @ np.diag(np.array([6, 6, 6, 2], object)) @ rotation
    found = np.array(list(eigenvectors(matrix, roots_of(matrix.tolist(), 4))))
    assert np.abs(found @ found.T - np.eye(4)).max() < 1e-15
    assert np.abs(found @ matrix.astype(float) @ found.T - np.diag([24, 24, 24, 8])).max() < 1e-13


def expected(vectors: list[list[float]], k: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    x = np.floor(1024 * np.array(vectors, np.float64)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    top = np.argsort(-values)[:k]
    return deviation, centred @ directions[:, top] / np.sqrt(values[top]), values[top] / values.sum()


@pytest.mark.parametrize("size", [3, 12])
def test_whitening_equals_numpy(spark, size):
    rng = np.random.default_rng(size)
    vectors = np.float32(rng.normal(size=(300, size)) * np.arange(1, size + 1) - 0.5)
    embeddings = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], SCHEMA).repartition(5)
    k = min(size, 8)
    deviation, whitened, explained = expected(vectors.tolist(), k)
    rows = whitened_embeddings(embeddings).orderBy("component", "vec_id").collect()
    found = np.array([row.whitened for row in rows]).reshape(k, 300).T
    signs = np.sign((found * whitened).sum(axis=0))
    assert np.abs(found * signs - whitened).max() < 1e-9
    assert [row.deviation for row in rows] == deviation * k
    assert np.allclose([row.explained for row in rows[::300]], explained, rtol=1e-12)
    assert {row.n for row in rows} == {300} and {row.component for row in rows} == set(range(1, k + 1))
    assert max(row.identity_error for row in rows) < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0]), (2, None), (3, [nan, 1.0]), (4, [1.0, None]), (5, [inf, 0.0]), (6, [1.0]), (7, []), (1, [0.0, 1.0]), (8, [-2.0, 1.5]), (9, [1e30, 1.0])]
    embeddings = spark.createDataFrame([(k, v, 1, "x") for k, v in rows], SCHEMA + ", n int, component string")
    found = whitened_embeddings(embeddings).collect()
    assert sorted((row.vec_id, row.component) for row in found) == sorted((k, c) for k in (1, 1, 6, 7, 8) for c in (1, 2))
    assert {row.n for row in found} == {5}
    whole = [[0.0, 1.0], [1.0, 0.0], [0.0, 0.0], [0.0, 1.0], [-2.0, 1.5]]
    assert {(row.vec_id, row.deviation) for row in found} == set(zip((1, 6, 7, 1, 8), expected(whole, 2)[0]))


def test_large_entries_stay_exact(spark):
    vectors = [[float(x), 0.0] for x in (1 << 20, 3, -(1 << 19))]
    found = whitened_embeddings(spark.createDataFrame(list(enumerate(vectors)), SCHEMA)).orderBy("vec_id").collect()
    deviation = expected(vectors, 1)[0]
    assert [row.deviation for row in found] == [d if d < 2**63 else None for d in deviation]
    assert [row.explained for row in found] == [1.0] * 3


def test_nothing_to_whiten(spark):
    assert whitened_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whitened_embeddings(spark.createDataFrame([(1, None), (2, [])], SCHEMA)).collect() == []
    assert whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)).collect() == []
