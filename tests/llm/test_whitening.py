"""Whitened embeddings against a dense eigenvalue solver, over made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.llm.whitening import leading_eigenpairs, principal_components, whitened

VECTORS = "vec_id long, embedding array<double>, block string, sums double"


def rows_of(matrix):
    return [(i, [float(c) for c in v], "b", None) for i, v in enumerate(matrix)]


def covariance(matrix):
    centred = matrix - matrix.mean(axis=0)
    return centred.T @ centred / len(matrix)


@pytest.mark.parametrize("dims", [1, 7, 64, 150])
def test_eigenpairs_match_a_dense_solver(dims):
    spread = np.random.default_rng(dims).standard_normal((3 * dims, dims))
    matrix = covariance(spread * np.linspace(1, 2, dims))
    values, vectors = leading_eigenpairs(lambda w: matrix @ w, dims, 32)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_equal_eigenvalues_are_all_found():
    values, vectors = leading_eigenpairs(lambda w: w * np.repeat([3.0, 1.0], [4, 60])[:, None], 64, 6)
    assert np.allclose(values, [3, 3, 3, 3, 1, 1]) and np.allclose(vectors.T @ vectors, np.eye(6))


def test_whitened_vectors_have_unit_variance_despite_a_large_offset(spark):
    matrix = np.random.default_rng(3).standard_normal((400, 12)) * np.arange(1, 13) + 1e6
    odd = [(900, None, "b", 1.0), (901, [], "b", None), (902, [1.0] * 11 + [None], "b", None), (903, [float("nan")] * 12, None, None), (904, [float("inf")] * 12, "b", None), (905, [1.0, 2.0], "b", None)]
    table = spark.createDataFrame(rows_of(matrix) + odd, VECTORS).repartition(5)
    found = principal_components(table, 8)
    assert found.rows == 400 and np.allclose(found.sums, matrix.sum(axis=0), rtol=1e-14)
    want = np.linalg.eigvalsh(covariance(matrix))[::-1]
    assert np.allclose(found.variances, want[:8], rtol=1e-9) and np.allclose(found.explained, want[:8] / want.sum(), rtol=1e-9)
    assert found.identity_error < 1e-9
    got = {r.vec_id: r.values for r in table.select("vec_id", whitened(F.col("embedding"), found).alias("values")).collect()}
    assert all(got[i] is None for i in range(900, 906))
    assert np.allclose(covariance(np.array([got[i] for i in range(400)])), np.eye(8), atol=1e-9)


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame(rows_of(np.ones((5, 3))), VECTORS)
    assert principal_components(same).variances.size == 0
    assert {tuple(r.v) for r in same.select(whitened(F.col("embedding"), principal_components(same)).alias("v")).collect()} == {()}
    none = principal_components(same.limit(0))
    assert none.rows == 0 and same.limit(0).select(whitened(F.col("embedding"), none).alias("v")).count() == 0
    line = spark.createDataFrame(rows_of(np.outer(np.arange(9), [1, 2, 3])), VECTORS)
    assert principal_components(line).variances.size == 1
