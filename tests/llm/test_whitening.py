"""Whitened vectors against numpy, and exact sums against plain integers."""

import os

import numpy as np
import pytest

from petrostar.llm.exact_spectrum import characteristic_polynomial, eigenvectors, largest_roots
from petrostar.llm.tables import read_table
from petrostar.llm.whitening import _products, whiten, whitened_embeddings

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, component STRING"


def test_polynomial_and_repeated_roots():
    # The eigenvalues are 10, 10, 10, 4 and 0.
    turn = np.array([[1, 1, 0, 0, 0], [1, -1, 0, 0, 0], [0, 0, 1, 1, 0], [0, 0, 1, -1, 0], [0, 0, 0, 0, 1]], object)
    matrix = turn @ np.diag([5, 5, 5, 2, 0]).astype(object) @ turn.T
    polynomial = characteristic_polynomial(matrix)
    assert polynomial == [1, -34, 420, -2200, 4000, 0]
    values = largest_roots(polynomial, 5)
    assert values == [10, 10, 10, 4]
    vectors = eigenvectors(matrix, values)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-14)
    assert np.allclose(vectors @ matrix.astype(float), np.array([float(v) for v in values])[:, None] * vectors, atol=1e-12)


def test_sums_of_large_entries_are_exact():
    x = np.random.default_rng(1).integers(-2**61, 2**61, (30, 4))
    z = np.hstack([np.ones((30, 1), np.int64), x]).astype(object)
    assert (_products(x) == z.T @ z).all()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table_against_numpy(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = whitened_embeddings(spark, folder).toPandas()
    given = {r.vec_id: r.embedding for r in read_table(spark, folder, "embeddings").select("vec_id", "embedding").collect()
             if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()}
    ids = sorted(given)
    x = np.floor(64 * np.array([given[i] for i in ids], np.float64)).astype(np.int64) + 1_000_000
    n, centred = len(ids), x - x.mean(axis=0)
    covariance = centred.T @ centred / n
    value, vector = np.linalg.eigh(covariance)
    value, vector = value[::-1][:32], vector[:, ::-1][:, :32]
    got = rows.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    want = centred @ vector / np.sqrt(value)
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-6
    assert np.abs(got.T @ got / n - np.eye(32)).max() < 1e-9 and rows.identity_error.max() < 1e-9
    assert (rows.n == n).all() and len(rows) == 32 * n
    explained = rows.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, value / np.trace(covariance), rtol=1e-9)
    exact = dict(zip(ids, ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    assert all(exact[i] == d for i, d in zip(rows.vec_id, rows.deviation))


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "b"), (None, [0.0, 3.0], None), (2, None, "c"), (3, [float("nan"), 1.0], "d"),
            (4, [1.0, None], "e"), (5, [], "f"), (6, [1.0, 2.0, 3.0], "g"), (7, [3e38, 1.0], "h"), (8, [2.0**40, 5.0], "i")]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted({r.vec_id for r in got}, key=str) == [1, 8, None] and len(got) == 8
    assert all(r.n == 4 and r.identity_error < 1e-6 for r in got)
    far = 4 * 2**46 - (2**46 + 128)
    assert {r.deviation for r in got if r.vec_id == 8} == {far**2 + (4 * 320 - 512)**2}


def test_without_variance_there_is_no_row(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "b")], SCHEMA)
    assert whiten(same).count() == 0 and whiten(same.limit(0)).count() == 0
