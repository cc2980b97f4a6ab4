"""Whitened vectors against numpy's eigenvectors. All vectors are made up for the tests."""

import numpy as np
import pytest

from transit_dwh.llm.whitening import whitened

SCHEMA = "vec_id long, vector array<long>, place string"


def check(spark, x, extra=(), components=8):
    rows = [(i, [int(c) for c in v], "clash") for i, v in enumerate(x)] + list(extra)
    found = whitened(spark.createDataFrame(rows, SCHEMA).repartition(3), components).collect()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = int((values[:components] > 1e-9 * values[0]).sum())
    assert len(found) == len(x) * kept
    apart = len(x) * x - x.sum(0)
    z = np.zeros((len(x), kept))
    for r in found:
        assert r.n == len(x) and r.deviation == (apart[r.vec_id] ** 2).sum()
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        z[r.vec_id, r.component - 1] = r.whitened
    return z, (x - x.mean(0)) @ vectors[:, :kept] / np.sqrt(values[:kept])


def test_matches_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.standard_normal((400, 20)) * np.linspace(400, 90, 20)).astype(np.int64) + 100000
    odd = [(900, None, ""), (901, [1, None] + [0] * 18, ""), (902, [1, 2], ""), (903, [], "")]
    found, expected = check(spark, x, odd)
    signs = np.sign((found * expected).sum(0))
    assert np.abs(found * signs - expected).max() < 1e-9


def test_equal_variances_and_few_directions(spark):
    square = np.array([[a, b, 0, 7] for a in (1, 5) for b in (1, 5)] * 3)
    found, _ = check(spark, square)
    assert np.abs(found.T @ found / len(found) - np.eye(2)).max() < 1e-12


def test_vectors_without_spread_have_no_components(spark):
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened(spark.createDataFrame([(1, [3, 4], ""), (2, [3, 4], "")], SCHEMA)).count() == 0
