"""Whitening against NumPy's eigen-decomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm.whitening import fit_whitening, usable_vectors, whitened

SCHEMA = "id long, v array<long>, n int"


def table(spark, x):
    return spark.createDataFrame([(i, r, 0) for i, r in enumerate(x.tolist())], SCHEMA).repartition(3)


@pytest.mark.parametrize("flat", [False, True])
def test_components_equal_eigenvectors(spark, flat):
    draw = np.random.default_rng(3)
    x = np.floor(draw.normal(size=(300, 8)) * np.array([400, 200, 100, 50, 25, 12, 6, 3]) @ np.linalg.qr(draw.normal(size=(8, 8)))[0]).astype(int)
    if flat:  # a constant, and a copy of another dimension
        x[:, 3], x[:, 5] = 7, x[:, 0]
    x += 1_000_000
    df = table(spark, x)
    model = fit_whitening(df, "v", components=5)
    value, vector = np.linalg.eigh(np.cov(x.T, bias=True))
    value, vector = value[::-1], vector[:, ::-1]
    np.testing.assert_allclose(model.variances, value[:5], rtol=1e-9)
    np.testing.assert_allclose(np.abs(np.diag(model.components @ vector[:, :5])), 1, atol=1e-9)
    assert model.total == pytest.approx(value.sum(), rel=1e-9) and model.identity_error < 1e-9
    rows = {r.id: r for r in whitened(df, "v", model, "id").collect()}
    w = np.array([rows[i].whitened for i in range(300)])
    np.testing.assert_allclose(np.abs(w), np.abs((x - x.mean(0)) @ vector[:, :5] / np.sqrt(value[:5])), atol=1e-7)
    exact = [int(((300 * r.astype(object) - x.sum(0).astype(object)) ** 2).sum()) for r in x]
    assert [rows[i].deviation for i in range(300)] == exact


def test_directions_without_spread_get_no_component(spark):
    x = np.array([[1, 2, 3], [2, 4, 3], [3, 6, 3]])
    assert fit_whitening(table(spark, x), "v").components.shape == (1, 3)
    same = table(spark, np.full((4, 3), 5))
    model = fit_whitening(same, "v")
    assert model.n == 4 and len(model.components) == 0
    assert [tuple(r[1:]) for r in whitened(same, "v", model, "id").collect()] == [(0, [])] * 4
    empty = same.where("false")
    assert whitened(empty, "v", fit_whitening(empty, "v"), "id").collect() == []


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, [1.0]), (7, []), (None, [0.0, 0.0])]
    df = spark.createDataFrame(rows, "id long, v array<float>")
    assert sorted(r.id or 0 for r in usable_vectors(df, "v").collect()) == [0, 1, 1]
    assert usable_vectors(df.where(F.col("v").isNull()), "v").collect() == []
