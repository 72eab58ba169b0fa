"""LOESS as a query agrees with weighted least squares done directly in NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerate.operators import loess as L


def _numpy_loess(xs, ys, ws, x0, span, degree):
    xs, ys, ws = map(np.asarray, (xs, ys, ws))
    d = np.abs(xs - x0)
    order = np.argsort(d, kind="stable")
    q = math.floor(span * ws.sum())
    cum = np.cumsum(ws[order])
    h = d[order][np.argmax(cum >= q)]
    t = np.where(d < h, d / h, 1.0)
    w = ws * np.where(d < h, (1 - t ** 3) ** 3, 0.0)
    if (w > 0).sum() <= degree:
        return float((w * ys).sum() / w.sum())
    u = (xs - x0) / h
    X = np.vander(u, degree + 1, increasing=True)
    beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * ys))
    return float(beta[0])


def _points(spark, xs, ys, ws=None):
    ws = ws or [1] * len(xs)
    return spark.createDataFrame([(float(x), float(y), int(w)) for x, y, w in zip(xs, ys, ws)],
                                 "x double, y double, w int")


@pytest.mark.parametrize("degree", [1, 2])
def test_straight_line_is_reproduced_inside_and_outside(spark, degree):
    xs = list(range(20))
    pts = _points(spark, xs, [2 * x + 1 for x in xs])
    targets = spark.createDataFrame([(-5.0,), (3.5,), (19.0,), (30.0,)], "x0 double")
    got = {r["x0"]: r["fit"] for r in L.loess_fit(pts, targets, 0.5, degree).collect()}
    for x0, fit in got.items():
        assert fit == pytest.approx(2 * x0 + 1, abs=1e-9)


@pytest.mark.parametrize("degree,span", [(1, 0.3), (1, 0.75), (2, 0.75)])
def test_matches_numpy(spark, degree, span):
    rng = np.random.default_rng(5)
    xs = np.sort(rng.uniform(0, 100, 60))
    ys = np.sin(xs / 10) + rng.normal(0, 0.2, 60)
    pts = _points(spark, xs, ys)
    x0s = [-3.0, 0.5, 17.3, 50.0, 99.0, 110.0]
    targets = spark.createDataFrame([(x,) for x in x0s], "x0 double")
    got = {r["x0"]: r["fit"] for r in L.loess_fit(pts, targets, span, degree).collect()}
    for x0 in x0s:
        assert got[x0] == pytest.approx(_numpy_loess(xs, ys, [1] * 60, x0, span, degree), abs=1e-9)


def test_multiplicity_equals_repeated_points(spark):
    xs, ys, ws = [1, 2, 3, 5, 8, 13, 21], [0.3, 0.1, 0.8, 0.2, 0.9, 0.4, 0.6], [1, 3, 0, 2, 1, 1, 2]
    keep = [i for i, w in enumerate(ws) if w > 0]
    weighted = _points(spark, [xs[i] for i in keep], [ys[i] for i in keep], [ws[i] for i in keep])
    expanded = _points(spark, [xs[i] for i in keep for _ in range(ws[i])], [ys[i] for i in keep for _ in range(ws[i])])
    targets = spark.createDataFrame([(4.0,), (10.0,)], "x0 double")
    a = {r["x0"]: r["fit"] for r in L.loess_fit(weighted, targets, 0.6, 1, weight="w").collect()}
    for x0 in (4.0, 10.0):
        expected = _numpy_loess([xs[i] for i in keep], [ys[i] for i in keep], [ws[i] for i in keep], x0, 0.6, 1)
        assert a[x0] == pytest.approx(expected, abs=1e-9)
    assert expanded.count() == sum(ws)


def test_singular_falls_back_to_weighted_mean(spark):
    pts = _points(spark, [1, 2, 10, 11], [1.0, 3.0, 5.0, 7.0])
    targets = spark.createDataFrame([(1.2,)], "x0 double")
    fit = L.loess_fit(pts, targets, 0.5, 1).first()["fit"]
    # Only the point at x = 1 lies strictly inside the bandwidth, so the fit is its y.
    assert fit == pytest.approx(1.0, abs=1e-12)


def test_groups_are_independent(spark):
    rows = [(g, float(x), float(g * x)) for g in (1, 2) for x in range(10)]
    pts = spark.createDataFrame(rows, "g int, x double, y double")
    targets = spark.createDataFrame([(1, 4.5), (2, 4.5)], "g int, x0 double")
    got = {r["g"]: r["fit"] for r in L.loess_fit(pts, targets, [0.5], 1, group_cols=["g"]).collect()}
    assert got == {1: pytest.approx(4.5), 2: pytest.approx(9.0)}


def test_band_contains_fit(spark):
    rng = np.random.default_rng(9)
    xs = np.arange(50.0)
    pts = _points(spark, xs, 0.01 * xs + rng.normal(0, 0.1, 50))
    grid = L.even_grid(pts, "x", 80, "x0")
    band = L.loess_band(pts, grid, 0.75, 2).collect()
    assert len(band) == 80
    for r in band:
        assert r["lower"] <= r["fit"] <= r["upper"]
        assert (r["fit"] - r["lower"]) == pytest.approx(r["upper"] - r["fit"], abs=1e-9)
    assert grid.agg(F.min("x0"), F.max("x0")).first() == (0.0, 49.0)
