"""The P-spline smoother against a dense NumPy fit, an exact law, and the job's shape."""

from __future__ import annotations

import numpy as np
import pytest

from revlens.operators import smoothing
from revlens.plans import trends
from tests.conftest import data_dir


def _dense_fit(x, y, w, k=10, n_grid=80):
    """The same smoother from the full design matrix: every point times every basis function."""
    lo, hi = float(x.min()), float(x.max())
    b = smoothing.basis_matrix(x, lo, hi, k)
    g = b.T @ (w[:, None] * b)
    r = b.T @ (w * y)
    yy, n = float(w @ (y * y)), len(x)
    d = np.diff(np.eye(k), n=2, axis=0)
    pen = d.T @ d
    best = None
    for lam in np.trace(g) / np.trace(pen) * np.logspace(-8, 4, 61):
        inv = np.linalg.pinv(g + lam * pen)
        beta = inv @ r
        edf = float(np.trace(inv @ g))
        rss = max(yy - 2 * beta @ r + beta @ g @ beta, 0.0)
        if n - edf <= 0:
            continue
        gcv = n * rss / (n - edf) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, beta, inv, rss / (n - edf))
    _, beta, inv, sigma2 = best
    grid = np.linspace(lo, hi, n_grid)
    bg = smoothing.basis_matrix(grid, lo, hi, k)
    fit = bg @ beta
    se = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", bg, inv, bg), 0.0) * sigma2)
    return grid, fit, se


def test_spline_matches_dense_design_matrix(spark):
    rng = np.random.default_rng(3)
    x = np.sort(rng.uniform(0, 50, 600))
    y = np.sin(x / 8) + rng.normal(0, 0.3, x.size)
    w = rng.integers(1, 5, x.size).astype(float)
    # Odd rows: NULL x and NULL y are ignored by the smoother.
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(x, y, w)] + [(None, 1.0, 1.0), (3.0, None, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double, w double").repartition(4)
    got = smoothing.penalized_spline(df, "x", "y", "w")
    grid, fit, se = _dense_fit(x, y, w)
    assert [g[0] for g in got] == pytest.approx(list(grid), rel=1e-12)
    assert [g[1] for g in got] == pytest.approx(list(fit), rel=1e-6, abs=1e-9)
    assert [g[2] for g in got] == pytest.approx(list(se), rel=1e-5, abs=1e-9)
    for gx, f, s, lower, upper in got:
        assert lower == pytest.approx(f - smoothing.Z95 * s) and upper == pytest.approx(f + smoothing.Z95 * s)


def test_band_holds_the_true_curve(spark):
    rng = np.random.default_rng(8)
    inside = []
    for _ in range(6):
        x = np.arange(200.0)
        reviews = rng.integers(100, 300, x.size)
        y = np.sin(x / 30) + rng.normal(0, 1, x.size) / np.sqrt(reviews)
        df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x, y, reviews)], "x double, y double, w double")
        inside += [lower <= np.sin(gx / 30) <= upper for gx, _, _, lower, upper in smoothing.penalized_spline(df, "x", "y", "w")]
    assert 0.85 < np.mean(inside) <= 1


def test_spline_reproduces_a_straight_line(spark):
    x = np.linspace(-5, 20, 200)
    y = 2.5 - 0.4 * x
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = smoothing.penalized_spline(df, "x", "y")
    assert len(got) == 80
    for gx, f, s, _, _ in got:
        assert f == pytest.approx(2.5 - 0.4 * gx, abs=1e-8)
        assert s == pytest.approx(0.0, abs=1e-6)


def test_spline_needs_four_distinct_x(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (2.0, 1.0), (3.0, 5.0), (None, 1.0)], "x double, y double")
    assert smoothing.penalized_spline(df, "x", "y") == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_smooth_trend_has_four_banded_series(spark, scale):
    rows = trends.smooth_trend(spark, data_dir(scale)).collect()
    by_series = {}
    for r in rows:
        by_series.setdefault(r["series"], []).append(r)
    assert set(by_series) == {"daily_mean_score", "daily_volume", "negative_words_vs_score", "positive_words_vs_score"}
    for name, pts in by_series.items():
        assert len(pts) == 80
        xs = [p["x"] for p in pts]
        assert xs == sorted(xs)
        for p in pts:
            assert p["lower"] <= p["fit"] <= p["upper"]
            assert (p["x_date"] is not None) == name.startswith("daily")
