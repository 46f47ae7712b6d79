"""Penalised regression splines (P-splines) with a pointwise 95% band.

The curve is a sum of ``k`` cubic B-splines on equally spaced knots over the
range of ``x``, with a second-difference penalty whose weight is chosen by
generalised cross-validation (Eilers and Marx, 1996).  Spark aggregates the
weighted Gram matrix ``B'WB``, the vector ``B'Wy`` and ``y'Wy`` in one pass;
the ``k x k`` solves for the penalty grid and the curve run on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z95 = 1.959963984540054


def _cardinal(u: Column) -> Column:
    """The cubic B-spline on knots 0, 1, 2, 3, 4."""
    return (
        F.when((u >= 0) & (u < 1), u * u * u / 6)
        .when((u >= 1) & (u < 2), (-3 * u * u * u + 12 * u * u - 12 * u + 4) / 6)
        .when((u >= 2) & (u < 3), (3 * u * u * u - 24 * u * u + 60 * u - 44) / 6)
        .when((u >= 3) & (u <= 4), (4 - u) * (4 - u) * (4 - u) / 6)
        .otherwise(F.lit(0.0))
    )


def _cardinal_np(u: np.ndarray) -> np.ndarray:
    out = np.zeros_like(u)
    a = (u >= 0) & (u < 1)
    b = (u >= 1) & (u < 2)
    c = (u >= 2) & (u < 3)
    d = (u >= 3) & (u <= 4)
    out[a] = u[a] ** 3 / 6
    out[b] = (-3 * u[b] ** 3 + 12 * u[b] ** 2 - 12 * u[b] + 4) / 6
    out[c] = (3 * u[c] ** 3 - 24 * u[c] ** 2 + 60 * u[c] - 44) / 6
    out[d] = (4 - u[d]) ** 3 / 6
    return out


def local_basis(x: Column, lo: float, hi: float, k: int) -> Column:
    """The four non-zero cubic B-splines at ``x`` as an array of ``(i, v)`` structs.

    A cubic B-spline is non-zero on four knot intervals, so each point touches
    only four of the ``k`` basis functions; aggregating those products keeps
    the work per point constant whatever ``k`` is.
    """
    h = (hi - lo) / (k - 3)
    pos = (x - F.lit(lo)) / F.lit(h)
    m = F.least(F.greatest(F.floor(pos), F.lit(0)), F.lit(k - 4)).cast("int")
    u = pos - m
    values = [
        (1 - u) * (1 - u) * (1 - u) / 6,
        (3 * u * u * u - 6 * u * u + 4) / 6,
        (-3 * u * u * u + 3 * u * u + 3 * u + 1) / 6,
        u * u * u / 6,
    ]
    return F.array(*[F.struct((m + off).alias("i"), v.alias("v")) for off, v in enumerate(values)])


def basis_matrix(x: np.ndarray, lo: float, hi: float, k: int) -> np.ndarray:
    h = (hi - lo) / (k - 3)
    return np.column_stack([_cardinal_np((x - (lo + (b - 3) * h)) / h) for b in range(k)])


def penalized_spline(
    points: DataFrame, x: str, y: str, w: str | None = None, k: int = 10, n_grid: int = 80
) -> list[tuple[float, float, float, float, float]]:
    """Fit a smooth curve through weighted points; return ``(x, fit, se, lower, upper)`` rows.

    A weight says how precise a point is; it stays one observation, so the band
    narrows with the number of points and their precision, not with the sum of weights.
    Points with a NULL ``x`` or ``y`` are ignored.  Fewer distinct ``x``
    values than four give no curve.
    """
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    rng = pts.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count_distinct(x).alias("nx"), F.count(F.lit(1)).alias("n")).first()
    if rng["lo"] is None or rng["nx"] < 4:
        return []
    lo, hi = float(rng["lo"]), float(rng["hi"])
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    wc = F.col(w).cast("double") if w else F.lit(1.0)
    # One aggregate keyed by (a, b): Gram entries for a, b >= 0, B'Wy for b = -1,
    # and y'Wy for a = b = -1.
    basis = local_basis(xc, lo, hi, k)
    pairs = F.flatten(
        F.transform(basis, lambda p: F.transform(basis, lambda q: F.struct(p["i"].alias("a"), q["i"].alias("b"), (p["v"] * q["v"]).alias("val"))))
    )
    singles = F.transform(basis, lambda p: F.struct(p["i"].alias("a"), F.lit(-1).alias("b"), (p["v"] * yc).alias("val")))
    totals = F.array(
        F.struct(F.lit(-1).alias("a"), F.lit(-1).alias("b"), (yc * yc).alias("val")),
    )
    entries = pts.select(wc.alias("_w"), F.explode(F.concat(pairs, singles, totals)).alias("e"))
    sums = entries.groupBy(F.col("e.a").alias("a"), F.col("e.b").alias("b")).agg(
        F.sum(F.col("_w") * F.col("e.val")).alias("total")
    ).collect()
    g = np.zeros((k, k))
    r = np.zeros(k)
    yy = 0.0
    n = rng["n"]
    for row in sums:
        a_, b_, t = row["a"], row["b"], float(row["total"])
        if a_ >= 0 and b_ >= 0:
            g[a_, b_] += t
        elif a_ >= 0:
            r[a_] += t
        else:
            yy = t

    d = np.diff(np.eye(k), n=2, axis=0)
    pen = d.T @ d
    scale = np.trace(g) / np.trace(pen)
    best = None
    for lam in scale * np.logspace(-8, 4, 61):
        a_mat = g + lam * pen
        inv = np.linalg.pinv(a_mat)
        beta = inv @ r
        edf = float(np.trace(inv @ g))
        rss = max(yy - 2 * beta @ r + beta @ g @ beta, 0.0)
        if n - edf <= 0:
            continue
        gcv = n * rss / (n - edf) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, beta, inv, rss / (n - edf))
    if best is None:
        return []
    _, beta, inv, sigma2 = best
    grid = np.linspace(lo, hi, n_grid)
    bg = basis_matrix(grid, lo, hi, k)
    fit = bg @ beta
    se = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", bg, inv, bg), 0.0) * sigma2)
    return [
        (float(gx), float(f), float(s), float(f - Z95 * s), float(f + Z95 * s))
        for gx, f, s in zip(grid, fit, se)
    ]
