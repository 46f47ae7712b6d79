"""Correlation, standardisation, principal components and component regression.

Every pass over rows is a Spark aggregate.  What reaches the driver is a set of
moments whose size is fixed by the number of features ``p`` (means and a
``p x p`` covariance, or one such set per cross-validation fold); the ``p x p``
eigen-decompositions run there with NumPy, and their results return to Spark
as column expressions with literal coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every one of ``cols`` is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


@dataclass
class Moments:
    """Count, means and sample covariance (``n - 1``) of some columns."""

    names: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray


def moments(df: DataFrame, cols: list[str]) -> Moments:
    """One aggregate pass; ``p + p(p+1)/2 + 1`` numbers reach the driver."""
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [
        F.covar_samp(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}")
        for i in range(p)
        for j in range(i, p)
    ]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    mean = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else np.nan for i in range(p)], dtype=float)
    cov = np.full((p, p), np.nan)
    for i in range(p):
        for j in range(i, p):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    return Moments(list(cols), n, mean, cov)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(row_var, col_var, corr)`` for every ordered pair; a constant column gives NULL.

    Computed entirely in Spark: one aggregate of covariances, then each
    correlation as covariance over the product of standard deviations.
    """
    p = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    wide = df.agg(*[F.covar_samp(x[i], x[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)])

    def cov(i: int, j: int) -> Column:
        a, b = min(i, j), max(i, j)
        return F.col(f"c{a}_{b}")

    entries = []
    for i in range(p):
        for j in range(p):
            denom = F.sqrt(cov(i, i) * cov(j, j))
            corr = F.when(denom > 0, F.try_divide(cov(i, j), denom))
            entries.append(
                F.struct(F.lit(cols[i]).alias("row_var"), F.lit(cols[j]).alias("col_var"), corr.alias("corr"))
            )
    return wide.select(F.inline(F.array(*entries)))


def standardize(df: DataFrame, cols: list[str], keep: list[str], prefix: str = "z_") -> DataFrame:
    """Centre each column and divide by its sample standard deviation (NULL if constant).

    Mean and deviation come from the rows where every column is present; a missing value stays NULL.
    """
    m = moments(complete_rows(df, cols), cols)
    out = [F.col(k) for k in keep]
    for i, c in enumerate(cols):
        sd = float(np.sqrt(m.cov[i, i])) if np.isfinite(m.cov[i, i]) else 0.0
        z = (F.col(c).cast("double") - F.lit(float(m.mean[i]))) / F.lit(sd) if sd > 0 else F.lit(None).cast("double")
        out.append(z.alias(prefix + c))
    return df.select(*out)


def _oriented_eig(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in decreasing order and unit eigenvectors as columns.

    Each vector's sign makes its entry of largest absolute value positive.
    """
    vals, vecs = np.linalg.eigh(matrix)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for c in range(vecs.shape[1]):
        k = int(np.argmax(np.abs(vecs[:, c])))
        if vecs[k, c] < 0:
            vecs[:, c] = -vecs[:, c]
    return vals, vecs


@dataclass
class Components:
    """Principal axes of the standardised columns (eigenpairs of the correlation matrix)."""

    names: list[str]
    eigenvalues: np.ndarray
    loadings: np.ndarray  # column c is component c + 1
    varies: np.ndarray  # False for constant columns, which add nothing to a score


def principal_components(df: DataFrame, cols: list[str]) -> Components:
    """Eigen-decomposition of the correlation matrix; constant columns get zero rows."""
    m = moments(df, cols)
    sd = np.sqrt(np.where(np.isfinite(np.diag(m.cov)), np.diag(m.cov), 0.0))
    ok = sd > 0
    corr = np.zeros_like(m.cov)
    idx = np.where(ok)[0]
    for i in idx:
        for j in idx:
            corr[i, j] = m.cov[i, j] / (sd[i] * sd[j])
    vals, vecs = _oriented_eig(corr)
    return Components(list(cols), vals, vecs, ok)


def loadings_frame(spark, comps: Components) -> DataFrame:
    rows = [
        (c + 1, comps.names[v], float(comps.loadings[v, c]))
        for c in range(len(comps.names))
        for v in range(len(comps.names))
    ]
    return spark.createDataFrame(rows, "component int, variable string, loading double")


def variance_frame(spark, comps: Components) -> DataFrame:
    vals = np.clip(comps.eigenvalues, 0.0, None)
    total = vals.sum()
    shares = vals / total if total > 0 else np.full_like(vals, np.nan)
    cum = np.cumsum(shares)
    rows = [
        (c + 1, float(np.sqrt(vals[c])), float(shares[c]), float(cum[c])) for c in range(len(vals))
    ]
    return spark.createDataFrame(rows, "component int, std_dev double, share double, cumulative_share double")


def component_scores(z: DataFrame, comps: Components, keep: list[str], prefix: str = "z_") -> DataFrame:
    """Each row's coordinates ``pc1..pcp``: standardised values times the loadings; NULL where a value is missing."""
    out = [F.col(k) for k in keep]
    for c in range(len(comps.names)):
        expr = F.lit(0.0)
        for v, name in enumerate(comps.names):
            if comps.varies[v]:
                expr = expr + F.col(prefix + name) * F.lit(float(comps.loadings[v, c]))
        out.append(expr.alias(f"pc{c + 1}"))
    return z.select(*out)


# Principal component regression -------------------------------------------------


def pcr_coefficients(
    mean_x: np.ndarray, mean_y: float, sxx: np.ndarray, sxy: np.ndarray, scaled: bool = False
) -> list[tuple[float, np.ndarray]]:
    """``(intercept, beta)`` for 0..p components of the predictor covariance ``sxx``.

    ``beta(a) = sum_{c <= a} v_c (v_c . sxy) / d_c`` over eigenpairs ``(d_c, v_c)``
    of ``sxx`` by decreasing ``d_c``; components with ``d_c <= 0`` add nothing.
    With ``scaled``, the components are those of the predictors divided by their
    standard deviations (a constant one counts as 0); ``beta`` still applies to the predictors as they are.
    """
    p = len(mean_x)
    if scaled:
        sd = np.sqrt(np.diag(sxx))
        per_sd = np.divide(1.0, sd, out=np.zeros(p), where=sd > 0)
        fits = pcr_coefficients(np.zeros(p), mean_y, sxx * np.outer(per_sd, per_sd), sxy * per_sd)
        return [(float(mean_y - mean_x @ (beta * per_sd)), beta * per_sd) for _, beta in fits]
    vals, vecs = _oriented_eig(sxx)
    out = []
    beta = np.zeros(p)
    out.append((float(mean_y), beta.copy()))
    scale = max(float(np.max(np.abs(vals))), 1.0) if p else 1.0
    for c in range(p):
        if vals[c] > 1e-12 * scale:
            v = vecs[:, c]
            beta = beta + v * (v @ sxy) / vals[c]
        out.append((float(mean_y - mean_x @ beta), beta.copy()))
    return out


@dataclass
class FoldMoments:
    """Per-fold count, means and centred cross-product sums of ``[x..., y]``."""

    n: np.ndarray
    mean: np.ndarray  # folds x (p + 1)
    css: np.ndarray  # folds x (p + 1) x (p + 1)


def fold_moments(df: DataFrame, xs: list[str], y: str, fold_col: str) -> FoldMoments:
    """One ``groupBy(fold)`` pass; ``folds x (p + 1)^2`` numbers reach the driver."""
    cols = xs + [y]
    q = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [
        F.covar_pop(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}")
        for i in range(q)
        for j in range(i, q)
    ]
    rows = df.groupBy(fold_col).agg(*aggs).orderBy(fold_col).collect()
    n = np.array([r["n"] for r in rows], dtype=float)
    mean = np.array([[r[f"m{i}"] for i in range(q)] for r in rows], dtype=float)
    css = np.zeros((len(rows), q, q))
    for f, r in enumerate(rows):
        for i in range(q):
            for j in range(i, q):
                css[f, i, j] = css[f, j, i] = r[f"c{i}_{j}"] * r["n"]
    return FoldMoments(n, mean, css)


def pooled(n: np.ndarray, mean: np.ndarray, css: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Combine groups' counts, means and centred sums into those of their union."""
    total = float(n.sum())
    m = (n[:, None] * mean).sum(axis=0) / total
    d = mean - m
    c = css.sum(axis=0) + np.einsum("f,fi,fj->ij", n, d, d)
    return total, m, c


def pcr_cv_errors(fm: FoldMoments, p: int, scaled: bool = False) -> list[float]:
    """Cross-validated RMSEP for 0..p components.

    Each fold's model is fitted on the other folds' pooled moments (means,
    covariance, scales and axes refitted), and its squared error on the fold is a
    quadratic form in the fold's own moments.  Zero components uses the
    leave-one-out value ``sqrt(var(y) n / (n - 1))``.
    """
    n_all, m_all, c_all = pooled(fm.n, fm.mean, fm.css)
    sse = np.zeros(p + 1)
    for f in range(len(fm.n)):
        rest = np.arange(len(fm.n)) != f
        n_t, m_t, c_t = pooled(fm.n[rest], fm.mean[rest], fm.css[rest])
        sxx = c_t[:p, :p] / (n_t - 1)
        sxy = c_t[:p, p] / (n_t - 1)
        nf, mf, cf = fm.n[f], fm.mean[f], fm.css[f]
        for a, (b0, beta) in enumerate(pcr_coefficients(m_t[:p], m_t[p], sxx, sxy, scaled)):
            if a == 0:
                continue
            bias = mf[p] - b0 - mf[:p] @ beta
            spread = cf[p, p] - 2 * beta @ cf[:p, p] + beta @ cf[:p, :p] @ beta
            sse[a] += nf * bias * bias + spread
    out = [float(np.sqrt(c_all[p, p] / (n_all - 1) * n_all / (n_all - 1)))]
    out += [float(np.sqrt(sse[a] / n_all)) for a in range(1, p + 1)]
    return out


def linear_prediction(intercept: float, beta: np.ndarray, xs: list[str]) -> Column:
    expr = F.lit(float(intercept))
    for b, x in zip(beta, xs):
        expr = expr + F.lit(float(b)) * F.col(x).cast("double")
    return expr
