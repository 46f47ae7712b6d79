"""Principal components of the three numeric predictors and component regression.

The predictors are reviewer activity, the day count and the stored review
total of train and test reviews (see :func:`revlens.plans.splitting.pcr_input`);
rows missing any of them are left out of the fits but keep their place in the results.  Correlations and the scaled PCA
describe the predictors; the regression uses the centred, unscaled ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators import linear as L
from revlens.operators.splits import assign_folds
from revlens.plans.common import ENRICHED_SPLIT_CTE
from revlens.plans.reviews import ReviewTables
from revlens.plans.splitting import pcr_input
from revlens.session import stage

PREDICTORS = ["activity", S.N_DAYS, "total_reviews"]
TARGET = S.SCORE
FOLDS, FOLD_SEED = 10, 1


def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.complete_rows(pcr_input(spark, data_dir), PREDICTORS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the three predictors."""
    return L.correlation_matrix(_inputs(spark, data_dir), PREDICTORS)


_PCR_INPUT = f"""WITH {ENRICHED_SPLIT_CTE},
pin AS (SELECT e.review_id, s.split, e.total_number_of_reviews_reviewer_has_given AS activity, e.n_days,
               e.total_number_of_reviews AS total_reviews, e.reviewer_score
        FROM enriched e JOIN splits s USING (review_id)
        WHERE s.split IN ('train', 'test') AND e.n_days IS NOT NULL),
full_rows AS (SELECT * FROM pin WHERE activity IS NOT NULL AND total_reviews IS NOT NULL)"""

CORRELATION_MATRIX_SQL = (
    _PCR_INPUT
    + ",\nst AS (SELECT "
    + ", ".join(f"covar_samp({a}, {b}) AS c_{a}_{b}" for a in PREDICTORS for b in PREDICTORS)
    + " FROM full_rows)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS row_var, '{b}' AS col_var, CASE WHEN c_{a}_{a} * c_{b}_{b} > 0 "
        f"THEN c_{a}_{b} / sqrt(c_{a}_{a} * c_{b}_{b}) END AS corr FROM st"
        for a in PREDICTORS
        for b in PREDICTORS
    )
)


def standardize_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input row's predictors centred and divided by their sample standard deviation."""
    return L.standardize(pcr_input(spark, data_dir), PREDICTORS, [S.REVIEW_ID])


STANDARDIZE_PREDICTORS_SQL = (
    _PCR_INPUT
    + "\nSELECT review_id, "
    + ", ".join(
        f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} END AS z_{c}"
        for c in PREDICTORS
    )
    + " FROM pin, (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in PREDICTORS)
    + " FROM full_rows)"
)


def _components(rt: ReviewTables, spark: SparkSession, data_dir: str) -> L.Components:
    with rt.lock:
        if ("pca",) not in rt.cache:
            rt.cache[("pca",)] = L.principal_components(_inputs(spark, data_dir), PREDICTORS)
        return rt.cache[("pca",)]


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit principal axes of the standardised predictors, by decreasing eigenvalue."""
    comps = _components(ReviewTables.of(spark, data_dir), spark, data_dir)
    return L.loadings_frame(spark, comps)


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard deviation, share and cumulative share of variance per component."""
    comps = _components(ReviewTables.of(spark, data_dir), spark, data_dir)
    return L.variance_frame(spark, comps)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input row's coordinates on the principal axes."""
    comps = _components(ReviewTables.of(spark, data_dir), spark, data_dir)
    z = standardize_predictors(spark, data_dir)
    return L.component_scores(z, comps, [S.REVIEW_ID])


def _fit(df: DataFrame, scaled: bool = False) -> list[tuple[float, np.ndarray]]:
    m = L.moments(df, PREDICTORS + [TARGET])
    p = len(PREDICTORS)
    return L.pcr_coefficients(m.mean[:p], m.mean[p], m.cov[:p, :p], m.cov[:p, p], scaled)


def _fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.complete_rows(_inputs(spark, data_dir), [TARGET])


def _coefficients_frame(spark: SparkSession, fits: list[tuple[float, np.ndarray]]) -> DataFrame:
    rows = [(a, b0, *[float(x) for x in beta]) for a, (b0, beta) in enumerate(fits)]
    cols = ", ".join(f"beta_{c} double" for c in PREDICTORS)
    return spark.createDataFrame(rows, f"ncomp int, intercept double, {cols}")


def pcr_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the regression on the first 0..3 components."""
    return _coefficients_frame(spark, _fit(_fit_rows(spark, data_dir)))


def _cv(spark: SparkSession, data_dir: str, scaled: bool = False) -> list[float]:
    rt = ReviewTables.of(spark, data_dir)
    key = ("pcr_cv", scaled)
    with rt.lock:
        if key not in rt.cache:
            rows = assign_folds(_fit_rows(spark, data_dir), FOLDS, FOLD_SEED)
            fm = L.fold_moments(rows, PREDICTORS, TARGET, "fold")
            rt.cache[key] = L.pcr_cv_errors(fm, len(PREDICTORS), scaled)
        return rt.cache[key]


def pcr_cv_rmsep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold cross-validated prediction error for 0..3 components."""
    errors = _cv(spark, data_dir)
    return spark.createDataFrame([(a, e) for a, e in enumerate(errors)], "ncomp int, rmsep double")


def _chosen(errors: list[float]) -> tuple[int, float]:
    return min(enumerate(errors), key=lambda t: (round(t[1], 9), t[0]))


def pcr_select_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component count with the lowest cross-validated error; ties go to fewer."""
    a, e = _chosen(_cv(spark, data_dir))
    return spark.createDataFrame([(a, e)], "ncomp int, rmsep double")


def chosen_fit(spark: SparkSession, data_dir: str) -> tuple[int, tuple[float, np.ndarray]]:
    """The chosen component count and its intercept and coefficients; those of every count are written."""
    a, _ = _chosen(_cv(spark, data_dir))
    fits = _fit(_fit_rows(spark, data_dir))
    stage(_coefficients_frame(spark, fits), f"{ReviewTables.of(spark, data_dir).root}/pcr_coefficients")
    return a, fits[a]


def _validation_rows(rt: ReviewTables) -> DataFrame:
    return rt.validation.select(
        F.col(S.ACTIVITY).alias("activity"), S.N_DAYS, F.col(S.STORED_TOTAL).alias("total_reviews"), TARGET
    )


def pcr_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component regression with the chosen count, fitted on train and test, scored on validation.

    The fitted coefficients are written beside the other model tables.
    """
    rt = ReviewTables.of(spark, data_dir)
    a, (b0, beta) = chosen_fit(spark, data_dir)
    rows = L.complete_rows(_validation_rows(rt), PREDICTORS)
    err = F.col(TARGET) - L.linear_prediction(b0, beta, PREDICTORS)
    return rows.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_scored")).select(
        F.lit("pcr").alias("model"), F.lit("validation").alias("eval_split"), F.lit(a).alias("ncomp"),
        "rmse", "n_scored",
    )


def scaled_pcr_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component regression on standardised predictors: for 0..3 components, the cross-validated error, whether
    that count is chosen, and the error on the validation reviews that have all predictors.

    Scaling keeps the predictor with the largest numbers from making up the first component by itself.
    """
    errors = _cv(spark, data_dir, scaled=True)
    a, _ = _chosen(errors)
    fits = _fit(_fit_rows(spark, data_dir), scaled=True)
    preds = [L.linear_prediction(b0, beta, PREDICTORS) for b0, beta in fits]
    complete = F.lit(True)
    for c in PREDICTORS:
        complete = complete & F.col(c).isNotNull()
    sums = _validation_rows(ReviewTables.of(spark, data_dir)).agg(
        F.count_if(complete).alias("n_scored"),
        F.count_if(~complete).alias("n_unscored"),
        *[F.sqrt(F.avg(F.when(complete, F.pow(F.col(TARGET) - p, 2)))).alias(f"rmse{k}") for k, p in enumerate(preds)],
    )
    rows = [
        F.struct(
            F.lit(k).alias("ncomp"), F.lit(e).alias("cv_rmsep"), F.lit(k == a).alias("chosen"),
            F.col(f"rmse{k}").alias("validation_rmse"), "n_scored", "n_unscored",
        )
        for k, e in enumerate(errors)
    ]
    return sums.select(F.inline(F.array(*rows)))
