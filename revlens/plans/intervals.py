"""Whether each tuned model really predicts better than the one before it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators import effects as E
from revlens.operators.bootstrap import bootstrap_means
from revlens.operators.joins import attach
from revlens.plans import models
from revlens.plans.reviews import ReviewTables, kept

# The keys of each model behind the mean baseline.
CHAINS = {"m2": [models.HOTEL], **models.TUNED_MODELS}


def squared_errors(rt: ReviewTables) -> DataFrame:
    """``(review_id, m1, m2, ...)``: every tuned model's squared error on each test review."""
    grid = models.effect_grid(rt)
    best = {r["model"]: r["best_lambda"] for r in models._tuned(rt).collect()}
    rows = rt.test.select(S.REVIEW_ID, S.SCORE, *models.MODEL_KEYS)
    predictions = {"m1": F.lit(grid.mu)} | {m: F.lit(grid.mu) for m in CHAINS}
    for prefix in sorted({tuple(chain[: k + 1]) for chain in CHAINS.values() for k in range(len(chain))}):
        users = [m for m, chain in CHAINS.items() if tuple(chain[: len(prefix)]) == prefix]
        name = "_".join(map(str, prefix))
        effects = [F.col("effects")[grid.lambdas.index(best[m])].alias(f"_{name}_{m}") for m in users]
        table = grid.fit_chain(list(prefix))[-1].select(F.col(E.LEVEL).alias(f"_{name}"), *effects)
        rows = attach(rows, table, E.as_level(rows[models.MODEL_KEYS[prefix[-1]]]).eqNullSafe(F.col(f"_{name}")), materialize=False)
        for m in users:
            predictions[m] = predictions[m] + F.coalesce(F.col(f"_{name}_{m}"), F.lit(0.0))
    return rows.select(S.REVIEW_ID, *[F.pow(F.col(S.SCORE) - p, F.lit(2.0)).alias(m) for m, p in predictions.items()])


@kept
def _intervals(rt: ReviewTables) -> list[tuple]:
    tuned = sorted((r["step"], r["model"], r["test_rmse"]) for r in models._tuned(rt).collect())
    drawn = np.sqrt(bootstrap_means(squared_errors(rt), S.REVIEW_ID, [m for _, m, _ in tuned]))
    bounds = lambda values: [float(q) for q in np.quantile(values, [0.025, 0.975])] if len(values) else [None, None]
    out = []
    for k, (step, model, rmse) in enumerate(tuned):
        row = [step, model, rmse, *bounds(drawn[:, k])]
        if k and len(drawn):
            low, high = bounds(drawn[:, k] - drawn[:, k - 1])
            row += [round(rmse - tuned[k - 1][2], 9), low, high, round(high, 9) < 0]
        else:
            row += [None] * 4
        out.append(tuple(row))
    return out


def model_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals for each tuned model's test error and for its change from the model one step before.

    ``is_better`` says that the change is below zero in all but 2.5% of the draws.  All models see the same draws of test reviews.
    """
    rows = _intervals(ReviewTables.of(spark, data_dir))
    kinds = "step int, model string, test_rmse double, rmse_lower double, rmse_upper double, change double, change_lower double, change_upper double"
    return spark.createDataFrame(rows, f"{kinds}, is_better boolean")
