"""One table of every model's error, in fitting order, with the split it was scored on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators import effects as E
from revlens.operators import linear as L
from revlens.plans import components, models
from revlens.plans.reviews import ReviewTables


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(step, model, eval_split, rmse)`` for steps 1 to 14.

    Steps 1-8 are the baselines and tuned models on test, 9 the final model on
    validation, 10-13 the second system (three on test, the full one on
    validation) and 14 component regression on validation.  Errors on
    different splits are not comparable; ``eval_split`` says which is which.
    The table is written beside the fitted models.
    """
    rt = ReviewTables.of(spark, data_dir)
    tuned = models.tuned_models(spark, data_dir).select(
        "step", "model", F.lit("test").alias("eval_split"), F.col("test_rmse").alias("rmse")
    )
    final = models.holdout_validation(spark, data_dir).select(
        F.lit(9).alias("step"), "model", "eval_split", "rmse"
    )
    on_test = F.col("eval_split") == "test"
    step = (
        F.when(on_test & (F.col("model") == "s2_m2"), 10)
        .when(on_test & (F.col("model") == "s2_m3"), 11)
        .when(on_test & (F.col("model") == "s2_m4"), 12)
        .otherwise(13)
    )
    second = models.second_system_validation(spark, data_dir).select(
        step.alias("step"), "model", "eval_split", "rmse"
    )
    pcr = components.pcr_validation(spark, data_dir).select(
        F.lit(14).alias("step"), "model", "eval_split", "rmse"
    )
    board = tuned.unionByName(final).unionByName(second).unionByName(pcr).select(
        F.col("step").cast("int").alias("step"), "model", "eval_split", "rmse"
    )
    return rt.once("leaderboard", lambda: board)


def final_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final models and the mean baseline on the validation reviews that all of them can score.

    Here a level unseen in train, or a missing predictor, gives no prediction, so that each
    model's ``n_unscored`` shows and the errors compare like with like.
    """
    rt = ReviewTables.of(spark, data_dir)
    _, mu, effects = models.final_model(rt)
    second_mu, second_effects = models.second_system(rt)
    _, (intercept, beta) = components.chosen_fit(spark, data_dir)
    keys = dict.fromkeys([S.SCORE, *models.MODEL_KEYS, *models.SECOND_KEYS])
    rows = E.predict(rt.validation.select(*keys), mu, effects, "final").withColumnRenamed("n_unseen", "final_unseen")
    rows = E.predict(rows, second_mu, second_effects, "second")
    predictions = {
        "m1": F.lit(mu),
        "final": F.when(F.col("final_unseen") == 0, F.col("final")),
        "s2_m4": F.when(F.col("n_unseen") == 0, F.col("second")),
        "pcr": L.linear_prediction(intercept, beta, [S.ACTIVITY, S.N_DAYS, S.STORED_TOTAL]),
    }
    scored = rows.select(S.SCORE, *[p.cast("double").alias(f"p_{m}") for m, p in predictions.items()])
    common = F.lit(True)
    for m in predictions:
        common = common & F.col(f"p_{m}").isNotNull()
    sums = scored.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(common).alias("n_common"),
        *[F.count_if(F.col(f"p_{m}").isNull()).alias(f"n_{m}") for m in predictions],
        *[F.sqrt(F.avg(F.when(common, F.pow(F.col(S.SCORE) - F.col(f"p_{m}"), 2)))).alias(f"rmse_{m}") for m in predictions],
    )
    models_out = [
        F.struct(
            F.lit(m).alias("model"), "n_reviews", F.col(f"n_{m}").alias("n_unscored"), "n_common",
            F.col(f"rmse_{m}").alias("rmse"),
        )
        for m in predictions
    ]
    return sums.select(F.inline(F.array(*models_out)))
