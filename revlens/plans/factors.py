"""Scores predicted from learned factors of hotels and nationalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators import effects as E
from revlens.operators.factors import factorise
from revlens.operators.joins import attach
from revlens.operators.splits import TEST, TRAIN, VALIDATION
from revlens.plans.models import DEFAULT_PENALTY
from revlens.plans.reviews import ReviewTables, kept
from revlens.session import stage

SIDES = [S.HOTEL_NAME, S.NATIONALITY]


@kept
def factor_model(rt: ReviewTables) -> tuple[float, dict[str, DataFrame]]:
    """The training mean, and for hotels and nationalities a written table ``(level, effect, vector)``."""
    folder = f"{rt.root}/factor_model"
    grid = E.fit_effect_grid(rt.train, S.SCORE, SIDES, [[0, 1]], [DEFAULT_PENALTY], f"{folder}/offsets", "split", TRAIN)
    offsets = dict(zip(SIDES, grid.at([0, 1], DEFAULT_PENALTY)))
    pairs = rt.train.groupBy(*SIDES).agg(F.count(F.lit(1)).alias("n"), F.avg(S.SCORE).alias("mean"))
    pairs = E.predict(pairs, grid.mu, list(offsets.items())).select(*SIDES, "n", (F.col("mean") - F.col("prediction")).alias("residual"))
    vectors = factorise(stage(pairs, f"{folder}/pairs"), *SIDES, f"{folder}/vectors")
    tables = {}
    for side, own in zip(SIDES, vectors):
        own = own.withColumnRenamed("level", "_level")
        table = attach(offsets[side], own, offsets[side]["level"].eqNullSafe(own["_level"]), materialize=False)
        tables[side] = stage(table.select("level", "effect", "vector"), f"{folder}/{side}")
    return grid.mu, tables


def latent_factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(review_id, split, prediction)`` for the test and validation reviews, from the hotel and the reviewer's nationality alone.

    A prediction is the training mean, both offsets and the inner product of both factor vectors.  The offsets and factors are learned from
    train and written beside the other model tables.
    """
    rt = ReviewTables.of(spark, data_dir)
    mu, tables = factor_model(rt)
    rows = rt.split_rows(TEST, VALIDATION).select(S.REVIEW_ID, "split", *SIDES)
    for k, side in enumerate(SIDES):
        table = tables[side].toDF(f"_level{k}", f"_effect{k}", f"_vector{k}")
        rows = attach(rows, table, rows[side].eqNullSafe(F.col(f"_level{k}")), materialize=False)
    together = F.aggregate(F.zip_with("_vector0", "_vector1", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    terms = [F.col("_effect0"), F.col("_effect1"), together]
    return rows.select(S.REVIEW_ID, "split", sum((F.coalesce(t, F.lit(0.0)) for t in terms), F.lit(mu)).alias("prediction"))
