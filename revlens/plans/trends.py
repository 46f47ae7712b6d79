"""Smoothed trends: daily mean score and volume over time, and word counts against hotel means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators.grouping import exact_mean
from revlens.operators.smoothing import penalized_spline
from revlens.plans.reviews import ReviewTables
from revlens.session import checkpoint_root

EPOCH = "1970-01-01"


def smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth curves with a 95% band, 80 points each, for four series.

    * ``daily_mean_score`` and ``daily_volume``: the day's mean score and review
      count against the review day; every review counts, so days are weighted
      by their number of reviews.
    * ``negative_words_vs_score`` and ``positive_words_vs_score``: each hotel's
      mean word count against its mean score, one equally weighted point per hotel.

    Columns: ``series, x, x_date, fit, std_error, lower, upper``; for the time
    series ``x`` counts days since 1970-01-01 and ``x_date`` is that day.

    The per-day and per-hotel points are aggregated from the reviews once and
    checkpointed; each curve then makes two small passes over those points.
    """
    checkpoint_root(spark)
    rt = ReviewTables.of(spark, data_dir)
    prepared = rt.prepared
    days = (
        prepared.where(F.col(S.REVIEW_DAY).isNotNull())
        .groupBy(F.datediff(F.col(S.REVIEW_DAY), F.lit(EPOCH)).cast("double").alias("x"))
        .agg(exact_mean(S.SCORE).alias("mean"), F.count(F.lit(1)).cast("double").alias("n"))
        .checkpoint(eager=True)
    )
    hotels = rt.clean.groupBy(S.HOTEL_NAME).agg(
        exact_mean(S.SCORE).alias("x"),
        F.avg(S.NEGATIVE_WORDS).alias("neg"),
        F.avg(S.POSITIVE_WORDS).alias("pos"),
    ).checkpoint(eager=True)
    series = [
        ("daily_mean_score", days, "mean", "n", True),
        ("daily_volume", days, "n", None, True),
        ("negative_words_vs_score", hotels, "neg", None, False),
        ("positive_words_vs_score", hotels, "pos", None, False),
    ]
    rows = []
    for name, pts, y, w, dated in series:
        for gx, fit, se, lower, upper in penalized_spline(pts, "x", y, w):
            rows.append((name, gx, dated, fit, se, lower, upper))
    curve = spark.createDataFrame(
        rows, "series string, x double, dated boolean, fit double, std_error double, lower double, upper double"
    )
    x_date = F.when(F.col("dated"), F.date_add(F.lit(EPOCH).cast("date"), F.round("x").cast("int")))
    return curve.select("series", "x", x_date.alias("x_date"), "fit", "std_error", "lower", "upper")
