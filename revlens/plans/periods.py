"""Reviews over time: when hotels became better or worse, and distinct counts of any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.functions.text import parse_mdy_date
from revlens.operators.breaks import score_periods
from revlens.plans.reviews import ReviewTables

SKETCH_BITS = 14
"""Distinct counts are off by 0.8% as a rule, and a day's summary of a column takes 16 kB at most."""
DISTINCT = {
    "n_hotels": [F.trim, [S.HOTEL_ADDRESS]],
    "n_nationalities": [F.col, [S.NATIONALITY]],
    "n_profiles": [F.col, [S.NATIONALITY, S.ACTIVITY]],
}


def hotel_score_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's history as periods between lasting changes of its mean score, at least one for every hotel with a dated review."""
    dated = ReviewTables.of(spark, data_dir).clean.select(
        F.trim(S.HOTEL_ADDRESS).alias("item"), parse_mdy_date(S.REVIEW_DATE).alias("day"), F.col(S.SCORE).alias("score")
    )
    return score_periods(dated.where("day is not null")).toDF(S.HOTEL_ADDRESS, "period", "first_day", "last_day", "n_reviews", "mean_score", "change")


def daily_distinct(rt: ReviewTables) -> DataFrame:
    """One written summary per day: a sketch of the hotels, nationalities and reviewer profiles seen in its reviews."""
    sketches = [F.hll_sketch_agg(F.xxhash64(*map(of, columns)), F.lit(SKETCH_BITS)).alias(name) for name, (of, columns) in DISTINCT.items()]
    dated = rt.clean.withColumn("day", parse_mdy_date(S.REVIEW_DATE)).where("day is not null")
    return rt.once("daily_distinct", lambda: dated.groupBy("day").agg(*sketches))


def distinct_between(days: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct counts of the reviews dated from ``first`` to ``last``, read from the summaries alone."""
    chosen = days.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).alias(name) for name in DISTINCT])


def distinct_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hotels, nationalities and reviewer profiles of every span of whole months, within 5% of the true counts.

    The reviews are read once, for one summary per day.  Summaries merge without counting anything twice, so a span's counts come from them.
    """
    days = daily_distinct(ReviewTables.of(spark, data_dir))
    months = days.groupBy(F.trunc("day", "month").alias("last_month")).agg(*[F.hll_union_agg(name).alias(name) for name in DISTINCT])
    known = sorted(r[0] for r in months.select("last_month").collect())
    starts = F.lit(known) if known else F.array().cast("array<date>")
    spans = months.withColumn("first_month", F.explode(F.filter(starts, lambda m: m <= F.col("last_month"))))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    counts = [F.hll_sketch_estimate(F.hll_union_agg(name).over(so_far)).alias(name) for name in DISTINCT]
    return spans.select("first_month", "last_month", *counts)
