"""Split jobs: the stratified holdouts, the train/test/validation assignment,
the coverage report, folds, and the numeric table for component regression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators.splits import TEST, TRAIN, VALIDATION, DROPPED, assign_folds, coverage_flags, stratified_sample
from revlens.plans.common import CLEAN_CTE, ENRICHED_SPLIT_CTE, SPLIT_CTE, stratified_sample_sql
from revlens.plans.reviews import ReviewTables


def stratified_split(spark: SparkSession, data_dir: str, p: float = 0.1, seed: int = 1) -> DataFrame:
    """A repeatable 10% of clean reviews from each score quartile, with its stratum."""
    clean = ReviewTables.of(spark, data_dir).clean.select(S.REVIEW_ID, S.SCORE)
    sample = stratified_sample(clean, S.SCORE, p, seed)
    return sample.where(F.col("selected")).select(S.REVIEW_ID, "stratum")


STRATIFIED_SPLIT_SQL = f"""WITH {CLEAN_CTE}
SELECT review_id, stratum FROM {stratified_sample_sql('clean', 1)} s WHERE selected"""


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean review assigned to train, test, validation or dropped."""
    return ReviewTables.of(spark, data_dir).prepared.select(S.REVIEW_ID, "split")


THREE_WAY_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT review_id, split FROM splits"


def semi_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout reviews dropped because a hotel, activity level or nationality is unseen in train."""
    return ReviewTables.of(spark, data_dir).prepared.where(F.col("split") == DROPPED).select(
        S.REVIEW_ID, "drawn_split", "missing_hotel", "missing_activity", "missing_nationality"
    )


SEMI_JOIN_COVERAGE_SQL = f"""WITH {SPLIT_CTE}
SELECT review_id, drawn_split, missing_hotel, missing_activity, missing_nationality
FROM splits WHERE split = 'dropped'"""


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Each clean review's repeatable fold, 0 to k-1."""
    clean = ReviewTables.of(spark, data_dir).clean.select(S.REVIEW_ID)
    return assign_folds(clean, k, seed)


KFOLD_ASSIGN_SQL = f"""WITH {CLEAN_CTE}
SELECT review_id, CAST(('0x' || substr(md5('1:' || CAST(review_id AS VARCHAR)), 1, 12))::BIGINT % 10 AS INTEGER) AS fold
FROM clean"""

UNSEEN_KEYS = {
    S.REVIEW_DAY: "unseen_day",
    S.CITY: "unseen_city",
    S.STORED_TOTAL: "unseen_total",
}


def unseen_levels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reviews per split whose date, city or stored total never occurs in train.

    These are the keys the coverage filter does not guard, so their effects
    are missing at prediction time.
    """
    prepared = ReviewTables.of(spark, data_dir).prepared.where(F.col("split") != DROPPED)
    flagged = coverage_flags(prepared, {flag: key for key, flag in UNSEEN_KEYS.items()}, split_col="split")
    holdout = flagged.where(F.col("split").isin(TEST, VALIDATION))
    per_split = holdout.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        *[F.count_if(F.col(flag)).alias(flag) for flag in UNSEEN_KEYS.values()],
    )
    entries = F.array(
        *[
            F.struct(F.lit(key).alias("key_name"), F.col(flag).cast("long").alias("n_unseen"))
            for key, flag in UNSEEN_KEYS.items()
        ]
    )
    return per_split.select(
        F.col("split").alias("eval_split"), "n_reviews", F.inline(entries)
    ).select("eval_split", "key_name", "n_reviews", "n_unseen")


UNSEEN_LEVELS_REPORT_SQL = f"""WITH {ENRICHED_SPLIT_CTE},
e AS (SELECT e.*, s.split FROM enriched e JOIN splits s USING (review_id)),
seen AS (SELECT * FROM e WHERE split = 'train'),
ho AS (SELECT * FROM e WHERE split IN ('test', 'validation'))
SELECT split AS eval_split, key_name, count(*) AS n_reviews, count(*) FILTER (WHERE unseen) AS n_unseen FROM (
  SELECT split, 'review_date_correct' AS key_name,
         NOT EXISTS (SELECT 1 FROM seen WHERE seen.review_date_correct IS NOT DISTINCT FROM ho.review_date_correct) AS unseen FROM ho
  UNION ALL
  SELECT split, 'hotel_city', NOT EXISTS (SELECT 1 FROM seen WHERE seen.hotel_city IS NOT DISTINCT FROM ho.hotel_city) FROM ho
  UNION ALL
  SELECT split, 'total_number_of_reviews',
         NOT EXISTS (SELECT 1 FROM seen WHERE seen.total_number_of_reviews IS NOT DISTINCT FROM ho.total_number_of_reviews) FROM ho
) GROUP BY 1, 2"""


def pcr_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test reviews with a day count, as the numeric table for components."""
    prepared = ReviewTables.of(spark, data_dir).prepared
    return prepared.where(F.col("split").isin(TRAIN, TEST) & F.col(S.N_DAYS).isNotNull()).select(
        S.REVIEW_ID,
        "split",
        F.col(S.ACTIVITY).alias("activity"),
        S.N_DAYS,
        F.col(S.STORED_TOTAL).alias("total_reviews"),
        S.SCORE,
    )


PCR_INPUT_SQL = f"""WITH {ENRICHED_SPLIT_CTE}
SELECT e.review_id, s.split, e.total_number_of_reviews_reviewer_has_given AS activity, e.n_days,
       e.total_number_of_reviews AS total_reviews, e.reviewer_score
FROM enriched e JOIN splits s USING (review_id)
WHERE s.split IN ('train', 'test') AND e.n_days IS NOT NULL"""
