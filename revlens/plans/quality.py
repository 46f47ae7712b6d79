"""Jobs that keep the clean review table honest: repeated content and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens import schema as S
from revlens.operators.joins import small_side
from revlens.operators.quality import apply_corrections, find_repeats, unknown_correction_count
from revlens.plans.common import CLEAN_CTE
from revlens.plans.reviews import ReviewTables, kept
from revlens.session import stage


@kept
def split_repeats(rt: ReviewTables) -> tuple[DataFrame, DataFrame]:
    """The repeated reviews with what they repeat, and the clean table without them; both are written once."""
    repeats = stage(find_repeats(rt.clean), f"{rt.root}/rescraped_repeats")
    keep = rt.clean.join(small_side(repeats, materialize=False), S.REVIEW_ID, "left_anti")
    return repeats, stage(keep, f"{rt.root}/clean_without_repeats")


def dedupe_rescraped_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews that repeat an earlier review's content, each with the review it repeats.

    The clean table without those repeats is written beside the other curated tables.
    """
    return split_repeats(ReviewTables.of(spark, data_dir))[0]


_CONTENT = ", ".join(S.CONTENT_COLUMNS)

DEDUPE_RESCRAPED_REVIEWS_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT review_id, first_value(review_id) OVER (PARTITION BY {_CONTENT} ORDER BY ingested_at, review_id) AS kept
      FROM clean)
SELECT review_id, kept AS kept_review_id FROM g WHERE review_id <> kept"""


def apply_review_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews after the last applicable correction of each: ``review_id, reviewer_score, correction_id``.

    The corrected clean table and the count of corrections naming unknown
    reviews are written beside the other curated tables, once for each state of
    the input files.
    """
    rt = ReviewTables.of(spark, data_dir)
    corrected = rt.once("clean_corrected", lambda: apply_corrections(rt.clean, rt.corrections()))
    rt.once("unknown_corrections", lambda: unknown_correction_count(rt.corrections(), rt.clean))
    return corrected.select(S.REVIEW_ID, S.SCORE, "correction_id")


APPLY_REVIEW_CORRECTIONS_SQL = rf"""WITH {CLEAN_CTE},
c AS (SELECT *, lower(trim(action, E' \t\n\r\f\x0B')) AS act FROM review_corrections),
ok AS (SELECT * FROM c
       WHERE (act = 'delete' OR (act = 'update' AND reviewer_score BETWEEN 2.5 AND 10))
         AND review_id IN (SELECT review_id FROM clean)),
last AS (SELECT DISTINCT ON (review_id) * FROM ok ORDER BY review_id, corrected_at DESC, correction_id DESC)
SELECT cl.review_id, CASE WHEN l.act = 'update' THEN l.reviewer_score ELSE cl.reviewer_score END AS reviewer_score,
       l.correction_id
FROM clean cl LEFT JOIN last l USING (review_id)
WHERE l.act IS DISTINCT FROM 'delete'"""
