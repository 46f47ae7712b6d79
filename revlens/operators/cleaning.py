"""Cleaning the raw feed: one row per review, invalid scores set aside.

The feed can deliver the same review (same ``review_id``) more than once as an
exact copy.  Only the ids are counted across the whole feed.  The ids that repeat
are few and are broadcast to the rows, so the review texts are neither shuffled
nor sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators.joins import attach, small_side

SCORE_MIN = 2.5
SCORE_MAX = 10.0

STATUS = "review_status"
CLEAN = "clean"
MISSING_SCORE = "missing_score"
OUT_OF_RANGE = "score_out_of_range"


def drop_copies(df: DataFrame, key: str = S.REVIEW_ID) -> DataFrame:
    """Keep one row per ``key``; rows sharing a key are identical copies.

    ``df`` reads parquet files: of the copies of a row, the one that comes first in them is kept.
    """
    same_key = F.col(key).eqNullSafe(F.col("_key"))
    rows = df.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    repeated = small_side(df.groupBy(F.col(key).alias("_key")).count().where("count > 1").select("_key"))
    first = rows.join(repeated, same_key).groupBy("_key").agg(F.min("_place").alias("_first"))
    kept = F.col("_first").isNull() | (F.col("_place") == F.col("_first"))
    return attach(rows, first, same_key).where(kept).select(*df.columns)


def score_problem(score: Column) -> Column:
    """Why a score is unusable (``missing_score`` / ``score_out_of_range``), or NULL."""
    return F.when(score.isNull(), F.lit(MISSING_SCORE)).when(
        ~score.between(F.lit(SCORE_MIN), F.lit(SCORE_MAX)), F.lit(OUT_OF_RANGE)
    )


def check_reviews(feed: DataFrame) -> DataFrame:
    """The deduplicated feed with a ``review_status`` column: ``clean`` or the problem."""
    deduped = drop_copies(feed)
    return deduped.withColumn(
        STATUS, F.coalesce(score_problem(F.col(S.SCORE)), F.lit(CLEAN))
    )


def clean_rows(checked: DataFrame) -> DataFrame:
    """Valid reviews with every source column that ``checked`` has, unchanged."""
    return checked.where(F.col(STATUS) == CLEAN).select(*[c for c in S.FEED_COLUMNS if c in checked.columns])


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Invalid reviews: ``review_id, reason, reviewer_score, ingested_at``."""
    return checked.where(F.col(STATUS) != CLEAN).select(
        S.REVIEW_ID,
        F.col(STATUS).alias("reason"),
        S.SCORE,
        S.INGESTED_AT,
    )
