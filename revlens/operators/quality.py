"""Data-quality operators: repeated content under new ids, and later corrections.

Both are keyed aggregates (``min_by`` / ``max_by``) rather than windows, so a
group holding a large share of the rows, such as one review re-delivered very
many times, is combined map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.functions.text import strip_space
from revlens.operators.cleaning import SCORE_MAX, SCORE_MIN
from revlens.operators.joins import attach, small_side


def find_repeats(
    reviews: DataFrame,
    content_cols: list[str] = S.CONTENT_COLUMNS,
    id_col: str = S.REVIEW_ID,
    time_col: str = S.INGESTED_AT,
) -> DataFrame:
    """``(review_id, kept_review_id)`` for every review whose content repeats an earlier one.

    Reviews are the same when all ``content_cols`` are equal (NULL equal to
    NULL, text compared exactly).  In each group the earliest ``time_col``
    (then the smallest id) is kept; the other members are returned.

    Two 64-bit hashes of the content first narrow the reviews down to those
    sharing a hash with another review, so only those candidates are grouped by
    their full text.  The shared hashes are few; when their counted number
    allows, they are broadcast and the reviews are filtered where they lie.
    """
    hashed = reviews.withColumns(
        {"_h1": F.xxhash64(*content_cols), "_h2": F.hash(*content_cols)}
    )
    shared = hashed.groupBy("_h1", "_h2").count().where(F.col("count") > 1).drop("count")
    candidates = hashed.join(small_side(shared), ["_h1", "_h2"], "left_semi").withColumn(
        "_content", F.struct(*content_cols)
    )
    order = F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("i"))
    # Struct equality compares every field, NULL fields equal, so grouping and
    # joining on the content struct is an exact comparison of all columns.
    groups = (
        candidates.groupBy("_h1", "_h2", "_content")
        .agg(F.min_by(F.col(id_col), order).alias("kept_review_id"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    matched = candidates.select(id_col, "_h1", "_h2", "_content").join(groups, ["_h1", "_h2", "_content"])
    return matched.where(F.col(id_col) != F.col("kept_review_id")).select(id_col, "kept_review_id")


def normalized_action(col: str = "action") -> F.Column:
    return F.lower(strip_space(F.col(col)))


def applicable_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections that can apply to their review: a known action, and a valid score for an update."""
    act = normalized_action()
    c = corrections.withColumn("_act", act)
    valid = (c["_act"] == "delete") | (
        (c["_act"] == "update") & c[S.SCORE].between(F.lit(SCORE_MIN), F.lit(SCORE_MAX))
    )
    return c.where(valid)


def apply_corrections(reviews: DataFrame, corrections: DataFrame) -> DataFrame:
    """Reviews after their last applicable correction: deleted ones go, updated ones get the new score.

    Adds ``correction_id`` (NULL where none applied).  The latest correction per
    review wins (``corrected_at``, then the larger ``correction_id``).  Running
    it twice with the same corrections gives the same table.  Corrections touch
    few reviews, so the last correction per review is attached with a
    size-checked broadcast.
    """
    ok = applicable_corrections(corrections)
    order = F.struct(F.col("corrected_at").alias("t"), F.col("correction_id").alias("c"))
    last = ok.groupBy(S.REVIEW_ID).agg(
        F.max_by(F.struct("_act", F.col(S.SCORE).alias("_score"), "correction_id"), order).alias("_last")
    )
    joined = attach(reviews, last, S.REVIEW_ID)
    kept = joined.where(F.col("_last").isNull() | (F.col("_last._act") != "delete"))
    new_score = F.when(F.col("_last._act") == "update", F.col("_last._score")).otherwise(F.col(S.SCORE))
    return kept.withColumns(
        {S.SCORE: new_score, "correction_id": F.col("_last.correction_id")}
    ).drop("_last")


def unknown_correction_count(corrections: DataFrame, reviews: DataFrame) -> DataFrame:
    """How many corrections name a review that is not in ``reviews``."""
    return corrections.join(reviews.select(S.REVIEW_ID), S.REVIEW_ID, "left_anti").agg(
        F.count(F.lit(1)).alias("n_unknown")
    )
