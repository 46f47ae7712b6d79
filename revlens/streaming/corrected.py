"""Daily scores that follow both new reviews and later corrections.

Reviews and corrections are read as one stream and grouped by review.  The state holds a review's day and score and its latest correction,
whichever came first, so a correction may arrive before its review or long after it.  Each batch writes the reviews that changed and then
recomputes the days that they belong to; other days stay as they are.  A batch that is replayed after a failure replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.functions.text import parse_mdy_date
from revlens.operators import cleaning
from revlens.operators.grouping import exact_mean
from revlens.operators.quality import applicable_corrections
from revlens.session import work_dir
from revlens.streaming.feed import FEED_FILES, FEED_PATTERN, _await, feed_stream, use_disk_state

CORRECTIONS_PATTERN = "review_corrections.parque[t]"
REVIEW = "struct<day: date, score: double>"
CORRECTION = "struct<at: timestamp, id: bigint, act: string, score: double>"


def _changes(reviews: DataFrame, corrections: DataFrame) -> DataFrame:
    """``(review_id, review, correction)``: what is known of each review that the batch touches."""
    clean = reviews.where(cleaning.score_problem(F.col(S.SCORE)).isNull())
    review = F.struct(parse_mdy_date(S.REVIEW_DATE).alias("day"), F.col(S.SCORE).alias("score"))
    correction = F.struct(F.col("corrected_at").alias("at"), F.col("correction_id").alias("id"), F.col("_act").alias("act"), F.col(S.SCORE).alias("score"))
    both = clean.select(S.REVIEW_ID, review.alias("review"), F.lit(None).cast(CORRECTION).alias("correction")).unionByName(
        applicable_corrections(corrections).select(S.REVIEW_ID, F.lit(None).cast(REVIEW).alias("review"), correction.alias("correction"))
    )
    return both.groupBy(S.REVIEW_ID).agg(F.max("review").alias("review"), F.max("correction").alias("correction"))


def run_corrected_daily_scores(
    spark: SparkSession, reviews_dir: str, corrections_dir: str, out_dir: str, file_glob: str = FEED_FILES, max_files_per_trigger: int | None = None
) -> None:
    """Process every review and correction file available now into ``out_dir`` and stop.

    Progress is saved in ``<out_dir>/checkpoint``; calling again processes only new files.  Reviews without a parseable date belong to no day.
    """
    use_disk_state(spark)
    reader = spark.readStream.schema(S.CORRECTIONS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = _changes(feed_stream(spark, reviews_dir, file_glob, max_files_per_trigger), reader.parquet(corrections_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        updated = F.when(F.col("correction.act") == "update", F.col("correction.score")).otherwise(F.col("review.score"))
        score = F.when(~F.coalesce(F.col("correction.act") == "delete", F.lit(False)), updated)
        known = batch.where("review.day is not null").select(S.REVIEW_ID, F.col("review.day").alias("day"), score.alias("score"))
        known.repartitionByRange("day").sortWithinPartitions("day").write.mode("overwrite").parquet(f"{out_dir}/reviews/batch={batch_id}")
        history = session.read.parquet(f"{out_dir}/reviews").where(F.col("batch") <= batch_id)
        days = history.where(F.col("batch") == batch_id).select("day").distinct()
        latest = history.join(days, "day", "left_semi").groupBy("day", S.REVIEW_ID).agg(F.max_by("score", "batch").alias("score"))
        totals = latest.groupBy("day").agg(F.count("score").alias("n_reviews"), exact_mean("score").alias("mean_score"))
        totals.write.mode("overwrite").parquet(f"{out_dir}/daily/batch={batch_id}")

    query = (
        changes.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start()
    )
    _await(query)


def corrected_daily_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(review_day, n_reviews, mean_score)`` as of the last batch, for the days that still have a review."""
    days = spark.read.parquet(f"{out_dir}/daily").groupBy(F.col("day").alias("review_day")).agg(
        F.max_by(F.struct("n_reviews", "mean_score"), "batch").alias("last")
    )
    return days.where("last.n_reviews > 0").select("review_day", "last.n_reviews", "last.mean_score")


def stream_corrected_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day review counts and mean scores, kept up to date from the streams of reviews and of corrections."""
    out = work_dir(spark, "stream-corrected")
    folder = data_dir.rstrip("/")
    run_corrected_daily_scores(spark, f"{folder}/{FEED_PATTERN}", f"{folder}/{CORRECTIONS_PATTERN}", out)
    return corrected_daily_scores(spark, out)
