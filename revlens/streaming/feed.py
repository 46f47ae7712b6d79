"""Continuous ingestion of the review feed and live per-day scores.

The feed is read as a file stream.  Copies of a review are dropped across
micro-batches by Spark's streaming deduplication, whose state (one key per
review id) lives in the checkpoint, so a copy that arrives months after the
first delivery is still recognised, and a stopped query resumes from its last
committed batch without losing or doubling rows.

Outputs are written by ``foreachBatch`` into one folder per batch id in
overwrite mode, so a batch that is replayed after a failure replaces its own
output instead of appending it twice.

The deduplication state grows with the number of distinct review ids, so it
is kept in the RocksDB state store (on executor disk, spread over the state
partitions) rather than in executor memory, unless the session already chose
a provider.  A restarted query keeps the provider recorded in its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.functions.text import parse_mdy_date
from revlens.operators import cleaning
from revlens.operators.grouping import exact_mean
from revlens.session import work_dir

FEED_FILES = "*.parquet"
# A pattern that only the feed's own name fits: unlike a plain path, it may be one file or a folder of part files.
FEED_PATTERN = "hotel_reviews.parque[t]"

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
MEMORY_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB when the session uses the in-memory default."""
    current = spark.conf.get(STATE_PROVIDER_KEY, MEMORY_STATE_PROVIDER)
    if current in (None, "", MEMORY_STATE_PROVIDER):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_STATE_PROVIDER)


def feed_stream(
    spark: SparkSession, source_dir: str, file_glob: str = FEED_FILES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The review feed files in ``source_dir`` matching ``file_glob``, as a stream."""
    reader = spark.readStream.schema(S.FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _await(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def run_stream_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_glob: str = FEED_FILES,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every feed file available now into ``<out_dir>/reviews`` and stop.

    Each review id is kept once; rows are partitioned by ``review_status``
    (``clean`` or the reason for quarantine) under ``batch=<id>``.  Progress is
    saved in ``<out_dir>/checkpoint``; calling again processes only new files.
    """
    use_disk_state(spark)
    reviews = feed_stream(spark, source_dir, file_glob, max_files_per_trigger).dropDuplicates([S.REVIEW_ID])
    checked = reviews.withColumn(
        cleaning.STATUS, F.coalesce(cleaning.score_problem(F.col(S.SCORE)), F.lit(cleaning.CLEAN))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy(cleaning.STATUS).parquet(f"{out_dir}/reviews/batch={batch_id}")

    query = (
        checked.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)


def streamed_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/reviews")


def streamed_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean review table built by :func:`run_stream_ingest`."""
    return cleaning.clean_rows(streamed_reviews(spark, out_dir))


def streamed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return cleaning.quarantine_rows(streamed_reviews(spark, out_dir))


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed of ``data_dir`` as a stream and return the clean review table."""
    out = work_dir(spark, "stream-ingest")
    run_stream_ingest(spark, f"{data_dir.rstrip('/')}/{FEED_PATTERN}", out)
    return streamed_clean(spark, out)


def run_stream_daily_scores(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_glob: str = FEED_FILES,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep ``(review_day, n_reviews, mean_score)`` up to date from the feed stream.

    Each valid review id counts once; reviews without a parseable date are
    left out.  The per-day state is kept for every day seen (days are few,
    however many reviews arrive), so a review arriving long after its day still
    updates that day.  Each batch writes the complete table under
    ``<out_dir>/daily/batch=<id>``; the latest batch is the current table.
    """
    use_disk_state(spark)
    reviews = feed_stream(spark, source_dir, file_glob, max_files_per_trigger).dropDuplicates([S.REVIEW_ID])
    valid = reviews.where(cleaning.score_problem(F.col(S.SCORE)).isNull())
    days = (
        valid.withColumn("review_day", parse_mdy_date(F.col(S.REVIEW_DATE)))
        .where(F.col("review_day").isNotNull())
        .groupBy("review_day")
        .agg(F.count(F.lit(1)).alias("n_reviews"), exact_mean(S.SCORE).alias("mean_score"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/daily/batch={batch_id}")

    query = (
        days.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)


def latest_daily_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table written by the last completed batch of :func:`run_stream_daily_scores`."""
    all_batches = spark.read.parquet(f"{out_dir}/daily")
    last = all_batches.agg(F.max("batch")).first()[0]
    return all_batches.where(F.col("batch") == F.lit(last)).select("review_day", "n_reviews", "mean_score")


def stream_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day review counts and mean scores kept up to date from the feed stream."""
    out = work_dir(spark, "stream-daily")
    run_stream_daily_scores(spark, f"{data_dir.rstrip('/')}/{FEED_PATTERN}", out)
    return latest_daily_scores(spark, out)
