"""New feed files are picked up, a folder of part files streams like a file, and each penalty gets its own fit."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators.splits import TRAIN
from revlens.plans import components, models, prepare
from revlens.plans.reviews import ReviewTables
from revlens.plans.splitting import pcr_input
from revlens.streaming.feed import stream_daily_scores, stream_ingest_reviews
from tests.conftest import data_dir


@pytest.fixture
def split_feed(spark, tmp_path):
    """The small tables, with half of the feed as a folder of part files; the other half beside it."""
    for name in ("review_corrections", "country_continents", "continent_overrides", "city_gazetteer"):
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path)
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/hotel_reviews.parquet")
    half = F.col(S.REVIEW_ID) % 2 == 0
    feed.where(half).repartition(3).write.parquet(f"{tmp_path}/hotel_reviews.parquet")
    return str(tmp_path), feed.where(~half)


def test_new_feed_files_reach_batch_and_stream(spark, split_feed):
    folder, later = split_feed
    first = prepare.ingest_reviews(spark, folder).count()
    later.repartition(2).write.mode("append").parquet(f"{folder}/hotel_reviews.parquet")
    clean = prepare.ingest_reviews(spark, folder)
    assert first < clean.count() == prepare.ingest_reviews(spark, data_dir("sf0.001")).count()
    streamed = stream_ingest_reviews(spark, folder).select(clean.columns)
    assert streamed.exceptAll(clean).isEmpty() and clean.exceptAll(streamed).isEmpty()
    assert stream_daily_scores(spark, folder).exceptAll(prepare.daily_series(spark, folder).select("review_day", "n_reviews", "mean_score")).isEmpty()


def test_a_penalty_outside_the_grid_after_the_sweep(spark):
    folder = data_dir("sf0.001")
    models.lambda_sweep(spark, folder).count()
    train = ReviewTables.of(spark, folder).train.collect()
    mean = sum(r[S.SCORE] for r in train) / len(train)
    sums = {}
    for r in train:
        total, n = sums.get(r[S.HOTEL_NAME], (0.0, 0))
        sums[r[S.HOTEL_NAME]] = (total + r[S.SCORE] - mean, n + 1)
    found = models.sequential_effects(spark, folder, 3.3).where("key_index = 1").collect()
    assert {r.level: r.effect for r in found} == pytest.approx({k: total / (n + 3.3) for k, (total, n) in sums.items()})


def test_hotels_of_one_name_have_their_own_effects(spark):
    folder = data_dir("sf0.1")
    train = ReviewTables.of(spark, folder).prepared.where(F.col("split") == TRAIN)
    shared = train.groupBy(S.HOTEL_NAME).agg(F.collect_set(F.trim(S.HOTEL_ADDRESS)).alias("places")).where(F.size("places") > 1).collect()
    effects = {r.level: r.effect for r in models.hotel_address_effects(spark, folder).where("key_index = 1").collect()}
    assert shared and all(len({effects[p] for p in r.places}) == len(r.places) for r in shared)


def test_rows_with_a_missing_predictor_keep_their_place(spark):
    folder = data_dir("odd")
    rows = pcr_input(spark, folder)
    assert components.standardize_predictors(spark, folder).count() == rows.count()
    missing = {r[S.REVIEW_ID] for r in rows.where("activity is null or total_reviews is null").collect()}
    scores = components.pca_scores(spark, folder).collect()
    assert len(scores) == rows.count() and missing
    assert {r[S.REVIEW_ID] for r in scores if r.pc1 is None} == missing
