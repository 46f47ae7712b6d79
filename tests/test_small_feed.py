"""Jobs over a feed of a few made-up reviews, against answers worked out by hand."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest

from revlens import schema as S
from revlens.plans import explore, prepare

ARRIVED = datetime(2017, 8, 4, 12)

# review_id, hotel_name, total_number_of_reviews, review_date, reviewer_score
REVIEWS = [
    (1, "Alpha", 100, "8/3/2017", 8.0),
    (1, "Alpha", 100, "8/3/2017", 8.0),
    (2, "Alpha", 100, "8/3/2017", 5.0),
    (3, "Alpha", 90, "8/2/2017", 9.0),
    (4, "Beta", 50, "2/30/2016", 9.0),
    (5, "Beta", 50, "8/2/2017", None),
    (6, "Beta", 50, "8/2/2017", 10.5),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="small-feed-")
    names = ["review_id", "hotel_name", "total_number_of_reviews", "review_date", "reviewer_score"]
    usual = {"hotel_address": "1 High Street London United Kingdom", "reviewer_nationality": " France ", "ingested_at": ARRIVED}
    rows = [usual | dict(zip(names, r)) for r in REVIEWS]
    tables = {
        "hotel_reviews": spark.createDataFrame([tuple(r.get(c) for c in S.FEED_COLUMNS) for r in rows], S.FEED_SCHEMA),
        "country_continents": spark.createDataFrame([(r"\bfrance\b", "Europe")], "pattern string, continent string"),
        "continent_overrides": spark.createDataFrame([(" Crimea ", "Europe")], "name string, continent string"),
        "city_gazetteer": spark.createDataFrame([("London", None, None)], "name string, country string, population long"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_reviews_that_fail_validation(spark, folder):
    bad = prepare.quarantine_bad_reviews(spark, folder)
    assert _rows(bad, "review_id", "reason", "reviewer_score") == [(5, "missing_score", None), (6, "score_out_of_range", 10.5)]


def test_days(spark, folder):
    second, third = date(2017, 8, 2), date(2017, 8, 3)
    days = prepare.daily_series(spark, folder)
    assert _rows(days, "review_day", "n_reviews", "mean_score") == [(second, 1, 9.0), (third, 2, 6.5)]
    reviews = prepare.daily_stats_per_row(spark, folder)
    assert _rows(reviews, "review_id", "review_day", "day_mean_score", "day_n_reviews") == [
        (1, third, 6.5, 2), (2, third, 6.5, 2), (3, second, 9.0, 1),
    ]


def test_hotels_ranked_by_name_and_stored_total(spark, folder):
    ranked = explore.hotel_rank_two_keys(spark, folder)
    assert _rows(ranked, "position", "hotel_name", "total_number_of_reviews", "mean_score", "n_reviews") == [
        (1, "Alpha", 90, 9.0, 1), (2, "Beta", 50, 9.0, 1), (3, "Alpha", 100, 6.5, 2),
    ]
