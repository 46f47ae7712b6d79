"""Score breaks, distinct counts, error intervals, neighbours and corrected streams against plain versions."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.functions.text import parse_mdy_date
from revlens.operators.breaks import cut_days
from revlens.operators.nearest import nearest
from revlens.plans import intervals, models, periods, quality
from revlens.plans.reviews import ReviewTables
from revlens.session import work_dir
from revlens.streaming.corrected import corrected_daily_scores, run_corrected_daily_scores, stream_corrected_daily_scores
from tests.conftest import data_dir


def test_cuts_equal_brute_force():
    draw = np.random.default_rng(1)
    for turn in range(60):
        days = [np.round(draw.choice([6.0, 9.0]) + draw.integers(-3, 4, draw.integers(1, 5)) / 10, 1) for _ in range(draw.integers(1, 9))]
        scores = np.concatenate(days)
        price = 3 * scores.var() * math.log(len(scores))
        ways = []
        for size in range(len(days)):
            for cuts in itertools.combinations(range(1, len(days)), size):
                parts = [np.concatenate(days[a:b]) for a, b in zip((0, *cuts), (*cuts, len(days)))]
                ways.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * size, 6), size, (0, *cuts)))
        n, s, ss = (np.array([f(d) for d in days]) for f in (len, np.sum, lambda d: (d * d).sum()))
        assert tuple(cut_days(n, s, ss)) == min(ways)[2]


def test_breaks_cover_all_dated_reviews(spark):
    found = periods.hotel_score_breaks(spark, data_dir("sf0.01")).collect()
    dated = ReviewTables.of(spark, data_dir("sf0.01")).clean.where(parse_mdy_date(S.REVIEW_DATE).isNotNull())
    assert sum(r["n_reviews"] for r in found) == dated.count()
    assert len({r["hotel_address"] for r in found}) == dated.select(F.trim(S.HOTEL_ADDRESS)).distinct().count()
    assert all((r["change"] is None) == (r["period"] == 1) and r["first_day"] <= r["last_day"] for r in found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_counts_of_all_spans(spark, scale):
    rt = ReviewTables.of(spark, data_dir(scale))
    seen = defaultdict(lambda: (set(), set(), set()))
    for day, hotel, nation, activity in rt.clean.select(parse_mdy_date(S.REVIEW_DATE), F.trim(S.HOTEL_ADDRESS), S.NATIONALITY, S.ACTIVITY).collect():
        if day:
            for values, value in zip(seen[day.replace(day=1)], (hotel, nation, (nation, activity))):
                values.add(value)
    found = {(r[0], r[1]): tuple(r)[2:] for r in periods.distinct_counts_by_period(spark, data_dir(scale)).collect()}
    assert set(found) == {(a, b) for a in seen for b in seen if a <= b}
    for (first, last), counts in found.items():
        exact = [len(set().union(*(seen[m][k] for m in seen if first <= m <= last))) for k in range(3)]
        assert all(abs(c - e) <= max(1, 0.05 * e) for c, e in zip(counts, exact))
    days = periods.daily_distinct(rt)
    month = min(seen)
    assert tuple(periods.distinct_between(days, month, month.replace(day=28)).first())[0] <= len(seen[month][0]) + 1


def test_intervals_equal_plain_resampling(spark):
    folder = data_dir("sf0.01")
    found = sorted(intervals.model_error_intervals(spark, folder).collect())
    tuned = {r["model"]: r["test_rmse"] for r in models.tuned_models(spark, folder).collect()}
    names = [r["model"] for r in found]
    errors = np.array([tuple(r) for r in intervals.squared_errors(ReviewTables.of(spark, folder)).select(*names).collect()])
    assert np.allclose(np.sqrt(errors.mean(0)), [tuned[m] for m in names], rtol=1e-9)
    draw = np.random.default_rng(0)
    means = np.sqrt([errors[draw.integers(0, len(errors), len(errors))].mean(0) for _ in range(4000)])
    for k, r in enumerate(found):
        low, high = np.quantile(means[:, k], [0.025, 0.975])
        assert abs(r["rmse_lower"] - low) < 0.1 * (high - low) and abs(r["rmse_upper"] - high) < 0.1 * (high - low)
        if k:
            low, high = np.quantile(means[:, k] - means[:, k - 1], [0.025, 0.975])
            assert abs(r["change_lower"] - low) < 0.1 * (high - low) + 1e-9 and r["is_better"] == (round(r["change_upper"], 9) < 0)
    assert found[0]["change"] is None and found[0]["is_better"] is None


def test_neighbours_across_the_date_line_and_at_the_pole(spark):
    draw = np.random.default_rng(5)
    places = [(float(a), float(b)) for a, b in zip(draw.uniform(-0.3, 0.3, 60), draw.uniform(-0.3, 0.3, 60))]
    points = [(f"p{k:03}", lat + (60 if k % 3 == 0 else 0), (180 + lng) % 360 - 180 + 0.0) for k, (lat, lng) in enumerate(places)]
    points = [(i, lat, lng if lng < 180 else lng - 360) for i, lat, lng in points] + [(f"n{k}", 89.9, k * 60.0 - 180) for k in range(6)] + [("none", None, 1.0)]
    found = defaultdict(list)
    for r in sorted(nearest(spark.createDataFrame(points, "id string, lat double, lng double"), 3, [2.0, 10.0, 40.0], lambda a, b: F.lit(True)).collect(), key=lambda r: (r["id"], r["position"])):
        found[r["id"]].append(r["other"])

    def km(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return round(2 * 6371 * math.asin(math.sqrt(h)), 6)

    for a in points[:-1]:
        near = sorted((km(a, b), b[0]) for b in points[:-1] if b is not a and km(a, b) <= 40)
        assert found[a[0]] == [i for _, i in near[:3]], a


def test_corrected_stream_equals_the_batch_result(spark):
    folder = data_dir("sf0.001")
    days = lambda df: sorted((r[0], r[1], round(r[2], 9)) for r in df.collect())
    rt = ReviewTables.of(spark, folder)
    corrected = quality.apply_review_corrections(spark, folder).drop("correction_id")
    dated = corrected.join(rt.clean.select(S.REVIEW_ID, parse_mdy_date(S.REVIEW_DATE).alias("day")), S.REVIEW_ID).where("day is not null")
    expected = days(dated.groupBy("day").agg(F.count("*"), F.avg(S.SCORE)))
    assert days(stream_corrected_daily_scores(spark, folder)) == expected

    # The same in pieces: corrections first, then reviews, with a restart between them and copies of both.
    inbox = work_dir(spark, "corrected-inbox")
    out = work_dir(spark, "corrected-out")
    rt.feed().limit(0).write.parquet(f"{inbox}/reviews")
    rt.corrections().where("correction_id % 2 = 0").write.parquet(f"{inbox}/corrections")
    run_corrected_daily_scores(spark, f"{inbox}/reviews", f"{inbox}/corrections", out)
    rt.feed().repartition(3).write.mode("append").parquet(f"{inbox}/reviews")
    run_corrected_daily_scores(spark, f"{inbox}/reviews", f"{inbox}/corrections", out, max_files_per_trigger=2)
    rt.corrections().write.mode("append").parquet(f"{inbox}/corrections")
    rt.feed().limit(20).write.mode("append").parquet(f"{inbox}/reviews")
    run_corrected_daily_scores(spark, f"{inbox}/reviews", f"{inbox}/corrections", out)
    assert days(corrected_daily_scores(spark, out)) == expected
