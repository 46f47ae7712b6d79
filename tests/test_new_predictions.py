"""Backtests and factor predictions against plain loops over the same reviews."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators.factors import factorise
from revlens.plans import backtest, factors
from revlens.plans.reviews import ReviewTables
from revlens.session import work_dir
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backtest_equals_a_loop_over_months(spark, scale):
    rows = ReviewTables.of(spark, data_dir(scale)).prepared.select(S.SCORE, S.INGESTED_AT, S.REVIEW_DAY, *backtest.KEYS).collect()
    expected = {}
    for month in sorted({r[S.REVIEW_DAY].replace(day=1) for r in rows if r[S.REVIEW_DAY]}):
        begin = datetime(month.year, month.month, 1)
        train = [r for r in rows if r[S.INGESTED_AT] < begin and (r[S.REVIEW_DAY] is None or r[S.REVIEW_DAY] < month)]
        scored = [r for r in rows if r[S.REVIEW_DAY] and r[S.REVIEW_DAY].replace(day=1) == month]
        if not train:
            continue
        mean = float(np.mean([r[S.SCORE] for r in train]))
        left = np.array([r[S.SCORE] - mean for r in train])
        error = np.array([r[S.SCORE] - mean for r in scored])
        baseline = np.sqrt(np.mean(error**2))
        for key in backtest.KEYS:
            sums: dict = {}
            for r, x in zip(train, left):
                n, s = sums.get(r[key], (0, 0.0))
                sums[r[key]] = n + 1, s + x
            effects = {v: s / (n + 5.0) for v, (n, s) in sums.items()}
            left = left - np.array([effects[r[key]] for r in train])
            error = error - np.array([effects.get(r[key], 0.0) for r in scored])
        expected[month] = len(train), len(scored), np.sqrt(np.mean(error**2)), baseline
    found = {r["month"]: tuple(r)[1:] for r in backtest.monthly_backtest(spark, data_dir(scale)).collect()}
    assert set(found) == set(expected) and len(found) > 12 and all(isinstance(m, date) for m in found)
    for month, values in expected.items():
        assert found[month] == pytest.approx(values, rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_factor_predictions_beat_the_mean(spark, scale):
    rt = ReviewTables.of(spark, data_dir(scale))
    found = factors.latent_factor_predictions(spark, data_dir(scale))
    assert found.where("prediction is null or isnan(prediction)").count() == 0
    scored = found.join(rt.prepared.select(S.REVIEW_ID, S.SCORE, *factors.SIDES), S.REVIEW_ID)
    assert scored.count() == found.count() == rt.split_rows("test", "validation").count()
    assert scored.groupBy(*factors.SIDES).agg((F.max("prediction") - F.min("prediction")).alias("d")).where("d > 0").count() == 0
    mean = rt.train.agg(F.avg(S.SCORE)).first()[0]
    errors = scored.groupBy("split").agg(F.avg(F.pow(F.col(S.SCORE) - F.col("prediction"), 2)), F.avg(F.pow(F.col(S.SCORE) - F.lit(mean), 2))).collect()
    assert len(errors) == 2 and all(own < 0.9 * baseline for _, own, baseline in errors)


def test_factors_find_a_planted_pattern(spark):
    draw = np.random.default_rng(4)
    left, right = draw.normal(size=(30, 2)), draw.normal(size=(20, 2))
    rows = [(f"a{i}" if i else None, f"b{j}", 50, float(left[i] @ right[j])) for i in range(30) for j in range(20) if draw.random() < 0.7]
    pairs = spark.createDataFrame(rows, "a string, b string, n long, residual double")
    first, second = ({r["level"]: np.array(r["vector"]) for r in t.collect()} for t in factorise(pairs, "a", "b", work_dir(spark, "planted"), 2, 0.01, 8))
    off = [abs(first[f"a{i}" if i else None] @ second[f"b{j}"] - left[i] @ right[j]) for i in range(30) for j in range(20)]
    assert np.mean(off) < 0.05
