"""The tag model, the comparison of final models and component regression on scaled predictors, against simpler paths."""

from __future__ import annotations

import numpy as np
import pytest

from revlens import schema as S
from revlens.operators.enrich import trip_and_party
from revlens.operators.linear import pcr_coefficients
from revlens.plans import components, leaderboard, models
from revlens.plans.reviews import ReviewTables
from tests.conftest import data_dir


def _by(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_first_fitting_tag(spark):
    # Made-up tags, some malformed on purpose.
    cases = [
        ("[' Leisure trip ', ' Couple ', ' Double Room ']", "Leisure trip", "Couple"),
        ("['Group', 'Solo traveler', 'leisure trip']", None, "Group"),
        ("[' Group room ', ' Business trip ']", "Business trip", None),
        ("", None, None),
        (None, None, None),
    ]
    rows = trip_and_party(spark.createDataFrame([(t,) for t, _, _ in cases], "tags string")).collect()
    assert [(r[S.TAGS], r[S.TRIP], r[S.PARTY]) for r in rows] == cases


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tag_model_shares_its_base_with_the_tuned_model(spark, scale):
    folder = data_dir(scale)
    rows = _by(models.trip_tag_model(spark, folder), "model")
    tuned = _by(models.tuned_models(spark, folder), "model")["m7_bis",]
    base = rows["m7_bis",]
    assert (base["best_lambda"], base["test_rmse"]) == (tuned["best_lambda"], pytest.approx(tuned["test_rmse"]))
    assert base["validation_rmse"] == pytest.approx(models.holdout_validation(spark, folder).first()["rmse"])
    # Refit the larger model row by row at its penalty.
    keys = [*(models.MODEL_KEYS[k] for k in models.FIVE_KEY), S.TRIP, S.PARTY]
    data = ReviewTables.of(spark, folder).split_rows("train", "test").select("split", S.SCORE, *keys).collect()
    train = [r for r in data if r["split"] == "train"]
    mu, fitted, lam = np.mean([r[S.SCORE] for r in train]), [], rows["m7_bis_tags",]["best_lambda"]

    def predict(r):
        return mu + sum(effects.get(r[k], 0.0) for k, effects in fitted)

    for key in keys:
        residuals = {}
        for r in train:
            residuals.setdefault(r[key], []).append(r[S.SCORE] - predict(r))
        fitted.append((key, {v: sum(x) / (len(x) + lam) for v, x in residuals.items()}))
    errors = [(r[S.SCORE] - predict(r)) ** 2 for r in data if r["split"] == "test"]
    assert rows["m7_bis_tags",]["test_rmse"] == pytest.approx(np.sqrt(np.mean(errors)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_models_are_compared_on_common_reviews(spark, scale):
    folder = data_dir(scale)
    rt = ReviewTables.of(spark, folder)
    train, held_out = rt.train.collect(), rt.validation.collect()
    five = [models.MODEL_KEYS[k] for k in models.FIVE_KEY]
    seen = {k: {r[k] for r in train} for k in {*five, *models.SECOND_KEYS}}
    can = {
        "m1": lambda r: True,
        "final": lambda r: all(r[k] in seen[k] for k in five),
        "s2_m4": lambda r: all(r[k] in seen[k] for k in models.SECOND_KEYS),
        "pcr": lambda r: None not in (r[S.ACTIVITY], r[S.N_DAYS], r[S.STORED_TOTAL]),
    }
    common = [r for r in held_out if all(f(r) for f in can.values())]
    rows = _by(leaderboard.final_model_comparison(spark, folder), "model")
    assert {m for m, in rows} == set(can)
    for (m,), r in rows.items():
        unscored = sum(not can[m](x) for x in held_out)
        assert (r["n_reviews"], r["n_unscored"], r["n_common"]) == (len(held_out), unscored, len(common))
    mu = np.mean([r[S.SCORE] for r in train])
    assert rows["m1",]["rmse"] == pytest.approx(np.sqrt(np.mean([(r[S.SCORE] - mu) ** 2 for r in common])))


def test_scaled_regression_on_all_components_is_least_squares(spark):
    folder = data_dir("odd")
    rows = {r["ncomp"]: r for r in components.scaled_pcr_validation(spark, folder).collect()}
    plain = {r["ncomp"]: r["rmsep"] for r in components.pcr_cv_rmsep(spark, folder).collect()}
    assert sorted(rows) == [0, 1, 2, 3] and sum(r["chosen"] for r in rows.values()) == 1
    assert [rows[k]["cv_rmsep"] for k in (0, 3)] == pytest.approx([plain[0], plain[3]])
    held_out = ReviewTables.of(spark, folder).validation.count()
    assert all(r["n_scored"] + r["n_unscored"] == held_out for r in rows.values())


def test_scaled_coefficients_equal_a_fit_on_standardised_columns():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) * [1, 50, 2000] + [2, 0, 9]
    y = x @ [0.5, 0.01, 0.0002] + rng.normal(size=200)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    cov = np.cov(np.column_stack([x, y]).T)
    fits = pcr_coefficients(x.mean(axis=0), y.mean(), cov[:3, :3], cov[:3, 3], scaled=True)
    _, _, axes = np.linalg.svd(z, full_matrices=False)
    for k, (intercept, beta) in enumerate(fits):
        scores = z @ axes[:k].T
        expected = y.mean() + (scores @ np.linalg.lstsq(scores, y - y.mean(), rcond=None)[0] if k else 0.0)
        assert np.allclose(intercept + x @ beta, expected)
