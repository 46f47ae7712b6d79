"""Component choice, component-regression validation and the leaderboard, against their inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.plans import components, leaderboard, models, splitting
from revlens.plans.reviews import ReviewTables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_selected_components_are_the_cv_minimum(spark, scale):
    folder = data_dir(scale)
    cv = [(r["ncomp"], r["rmsep"]) for r in components.pcr_cv_rmsep(spark, folder).collect()]
    best = min(cv, key=lambda t: (round(t[1], 9), t[0]))
    got = components.pcr_select_components(spark, folder).collect()
    assert [(r["ncomp"], r["rmsep"]) for r in got] == [best]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pcr_validation_matches_a_numpy_refit(spark, scale):
    folder = data_dir(scale)
    pdf = splitting.pcr_input(spark, folder).toPandas().dropna(subset=components.PREDICTORS + [S.SCORE])
    x = pdf[components.PREDICTORS].to_numpy(float)
    y = pdf[S.SCORE].to_numpy(float)
    xm, ym = x.mean(axis=0), y.mean()
    xc = x - xm
    cov = xc.T @ xc / (len(y) - 1)
    sxy = xc.T @ (y - ym) / (len(y) - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals)
    a = components.pcr_select_components(spark, folder).first()["ncomp"]
    beta = np.zeros(3)
    for c in range(a):
        v = vecs[:, order[c]]
        beta += v * (v @ sxy) / vals[order[c]]
    b0 = ym - xm @ beta

    val = (
        ReviewTables.of(spark, folder)
        .prepared.where(F.col("split") == "validation")
        .select(
            F.col(S.ACTIVITY).alias("activity"), S.N_DAYS, F.col(S.STORED_TOTAL).alias("total_reviews"), S.SCORE
        )
        .toPandas()
        .dropna(subset=components.PREDICTORS)
    )
    pred = b0 + val[components.PREDICTORS].to_numpy(float) @ beta
    rmse = math.sqrt(float(((val[S.SCORE].to_numpy(float) - pred) ** 2).mean()))

    got = components.pcr_validation(spark, folder).first()
    assert (got["model"], got["eval_split"], got["ncomp"], got["n_scored"]) == ("pcr", "validation", a, len(val))
    assert got["rmse"] == pytest.approx(rmse, rel=1e-9)


def test_leaderboard_repeats_the_model_tables(spark):
    folder = data_dir("sf0.01")
    board = {r["step"]: (r["model"], r["eval_split"], r["rmse"]) for r in leaderboard.model_leaderboard(spark, folder).collect()}
    assert sorted(board) == list(range(1, 15))
    expected = {}
    for r in models.tuned_models(spark, folder).collect():
        expected[r["step"]] = (r["model"], "test", r["test_rmse"])
    final = models.holdout_validation(spark, folder).first()
    expected[9] = ("final", "validation", final["rmse"])
    second = {(r["model"], r["eval_split"]): r["rmse"] for r in models.second_system_validation(spark, folder).collect()}
    for step, key in zip(range(10, 14), [("s2_m2", "test"), ("s2_m3", "test"), ("s2_m4", "test"), ("s2_m4", "validation")]):
        expected[step] = (key[0], key[1], second[key])
    pcr = components.pcr_validation(spark, folder).first()
    expected[14] = ("pcr", "validation", pcr["rmse"])
    assert [m[:2] for _, m in sorted(board.items())] == [m[:2] for _, m in sorted(expected.items())]
    for step in board:
        assert board[step][2] == pytest.approx(expected[step][2], rel=1e-12)
    assert [board[s][0] for s in range(1, 9)] == ["m1", "m2", "m3", "m4", "m5", "m6", "m7", "m7_bis"]
