"""Small inputs built here, with answers worked out by hand."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.functions.text import parse_count_word, parse_mdy_date
from revlens.operators import effects as E
from revlens.operators import grouping, histogram, linear, profile
from revlens.operators.lookups import last_word_match, pattern_lookup
from revlens.plans.explore import straight_line_fit


def test_effects_known_values(spark):
    rows = [
        ("A", "x", 10.0, "train"), ("A", "x", 8.0, "train"), ("A", None, 9.0, "train"),
        ("B", "x", 6.0, "train"), ("B", None, 7.0, "train"), ("C", None, 8.0, "train"),
        ("A", "x", 9.0, "test"), ("B", None, 8.0, "test"), ("C", "x", 7.0, "test"),
    ]
    df = spark.createDataFrame(rows, "hotel string, region string, score double, split string")
    grid = E.fit_effect_grid(df, "score", ["hotel", "region"], [[0, 1]], [0.0, 1.0, 2.0],
                             tempfile.mkdtemp(prefix="effects-"), "split", "train")
    assert grid.mu == pytest.approx(8.0)
    fitted = [{(r["level"], lam): r["effect"] for lam in grid.lambdas for r in grid.at([0, 1], lam)[k].collect()} for k in (0, 1)]
    hotels, regions = fitted
    assert hotels[("A", 0.0)] == pytest.approx(1.0)
    assert hotels[("B", 0.0)] == pytest.approx(-1.5)
    assert hotels[("C", 1.0)] == pytest.approx(0.0)
    assert hotels[("A", 1.0)] == pytest.approx(0.75)
    assert regions[("x", 0.0)] == pytest.approx(-1 / 6)
    assert regions[(None, 0.0)] == pytest.approx(1 / 6)
    assert regions[("x", 1.0)] == pytest.approx(-1 / 8)
    assert regions[(None, 1.0)] == pytest.approx(1 / 16)
    assert regions[("x", 2.0)] == pytest.approx(-0.09)
    sse = {r["lam"]: math.sqrt(r["sse"] / r["n_scored"]) for r in E.grid_sse(grid, {"m": [0, 1]}, "test").collect()}
    assert sse[0.0] == pytest.approx(0.912871, abs=1e-6)
    assert sse[1.0] == pytest.approx(0.771396, abs=1e-6)
    assert sse[2.0] == pytest.approx(0.727232, abs=1e-6)

    # An unseen hotel contributes 0; a NULL region matches the NULL level.
    unseen = spark.createDataFrame([("D", "x", 8.0)], "hotel string, region string, score double")
    tables = grid.at([0, 1], 1.0)
    out = E.predict(unseen, grid.mu, list(zip(["hotel", "region"], tables))).first()
    assert out["prediction"] == pytest.approx(7.875)
    assert out["n_unseen"] == 1


def test_effects_grid_matches_residual_loop(spark):
    rng = np.random.default_rng(3)
    n = 400
    hotel = rng.integers(0, 7, n)
    day = rng.integers(0, 5, n)
    nat = rng.integers(0, 4, n)
    score = np.round(rng.uniform(2.5, 10, n), 1)
    split = np.where(rng.uniform(size=n) < 0.8, "train", "test")
    rows = [
        (f"h{h}", int(d) if d else None, f"n{k}" if k else None, float(s), str(sp))
        for h, d, k, s, sp in zip(hotel, day, nat, score, split)
    ]
    df = spark.createDataFrame(rows, "hotel string, day int, nat string, score double, split string")
    lambdas = [0.0, 2.5, 7.0]
    grid = E.fit_effect_grid(df, "score", ["hotel", "day", "nat"], [[0, 1, 2]], lambdas,
                             tempfile.mkdtemp(prefix="effects-"), "split", "train")
    got = {r["lam"]: r["sse"] for r in E.grid_sse(grid, {"m": [0, 1, 2]}, "test").collect()}

    keys = [[r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows]]
    tr = [i for i in range(n) if rows[i][4] == "train"]
    te = [i for i in range(n) if rows[i][4] == "test"]
    mu = float(np.mean([rows[i][3] for i in tr]))
    for lam in lambdas:
        resid = {i: rows[i][3] - mu for i in tr}
        effects = []
        for key in keys:
            sums, counts = {}, {}
            for i in tr:
                sums[key[i]] = sums.get(key[i], 0.0) + resid[i]
                counts[key[i]] = counts.get(key[i], 0) + 1
            eff = {v: sums[v] / (counts[v] + lam) for v in sums}
            effects.append(eff)
            for i in tr:
                resid[i] -= eff[key[i]]
        sse = sum((rows[i][3] - mu - sum(e.get(k[i], 0.0) for e, k in zip(effects, keys))) ** 2 for i in te)
        assert got[lam] == pytest.approx(sse, rel=1e-9)


def test_regression_and_components_known_values(spark):
    df = spark.createDataFrame(
        [(1.0, 20.0, 2.0), (2.0, 10.0, 4.0), (3.0, 40.0, 5.0), (4.0, 30.0, 4.0), (5.0, 50.0, 5.0)],
        "x1 double, x2 double, y double",
    )
    fit = straight_line_fit(df, "x1", "y").first()
    assert (fit["slope"], fit["intercept"], fit["r2"]) == pytest.approx((0.6, 2.2, 0.6))
    corr = {(r["row_var"], r["col_var"]): r["corr"] for r in linear.correlation_matrix(df, ["x1", "x2"]).collect()}
    assert corr[("x1", "x2")] == pytest.approx(0.8)
    comps = linear.principal_components(df, ["x1", "x2"])
    assert comps.eigenvalues == pytest.approx([1.8, 0.2])
    m = linear.moments(df, ["x1", "x2", "y"])
    fits = linear.pcr_coefficients(m.mean[:2], m.mean[2], m.cov[:2, :2], m.cov[:2, 2])
    assert fits[1][0] == pytest.approx(2.492847, abs=1e-6)
    assert list(fits[1][1]) == pytest.approx([0.004001, 0.049838], abs=1e-6)
    assert fits[2][0] == pytest.approx(2.166667, abs=1e-6)
    assert list(fits[2][1]) == pytest.approx([0.555556, 0.005556], abs=1e-6)


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (4.0, 3.0)], "a double, b double")
    corr = {(r["row_var"], r["col_var"]): r["corr"] for r in linear.correlation_matrix(df, ["a", "b"]).collect()}
    assert corr[("a", "b")] is None and corr[("b", "b")] is None and corr[("a", "a")] == pytest.approx(1.0)


def test_parsers(spark):
    df = spark.createDataFrame(
        [("8/3/2017",), ("08/03/2017",), ("2/30/2017",), ("junk",), ("13/1/2016",), (" 7/4/2016 ",), ("2017-08-03",), ("",), (None,)],
        "t string",
    )
    got = {r["t"]: r["d"] for r in df.select("t", parse_mdy_date(F.col("t")).alias("d")).collect()}
    assert str(got["8/3/2017"]) == "2017-08-03" and str(got["08/03/2017"]) == "2017-08-03"
    assert str(got[" 7/4/2016 "]) == "2016-07-04"
    assert all(got[k] is None for k in ["2/30/2017", "junk", "13/1/2016", "2017-08-03", "", None])

    days = spark.createDataFrame([("1 day",), ("730 days",), ("7",), ("730 DAYS",), ("730days",), ("n/a",), ("",)], "t string")
    n, rest = parse_count_word(F.col("t"))
    out = {r["t"]: (r["n"], r["r"]) for r in days.select("t", n.alias("n"), rest.alias("r")).collect()}
    assert out["1 day"] == (1, "day") and out["730 days"] == (730, "days") and out["730 DAYS"] == (730, "DAYS")
    assert out["7"] == (None, None) and out["730days"] == (None, None) and out["n/a"] == (None, None)
    assert out[""] == (None, None)


def test_lookups(spark):
    addresses = spark.createDataFrame(
        [("1 Victoria Street London United Kingdom",), ("1 High Street london",), ("1 Paris Road London W1 2AB United Kingdom",), (None,)],
        "a string",
    )
    gaz = spark.createDataFrame([("London",), ("Paris",), ("Victoria",), ("London",)], "name string")
    got = {r["a"]: r["c"] for r in last_word_match(addresses, "a", gaz, "name", "c").collect()}
    assert got["1 Victoria Street London United Kingdom"] == "London"
    assert got["1 High Street london"] is None
    assert got["1 Paris Road London W1 2AB United Kingdom"] == "London"
    assert got[None] is None

    names = spark.createDataFrame([(" Guinea ",), (" Papua New Guinea ",), (" CURAÇAO ",), (" ",), (" france ",)], "n string")
    pats = spark.createDataFrame(
        [(r"\bGuinea\b", "Africa"), (r"\bPapua\s+New\s+Guinea\b", "Oceania"), (r"\bcura[cç]ao\b", "Americas"), (r"\bFrance\b", "Europe")],
        "pattern string, continent string",
    )
    got = {r["n"]: r["label"] for r in pattern_lookup(names, "n", pats, "pattern", "continent").collect()}
    assert got[" Guinea "] == "Africa"
    assert got[" Papua New Guinea "] is None  # two patterns match
    assert got[" CURAÇAO "] == "Americas"
    assert got[" france "] == "Europe"
    assert got[" "] is None


def test_summaries(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, None), (4.0, "a"), (10.0, "b")], "x double, s string")
    row = profile.numeric_summary(df, ["x"]).first()
    assert (row["q1"], row["median"], row["q3"], row["mean"]) == pytest.approx((1.75, 3.0, 5.5, 4.25))
    dc = profile.distinct_counts(df, ["s"]).first()
    assert dc["n_distinct"] == 3
    empty = profile.numeric_summary(df.where("x > 100"), ["x"]).first()
    assert empty["n"] == 0 and empty["min"] is None and empty["median"] is None


def test_standard_error_band(spark):
    df = spark.createDataFrame([("a", 8.0), ("a", 10.0), ("b", 5.0)], "k string, y double")
    got = {r["k"]: r for r in grouping.standard_error_band(df, "k", "y").collect()}
    assert got["a"]["std_error"] == pytest.approx(1.0)
    assert got["a"]["lower"] == pytest.approx(8.0) and got["a"]["upper"] == pytest.approx(10.0)
    assert got["b"]["std_error"] is None and got["b"]["lower"] is None


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)] + [(None,)], "x double")
    rows = histogram.histogram(df, "x", 3).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 2, 1]
    assert [r["lower"] for r in rows] + [rows[-1]["upper"]] == pytest.approx([-1.0, 1.0, 3.0, 5.0])
    const = histogram.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 20).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["n"]) for r in const] == [(1, 3.0, 3.0, 2)]
    logged = histogram.histogram(spark.createDataFrame([(1.0,), (10.0,), (100.0,), (0.0,)], "x double"), "x", 3, log10=True)
    assert sum(r["n"] for r in logged.collect()) == 3


def test_top_k_with_and_without_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 1)], "k string, n int")
    assert grouping.top_with_ties(df, "n", 2).count() == 3
    top = grouping.top_k(df, 2, F.col("n").desc(), F.col("k")).collect()
    assert [(r["k"], r["position"]) for r in top] == [("a", 1), ("b", 2)]


def test_union_by_name_keeps_values_under_their_names(spark):
    a = spark.createDataFrame([(1, "x", "y")], "id int, city string, continent string")
    b = spark.createDataFrame([(2, "Europe", "Paris")], "id int, continent string, city string")
    rows = {r["id"]: r for r in a.unionByName(b).collect()}
    assert rows[2]["city"] == "Paris" and rows[2]["continent"] == "Europe"
