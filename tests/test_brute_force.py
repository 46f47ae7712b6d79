"""Jobs without a SQL restatement, checked against plain Python computations."""

from __future__ import annotations

import hashlib
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators import linear
from revlens.operators.quantiles import exact_quantiles
from revlens.operators.quality import apply_corrections, find_repeats
from revlens.operators.splits import stratified_sample
from revlens.plans import components
from tests.conftest import data_dir


def _brute_sample(rows, p, seed):
    vals = sorted(s for _, s in rows)
    qs = np.quantile(vals, [0, 0.25, 0.5, 0.75, 1])
    br = sorted(set(float(q) for q in qs))
    strata = {}
    for rid, s in rows:
        k = 1 + sum(1 for b in br[1:-1] if s > b)
        strata.setdefault(k, []).append(rid)
    chosen = {}
    for k, ids in strata.items():
        need = math.ceil(Decimal(str(p)) * len(ids))
        ids.sort(key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
        for i in ids[:need]:
            chosen[i] = k
    return chosen


@pytest.mark.parametrize("partitions", [1, 7])
def test_stratified_sample_is_exact_and_partition_free(spark, partitions):
    rng = np.random.default_rng(11)
    rows = [(int(i), float(np.round(rng.uniform(2.5, 10), 1))) for i in rng.choice(10**9, 3000, replace=False)]
    df = spark.createDataFrame(rows, "review_id long, reviewer_score double").repartition(partitions)
    got = stratified_sample(df, "reviewer_score", 0.1, 1, prefix_len=1)
    picked = {r["review_id"]: r["stratum"] for r in got.where("selected").collect()}
    assert picked == _brute_sample(rows, 0.1, 1)
    assert got.count() == len(rows)


def test_pcr_cross_validation_matches_refits(spark):
    folder = data_dir("sf0.01")
    rows = components._fit_rows(spark, folder).select(S.REVIEW_ID, *components.PREDICTORS, components.TARGET)
    pdf = rows.toPandas()
    folds = np.array(
        [int(hashlib.md5(f"1:{i}".encode()).hexdigest()[:12], 16) % 10 for i in pdf[S.REVIEW_ID]]
    )
    x = pdf[components.PREDICTORS].to_numpy(float)
    y = pdf[components.TARGET].to_numpy(float)
    sse = np.zeros(4)
    for f in range(10):
        tr, te = folds != f, folds == f
        xm, ym = x[tr].mean(axis=0), y[tr].mean()
        xc = x[tr] - xm
        cov = xc.T @ xc / (tr.sum() - 1)
        sxy = xc.T @ (y[tr] - ym) / (tr.sum() - 1)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(-vals)
        beta = np.zeros(3)
        for a in range(1, 4):
            v = vecs[:, order[a - 1]]
            beta = beta + v * (v @ sxy) / vals[order[a - 1]]
            pred = ym + (x[te] - xm) @ beta
            sse[a] += ((y[te] - pred) ** 2).sum()
    expected = [math.sqrt(y.var(ddof=1) * len(y) / (len(y) - 1))] + [math.sqrt(s / len(y)) for s in sse[1:]]
    got = [r["rmsep"] for r in components.pcr_cv_rmsep(spark, folder).orderBy("ncomp").collect()]
    assert got == pytest.approx(expected, rel=1e-9)
    full = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)[0]
    three = components.pcr_fit(spark, folder).where("ncomp = 3").first()
    assert [three["intercept"], three["beta_activity"], three["beta_n_days"], three["beta_total_reviews"]] == pytest.approx(
        list(full), rel=1e-6
    )


def test_pca_laws(spark):
    folder = data_dir("sf0.01")
    var = components.pca_variance(spark, folder).orderBy("component").collect()
    assert sum(r["share"] for r in var) == pytest.approx(1.0)
    assert var[-1]["cumulative_share"] == pytest.approx(1.0)
    scores = components.pca_scores(spark, folder)
    stats = scores.agg(*[F.var_samp(f"pc{c}").alias(f"v{c}") for c in (1, 2, 3)], F.avg("pc1").alias("m")).first()
    assert [stats["v1"], stats["v2"], stats["v3"]] == pytest.approx([r["std_dev"] ** 2 for r in var], rel=1e-9)
    assert stats["m"] == pytest.approx(0.0, abs=1e-9)
    loadings = components.pca_loadings(spark, folder).collect()
    for c in (1, 2, 3):
        vec = [r["loading"] for r in loadings if r["component"] == c]
        assert sum(v * v for v in vec) == pytest.approx(1.0)
        assert max(vec, key=abs) > 0


def test_correlated_components(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=300)
    b = a * 0.9 + rng.normal(scale=0.3, size=300)
    c = rng.normal(size=300)
    df = spark.createDataFrame([(float(x), float(y), float(z)) for x, y, z in zip(a, b, c)], "a double, b double, c double")
    comps = linear.principal_components(df, ["a", "b", "c"])
    expected = np.sort(np.linalg.eigvalsh(np.corrcoef(np.vstack([a, b, c]))))[::-1]
    assert comps.eigenvalues == pytest.approx(expected)


def test_repeats_match_brute_force(spark):
    # Made-up reviews for the test: three share content (one with NULL text), one differs only by case.
    rows = [
        (1, "Hotel A", None, 8.0, "2017-01-02 00:00:00"),
        (2, "Hotel A", None, 8.0, "2017-01-01 00:00:00"),
        (3, "Hotel A", None, 8.0, "2017-01-01 00:00:00"),
        (4, "hotel a", None, 8.0, "2016-01-01 00:00:00"),
        (5, "Hotel B", "x", 7.0, "2017-01-01 00:00:00"),
        (6, "Hotel B", "x ", 7.0, "2017-01-01 00:00:00"),
        (7, "Hotel B", "x", 7.0, "2018-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "review_id long, hotel_name string, tags string, reviewer_score double, ingested_at string")
    df = df.withColumn("ingested_at", F.to_timestamp("ingested_at"))
    got = {r["review_id"]: r["kept_review_id"] for r in find_repeats(df, ["hotel_name", "tags", "reviewer_score"]).collect()}
    assert got == {1: 2, 3: 2, 7: 5}


def test_corrections_last_one_wins(spark):
    reviews = spark.createDataFrame([(1, 8.0), (2, 6.0), (3, 5.0), (4, 9.0)], "review_id long, reviewer_score double")
    corr = spark.createDataFrame(
        [
            (10, 1, "2017-01-01 00:00:00", "update", 9.5, None),
            (11, 1, "2017-02-01 00:00:00", " UPDATE ", 3.0, "later wins"),
            (12, 2, "2017-01-01 00:00:00", "delete", None, None),
            (13, 2, "2017-01-01 00:00:00", "update", 7.0, "same instant, larger id wins"),
            (14, 3, "2017-05-01 00:00:00", "update", None, "no score: ignored"),
            (15, 3, "2017-05-01 00:00:00", "Delete", None, None),
            (16, 4, "2017-05-01 00:00:00", "update", 11.0, "out of range: ignored"),
            (17, 99, "2017-05-01 00:00:00", "delete", None, "unknown review"),
        ],
        "correction_id long, review_id long, corrected_at string, action string, reviewer_score double, reason string",
    ).withColumn("corrected_at", F.to_timestamp("corrected_at"))
    once = apply_corrections(reviews, corr)
    got = {r["review_id"]: (r["reviewer_score"], r["correction_id"]) for r in once.collect()}
    assert got == {1: (3.0, 11), 2: (7.0, 13), 4: (9.0, None)}
    twice = {r["review_id"]: r["reviewer_score"] for r in apply_corrections(once.drop("correction_id"), corr).collect()}
    assert twice == {k: v[0] for k, v in got.items()}


@pytest.mark.parametrize("ties", [True, False])
def test_distributed_place_matches_a_sorted_list(spark, ties):
    from revlens.operators import grouping

    rng = np.random.default_rng(5)
    # Few distinct values, so equal keys are many and meet partition bounds; some are NULL.
    rows = [(int(i), None if i % 97 == 0 else int(v)) for i, v in enumerate(rng.integers(0, 40, 4000))]
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    # Keep the sorted table in several partitions, as on a cluster.
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "false")
    try:
        order = [F.col("v").desc_nulls_last()] + ([] if ties else [F.col("id").asc()])
        # A bound of 0 rows takes the range-partitioned path that large tables take.
        got = grouping.with_places(df, [("place", order, ["v"] if ties else None)])
        assert got.rdd.getNumPartitions() > 1
        placed = {r["id"]: r["place"] for r in got.collect()}
    finally:
        spark.conf.set(conf, before)
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    expected = {}
    for n, (i, v) in enumerate(order, start=1):
        if ties:
            expected[i] = 1 + sum(1 for _, w in rows if (v is None and w is not None) or (v is not None and w is not None and w > v))
        else:
            expected[i] = n
    assert placed == expected


def test_quantiles_of_all_distinct_and_shared_values(spark):
    draw = np.random.default_rng(7)
    rows = [(float(a), float(b) if k % 3 else 5.0, None, int(k)) for k, (a, b) in enumerate(draw.normal(size=(5003, 2)))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d int").repartition(7)
    found = exact_quantiles(df, ["a", "b", "c", "d"], [0.0, 0.1, 0.25, 0.5, 1.0])
    for k, c in ((0, "a"), (1, "b"), (3, "d")):
        assert found[c][0] == len(rows) and np.allclose(found[c][1], np.quantile([r[k] for r in rows], [0.0, 0.1, 0.25, 0.5, 1.0]), rtol=1e-12)
    assert found["c"] == (0, [None] * 5)
    assert exact_quantiles(df.limit(0), ["a"], [0.5]) == {"a": (0, [None])}
