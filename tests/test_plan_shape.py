"""The review rows are enriched, split and flagged without being shuffled."""

from __future__ import annotations

import os
import shutil

from revlens import schema as S
from revlens.operators import cleaning
from revlens.operators.enrich import enrich
from revlens.operators import recommend as recommend_operator
from revlens.operators.splits import coverage_flags, holdout_split
from revlens.plans import hotels, leaderboard, models, quality
from revlens.plans.reviews import COVERAGE_KEYS, ReviewTables
from tests.conftest import TABLES, data_dir


def test_copies_are_dropped_without_moving_the_texts(spark, tmp_path):
    # Made-up reviews: 3 comes again in the same file, 5 and one without an id in a later one.
    for part, ids in enumerate([[1, 3, 3, 5, None], [7, 5, None, 9], [5, 11]]):
        rows = [tuple({"review_id": i, "negative_review": f"text {i}", "reviewer_score": 8.0}.get(c) for c in S.FEED_COLUMNS) for i in ids]
        spark.createDataFrame(rows, S.FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/part={part}")
    feed = spark.read.schema(S.FEED_SCHEMA).parquet(*[f"{tmp_path}/part={part}" for part in range(3)])
    checked = cleaning.check_reviews(feed)
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Sort" not in plan
    found = [(r["review_id"], r["negative_review"]) for r in checked.collect()]
    assert sorted(found, key=str) == sorted([(i, f"text {i}") for i in (None, 1, 3, 5, 7, 9, 11)], key=str)


def test_prepared_rows_stay_in_place(spark):
    rt = ReviewTables.of(spark, data_dir("sf0.01"))
    clean = rt.clean
    drawn = clean.withColumn("drawn_split", holdout_split(clean))
    enriched = enrich(drawn, rt.patterns(), rt.overrides(), rt.gazetteer())
    seen = drawn.select("drawn_split", *COVERAGE_KEYS.values())
    flagged = coverage_flags(enriched, COVERAGE_KEYS, seen_rows=seen)
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") == 5


def test_models_without_texts_write_none(spark, tmp_path):
    for name in TABLES:
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), tmp_path)
    assert models.hotel_effect(spark, str(tmp_path)).count() > 0
    written = spark.read.option("mergeSchema", True).parquet(*[t.inputFiles()[0] for t in ReviewTables.of(spark, str(tmp_path)).cache.values()])
    assert S.HOTEL_NAME in written.columns
    assert S.NEGATIVE_REVIEW not in written.columns and "positive_review" not in written.columns


def test_penalties_cost_no_rows(spark):
    grid = models.effect_grid(ReviewTables.of(spark, data_dir("sf0.01")))
    table = grid.tables[tuple(models.FIVE_KEY)]
    assert table.count() == table.select("level").distinct().count()
    assert "Generate" not in table._jdf.queryExecution().toString()
    fit = grid._fit_key(tuple(models.FIVE_KEY[:2]))
    assert fit.count() == fit.select("level").distinct().count() and len(fit.first()["effects"]) == len(models.PENALTIES)


def test_earlier_results_stay_readable(spark):
    folder = data_dir("sf0.001")
    for job in (hotels.publish_hotel_table, hotels.hotel_complaint_words, quality.apply_review_corrections, models.trip_tag_model, leaderboard.model_leaderboard):
        first = job(spark, folder)
        again = sorted(map(str, job(spark, folder).collect()))
        assert sorted(map(str, first.collect())) == again and len(set(again)) == len(again) > 0


def test_recommendations_join_by_keys(spark, monkeypatch):
    plans = []
    write = recommend_operator.stage

    def seen(table, path):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return write(table, path)

    monkeypatch.setattr(recommend_operator, "stage", seen)
    items = spark.createDataFrame([(f"i{k:03}", "ab"[k % 2] if k % 5 else None, k / 7) for k in range(90)], "item string, area string, item_score double")
    groups = spark.createDataFrame([("g", 0.5), (None, 0.0), ("new", 1.0)], "group string, group_score double")
    rated = spark.createDataFrame([("g", "i088", -50.0, 3), ("g", "i001", 40.0, 1), (None, "i002", 60.0, 2)], "group string, item string, effect double, n long")
    best = recommend_operator.best_items(items, groups, rated, 3)
    plans.append(best._jdf.queryExecution().executedPlan().toString())
    assert not any("CartesianProduct" in p or "NestedLoop" in p for p in plans)
    effects = {(r["group"], r["item"]): (r["effect"], r["n"]) for r in rated.collect()}
    expected = []
    for group, own in groups.collect():
        for area in ("a", "b", None):
            scores = [(-round(i["item_score"] + own + effects.get((group, i["item"]), (0, 0))[0], 9), i["item"]) for i in items.collect() if i["area"] == area]
            expected += [(group, area, k + 1, item, -score, effects.get((group, item), (0, 0))[1]) for k, (score, item) in enumerate(sorted(scores)[:3])]
    assert sorted(((*r[:4], round(r[4], 9), r[5]) for r in map(tuple, best.collect())), key=str) == sorted(expected, key=str)
