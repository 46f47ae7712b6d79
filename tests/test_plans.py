"""Plan checks: Python stays out of the row path, and scans read only what a job needs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.plans import explore, models, prepare, splitting
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        explore.hotel_mean_count,
        explore.stored_vs_computed,
        prepare.enrich_reviews,
        prepare.daily_stats_per_row,
        splitting.unseen_levels_report,
        models.predict_additive,
        models.second_system_validation,
    ],
)
def test_no_python_in_row_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark):
    df = explore.hotel_mean_count(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("positive_review" not in s and "tags" not in s for s in schemas)
    assert "review_status" in plan  # the clean partition is pruned by its status


def test_approx_summary_ranks_within_one_percent(spark):
    folder = data_dir("sf0.01")
    clean = prepare.ingest_reviews(spark, folder)
    approx = {r["column_name"]: r for r in explore.approx_numeric_summary(spark, folder).collect()}
    for col, row in approx.items():
        values = sorted(v[0] for v in clean.select(F.col(col).cast("double")).where(F.col(col).isNotNull()).collect())
        n = len(values)
        assert row["n"] == n
        for p, q in [(0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])]:
            assert q in values
            lo = values.index(q)
            hi = n - 1 - values[::-1].index(q)
            target = p * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi + 1 else n) <= 0.01 * n + 1
