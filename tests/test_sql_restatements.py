"""Every job that has a SQL restatement gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import check_against_sql, data_dir

MODULES = [
    "revlens.plans.explore",
    "revlens.plans.prepare",
    "revlens.plans.splitting",
    "revlens.plans.models",
    "revlens.plans.quality",
    "revlens.plans.hotels",
    "revlens.plans.components",
    "revlens.plans.recommend",
    "revlens.plans.places",
]


def _cases():
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                yield pytest.param(name, attr[:-4].lower(), attr, id=attr[:-4].lower())


@pytest.mark.parametrize("module,job,sql", list(_cases()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, module, job, sql, scale):
    mod = importlib.import_module(module)
    check_against_sql(spark, getattr(mod, job), getattr(mod, sql), data_dir(scale))
