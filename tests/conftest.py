"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "hotel_reviews",
    "review_corrections",
    "country_continents",
    "continent_overrides",
    "city_gazetteer",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("revlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-test-"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_rows, sql_rows, columns, tol=1e-9):
    """Compare two row multisets, ignoring order, with a relative tolerance on doubles."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y, tol), f"column {c}: {x!r} != {y!r}\n  spark {a}\n  sql   {b}"


def check_against_sql(spark, func, sql, folder, tol=1e-9, round_digits=6):
    """Run a job and its SQL statement over ``folder`` and compare the rows."""
    df = func(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == df.columns, f"columns differ: {df.columns} vs {names}"
    sql_rows = res.fetchall()
    # Sort keys must not depend on float noise: round doubles before ordering.
    def r(rows_):
        return [tuple(round(v, round_digits) if isinstance(v, float) and not math.isnan(v) else v for v in row) for row in rows_]
    assert_same_rows(r(rows), r(sql_rows), df.columns, tol=max(tol, 10 ** -round_digits))
    return rows
