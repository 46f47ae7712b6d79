"""Lookup joins give the same rows whether broadcast or shuffled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.operators.joins import attach


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_attach_keeps_every_row_with_a_hot_key(spark, limit):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # A third of the rows share one key; some keys are NULL or missing from the lookup.
    keys = ["hot"] * 300 + [f"k{i % 50}" for i in range(500)] + [None] * 100 + ["absent"] * 100
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, key string").repartition(6)
    labels = {"hot": 1.5, **{f"k{i}": float(i) for i in range(50)}}
    lookup = spark.createDataFrame([(k, v) for k, v in labels.items()] + [(None, -1.0)], "key string, label double")
    plain = attach(rows, lookup.where(F.col("key").isNotNull()), "key")
    got = {r["id"]: r["label"] for r in plain.collect()}
    assert got == {i: labels.get(k) for i, k in enumerate(keys)}
    null_safe = attach(rows, lookup.withColumnRenamed("key", "_k"), rows["key"].eqNullSafe(F.col("_k")))
    got = {r["id"]: r["label"] for r in null_safe.collect()}
    assert got == {i: (-1.0 if k is None else labels.get(k)) for i, k in enumerate(keys)}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
