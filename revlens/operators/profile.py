"""Table profiles and column summaries, each computed in one aggregate pass.

The pass produces one wide row; it is turned into one row per column with
``stack``, inside Spark, so no review data reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.quantiles import exact_quantiles


def _long_form(wide: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn ``<field>_<i>`` columns of a one-row table into one row per name."""
    entries = [
        F.struct(F.lit(name).alias("column_name"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, name in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*entries)))


def table_profile(df: DataFrame) -> DataFrame:
    """``(column_name, position, data_type, n_rows, n_nulls)`` per column, in table order."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n_nulls_{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"n_nulls_{i}").alias("n_nulls"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*entries)))


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, minimum, exact quartiles (linear interpolation), mean and maximum per column; all but the count are null without values."""
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{i}"), F.min(x).alias(f"min_{i}"), F.avg(x).alias(f"mean_{i}"), F.max(x).alias(f"max_{i}")]
        aggs += [F.lit(q).cast("double").alias(f"{name}_{i}") for name, q in zip(("q1", "median", "q3"), quartiles[c][1])]
    return _long_form(df.agg(*aggs), cols, ["n", "min", "q1", "median", "q3", "mean", "max"])


def approx_numeric_summary(df: DataFrame, cols: list[str], accuracy: int = 1000) -> DataFrame:
    """As :func:`numeric_summary`, with quartiles from a mergeable sketch.

    Each quartile is a value of the column whose rank is within ``n / accuracy``
    of the exact rank, so memory stays bounded however many distinct values
    the column has; count, minimum, mean and maximum stay exact.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    wide = df.agg(*aggs)
    for i in range(len(cols)):
        wide = wide.withColumns(
            {f"q1_{i}": F.col(f"q_{i}")[0], f"median_{i}": F.col(f"q_{i}")[1], f"q3_{i}": F.col(f"q_{i}")[2]}
        )
    return _long_form(wide, cols, ["n", "min", "q1", "median", "q3", "mean", "max"])


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, n_distinct)``; NULL counts as one value, text is compared exactly."""
    wide = df.agg(
        *[F.count_distinct(F.struct(F.col(c))).alias(f"n_distinct_{i}") for i, c in enumerate(cols)]
    )
    return _long_form(wide, cols, ["n_distinct"])
