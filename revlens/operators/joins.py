"""Joins of a large row table to a lookup table with one row per level of a key.

The lookup table is written first, so Spark knows its size in bytes when it plans the
join: it broadcasts a small one, and joins a large one by a shuffle, which adaptive
execution splits further when one key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from revlens.session import stage, work_dir


def small_side(table: DataFrame, materialize: bool = True) -> DataFrame:
    """``table`` written and read back, or as it is when it already is a written table."""
    return stage(table, work_dir(table.sparkSession, "lookup")) if materialize else table


def attach(rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "left", materialize: bool = True) -> DataFrame:
    """Join ``lookup`` (at most one row per key) to ``rows``, keeping every row of ``rows``."""
    return rows.join(small_side(lookup, materialize), on, how)
