"""Grouped statistics, rankings and top-k lists.

Aggregates are computed with ``groupBy`` (partial aggregation before the
shuffle, so a hot key costs one row per map task).  Rankings then run over the
aggregated table, whose size is the number of groups, never over review rows.

A ranking over a table that grows with the data (hotels grow with the feed)
must not run as one window without partitions, which would put the whole
table in one task.  :func:`with_place` ranks such tables in a distributed way;
:func:`position` is kept for tables bounded by a fixed lookup (continents,
gazetteer cities, countries).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.joins import attach
from revlens.session import checkpoint_root


def exact_mean(col: str) -> Column:
    """Mean of a decimal-valued double column, summed exactly.

    Scores are written in tenths; summing them as decimals makes equal means
    come out bit-for-bit equal, so rankings break ties by their key and not by
    the order in which a floating-point sum happened to add the values.
    """
    return F.avg(F.col(col).cast("decimal(38,10)")).cast("double")


def mean_count(df: DataFrame, keys: list[str], target: str, mean_col: str = "mean_score",
               count_col: str = "n_reviews") -> DataFrame:
    """Mean of ``target`` and row count per key; NULL keys form their own group."""
    return df.groupBy(*keys).agg(
        exact_mean(target).alias(mean_col), F.count(F.lit(1)).alias(count_col)
    )


def standard_error_band(
    df: DataFrame, key: str, target: str
) -> DataFrame:
    """Count, mean, standard error and the band mean ± one standard error per key.

    The standard error is the sample standard deviation over the square root
    of the count; a one-row group has none (NULL), and its band is NULL too.
    """
    n = F.count(F.lit(1))
    g = df.groupBy(key).agg(
        n.alias("n_reviews"),
        exact_mean(target).alias("mean_score"),
        F.try_divide(F.stddev_samp(target), F.sqrt(n)).alias("std_error"),
    )
    return g.withColumns(
        {
            "lower": F.col("mean_score") - F.col("std_error"),
            "upper": F.col("mean_score") + F.col("std_error"),
        }
    )


def position(*order: Column) -> Column:
    """1-based place in the given order over a small table bounded by a fixed lookup."""
    return F.row_number().over(Window.orderBy(*order)).cast("int")


# A ranking: output column, sort order, and the value columns whose equal
# values share a place (a rank), or None for a row number.
Place = tuple[str, list[Column], list[str] | None]


def with_places(df: DataFrame, places: list[Place]) -> DataFrame:
    """``df`` with one column per ranking: each row's 1-based place over the whole table.

    With tie columns the place is the rank (1 + the number of rows strictly
    before it, rows with equal values sharing a place); without, it is the row
    number, and the order should be total.

    The table is computed once.  It is sorted by range partitioning and
    materialised so the partition bounds stay fixed; each partition is
    numbered on its own and shifted by the rows of the partitions before it,
    and only one count per partition reaches the driver.  For a rank the
    distinct values are ranked instead, weighted by their row counts (so a
    value shared by a third of the rows is one row), and the ranks are
    attached back to the rows by value.
    """
    checkpoint_root(df.sparkSession)
    out = df.checkpoint(eager=True)
    for out_col, order, tie_cols in places:
        if tie_cols:
            out = _ranged_rank(out, out_col, order, tie_cols)
        else:
            out = _ranged_row_number(out, out_col, order)
    return out


def ranged(df: DataFrame, order: list[Column], weight: Column) -> tuple[DataFrame, DataFrame]:
    """``df`` sorted by range partitions with ``_part``, and each partition's offset (sum of weights before it)."""
    spark = df.sparkSession
    parts = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    offsets, run = [], 0
    for r in sorted(parts.groupBy("_part").agg(F.sum(weight).alias("_w")).collect()):
        offsets.append((r["_part"], run))
        run += r["_w"]
    return parts, F.broadcast(spark.createDataFrame(offsets, "_part int, _offset long"))


def _ranged_row_number(df: DataFrame, out_col: str, order: list[Column]) -> DataFrame:
    parts, off = ranged(df, order, F.lit(1))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        parts.join(off, "_part")
        .withColumn(out_col, (F.col("_offset") + within).cast("int"))
        .select(*df.columns, out_col)
    )


def _ranged_rank(df: DataFrame, out_col: str, order: list[Column], tie_cols: list[str]) -> DataFrame:
    values = df.groupBy(*tie_cols).agg(F.count(F.lit(1)).alias("_n"))
    parts, off = ranged(values, order, F.col("_n"))
    before = F.coalesce(
        F.sum("_n").over(
            Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    renamed = {c: f"_tie{i}" for i, c in enumerate(tie_cols)}
    ranks = parts.join(off, "_part").select(
        *[F.col(c).alias(renamed[c]) for c in tie_cols],
        (F.lit(1) + F.col("_offset") + before).cast("int").alias(out_col),
    )
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(F.col(renamed[c])) for c in tie_cols])
    return attach(df, ranks, cond).select(*df.columns, out_col)


def with_place(df: DataFrame, out_col: str, *order: Column) -> DataFrame:
    """``df`` with ``out_col``, its row number in the total ``order`` (see :func:`with_places`)."""
    return with_places(df, [(out_col, list(order), None)])


def with_rank_desc(df: DataFrame, col: str, out_col: str = "rank") -> DataFrame:
    """``df`` with ``out_col``: 1 + the number of rows with a strictly larger ``col``."""
    return with_places(df, [(out_col, [F.col(col).desc_nulls_last()], [col])])


def top_with_ties(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose rank by ``col`` (descending) is at most ``k``; ties at the cut are kept."""
    return with_rank_desc(df, col).where(F.col("rank") <= k)


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` with their ``position``.

    The sort and cut run as a distributed top-k; only ``k`` rows are numbered.
    """
    return df.orderBy(*order).limit(k).withColumn("position", position(*order))
