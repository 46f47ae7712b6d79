"""Equal-width histograms with empty bins, on a linear or a log10 scale.

Bins follow the plotting convention of centring the first bin on the minimum:
with ``B`` bins, width ``w = (max - min) / (B - 1)`` and origin
``o = w/2 + floor((min - w/2) / w) * w``.  A value ``x`` falls in bin
``max(ceil((x - o) / w - 1e-8), 1)``; bins are closed on the right.  Every bin
from 1 to the bin of the maximum is reported, empty ones with a zero count.
All values equal give one bin whose edges are that value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_layout(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """Width and origin of ``bins`` bins over ``[lo, hi]``; width 0 for a constant column."""
    if hi == lo:
        return 0.0, lo
    w = (hi - lo) / float(bins - 1)
    return w, w / 2 + math.floor((lo - w / 2) / w) * w


def bin_index(x: Column, w: float, origin: float) -> Column:
    """1-based, right-closed bin of ``x``."""
    if w == 0:
        return F.lit(1)
    return F.greatest(F.ceil((x - F.lit(origin)) / F.lit(w) - F.lit(1e-8)), F.lit(1)).cast("int")


def histogram(
    df: DataFrame, value_col: str, bins: int, log10: bool = False, count_col: str = "n"
) -> DataFrame:
    """``(bin, lower, upper, count_col)``; NULLs are dropped, and on a log scale so are values <= 0.

    One aggregate finds the range (two numbers reach the driver); a second
    counts rows per bin, and a generated list of bin numbers adds the empty ones.
    """
    spark = df.sparkSession
    x = F.col(value_col).cast("double")
    values = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    if log10:
        values = values.where(F.col("_x") > 0).select(F.log10("_x").alias("_x"))
    lo, hi = values.agg(F.min("_x"), F.max("_x")).first()
    schema = f"bin int, lower double, upper double, {count_col} bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    w, origin = bin_layout(lo, hi, bins)
    counts = values.groupBy(bin_index(F.col("_x"), w, origin).alias("bin")).agg(
        F.count(F.lit(1)).alias(count_col)
    )
    last = 1 if w == 0 else max(1, math.ceil((hi - origin) / w - 1e-8))
    bin_col = F.col("bin")
    if w == 0:
        lower, upper = F.lit(lo), F.lit(hi)
    else:
        lower = F.lit(origin) + (bin_col - 1) * F.lit(w)
        upper = F.lit(origin) + bin_col * F.lit(w)
    if log10:
        lower, upper = F.pow(F.lit(10.0), lower), F.pow(F.lit(10.0), upper)
    all_bins = spark.range(1, last + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        bin_col.cast("int").alias("bin"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col),
    )
