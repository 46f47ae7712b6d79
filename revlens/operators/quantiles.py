"""Exact quantiles of many columns without one task that holds a column's values.

Equal values are counted first, so a value on a third of all rows is one row.  The counts of all columns are sorted together by range, and the
values at the wanted places are read off the running counts.  No task holds more than its range, also where all values differ.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.grouping import ranged


def exact_quantiles(df: DataFrame, columns: list[str], probabilities: list[float]) -> dict[str, tuple[int, list[float | None]]]:
    """For each column the number of its values and its quantiles, interpolated linearly between neighbours; nulls are left out."""
    entries = [F.struct(F.lit(k).alias("column"), F.col(c).cast("double").alias("value")) for k, c in enumerate(columns)]
    counts = df.select(F.inline(F.array(*entries))).where("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("column"), F.col("value")]
    parts, offsets = ranged(counts, order, F.col("n"))
    sizes = {r["column"]: r["n"] for r in parts.groupBy("column").agg(F.sum("n").alias("n")).collect()}

    wanted, before = {}, 0
    for k in range(len(columns)):
        wanted[k] = [before + 1 + p * (sizes.get(k, 0) - 1) for p in probabilities] if k in sizes else []
        before += sizes.get(k, 0)
    places = sorted({f(place) for own in wanted.values() for place in own for f in (math.floor, math.ceil)})
    if not places:
        return {c: (0, [None] * len(probabilities)) for c in columns}

    last = F.col("_offset") + F.sum("n").over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    placed = parts.join(offsets, "_part").withColumn("last", last)
    held = F.filter(F.lit(places), lambda place: (place > F.col("last") - F.col("n")) & (place <= F.col("last")))
    value = {r["place"]: r["value"] for r in placed.select("value", F.explode(held).alias("place")).collect()}
    found = {}
    for k, c in enumerate(columns):
        ends = [(value[math.floor(p)], value[math.ceil(p)], p - math.floor(p)) for p in wanted[k]]
        found[c] = sizes.get(k, 0), [low + share * (high - low) for low, high, share in ends] or [None] * len(probabilities)
    return found
