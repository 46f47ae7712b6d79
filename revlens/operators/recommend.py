"""The best items per user group and area, without forming every pair of group and item.

A pair's score is the item's own score, plus the group's, plus an effect of the pair if the group has rated the item.  Items that a group
hasn't rated therefore have the same order for every group.  That order is made once for each area; a group takes as many items from its
top as it could need, and its rated items join them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.grouping import position, with_place
from revlens.session import stage, work_dir


def best_items(items: DataFrame, groups: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """``(group, area, position, item, score, n)``: the ``k`` items of highest score for every group and area, all if fewer.

    ``items(item, area, item_score)`` and ``groups(group, group_score)`` have one row each, ``rated(group, item, effect, n)`` one for each
    rated pair.  Scores are compared after rounding to 9 decimals, ties go by item.  A null group or area is one like any other.
    """
    folder = work_dir(items.sparkSession, "best-items")
    placed = with_place(items, "place", F.col("area").asc_nulls_first(), F.round("item_score", 9).desc(), F.col("item"))
    areas = placed.groupBy("area").agg(F.min("place").alias("first"), F.count(F.lit(1)).cast("int").alias("size"))
    areas = stage(areas.withColumn("area_no", position(F.col("first"))), f"{folder}/areas")
    numbers = areas.select(F.col("area").alias("_area"), "area_no")
    placed = stage(placed.join(numbers, placed["area"].eqNullSafe(numbers["_area"])).drop("_area"), f"{folder}/items")

    pairs = rated.join(placed, "item").join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).drop("_group")
    pairs = stage(pairs, f"{folder}/rated")
    taken = pairs.groupBy(F.col("group").alias("_group"), F.col("area_no").alias("_area_no")).agg(F.count(F.lit(1)).cast("int").alias("taken"))

    everywhere = groups.select("group", "group_score", F.explode(F.sequence(F.lit(1), F.lit(areas.count()))).alias("area_no"))
    needed = everywhere.join(taken, F.col("group").eqNullSafe(F.col("_group")) & (F.col("area_no") == F.col("_area_no")), "left")
    needed = needed.select("group", "group_score", "area_no", (F.coalesce("taken", F.lit(0)) + k).alias("needed")).join(areas.drop("area"), "area_no")
    last = F.col("first") + F.least("needed", "size") - 1
    offered = needed.select("group", "group_score", F.explode(F.sequence(F.col("first"), last)).alias("place")).join(placed, "place")

    columns = ["group", "group_score", "item", "item_score", "area"]
    both = offered.select(*columns, F.lit(None).cast("double").alias("effect"), F.lit(0).cast("long").alias("n")).unionByName(pairs.select(*columns, "effect", "n"))
    scored = both.groupBy(*columns).agg(F.max("effect").alias("effect"), F.max("n").alias("n"))
    scored = scored.withColumn("score", F.col("item_score") + F.col("group_score") + F.coalesce("effect", F.lit(0.0)))
    order = Window.partitionBy("group", "area").orderBy(F.round("score", 9).desc(), "item")
    return scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select("group", "area", "position", "item", "score", "n")
