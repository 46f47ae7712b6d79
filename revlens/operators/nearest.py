"""Nearest neighbours on the globe by a grid, ring by ring.

Points are laid into a grid whose cells are as wide as the search radius, so a point's neighbours lie in its own or an adjoining cell and are
found by an equality join.  The search starts with a small radius; only points that haven't found enough neighbours search a wider one.
That keeps crowded places from pairing everything within the largest radius.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import stage, work_dir

EARTH_KM = 6371.0
KM_PER_DEGREE = 111.19


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _band(lat: Column, height: float) -> Column:
    return F.floor((lat + 90) / height)


def _cells(band: Column, height: float) -> Column:
    """How many cells go around the globe in a band, each at least as wide as the radius at the band's far edge."""
    edge = F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90)) + height
    return F.greatest(F.lit(1), F.floor(360 * F.cos(F.radians(F.least(edge, F.lit(90.0)))) / (1.01 * height)))


def _cell(lng: Column, cells: Column) -> Column:
    return F.pmod(F.floor((lng + 180) / 360 * cells), cells)


def nearest(points: DataFrame, k: int, radii: list[float], fits: Callable[[str, str], Column]) -> DataFrame:
    """``(id, other, position, distance_km)``: for each point the ``k`` nearest others within the last of ``radii`` that fit it.

    ``points(id, lat, lng, ...)`` have one row each; ``fits(own, other)`` gets the prefixes of both points' columns.  Distances are compared
    after rounding to 6 decimals, ties go by ``other``.
    """
    folder = work_dir(points.sparkSession, "nearest")
    points = stage(points.where("lat is not null and lng is not null"), f"{folder}/points")
    searching, found = points, None
    for turn, radius in enumerate(radii):
        height = 1.01 * radius / KM_PER_DEGREE
        laid = points.withColumn("band", _band(F.col("lat"), height)).withColumn("cell", _cell(F.col("lng"), _cells(F.col("band"), height)))
        laid = laid.select(*[F.col(c).alias(f"b_{c}") for c in laid.columns])
        asked = searching.withColumn("band", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: _band(F.col("lat"), height) + d)))
        around = _cells(F.col("band"), height)
        near = F.array_distinct(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.pmod(_cell(F.col("lng"), around) + d, around)))
        asked = asked.withColumn("cell", F.explode(near))
        asked = asked.select(*[F.col(c).alias(f"a_{c}") for c in asked.columns])
        pairs = asked.join(laid, (F.col("a_band") == F.col("b_band")) & (F.col("a_cell") == F.col("b_cell")) & (F.col("a_id") != F.col("b_id")) & fits("a_", "b_"))
        pairs = pairs.select(F.col("a_id").alias("id"), F.col("b_id").alias("other"), distance_km(*map(F.col, ("a_lat", "a_lng", "b_lat", "b_lng"))).alias("distance_km"))
        order = Window.partitionBy("id").orderBy(F.round("distance_km", 6), "other")
        best = pairs.where(F.col("distance_km") <= radius).withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
        best = stage(best, f"{folder}/found-{turn}")
        if turn < len(radii) - 1:
            enough = best.where((F.col("position") == k) & (F.col("distance_km") < radius - 1e-5)).select("id")
            best = best.join(enough, "id", "left_semi")
            searching = stage(searching.join(enough, "id", "left_anti"), f"{folder}/searching-{turn}")
        found = best if found is None else found.unionByName(best)
    return found.select("id", "other", "position", "distance_km")
