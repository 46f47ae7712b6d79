"""Hotels and their neighbours: alternatives close by, and the city that the hotels around suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators.nearest import nearest
from revlens.plans.hotels import PUBLISH_HOTEL_TABLE_SQL, hotel_table
from revlens.plans.reviews import ReviewTables

NEIGHBOURS = 5
WALK_KM = [0.5, 5.0]
AROUND_KM = [1.0, 7.0, 50.0]


def _points(hotels: DataFrame) -> DataFrame:
    return hotels.select(F.col(S.HOTEL_ADDRESS).alias("id"), "lat", "lng", S.CITY, "mean_score")


def nearby_better_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hotel the five nearest hotels within 5 km whose mean score is higher than its own.

    Hotels without a position take no part, and one without a better hotel in reach has no row.
    """
    hotels = hotel_table(ReviewTables.of(spark, data_dir))
    score = lambda side: F.round(f"{side}mean_score", 9)
    best = nearest(_points(hotels), NEIGHBOURS, WALK_KM, lambda own, other: score(other) > score(own))
    scores = hotels.select(F.col(S.HOTEL_ADDRESS).alias("id"), F.col("mean_score").alias("own_score"))
    others = scores.toDF("other", "other_score")
    return best.join(scores, "id").join(others, "other").select(
        F.col("id").alias(S.HOTEL_ADDRESS), "position", F.col("other").alias("better_address"), "distance_km",
        (F.col("other_score") - F.col("own_score")).alias("score_gain"),
    )


def hotel_city_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's city as read from its address, beside the city of most of the five nearest hotels within 50 km.

    ``status`` is ``confirmed`` where both agree, ``corrected`` where they differ, ``found`` where only the neighbours tell, and else ``unchecked``.
    """
    hotels = hotel_table(ReviewTables.of(spark, data_dir))
    around = nearest(_points(hotels), NEIGHBOURS, AROUND_KM, lambda own, other: F.col(f"{other}{S.CITY}").isNotNull())
    cities = hotels.select(F.col(S.HOTEL_ADDRESS).alias("other"), F.col(S.CITY).alias("position_city"))
    votes = around.join(cities, "other").groupBy("id", "position_city").agg(F.count(F.lit(1)).alias("votes"), F.min("position").alias("nearest"))
    chosen = votes.groupBy("id").agg(
        F.sum("votes").cast("int").alias("n_neighbours"), F.max_by("position_city", F.struct("votes", -F.col("nearest"))).alias("position_city")
    )
    known, here = F.col(S.CITY).isNotNull(), F.col("position_city").isNotNull()
    status = (
        F.when(known & here & (F.col(S.CITY) == F.col("position_city")), "confirmed").when(known & here, "corrected").when(here, "found").otherwise("unchecked")
    )
    return hotels.join(chosen, hotels[S.HOTEL_ADDRESS] == chosen["id"], "left").select(
        S.HOTEL_ADDRESS, S.CITY, F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"), "position_city", status.alias("status")
    )


_PAIRS_SQL = f"""WITH hotels AS ({PUBLISH_HOTEL_TABLE_SQL}),
pairs AS (
  SELECT a.hotel_address, b.hotel_address AS other, a.mean_score AS own_score, b.mean_score AS other_score, b.hotel_city AS city,
         2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) AS km
  FROM hotels a JOIN hotels b ON a.hotel_address <> b.hotel_address)"""

NEARBY_BETTER_HOTELS_SQL = f"""{_PAIRS_SQL}
SELECT hotel_address, row_number() OVER (PARTITION BY hotel_address ORDER BY round(km, 6), other) AS position, other AS better_address,
       km AS distance_km, other_score - own_score AS score_gain
FROM pairs WHERE km <= 5 AND round(other_score, 9) > round(own_score, 9) QUALIFY position <= 5"""

HOTEL_CITY_BY_POSITION_SQL = f"""{_PAIRS_SQL},
near AS (SELECT *, row_number() OVER (PARTITION BY hotel_address ORDER BY round(km, 6), other) AS position
         FROM pairs WHERE km <= 50 AND city IS NOT NULL QUALIFY position <= 5),
votes AS (SELECT hotel_address, city, count(*) AS n, min(position) AS first FROM near GROUP BY ALL),
chosen AS (SELECT hotel_address AS h, sum(n) AS n, first(city ORDER BY votes.n DESC, votes.first) AS position_city FROM votes GROUP BY 1)
SELECT hotel_address, hotel_city, coalesce(n, 0) AS n_neighbours, position_city,
       CASE WHEN hotel_city = position_city THEN 'confirmed' WHEN hotel_city <> position_city THEN 'corrected'
            WHEN position_city IS NOT NULL THEN 'found' ELSE 'unchecked' END AS status
FROM hotels LEFT JOIN chosen ON h = hotel_address"""
