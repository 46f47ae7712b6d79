"""Hotels recommended to reviewers of each nationality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators import effects as E
from revlens.operators.joins import attach
from revlens.operators.recommend import best_items
from revlens.plans import models
from revlens.plans.reviews import ReviewTables, kept
from revlens.session import stage, work_dir

HOTELS_PER_CITY = 10
PAIR = "hotel_and_nationality"
KEYS = [S.HOTEL_ADDRESS, S.ACTIVITY, S.REVIEW_DAY, S.CITY, S.NATIONALITY, PAIR]


@kept
def _recommendations(rt: ReviewTables) -> DataFrame:
    lam = models.final_model(rt)[0]
    reviews = rt.prepared.withColumn(S.HOTEL_ADDRESS, F.trim(S.HOTEL_ADDRESS)).withColumn("_all", F.lit("all"))
    rows = reviews.withColumn(PAIR, F.to_json(F.struct(S.HOTEL_ADDRESS, S.NATIONALITY)))
    chain = list(range(len(KEYS)))
    grid = E.fit_effect_grid(rows, S.SCORE, KEYS, [chain], [lam], work_dir(rt.spark, "recommendation-effects"), "_all", "all")
    hotel, _, _, city, nationality, pair = grid.at(chain, lam)

    hotels = reviews.groupBy(F.col(S.HOTEL_ADDRESS).alias("item")).agg(F.max(S.CITY).alias("area"))
    hotels = attach(hotels, hotel.select(F.col(E.LEVEL).alias("item"), F.col("effect").alias("_hotel")), "item")
    cities = city.select(F.col(E.LEVEL).alias("_city"), F.col("effect").alias("_city_effect"))
    hotels = attach(hotels, cities, F.col("area").eqNullSafe(F.col("_city")))
    hotels = hotels.select("item", "area", (F.lit(grid.mu) + F.col("_hotel") + F.col("_city_effect")).alias("item_score"))
    names = F.from_json(E.LEVEL, f"{S.HOTEL_ADDRESS} string, {S.NATIONALITY} string")
    rated = pair.select(names.alias("_p"), "effect", F.col("n_train").alias("n")).select(
        F.col("_p")[S.NATIONALITY].alias("group"), F.col("_p")[S.HOTEL_ADDRESS].alias("item"), "effect", "n"
    )
    groups = nationality.select(F.col(E.LEVEL).alias("group"), F.col("effect").alias("group_score"))
    best = best_items(hotels, groups, rated, HOTELS_PER_CITY).toDF(
        S.NATIONALITY, S.CITY, "position", S.HOTEL_ADDRESS, "predicted_score", "n_reviews"
    )
    return stage(best, f"{rt.root}/recommendations")


def recommend_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hotels of each city that reviewers of each nationality are predicted to score highest.

    The five-key model is fitted on all reviews at its tuned penalty, with hotels told apart by address and an effect for each pair of hotel
    and nationality that has reviews.  Activity and date say nothing about a coming stay and are left out of the prediction.  The table is
    written beside the other curated tables.
    """
    return _recommendations(ReviewTables.of(spark, data_dir))


_FIT = models._fit_sql("r", KEYS, '(SELECT "lambda" FROM chosen)').replace("tr.", "every.").replace("FROM tr, mu_t", "FROM every, mu_all").replace("mu_t", "mu_all")

# Scores every pair of nationality and hotel.
RECOMMEND_HOTELS_SQL = f"""{models.CHOSEN_PENALTY_SQL},
every AS (SELECT * REPLACE (trim(hotel_address, ' ') AS hotel_address),
                 concat(trim(hotel_address, ' '), '|', coalesce('=' || reviewer_nationality, '-')) AS {PAIR} FROM enriched),
mu_all AS (SELECT avg(reviewer_score) AS mu FROM every),
{_FIT},
hotels AS (SELECT hotel_address, max(hotel_city) AS hotel_city FROM every GROUP BY 1),
scored AS (
  SELECT n.level AS reviewer_nationality, h.hotel_city, h.hotel_address,
         mu_all.mu + b0.effect + b3.effect + n.effect + coalesce(b5.effect, 0) AS predicted_score, coalesce(b5.n_train, 0) AS n_reviews
  FROM r_b4 n CROSS JOIN hotels h CROSS JOIN mu_all
  JOIN r_b0 b0 ON b0.level = h.hotel_address JOIN r_b3 b3 ON b3.level IS NOT DISTINCT FROM h.hotel_city
  LEFT JOIN r_b5 b5 ON b5.level = concat(h.hotel_address, '|', coalesce('=' || n.level, '-')))
SELECT reviewer_nationality, hotel_city,
       row_number() OVER (PARTITION BY reviewer_nationality, hotel_city ORDER BY round(predicted_score, 9) DESC, hotel_address) AS position,
       hotel_address, predicted_score, n_reviews
FROM scored QUALIFY position <= {HOTELS_PER_CITY}"""
