"""Tables about single hotels: the published hotel table and what guests complain about.

A hotel is an address without leading and trailing spaces, so two hotels that share a name stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.functions.text import parse_mdy_date
from revlens.operators.enrich import address_cities
from revlens.operators.grouping import exact_mean
from revlens.operators.joins import attach
from revlens.operators.quality import apply_corrections
from revlens.plans.common import CLEAN_CTE
from revlens.plans.quality import APPLY_REVIEW_CORRECTIONS_SQL, DEDUPE_RESCRAPED_REVIEWS_SQL, split_repeats
from revlens.plans.reviews import ReviewTables, kept
from revlens.session import stage

NO_COMPLAINT = ["", "No Negative"]
WORDS_PER_HOTEL = 10


def publish_hotel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hotel with its corrected mean score and its latest stored attributes.

    Repeated reviews are left out and corrections applied.  Each attribute comes from the latest review that has it.
    The table is written beside the other curated tables, once for each state of the input files.
    """
    return hotel_table(ReviewTables.of(spark, data_dir))


@kept
def hotel_table(rt: ReviewTables) -> DataFrame:
    """The published hotel table of ``rt``."""
    reviews = apply_corrections(split_repeats(rt)[1], rt.corrections())

    def latest(col: str) -> Column:
        return F.max_by(col, F.when(F.col(col).isNotNull(), F.struct(S.INGESTED_AT, S.REVIEW_ID)))

    hotels = reviews.groupBy(F.trim(S.HOTEL_ADDRESS).alias(S.HOTEL_ADDRESS)).agg(
        latest(S.HOTEL_NAME).alias(S.HOTEL_NAME),
        F.count(F.lit(1)).alias("n_reviews"),
        exact_mean(S.SCORE).alias("mean_score"),
        F.max(parse_mdy_date(S.REVIEW_DATE)).alias("last_review_day"),
        latest(S.STORED_TOTAL).alias("stored_total"),
        latest(S.STORED_AVERAGE).alias("stored_average"),
        latest("lat").alias("lat"),
        latest("lng").alias("lng"),
    )
    hotels = stage(hotels, f"{rt.root}/hotel_sums")
    table = attach(hotels, address_cities(hotels, rt.gazetteer()), S.HOTEL_ADDRESS).select(
        S.HOTEL_ADDRESS, S.HOTEL_NAME, S.CITY, "n_reviews", "mean_score", "last_review_day", "stored_total",
        "stored_average", "lat", "lng",
    )
    return stage(table, f"{rt.root}/hotels")


def _latest_sql(col: str, name: str) -> str:
    return f"arg_max({col}, (coalesce(ingested_at, TIMESTAMPTZ '0001-01-01'), review_id)) FILTER ({col} IS NOT NULL) AS {name}"


PUBLISH_HOTEL_TABLE_SQL = rf"""WITH {CLEAN_CTE},
repeats AS ({DEDUPE_RESCRAPED_REVIEWS_SQL}),
corrected AS ({APPLY_REVIEW_CORRECTIONS_SQL}),
kept AS (SELECT clean.* REPLACE (corrected.reviewer_score AS reviewer_score), trim(hotel_address, ' ') AS hotel
         FROM clean JOIN corrected USING (review_id) WHERE review_id NOT IN (SELECT review_id FROM repeats)),
words AS (SELECT hotel, unnest(string_split(hotel, ' ')) AS word, generate_subscripts(string_split(hotel, ' '), 1) AS pos
          FROM (SELECT DISTINCT hotel FROM kept)),
cities AS (SELECT hotel, arg_max(word, pos) AS hotel_city FROM words
           WHERE word <> '' AND word IN (SELECT name FROM city_gazetteer) GROUP BY hotel)
SELECT kept.hotel AS hotel_address, {_latest_sql("hotel_name", "hotel_name")}, any_value(cities.hotel_city) AS hotel_city,
       count(*) AS n_reviews, avg(reviewer_score) AS mean_score,
       max(CASE WHEN regexp_full_match(trim(review_date, E' \t\n\r\f\x0B'), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN try_strptime(trim(review_date, E' \t\n\r\f\x0B'), '%m/%d/%Y')::DATE END) AS last_review_day,
       {_latest_sql("total_number_of_reviews", "stored_total")}, {_latest_sql("average_score", "stored_average")},
       {_latest_sql("lat", "lat")}, {_latest_sql("lng", "lng")}
FROM kept LEFT JOIN cities ON cities.hotel = kept.hotel GROUP BY kept.hotel"""


def hotel_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stands out in each hotel's complaints: the ten words whose share of them most exceeds the overall share.

    A review counts once for each word in it.  Reviews are summed to one row per hotel and word before they are ranked.
    """
    rt = ReviewTables.of(spark, data_dir)
    text = F.trim(S.NEGATIVE_REVIEW)
    complaints = rt.clean.where(~text.isin(NO_COMPLAINT)).select(
        F.trim(S.HOTEL_ADDRESS).alias(S.HOTEL_ADDRESS), F.array_distinct(F.split(F.lower(text), " +")).alias("words")
    )
    counts = rt.once(
        "complaint_words",
        lambda: complaints.select(S.HOTEL_ADDRESS, F.explode("words").alias("word"))
        .groupBy(S.HOTEL_ADDRESS, "word").agg(F.count(F.lit(1)).alias("n_reviews")),
    )
    hotels = rt.once("complaints", lambda: complaints.groupBy(F.col(S.HOTEL_ADDRESS).alias("_hotel")).agg(F.count(F.lit(1)).alias("_n_hotel")))
    n_all = hotels.agg(F.sum("_n_hotel")).first()[0] or 0
    overall = counts.groupBy("word").agg((F.sum("n_reviews") / F.lit(n_all)).alias("_overall"))
    shares = attach(counts, hotels, F.col(S.HOTEL_ADDRESS).eqNullSafe(F.col("_hotel")), materialize=False)
    shares = attach(shares, overall, "word").withColumn("share", F.col("n_reviews") / F.col("_n_hotel"))
    shares = shares.withColumn("excess", F.col("share") - F.col("_overall"))
    order = Window.partitionBy(S.HOTEL_ADDRESS).orderBy(F.round("excess", 9).desc(), "word")
    return (
        shares.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= WORDS_PER_HOTEL)
        .select(S.HOTEL_ADDRESS, "position", "word", "n_reviews", "share", "excess")
    )


HOTEL_COMPLAINT_WORDS_SQL = f"""WITH {CLEAN_CTE},
complaints AS (SELECT review_id, trim(hotel_address, ' ') AS hotel_address, trim(negative_review, ' ') AS t FROM clean
               WHERE trim(negative_review, ' ') NOT IN ('', 'No Negative')),
words AS (SELECT DISTINCT review_id, hotel_address, unnest(string_split(lower(t), ' ')) AS word FROM complaints),
per_hotel AS (SELECT hotel_address, word, count(*) AS n_reviews FROM words WHERE word <> '' GROUP BY ALL),
overall AS (SELECT word, sum(n_reviews) / (SELECT count(*) FROM complaints) AS o FROM per_hotel GROUP BY word),
hotels AS (SELECT hotel_address AS h, count(*) AS n FROM complaints GROUP BY h),
shares AS (SELECT hotel_address, word, n_reviews, n_reviews / n AS share, n_reviews / n - o AS excess
           FROM per_hotel JOIN overall USING (word) JOIN hotels ON h IS NOT DISTINCT FROM hotel_address)
SELECT hotel_address, row_number() OVER (PARTITION BY hotel_address ORDER BY round(excess, 9) DESC, word) AS position,
       word, n_reviews, share, excess
FROM shares QUALIFY position <= 10"""
