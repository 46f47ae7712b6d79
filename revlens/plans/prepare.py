"""Loading, cleaning and enrichment jobs, and the exploration jobs that need
the enriched columns (dates, continents, cities).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.functions.text import parse_count_word, parse_mdy_date
from revlens.operators import cleaning, grouping
from revlens.operators.enrich import address_cities, nationality_continents
from revlens.operators.joins import attach
from revlens.plans.common import CLEAN_CTE, ENRICHED_CTE
from revlens.plans.reviews import ReviewTables
from revlens.session import stage


# Loading -------------------------------------------------------------------------

def run_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the raw feed into ``<out_dir>/clean`` and ``<out_dir>/quarantine``.

    The feed is read with its declared schema, copies of a review are
    collapsed, and each review goes to exactly one of the two tables.  Both are
    written in overwrite mode from one staged pass, so a rerun, or a run
    finishing an interrupted one, leaves the same two tables.
    """
    checked = stage(
        cleaning.check_reviews(ReviewTables.of(spark, data_dir).feed()),
        f"{out_dir}/checked",
        partition_by=[cleaning.STATUS],
    )
    clean = stage(cleaning.clean_rows(checked), f"{out_dir}/clean")
    quarantine = stage(cleaning.quarantine_rows(checked), f"{out_dir}/quarantine")
    return clean, quarantine


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean review table: one row per valid review id, source columns unchanged."""
    return ReviewTables.of(spark, data_dir).clean


INGEST_REVIEWS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def quarantine_bad_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that fail validation, one per review id, with the reason."""
    return ReviewTables.of(spark, data_dir).quarantine


QUARANTINE_BAD_REVIEWS_SQL = """SELECT DISTINCT ON (review_id) review_id,
       CASE WHEN reviewer_score IS NULL THEN 'missing_score' ELSE 'score_out_of_range' END AS reason,
       reviewer_score, ingested_at
FROM hotel_reviews
WHERE reviewer_score IS NULL OR NOT (reviewer_score BETWEEN 2.5 AND 10)"""


# Parsing and lookups on distinct texts -------------------------------------------------

def parse_review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review date text with the date it denotes, or NULL."""
    feed = ReviewTables.of(spark, data_dir).feed()
    texts = feed.select(S.REVIEW_DATE).where(F.col(S.REVIEW_DATE).isNotNull()).distinct()
    return texts.withColumn(S.REVIEW_DAY, parse_mdy_date(F.col(S.REVIEW_DATE)))


PARSE_REVIEW_DATE_SQL = r"""SELECT DISTINCT review_date,
       CASE WHEN regexp_full_match(trim(review_date, E' \t\n\r\f\x0B'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(trim(review_date, E' \t\n\r\f\x0B'), '%m/%d/%Y')::DATE END AS review_date_correct
FROM hotel_reviews WHERE review_date IS NOT NULL"""


def parse_days_since_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct ``'N days'`` text split into a whole number and the remaining word."""
    feed = ReviewTables.of(spark, data_dir).feed()
    texts = feed.select(S.DAYS_SINCE).where(F.col(S.DAYS_SINCE).isNotNull()).distinct()
    n_days, rest = parse_count_word(F.col(S.DAYS_SINCE))
    return texts.select(S.DAYS_SINCE, n_days.alias(S.N_DAYS), rest.alias(S.REST))


PARSE_DAYS_SINCE_REVIEW_SQL = r"""SELECT DISTINCT days_since_review,
       CASE WHEN regexp_full_match(days_since_review, '(?s)\S+\s+.*')
                 AND regexp_full_match(regexp_extract(days_since_review, '^(\S+)', 1), '[0-9]+')
            THEN TRY_CAST(regexp_extract(days_since_review, '^(\S+)', 1) AS INTEGER) END AS n_days,
       CASE WHEN regexp_full_match(days_since_review, '(?s)\S+\s+.*')
            THEN regexp_extract(days_since_review, '(?s)^\S+\s+(.*)$', 1) END AS rest
FROM hotel_reviews WHERE days_since_review IS NOT NULL"""


def reviewer_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct nationality with its continent: one matching pattern, then manual overrides."""
    rt = ReviewTables.of(spark, data_dir)
    return nationality_continents(rt.feed(), rt.patterns(), rt.overrides())


REVIEWER_CONTINENT_SQL = """WITH nat AS (SELECT DISTINCT reviewer_nationality AS v FROM hotel_reviews),
hits AS (SELECT v, count(*) AS n, min(continent) AS continent
         FROM nat JOIN country_continents ON regexp_matches(v, '(?i)' || pattern) GROUP BY v)
SELECT nat.v AS reviewer_nationality,
       coalesce(o.continent, CASE WHEN h.n = 1 THEN h.continent END) AS reviewer_continent
FROM nat LEFT JOIN hits h ON h.v = nat.v LEFT JOIN continent_overrides o ON o.name = nat.v"""


def hotel_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct hotel address with its city: the last word that is a known city name."""
    rt = ReviewTables.of(spark, data_dir)
    return address_cities(rt.feed(), rt.gazetteer())


HOTEL_CITY_SQL = """WITH addr AS (SELECT DISTINCT hotel_address AS a FROM hotel_reviews),
w AS (SELECT a, unnest(string_split(a, ' ')) AS word, generate_subscripts(string_split(a, ' '), 1) AS pos FROM addr),
hit AS (SELECT a, arg_max(word, pos) AS hotel_city FROM w
        WHERE word <> '' AND word IN (SELECT name FROM city_gazetteer) GROUP BY a)
SELECT addr.a AS hotel_address, hit.hotel_city FROM addr LEFT JOIN hit ON hit.a = addr.a"""


def enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean review with its parsed date, day count, continent and city."""
    return ReviewTables.of(spark, data_dir).prepared.select(
        S.REVIEW_ID, S.REVIEW_DAY, S.N_DAYS, S.REST, S.CONTINENT, S.CITY
    )


ENRICH_REVIEWS_SQL = f"""WITH {ENRICHED_CTE}
SELECT review_id, review_date_correct, n_days, rest, reviewer_continent, hotel_city FROM enriched"""


# Exploration of enriched reviews ------------------------------------------------------

def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReviewTables.of(spark, data_dir).prepared


def _daily(prepared: DataFrame) -> DataFrame:
    return (
        prepared.where(F.col(S.REVIEW_DAY).isNotNull())
        .groupBy(F.col(S.REVIEW_DAY).alias("review_day"))
        .agg(F.count(F.lit(1)).alias("n_reviews"), grouping.exact_mean(S.SCORE).alias("mean_score"))
    )


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean score per review date."""
    return _daily(_prepared(spark, data_dir))


DAILY_SERIES_SQL = f"""WITH {ENRICHED_CTE}
SELECT review_date_correct AS review_day, count(*) AS n_reviews, CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_score
FROM enriched WHERE review_date_correct IS NOT NULL GROUP BY 1"""


def daily_stats_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated review with its day's mean score and review count.

    The day statistics are aggregated first and joined back, rather than taken
    over a window partitioned by day, so a busy day is not one task; the day
    table is broadcast when its counted size allows, so the reviews are not
    shuffled either.
    """
    prepared = _prepared(spark, data_dir)
    days = _daily(prepared).select(
        "review_day", F.col("mean_score").alias("day_mean_score"), F.col("n_reviews").alias("day_n_reviews")
    )
    rows = prepared.where(F.col(S.REVIEW_DAY).isNotNull()).select(
        S.REVIEW_ID, F.col(S.REVIEW_DAY).alias("review_day")
    )
    return attach(rows, days, "review_day", "inner").select(
        S.REVIEW_ID, "review_day", "day_mean_score", "day_n_reviews"
    )


DAILY_STATS_PER_ROW_SQL = f"""WITH {ENRICHED_CTE}
SELECT review_id, review_date_correct AS review_day,
       CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) OVER (PARTITION BY review_date_correct) AS DOUBLE) AS day_mean_score,
       count(*) OVER (PARTITION BY review_date_correct) AS day_n_reviews
FROM enriched WHERE review_date_correct IS NOT NULL"""


def continent_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continents ranked by mean review score; reviews with no continent form one group."""
    g = grouping.mean_count(_prepared(spark, data_dir), [S.CONTINENT], S.SCORE)
    pos = grouping.position(F.col("mean_score").desc_nulls_last(), F.col(S.CONTINENT).asc_nulls_last())
    return g.withColumn("position", pos)


CONTINENT_BY_MEAN_SQL = f"""WITH {ENRICHED_CTE},
g AS (SELECT reviewer_continent, CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_score, count(*) AS n_reviews FROM enriched GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_score DESC NULLS LAST, reviewer_continent NULLS LAST) AS INTEGER)
       AS position FROM g"""


def continent_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per named continent with a one-standard-error band, ordered by mean."""
    rows = _prepared(spark, data_dir).where(F.col(S.CONTINENT) != "")
    bands = grouping.standard_error_band(rows, S.CONTINENT, S.SCORE)
    level = grouping.position(F.col("mean_score").asc_nulls_last(), F.col(S.CONTINENT).asc_nulls_last())
    return bands.withColumn("level", level)


def city_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per hotel city with a one-standard-error band, ordered by mean."""
    bands = grouping.standard_error_band(_prepared(spark, data_dir), S.CITY, S.SCORE)
    level = grouping.position(F.col("mean_score").asc_nulls_last(), F.col(S.CITY).asc_nulls_last())
    return bands.withColumn("level", level)


def _error_bar_sql(key: str, where: str) -> str:
    return f"""WITH {ENRICHED_CTE},
g AS (SELECT {key}, count(*) AS n_reviews, CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_score,
             stddev_samp(reviewer_score) / sqrt(count(*)) AS std_error
      FROM enriched {where} GROUP BY 1)
SELECT {key}, n_reviews, mean_score, std_error, mean_score - std_error AS lower, mean_score + std_error AS upper,
       CAST(row_number() OVER (ORDER BY mean_score NULLS LAST, {key} NULLS LAST) AS INTEGER) AS level
FROM g"""


CONTINENT_ERROR_BARS_SQL = _error_bar_sql("reviewer_continent", "WHERE reviewer_continent <> ''")
CITY_ERROR_BARS_SQL = _error_bar_sql("hotel_city", "")


