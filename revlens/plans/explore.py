"""Exploration jobs over the clean reviews: per-hotel, per-nationality and
per-activity statistics, rankings, top-ten lists, histograms, straight-line fits
and column profiles.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The SQL constants
beside them state the same results in plain SQL over the parquet tables and are
used to test the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators import grouping, histogram, profile
from revlens.plans.common import CLEAN_CTE
from revlens.plans.reviews import ReviewTables


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReviewTables.of(spark, data_dir).clean


# Per hotel -----------------------------------------------------------------

def hotel_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and number of clean reviews per hotel name."""
    return grouping.mean_count(_clean(spark, data_dir), [S.HOTEL_NAME], S.SCORE)


HOTEL_MEAN_COUNT_SQL = f"""WITH {CLEAN_CTE}
SELECT hotel_name, CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_score, count(*) AS n_reviews
FROM clean GROUP BY hotel_name"""


def _hotel_stored(clean: DataFrame) -> DataFrame:
    return clean.groupBy(S.HOTEL_NAME).agg(
        grouping.exact_mean(S.SCORE).alias("mean_score"),
        F.avg(S.STORED_TOTAL).alias("mean_stored_total"),
        grouping.exact_mean(S.STORED_AVERAGE).alias("mean_stored_average"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def hotel_mean_and_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel name, the computed mean score beside the means of its stored total and average."""
    return _hotel_stored(_clean(spark, data_dir))


HOTEL_MEAN_AND_STORED_SQL = f"""WITH {CLEAN_CTE}
SELECT hotel_name, CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_score,
       avg(total_number_of_reviews) AS mean_stored_total,
       CAST(avg(CAST(average_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_stored_average, count(*) AS n_reviews
FROM clean GROUP BY hotel_name"""


def top_hotels_by_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The hotel names with the most clean reviews, ranked; every tie at the cut is kept."""
    counts = grouping.mean_count(_clean(spark, data_dir), [S.HOTEL_NAME], S.SCORE)
    return grouping.top_with_ties(counts, "n_reviews", k).select(S.HOTEL_NAME, "n_reviews", "rank")


TOP_HOTELS_BY_COUNT_SQL = f"""WITH {CLEAN_CTE},
c AS (SELECT hotel_name, count(*) AS n_reviews FROM clean GROUP BY hotel_name),
r AS (SELECT *, CAST(rank() OVER (ORDER BY n_reviews DESC) AS INTEGER) AS rank FROM c)
SELECT hotel_name, n_reviews, rank FROM r WHERE rank <= 10"""


def _top_by(stats: DataFrame, col: str, k: int) -> DataFrame:
    order = [F.col(col).desc_nulls_last(), F.col(S.HOTEL_NAME).asc()]
    return grouping.top_k(stats, k, *order).select("position", S.HOTEL_NAME, col, "n_reviews")


def top_hotels_by_stored_total(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The hotel names with the largest mean stored review total."""
    return _top_by(_hotel_stored(_clean(spark, data_dir)), "mean_stored_total", k)


def best_hotels_by_mean(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The hotel names with the highest mean computed score."""
    return _top_by(grouping.mean_count(_clean(spark, data_dir), [S.HOTEL_NAME], S.SCORE), "mean_score", k)


def best_hotels_by_stored_average(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The hotel names with the highest mean stored average score."""
    return _top_by(_hotel_stored(_clean(spark, data_dir)), "mean_stored_average", k)


def _top_sql(col: str) -> str:
    return f"""WITH {CLEAN_CTE},
s AS (SELECT hotel_name, CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_score,
             avg(total_number_of_reviews) AS mean_stored_total,
             CAST(avg(CAST(average_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_stored_average, count(*) AS n_reviews
      FROM clean GROUP BY hotel_name)
SELECT CAST(row_number() OVER (ORDER BY {col} DESC NULLS LAST, hotel_name) AS INTEGER) AS position,
       hotel_name, {col}, n_reviews
FROM s ORDER BY {col} DESC NULLS LAST, hotel_name LIMIT 10"""


TOP_HOTELS_BY_STORED_TOTAL_SQL = _top_sql("mean_stored_total")
BEST_HOTELS_BY_MEAN_SQL = _top_sql("mean_score")
BEST_HOTELS_BY_STORED_AVERAGE_SQL = _top_sql("mean_stored_average")


def hotel_rank_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels ranked by mean score, grouped by name together with the stored review total."""
    g = grouping.mean_count(_clean(spark, data_dir), [S.HOTEL_NAME, S.STORED_TOTAL], S.SCORE)
    return grouping.with_place(
        g, "position",
        F.col("mean_score").desc_nulls_last(), F.col(S.HOTEL_NAME).asc(), F.col(S.STORED_TOTAL).asc_nulls_last(),
    )


HOTEL_RANK_TWO_KEYS_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT hotel_name, total_number_of_reviews, CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_score, count(*) AS n_reviews
      FROM clean GROUP BY hotel_name, total_number_of_reviews)
SELECT *, CAST(row_number() OVER (ORDER BY mean_score DESC NULLS LAST, hotel_name,
       total_number_of_reviews NULLS LAST) AS INTEGER) AS position FROM g"""


def stored_vs_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's stored review total and average beside the ones recomputed from its reviews."""
    g = _clean(spark, data_dir).groupBy(S.HOTEL_NAME).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.max(S.STORED_TOTAL).alias("stored_total"),
        grouping.exact_mean(S.SCORE).alias("mean_score"),
        grouping.exact_mean(S.STORED_AVERAGE).alias("stored_average"),
    )
    out = g.select(
        S.HOTEL_NAME,
        "n_reviews",
        "stored_total",
        F.try_divide(F.col("stored_total").cast("double"), F.col("n_reviews")).alias("total_ratio"),
        "mean_score",
        "stored_average",
        (F.col("mean_score") - F.col("stored_average")).alias("score_gap"),
    )
    ranks = {
        "n_reviews": "rank_by_count",
        "stored_total": "rank_by_stored_total",
        "mean_score": "rank_by_mean",
        "stored_average": "rank_by_stored_average",
    }
    return grouping.with_places(
        out, [(rank_col, [F.col(col).desc_nulls_last()], [col]) for col, rank_col in ranks.items()]
    )


STORED_VS_COMPUTED_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT hotel_name, count(*) AS n_reviews, max(total_number_of_reviews) AS stored_total,
             CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_score, CAST(avg(CAST(average_score AS DECIMAL(38,10))) AS DOUBLE) AS stored_average
      FROM clean GROUP BY hotel_name)
SELECT hotel_name, n_reviews, stored_total,
       CAST(stored_total AS DOUBLE) / n_reviews AS total_ratio,
       mean_score, stored_average, mean_score - stored_average AS score_gap,
       CAST(rank() OVER (ORDER BY n_reviews DESC NULLS LAST) AS INTEGER) AS rank_by_count,
       CAST(rank() OVER (ORDER BY stored_total DESC NULLS LAST) AS INTEGER) AS rank_by_stored_total,
       CAST(rank() OVER (ORDER BY mean_score DESC NULLS LAST) AS INTEGER) AS rank_by_mean,
       CAST(rank() OVER (ORDER BY stored_average DESC NULLS LAST) AS INTEGER) AS rank_by_stored_average
FROM g"""


# Histograms ----------------------------------------------------------------

def score_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Clean reviews counted in equal-width score bins, empty bins included."""
    return histogram.histogram(_clean(spark, data_dir), S.SCORE, bins, count_col="n_reviews")


def activity_histogram_log10(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Clean reviews counted in equal-width bins of log10 reviewer activity."""
    return histogram.histogram(_clean(spark, data_dir), S.ACTIVITY, bins, log10=True, count_col="n_reviews")


def hotel_total_histogram_log10(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Hotel names counted in log10 bins of their mean stored review total."""
    stats = _hotel_stored(_clean(spark, data_dir))
    return histogram.histogram(stats, "mean_stored_total", bins, log10=True, count_col="n_hotels")


def hotel_mean_histogram(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Hotel names counted in equal-width bins of their mean score."""
    stats = grouping.mean_count(_clean(spark, data_dir), [S.HOTEL_NAME], S.SCORE)
    return histogram.histogram(stats, "mean_score", bins, count_col="n_hotels")


def _histogram_sql(values: str, bins: int, log: bool, count_col: str) -> str:
    t = "log10(x)" if log else "x"
    edge = (lambda e: f"pow(10, {e})") if log else (lambda e: e)
    where = "x IS NOT NULL AND x > 0" if log else "x IS NOT NULL"
    return f"""WITH {CLEAN_CTE},
v0 AS ({values}),
v AS (SELECT {t} AS t FROM v0 WHERE {where}),
st AS (SELECT min(t) AS m, max(t) AS mx, (max(t) - min(t)) / {bins - 1}e0 AS w FROM v),
lay AS (SELECT m, mx, w, CASE WHEN w > 0 THEN w / 2 + floor((m - w / 2) / w) * w END AS o FROM st WHERE m IS NOT NULL),
b AS (SELECT CASE WHEN lay.w > 0 THEN greatest(ceil((t - o) / w - 1e-8), 1) ELSE 1 END AS bin FROM v, lay),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
allb AS (SELECT unnest(range(1, CAST(CASE WHEN w > 0 THEN greatest(ceil((mx - o) / w - 1e-8), 1) ELSE 1 END AS BIGINT) + 1)) AS bin, m, mx, w, o FROM lay)
SELECT CAST(allb.bin AS INTEGER) AS bin,
       CASE WHEN w > 0 THEN {edge('o + (allb.bin - 1) * w')} ELSE {edge('m')} END AS lower,
       CASE WHEN w > 0 THEN {edge('o + allb.bin * w')} ELSE {edge('mx')} END AS upper,
       coalesce(c.n, 0) AS {count_col}
FROM allb LEFT JOIN c ON c.bin = allb.bin"""


SCORE_HISTOGRAM_SQL = _histogram_sql("SELECT reviewer_score AS x FROM clean", 20, False, "n_reviews")
ACTIVITY_HISTOGRAM_LOG10_SQL = _histogram_sql(
    "SELECT CAST(total_number_of_reviews_reviewer_has_given AS DOUBLE) AS x FROM clean", 30, True, "n_reviews"
)
HOTEL_TOTAL_HISTOGRAM_LOG10_SQL = _histogram_sql(
    "SELECT avg(total_number_of_reviews) AS x FROM clean GROUP BY hotel_name", 25, True, "n_hotels"
)
HOTEL_MEAN_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS x FROM clean GROUP BY hotel_name", 25, False, "n_hotels"
)


# Other groupings -------------------------------------------------------------

def activity_level_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and review count per reviewer activity level."""
    g = grouping.mean_count(_clean(spark, data_dir), [S.ACTIVITY], S.SCORE)
    return g.select(F.col(S.ACTIVITY).alias("activity"), "mean_score", "n_reviews")


ACTIVITY_LEVEL_MEANS_SQL = f"""WITH {CLEAN_CTE}
SELECT total_number_of_reviews_reviewer_has_given AS activity, CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_score,
       count(*) AS n_reviews
FROM clean GROUP BY 1"""


def nationality_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nationalities, exactly as stored, ranked by mean review score."""
    g = grouping.mean_count(_clean(spark, data_dir), [S.NATIONALITY], S.SCORE)
    placed = grouping.with_place(g, "position", F.col("mean_score").desc_nulls_last(), F.col(S.NATIONALITY).asc_nulls_last())
    return placed.select(S.NATIONALITY, "mean_score", "n_reviews", "position")


def nationality_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nationalities, exactly as stored, ranked by number of clean reviews."""
    g = grouping.mean_count(_clean(spark, data_dir), [S.NATIONALITY], S.SCORE)
    placed = grouping.with_place(g, "position", F.col("n_reviews").desc(), F.col(S.NATIONALITY).asc_nulls_last())
    return placed.select(S.NATIONALITY, "n_reviews", "mean_score", "position")


NATIONALITY_BY_MEAN_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT reviewer_nationality, CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_score, count(*) AS n_reviews
      FROM clean GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_score DESC NULLS LAST, reviewer_nationality NULLS LAST)
       AS INTEGER) AS position FROM g"""

NATIONALITY_BY_VOLUME_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT reviewer_nationality, count(*) AS n_reviews, CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS mean_score
      FROM clean GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY n_reviews DESC, reviewer_nationality NULLS LAST)
       AS INTEGER) AS position FROM g"""


# Straight-line fits over hotels -------------------------------------------------

def straight_line_fit(points: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares ``y = intercept + slope * x`` over equally weighted points.

    One row: ``n_points, slope, intercept, r2``; the three statistics are NULL
    when ``x`` is constant or there is a single point.
    """
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    m = pts.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"),
        F.covar_samp(x, y).alias("_cxy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    usable = (F.col("n_points") > 1) & (F.col("_vx") > 0)
    slope = F.when(usable, F.try_divide(F.col("_cxy"), F.col("_vx")))
    return m.select(
        F.col("n_points").cast("long").alias("n_points"),
        slope.alias("slope"),
        F.when(usable, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(usable, F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy"))).alias("r2"),
    )


def _word_count_fit(spark: SparkSession, data_dir: str, words: str) -> DataFrame:
    per_hotel = _clean(spark, data_dir).groupBy(S.HOTEL_NAME).agg(
        F.avg(S.SCORE).alias("x"), F.avg(words).alias("y")
    )
    return straight_line_fit(per_hotel, "x", "y")


def word_count_fit_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line through hotels' mean negative word count against their mean score."""
    return _word_count_fit(spark, data_dir, S.NEGATIVE_WORDS)


def word_count_fit_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line through hotels' mean positive word count against their mean score."""
    return _word_count_fit(spark, data_dir, S.POSITIVE_WORDS)


def _word_fit_sql(words: str) -> str:
    return f"""WITH {CLEAN_CTE},
p AS (SELECT CAST(avg(CAST(reviewer_score AS DECIMAL(38,10))) AS DOUBLE) AS x, avg({words}) AS y FROM clean GROUP BY hotel_name),
m AS (SELECT count(*) AS n, var_samp(x) AS vx, var_samp(y) AS vy, covar_samp(x, y) AS cxy,
             avg(x) AS mx, avg(y) AS my FROM p WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT n AS n_points,
       CASE WHEN n > 1 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n > 1 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n > 1 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m"""


WORD_COUNT_FIT_NEGATIVE_SQL = _word_fit_sql("review_total_negative_word_counts")
WORD_COUNT_FIT_POSITIVE_SQL = _word_fit_sql("review_total_positive_word_counts")


# Profiles ------------------------------------------------------------------------

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the raw feed: position, type, row count and null count."""
    return profile.table_profile(ReviewTables.of(spark, data_dir).feed())


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, exact quartiles, mean and maximum of each numeric review column."""
    return profile.numeric_summary(_clean(spark, data_dir), S.NUMERIC_REVIEW_COLUMNS)


APPROX_SUMMARY_COLUMNS = S.NUMERIC_REVIEW_COLUMNS[:6]


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (exact count, min, mean, max) of the numeric review columns."""
    return profile.approx_numeric_summary(_clean(spark, data_dir), APPROX_SUMMARY_COLUMNS)


DISTINCT_COUNT_COLUMNS = [S.HOTEL_NAME, S.HOTEL_ADDRESS, S.NATIONALITY, S.REVIEW_DATE, S.ACTIVITY]


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hotels, addresses, nationalities, dates and activity levels, NULL counted as a value."""
    return profile.distinct_counts(_clean(spark, data_dir), DISTINCT_COUNT_COLUMNS)


NUMERIC_SUMMARY_SQL = f"WITH {CLEAN_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q3, avg({c}) AS mean, CAST(max({c}) AS DOUBLE) AS max FROM clean"""
    for c in S.NUMERIC_REVIEW_COLUMNS
)

DISTINCT_COUNTS_SQL = f"WITH {CLEAN_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM clean"
    for c in DISTINCT_COUNT_COLUMNS
)

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{S.FEED_SCHEMA[c].dataType.simpleString()}' AS data_type, "
    f"count(*) AS n_rows, count(*) - count({c}) AS n_nulls FROM hotel_reviews"
    for i, c in enumerate(S.FEED_COLUMNS)
)
