"""Declared schemas of the review feed and its lookup tables, and column names."""

from pyspark.sql import types as T

REVIEW_ID = "review_id"
HOTEL_ADDRESS = "hotel_address"
HOTEL_NAME = "hotel_name"
REVIEW_DATE = "review_date"
NATIONALITY = "reviewer_nationality"
ACTIVITY = "total_number_of_reviews_reviewer_has_given"
STORED_TOTAL = "total_number_of_reviews"
STORED_AVERAGE = "average_score"
SCORE = "reviewer_score"
DAYS_SINCE = "days_since_review"
TAGS = "tags"
NEGATIVE_REVIEW = "negative_review"
INGESTED_AT = "ingested_at"
NEGATIVE_WORDS = "review_total_negative_word_counts"
POSITIVE_WORDS = "review_total_positive_word_counts"

# Derived columns added by enrichment.
REVIEW_DAY = "review_date_correct"
N_DAYS = "n_days"
REST = "rest"
CONTINENT = "reviewer_continent"
CITY = "hotel_city"
TRIP = "trip"
PARTY = "party"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("hotel_address", T.StringType()),
        T.StructField("additional_number_of_scoring", T.IntegerType()),
        T.StructField("review_date", T.StringType()),
        T.StructField("average_score", T.DoubleType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("reviewer_nationality", T.StringType()),
        T.StructField("negative_review", T.StringType()),
        T.StructField("review_total_negative_word_counts", T.IntegerType()),
        T.StructField("total_number_of_reviews", T.IntegerType()),
        T.StructField("positive_review", T.StringType()),
        T.StructField("review_total_positive_word_counts", T.IntegerType()),
        T.StructField("total_number_of_reviews_reviewer_has_given", T.IntegerType()),
        T.StructField("reviewer_score", T.DoubleType()),
        T.StructField("tags", T.StringType()),
        T.StructField("days_since_review", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Columns that describe a review's content: everything but its id and arrival time.
CONTENT_COLUMNS = [c for c in FEED_COLUMNS if c not in (REVIEW_ID, INGESTED_AT)]

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("review_id", T.LongType()),
        T.StructField("corrected_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("reviewer_score", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)

CONTINENT_PATTERNS_SCHEMA = T.StructType(
    [T.StructField("pattern", T.StringType()), T.StructField("continent", T.StringType())]
)

CONTINENT_OVERRIDES_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("continent", T.StringType())]
)

GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("population", T.LongType()),
    ]
)

NUMERIC_REVIEW_COLUMNS = [
    "reviewer_score",
    "average_score",
    "total_number_of_reviews",
    "total_number_of_reviews_reviewer_has_given",
    "review_total_negative_word_counts",
    "review_total_positive_word_counts",
    "additional_number_of_scoring",
    "lat",
    "lng",
]
