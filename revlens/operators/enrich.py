"""Enrichment of clean reviews with parsed and looked-up columns.

Each derived value depends only on its source text, so the two lookups run on
distinct texts and are joined back by equality, as size-checked broadcasts: the
review rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.functions.text import first_item, parse_count_word, parse_mdy_date
from revlens.operators.joins import attach
from revlens.operators.lookups import exact_override, last_word_match, pattern_lookup


def nationality_continents(
    reviews: DataFrame, patterns: DataFrame, overrides: DataFrame
) -> DataFrame:
    """``(reviewer_nationality, reviewer_continent)`` per distinct nationality."""
    looked_up = pattern_lookup(
        reviews, S.NATIONALITY, patterns, "pattern", "continent", S.CONTINENT
    )
    return exact_override(looked_up, S.NATIONALITY, S.CONTINENT, overrides, "name", "continent")


def address_cities(reviews: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``(hotel_address, hotel_city)`` per distinct address."""
    return last_word_match(reviews, S.HOTEL_ADDRESS, gazetteer, "name", S.CITY)


def date_and_days(reviews: DataFrame) -> DataFrame:
    """``reviews`` with ``review_date_correct``, ``n_days`` and ``rest`` added."""
    n_days, rest = parse_count_word(F.col(S.DAYS_SINCE))
    return reviews.withColumns(
        {S.REVIEW_DAY: parse_mdy_date(F.col(S.REVIEW_DATE)), S.N_DAYS: n_days, S.REST: rest}
    )


# What the tags say about a stay.
TRIPS = ["Leisure trip", "Business trip"]
PARTIES = [
    "Solo traveler", "Couple", "Group", "Travelers with friends", "Family with young children",
    "Family with older children",
]


def trip_and_party(reviews: DataFrame) -> DataFrame:
    """``reviews`` with ``trip`` and ``party``, each the first fitting item of the tags; NULL if none fits."""
    return reviews.withColumns({S.TRIP: first_item(S.TAGS, TRIPS), S.PARTY: first_item(S.TAGS, PARTIES)})


def enrich(
    reviews: DataFrame, patterns: DataFrame, overrides: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """``reviews`` with date, day count, trip, party, continent and city; one row out per row in."""
    continents = nationality_continents(reviews, patterns, overrides)
    cities = address_cities(reviews, gazetteer)
    out = trip_and_party(date_and_days(reviews))
    out = attach(out, continents, S.NATIONALITY)
    out = attach(out, cities, S.HOTEL_ADDRESS)
    return out
