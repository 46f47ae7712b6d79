"""The prepared review tables of one data folder, built once per Spark session and state of its files.

Almost every job starts from the same three steps: collapse copies and set
invalid scores aside, enrich the clean reviews, and assign the
train/test/validation split.  :class:`ReviewTables` runs each step once per
session, data folder and state of the input files, writes its result as parquet under the checkpoint
directory, and serves later jobs from those files, which is what a data team
does with its curated tables.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators import cleaning
from revlens.operators.enrich import enrich
from revlens.operators.splits import DROPPED, TEST, TRAIN, VALIDATION, coverage_flags, holdout_split
from revlens.session import stage, work_dir
from revlens.sources import tables

COVERAGE_KEYS = {
    "missing_hotel": S.HOTEL_NAME,
    "missing_activity": S.ACTIVITY,
    "missing_nationality": S.NATIONALITY,
}

# What the prepared table is made from: everything about a review but its texts and word counts.
SOURCE_COLUMNS = [
    S.REVIEW_ID, S.HOTEL_NAME, S.HOTEL_ADDRESS, S.NATIONALITY, S.ACTIVITY, S.STORED_TOTAL, S.SCORE, S.REVIEW_DATE, S.DAYS_SINCE, S.TAGS,
    S.INGESTED_AT,
]

# Columns of the prepared modelling table.
PREPARED_COLUMNS = [
    S.REVIEW_ID,
    S.HOTEL_NAME,
    S.HOTEL_ADDRESS,
    S.NATIONALITY,
    S.ACTIVITY,
    S.STORED_TOTAL,
    S.SCORE,
    S.REVIEW_DAY,
    S.N_DAYS,
    S.REST,
    S.CONTINENT,
    S.CITY,
    S.TRIP,
    S.PARTY,
    S.INGESTED_AT,
]

# Rows are not dealt anew on the way from the feed to these tables, so a feed in a few large files would leave later jobs with a few tasks.
ROW_GROUP_BYTES = 8 << 20

_lock = threading.Lock()
_registry: dict[tuple[str, str], tuple[tuple, "ReviewTables"]] = {}


class ReviewTables:
    """Clean, quarantined, enriched and split reviews of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = work_dir(spark, "reviews")
        # Written tables, fitted models and other derived results, keyed by what made them.
        self.cache: dict[object, object] = {}
        self.lock = threading.RLock()

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "ReviewTables":
        """The tables of ``data_dir`` as its files are now; new, changed or removed files give new tables."""
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
        state = tables.input_state(spark, data_dir)
        with _lock:
            known, found = _registry.get(key, (None, None))
            if found is None or found.spark is not spark or known != state:
                found = cls(spark, data_dir)
                _registry[key] = (state, found)
            return found

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name``, written by the first caller while others wait; its files stay as they are."""
        with self.lock:
            if name not in self.cache:
                self.cache[name] = stage(build(), f"{self.root}/{name}", row_group_bytes=ROW_GROUP_BYTES)
            return self.cache[name]

    # Raw inputs -----------------------------------------------------------
    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.data_dir)

    def corrections(self) -> DataFrame:
        return tables.read_corrections(self.spark, self.data_dir)

    def patterns(self) -> DataFrame:
        return tables.read_continent_patterns(self.spark, self.data_dir)

    def overrides(self) -> DataFrame:
        return tables.read_continent_overrides(self.spark, self.data_dir)

    def gazetteer(self) -> DataFrame:
        return tables.read_city_gazetteer(self.spark, self.data_dir)

    # Curated tables -------------------------------------------------------
    @property
    def checked(self) -> DataFrame:
        """Deduplicated feed with its ``review_status`` column.

        The table is not partitioned by status: invalid rows are a tiny share,
        so pruning would save almost nothing, while a partitioned write sorts
        every task's rows by the partition column.
        """
        return self.once("checked", lambda: cleaning.check_reviews(self.feed()))

    @property
    def clean(self) -> DataFrame:
        """One row per valid review, every source column unchanged."""
        return cleaning.clean_rows(self.checked)

    @property
    def quarantine(self) -> DataFrame:
        return cleaning.quarantine_rows(self.checked)

    @property
    def prepared(self) -> DataFrame:
        """Enriched clean reviews with their split and coverage flags.

        ``drawn_split`` is the split as sampled; ``split`` turns holdout rows
        whose hotel, activity level or nationality is unseen in train into
        ``dropped``.  The table is made without the review texts, so jobs that need only
        this table neither read nor write them.
        """
        return self.once("prepared", self._prepare)

    def _prepare(self) -> DataFrame:
        clean = self.once("clean_without_texts", lambda: cleaning.clean_rows(cleaning.check_reviews(self.feed().select(*SOURCE_COLUMNS))))
        drawn = clean.withColumn("drawn_split", holdout_split(clean))
        enriched = enrich(drawn, self.patterns(), self.overrides(), self.gazetteer())
        seen = drawn.select("drawn_split", *COVERAGE_KEYS.values())
        flagged = coverage_flags(enriched, COVERAGE_KEYS, seen_rows=seen)
        any_missing = F.col("missing_hotel") | F.col("missing_activity") | F.col("missing_nationality")
        split = F.when(F.col("drawn_split") == TRAIN, F.lit(TRAIN)).when(any_missing, F.lit(DROPPED)).otherwise(F.col("drawn_split"))
        return flagged.select(*PREPARED_COLUMNS, "drawn_split", *COVERAGE_KEYS.keys(), split.alias("split"))

    def split_rows(self, *splits: str) -> DataFrame:
        return self.prepared.where(F.col("split").isin(*splits))

    @property
    def train(self) -> DataFrame:
        return self.split_rows(TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.split_rows(TEST)

    @property
    def validation(self) -> DataFrame:
        return self.split_rows(VALIDATION)


def kept(build: Callable) -> Callable:
    """Keep what ``build(rt, ...)`` returns with the tables ``rt``: the first caller builds it while others wait."""

    @wraps(build)
    def result(rt: ReviewTables, *args):
        key = (build.__module__, build.__qualname__, args)
        with rt.lock:
            if key not in rt.cache:
                rt.cache[key] = build(rt, *args)
            return rt.cache[key]

    return result


__all__ = ["kept", "ReviewTables", "TRAIN", "TEST", "VALIDATION", "DROPPED"]
