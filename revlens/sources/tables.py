"""Parquet tables of a data folder, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with ``schema`` declared when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """What tells one state of the input tables from another: the number of their files, and a hash of paths, sizes and times."""
    names = "hotel_reviews,review_corrections,country_continents,continent_overrides,city_gazetteer"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{data_dir.rstrip('/')}/{{{names}}}.parquet")
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review feed ``hotel_reviews``, repeated rows included."""
    return read_table(spark, data_dir, "hotel_reviews", S.FEED_SCHEMA)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_corrections", S.CORRECTIONS_SCHEMA)


def read_continent_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_continents", S.CONTINENT_PATTERNS_SCHEMA)


def read_continent_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "continent_overrides", S.CONTINENT_OVERRIDES_SCHEMA)


def read_city_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_gazetteer", S.GAZETTEER_SCHEMA)
