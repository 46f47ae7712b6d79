"""Readers for the review feed and its lookup tables."""

from revlens.sources.tables import (
    read_city_gazetteer,
    read_continent_overrides,
    read_continent_patterns,
    read_corrections,
    read_feed,
    read_table,
)
from revlens.sources.delimited import load_delimited, read_delimited, write_delimited

__all__ = [
    "load_delimited",
    "read_city_gazetteer",
    "read_continent_overrides",
    "read_continent_patterns",
    "read_corrections",
    "read_delimited",
    "read_feed",
    "read_table",
    "write_delimited",
]
