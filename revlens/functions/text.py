"""Parsing of the feed's free-text fields into typed values.

All parsers return NULL for text they do not recognise instead of raising, which
matters because ANSI mode makes Spark's plain casts and ``to_date`` raise on bad
input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# A run of non-space characters, white space, then the rest of the text.
COUNT_WORD_PATTERN = r"(?s)^(\S+)\s+(.*)$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_mdy_date(col: Column | str) -> Column:
    """Month/day/year text to a date; impossible dates and other forms give NULL."""
    text = strip_space(F.col(col) if isinstance(col, str) else col)
    return F.when(text.rlike(MDY_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def parse_count_word(col: Column | str) -> tuple[Column, Column]:
    """Split text such as ``'3 days'`` into ``(3, 'days')``.

    The text must start with a run of non-space characters followed by white
    space.  The count is that run as an integer when it is all ASCII digits (and
    fits), else NULL; the word is everything after the white space, unchanged.
    Text without that shape gives NULL for both.
    """
    c = F.col(col) if isinstance(col, str) else col
    matched = c.rlike(COUNT_WORD_PATTERN)
    run = F.regexp_extract(c, COUNT_WORD_PATTERN, 1)
    rest = F.regexp_extract(c, COUNT_WORD_PATTERN, 2)
    count = F.when(matched & run.rlike(r"^[0-9]+$"), run.try_cast("int"))
    return count, F.when(matched, rest)


def split_words(col: Column | str) -> Column:
    """Split text at every single space character; empty words are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, " ", -1)


def first_item(col: Column | str, items: list[str]) -> Column:
    """The first of ``items`` that stands in single quotes in the text, spaces around it aside; NULL if none does."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, f"' *({'|'.join(items)}) *'", 1), F.lit(""))
