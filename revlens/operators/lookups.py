"""Lookups of free text against lookup tables.

Both lookups run on the *distinct* values of the looked-up column, which are few
(countries, hotel addresses) however many reviews there are, and the result is
joined back to the reviews by equality (see :mod:`revlens.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import split_words
from revlens.operators.joins import small_side


def pattern_lookup(
    values: DataFrame,
    value_col: str,
    patterns: DataFrame,
    pattern_col: str = "pattern",
    label_col: str = "label",
    out_col: str = "label",
) -> DataFrame:
    """Label each distinct value by the one regular expression it contains.

    A pattern matches when it is found anywhere in the value, ignoring case
    (Unicode letters included).  A value matched by exactly one pattern takes
    that pattern's label; no match, or several matches (even with equal
    labels), gives NULL.  Returns ``(value_col, out_col)`` per distinct value.
    """
    distinct = values.select(value_col).distinct()
    rx = patterns.select(
        F.concat(F.lit("(?iu)"), F.col(pattern_col)).alias("_rx"),
        F.col(label_col).alias("_label"),
    )
    matches = distinct.join(rx, F.expr(f"regexp_like(`{value_col}`, _rx)"), "inner")
    labelled = matches.groupBy(value_col).agg(
        F.count(F.lit(1)).alias("_n"), F.first("_label").alias("_label")
    )
    return distinct.join(labelled, value_col, "left").select(
        value_col, F.when(F.col("_n") == 1, F.col("_label")).alias(out_col)
    )


def exact_override(
    labelled: DataFrame,
    value_col: str,
    label_col: str,
    overrides: DataFrame,
    name_col: str = "name",
    override_col: str = "label",
) -> DataFrame:
    """Replace the label where the override table names the value exactly."""
    ov = overrides.select(
        F.col(name_col).alias(value_col), F.col(override_col).alias("_override")
    ).dropDuplicates([value_col])
    return labelled.join(ov, value_col, "left").select(
        *[c for c in labelled.columns if c != label_col],
        F.coalesce(F.col("_override"), F.col(label_col)).alias(label_col),
    )


def last_word_match(
    values: DataFrame, value_col: str, vocabulary: DataFrame, word_col: str, out_col: str
) -> DataFrame:
    """The last word of each distinct value that is in the vocabulary.

    Values are split at every single space; matching is exact and
    case-sensitive, so a two-word name never matches and empty words are
    skipped.  No matching word gives NULL.  Returns ``(value_col, out_col)``.
    """
    distinct = values.select(value_col).distinct()
    words = distinct.select(
        value_col, F.posexplode(split_words(F.col(value_col))).alias("_pos", "_word")
    ).where(F.col("_word") != "")
    vocab = vocabulary.select(F.col(word_col).alias("_word")).distinct()
    hits = words.join(small_side(vocab, materialize=False), "_word", "inner")
    last = hits.groupBy(value_col).agg(F.max_by("_word", "_pos").alias(out_col))
    return distinct.join(last, value_col, "left")
