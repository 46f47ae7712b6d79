"""Secrets in texts: known patterns, and strings that look random to a battery of tests.

A candidate is an unbroken run of letters, digits and the signs of base64.  Its characters
tell its encoding: hexadecimal, letters of one case, letters of both cases or with signs, or any of these
with digits.  Three tests then ask whether ordinary writing in that encoding could look like it:

* chi-squared uniformity of the alphabet, as the share of equal pairs of characters;
* runs of the same kind of character (lower case, upper case, digit, sign); without digits, runs of vowels
  and of consonants, which are short in words;
* the serial correlation of neighbouring character codes, which tells nothing about letters alone.

Their combined tail probability is judged among all candidates of the same encoding and about the same length
by the Benjamini-Hochberg rule, so a short string needs as good a case among its like
as a long one.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.session import stage, work_dir
from revlens.sources.tables import read_table

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

# Sums of the squares and cubes of letter frequencies in running text: all letters, and a to f alone.
LETTER_SUMS = {"letters": (0.0655, 0.0055), "hex": (0.261, 0.085)}
# Share of neighbours of different kinds, and correlation of neighbouring codes, in names and identifiers.
KIND_CHANGES, CODE_CORRELATION = 0.15, 0.35
# Share of neighbours in words of which one is a vowel and the other is not.
VOWEL_CHANGES = 0.62
ONE_CASE = "^([A-Z]?[a-z]+|[A-Z]+)$"
BAND = 8


def _spans(text: Column, pattern: str, value_group: int = 0) -> Column:
    """``array<struct<start, stop, found, value>>`` of the matches from left to right, in code points."""
    quoted = F.lit(pattern)
    found = F.regexp_extract_all(text, quoted, F.lit(0))
    value = F.regexp_extract_all(text, quoted, F.lit(value_group))
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    none = F.from_json(F.lit('{"at":0,"spans":[]}'), "at int, spans array<struct<start:int,stop:int,found:string,value:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        stop = start + F.length(x["found"])
        span = F.struct(start.alias("start"), stop.alias("stop"), x["found"].alias("found"), x["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    matches = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("found"), value.alias("value")), lambda x: x["found"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(matches, none, step, lambda s: s["spans"])).otherwise(none["spans"])


def _named(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["stop"].alias("stop")))


def _written(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def _band(token: Column) -> Column:
    """A number for the encoding and the rough length of a candidate."""
    encoding = F.when(token.rlike("[0-9]"), 0).when(token.rlike(ONE_CASE), 1).otherwise(2)
    return (encoding * 100 + F.least(F.lit(8), F.floor(F.length(token) / BAND))).cast("int")


def _evidence(token: Column) -> Column:
    """Minus the log of a bound on the probability that ordinary writing looks as random as ``token``."""
    size = F.length(token).cast("double")
    chars = F.split(token, "")
    chars = F.filter(chars, lambda c: c != "")
    is_hex = token.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    squares = F.when(is_hex, LETTER_SUMS["hex"][0]).otherwise(LETTER_SUMS["letters"][0])
    cubes = F.when(is_hex, LETTER_SUMS["hex"][1]).otherwise(LETTER_SUMS["letters"][1])
    pairs = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total + F.pow(size - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    equal = (pairs - size) / (size * (size - 1))
    uniform = (squares - equal) / F.sqrt(4 * (cubes - squares * squares) / size + 2 * (squares - squares * squares) / (size * (size - 1)))
    kinds = F.translate(token, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-", "a" * 26 + "A" * 26 + "0" * 10 + "-" * 5)
    changes = F.length(F.regexp_replace(kinds, r"(.)\1*", "x")) - 1
    runs = (changes - KIND_CHANGES * (size - 1)) / F.sqrt(KIND_CHANGES * (1 - KIND_CHANGES) * (size - 1))
    sounds = F.translate(F.lower(token), "aeiouybcdfghjklmnpqrstvwxz+/_=-", "a" * 6 + "b" * 20)
    pairs_of_sounds = F.greatest(F.length(sounds) - 1, F.lit(1))
    spoken = (VOWEL_CHANGES * pairs_of_sounds - F.length(F.regexp_replace(sounds, r"(.)\1*", "x")) + 1) / F.sqrt(VOWEL_CHANGES * (1 - VOWEL_CHANGES) * pairs_of_sounds)
    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
    mean = total(codes) / size
    spread = total(F.transform(codes, lambda x: x * x)) / size - mean * mean
    ahead = total(F.zip_with(F.slice(codes, 1, F.length(token) - 1), F.slice(codes, 2, F.length(token) - 1), lambda a, b: a * b)) / (size - 1) - mean * mean
    serial = F.when(spread > 0, (CODE_CORRELATION - ahead / spread) * F.sqrt(size)).otherwise(-size)
    together = F.when(token.rlike("[0-9]"), (uniform + runs + serial) / F.sqrt(F.lit(3.0))).otherwise((uniform + spoken) / F.sqrt(F.lit(2.0)))
    return F.when(together > 0, together * together / 2).otherwise(0.0)


def _least_evidence(scored: DataFrame, false_share: float) -> dict[int, float]:
    """For each band of lengths the evidence from which on at most ``false_share`` of the candidates found are ordinary writing."""
    bins = scored.groupBy("band", F.floor(F.least("evidence", F.lit(200.0)) * 4).alias("bin")).count()
    above = Window.partitionBy("band").orderBy(F.desc("bin"))
    bins = bins.withColumn("found", F.sum("count").over(above)).withColumn("all", F.sum("count").over(Window.partitionBy("band")))
    good = bins.where(F.exp(-F.col("bin") / 4) * F.col("all") <= false_share * F.col("found"))
    return {r["band"]: r["least"] for r in good.groupBy("band").agg((F.min("bin") / 4).alias("least")).collect()}


def scan_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base, spans)`` per row of ``docs(doc_id, text)``.

    ``base`` lists the finds of the known patterns as ``kind:start:end`` in code points, and ``spans``
    also those of the test battery (kind ``random``) that touch none of them.  A null or empty text has
    none.  Every row is judged, repeated ones too; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(
        "doc_id",
        F.filter(_spans(text, ASSIGNED, 2), lambda x: F.length(x["value"]) >= 8).alias("assign"),
        _spans(text, ACCESS_KEY).alias("access"),
        _spans(text, HEXADECIMAL).alias("hex"),
        _spans(text, CANDIDATE).alias("candidates"),
    )
    found = found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.concat(_named(F.col("assign"), 0, "assign"), _named(F.col("access"), 1, "access"), _named(F.col("hex"), 2, "hex")).alias("known"),
        F.transform(
            "candidates",
            lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop"), _band(x["found"]).alias("band"), _evidence(x["found"]).alias("evidence")),
        ).alias("candidates"),
    )
    found = stage(found, work_dir(spark, "secrets"))
    least = _least_evidence(found.select(F.explode("candidates").alias("x")).select("x.band", "x.evidence"), false_share)
    random = F.filter(
        "candidates",
        lambda x: _any_band(x, least) & ~F.exists("known", lambda k: (k["start"] < x["stop"]) & (x["start"] < k["stop"])),
    )
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", _written(F.col("known")).alias("base"),
        _written(F.concat("known", _named(random, 3, "random"))).alias("spans"),
    )


def _any_band(x: Column, least: dict[int, float]) -> Column:
    result = F.lit(False)
    for band, bound in sorted(least.items()):
        result = result | ((x["band"] == band) & (x["evidence"] >= bound))
    return result


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's secrets: counts by known pattern, a hash of their places, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.encode("base", "UTF-8"), 256).alias("base_sha256"), "spans")
