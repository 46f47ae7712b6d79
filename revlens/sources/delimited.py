"""Delimited text: the review feed as semicolon-separated lines with a header.

Text fields keep their padding (the feed's nationalities carry a space on each
side), so white-space trimming is turned off in both directions; Spark's CSV
writer trims by default.  ``NA`` stands for a missing value, also where it was a
text, and timestamps are ISO-8601 in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.session import stage

BAD_LINE = "_bad_line"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "NA",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write ``df`` as delimited UTF-8 text with a header (replacing ``path``)."""
    (
        df.write.mode("overwrite")
        .options(**_COMMON_OPTIONS)
        .option("sep", sep)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ";"
) -> tuple[DataFrame, DataFrame]:
    """Read delimited text against a declared schema.

    Returns ``(rows, bad_lines)``: the lines that fit the schema as typed rows,
    and the raw text of every line that does not (wrong field count, a value
    that does not parse as its column's type, or a quote left open), so that
    nothing is dropped silently.  The text is read line by line, so files split
    across tasks; a row whose text holds a line break is therefore reported, all
    its lines, and never returned in part.  Each file's header line is skipped.
    """
    with_bad = T.StructType(schema.fields + [T.StructField(BAD_LINE, T.StringType())])
    header = sep.join(schema.fieldNames())
    options = {
        **_COMMON_OPTIONS,
        "sep": sep,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": BAD_LINE,
    }
    options.pop("header")
    lines = spark.read.text(path).where((F.col("value") != header) & (F.col("value") != ""))
    parsed = lines.select(
        F.col("value").alias("line"), F.from_csv(F.col("value"), with_bad.simpleString(), options).alias("_r")
    )
    quotes = F.length("line") - F.length(F.replace("line", F.lit(_COMMON_OPTIONS["quote"]), F.lit("")))
    fits = F.col(f"_r.{BAD_LINE}").isNull() & (quotes % 2 == 0)
    rows = parsed.where(fits).select(
        *[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields]
    )
    bad = parsed.where(~fits).select("line")
    return rows, bad


def load_delimited(
    spark: SparkSession, path: str, schema: T.StructType, bad_path: str, sep: str = ";"
) -> DataFrame:
    """The rows of delimited text that fit the schema; the other lines are written to the table ``bad_path``."""
    rows, bad = read_delimited(spark, path, schema, sep)
    stage(bad, bad_path)
    return rows
