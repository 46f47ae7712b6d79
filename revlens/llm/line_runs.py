"""Lines that repeat across documents, found with levelled sorted runs of line hashes.

Documents come in batches of ascending ``doc_id``.  A batch's distinct lines are
merge-joined with the runs of earlier batches: what a run holds was seen before, the
rest becomes a new run, sorted by hash.  Once a level has ``fanout`` runs they are
merged into one of the next level, so a batch meets few runs.  All of it is
DataFrame work; document texts never pass through the runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import stage, work_dir
from revlens.sources.tables import read_table

_BLANK = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["hash_a", "hash_b"]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z as a-z and every other character as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def _lines(docs: DataFrame, min_length: int) -> DataFrame:
    """``(doc_id, text_key, place, hash_a, hash_b)`` for each line that is long enough to count; the hashes have 128 bits together."""
    lines = docs.where("doc_id is not null").select("doc_id", "text_key", F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("place", "line"))
    lines = lines.select("doc_id", "text_key", "place", F.btrim("line", F.lit(_BLANK)).alias("line")).where(F.length("line") >= min_length)
    return lines.select("doc_id", "text_key", "place", F.xxhash64("line").alias("hash_a"), F.xxhash64(F.lit(1), "line").alias("hash_b"))


class LineRuns:
    """The line hashes seen so far, as levels of sorted runs in one folder."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3, min_length: int = 10):
        self.spark, self.folder, self.fanout, self.min_length = spark, folder, fanout, min_length
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _path(self, kind: str) -> str:
        self.written += 1
        return f"{self.folder}/{kind}-{self.written}"

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fanout:
                continue
            if level + 1 == len(self.levels):
                self.levels.append([])
            merged = self.spark.read.parquet(*runs).where("not seen").repartition(*_KEY).sortWithinPartitions(*_KEY)
            path = self._path("run")
            stage(merged, path)
            self.levels[level + 1].append(path)
            self.levels[level] = []

    def add(self, docs: DataFrame) -> DataFrame:
        """Take in ``docs(doc_id, text_key, text)``, whose ids are above those of earlier batches.

        Returns ``(doc_id, text_key, dropped)``, the places of the lines that an earlier
        document holds, for the documents that have any.
        """
        lines = _lines(docs, self.min_length)
        keys = lines.groupBy(*_KEY).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        runs = [path for level in self.levels for path in level]
        if runs:
            known = self.spark.read.parquet(*runs).where("not seen").select(*_KEY, F.lit(True).alias("known"))
            keys = keys.join(known, _KEY, "left").withColumn("seen", F.coalesce("known", F.lit(False))).drop("known")
        else:
            keys = keys.withColumn("seen", F.lit(False))
        path = self._path("run")
        keys = stage(keys.sortWithinPartitions(*_KEY), path)
        self.levels[0].append(path)
        self._compact()
        repeated = keys.where("seen or first_id < last_id").select(*_KEY, "first_id", "seen")
        gone = lines.join(repeated, _KEY).where("seen or doc_id > first_id")
        gone = gone.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("place")).alias("dropped"))
        return stage(gone, self._path("dropped"))


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the ascending places ``dropped``, in time linear in its lines."""
    lines = F.split(text, "\n")
    parts = F.array(F.struct(lines.alias("lines"), F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines))).alias("cuts")))

    def between(part: Column) -> Column:
        def piece(k: Column) -> Column:
            before, after = F.get(part["cuts"], k), F.get(part["cuts"], k + 1)
            return F.slice(part["lines"], before + 2, after - before - 1)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(part["cuts"]) - 2), piece)), "\n")

    return F.get(F.transform(parts, between), F.lit(0))


def drop_repeated_lines(docs: DataFrame, batches: int = 4, min_length: int = 10) -> DataFrame:
    """``docs`` with ``text`` cut down and ``n_lines`` and ``n_dropped`` added.

    A line's key is the line without white space at its ends and with A-Z as a-z.  Of a key
    with at least ``min_length`` characters that several documents hold, only the document with
    the smallest ``doc_id`` keeps its lines.  A null text counts as one empty line and becomes the
    empty text.  A row without ``doc_id`` keeps its lines and claims none; rows with the same
    ``doc_id`` are one document.  Further columns stay as they are; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    shares = [k / batches for k in range(1, batches)]
    bounds = sorted(set(texts.agg(F.percentile_approx("doc_id", shares)).first()[0] or [])) if shares else []
    runs = LineRuns(spark, work_dir(spark, "line-runs"), min_length=min_length)
    found = None
    for low, high in zip([None, *bounds], [*bounds, None]):
        batch = texts
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        gone = runs.add(batch)
        found = gone if found is None else found.unionByName(gone)
    found = found.toDF("line_doc_id", "line_text_key", "line_places")
    same = (F.col("doc_id").cast("long") == F.col("line_doc_id")) & (F.xxhash64("text") == F.col("line_text_key"))
    joined = docs.join(found, same, "left")
    return joined.select(
        *[F.when(F.col("line_places").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("line_places"))).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("line_places"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_dedup_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of lines, how many repeat an earlier document's, and the hash of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
