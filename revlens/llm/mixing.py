"""Documents sampled so that sources, languages and topics get target shares of the words.

The words are counted by source, language and topic.  Iterative proportional fitting then rakes these counts to the three
sets of target shares in turn until all hold, never above the words there are.  A cell's fitted words over its own are the
probability with which each of its documents stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.hashed_text import mix, slices, word_hashes
from revlens.session import stage, work_dir
from revlens.sources.tables import read_table

SIDES = ["source", "lang", "topic"]
TOPICS = 8
TURNS = 20
LOCAL_CELLS = 200_000
"""Up to so many cells are raked in memory, more as a table."""
_WIDTH = 256
_UNIT = 1 << 30
"""Vectors are summed as multiples of 1 / _UNIT, so the order of the sums doesn't matter."""


def _counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(number of words, hashed word counts) of the texts, slice by slice."""
    for _, data, bounds in slices(column):
        words, _, before = word_hashes(data, bounds, signs=False)
        cell = (words >> np.uint64(56)).astype(np.int64)
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(before))
        yield np.diff(before), np.bincount(rows * _WIDTH + cell, minlength=(len(bounds) - 1) * _WIDTH).reshape(-1, _WIDTH)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _summed(profiles: DataFrame, sums: Callable[[np.ndarray], np.ndarray], topics: int) -> np.ndarray:
    """``sums`` of the word counts, ``topics`` x _WIDTH whole numbers, added up over all profiles."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((topics, _WIDTH), np.int64)
        for batch in batches:
            total += sums(np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint32).reshape(-1, _WIDTH))
        place = np.flatnonzero(total)
        yield pa.record_batch([pa.array(place, pa.int64()), pa.array(total.ravel()[place], pa.int64())], ["place", "total"])

    result = np.zeros(topics * _WIDTH, np.int64)
    for row in profiles.select("words").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        result[row["place"]] = row["total"]
    return result.reshape(topics, _WIDTH)


def fit_topics(docs: DataFrame, topics: int = TOPICS) -> tuple[np.ndarray, np.ndarray]:
    """(weights of the word cells, topic centres) from all documents, by spherical k-means from a fixed start."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [c.tobytes() for sizes, counts in _counts(batch["text"]) for c in counts[sizes > 0].astype(np.uint32)]
            yield pa.record_batch([pa.array(rows, pa.binary())], ["words"])

    texts = docs.select(F.col("text").cast("string").alias("text")).where("length(text) > 0")
    profiles = texts.mapInArrow(profile, "words binary").withColumn("hash", F.xxhash64("words"))
    profiles = stage(profiles, work_dir(docs.sparkSession, "topics"))
    size = profiles.count()
    weights = np.log((size + 1) / (_summed(profiles, lambda x: (x > 0).sum(axis=0)[None], 1)[0] + 1)) + 0.1
    first = [r["hash"] for r in profiles.select("hash").distinct().orderBy("hash").limit(topics).collect()]
    start = profiles.where(F.col("hash").isin(first)).groupBy("hash").agg(F.min("words").alias("words")).orderBy("hash").collect()
    centres = _vectors(np.array([np.frombuffer(r["words"], np.uint32) for r in start]).reshape(-1, _WIDTH), weights)
    for _ in range(TURNS if len(centres) else 0):

        def members(counts: np.ndarray, centres: np.ndarray = centres) -> np.ndarray:
            vectors = _vectors(counts, weights)
            nearest = (vectors @ centres.T).argmax(axis=1)
            vectors = np.rint(vectors * _UNIT).astype(np.int64)
            return np.array([vectors[nearest == k].sum(axis=0) for k in range(len(centres))])

        sums = _summed(profiles, members, len(centres)).astype(float)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        moved = np.where(length > 0, sums / np.maximum(length, 1), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return weights, centres


def with_topics(docs: DataFrame, weights: np.ndarray, centres: np.ndarray) -> DataFrame:
    """``docs`` with ``topic`` (``t0`` and so on; ``none`` without words) and ``n_words``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics, sizes = [], []
            for own, counts in _counts(batch["text"]):
                nearest = (_vectors(counts, weights) @ centres.T).argmax(axis=1) if len(centres) else own
                topics += [f"t{k}" if size and len(centres) else "none" for k, size in zip(nearest.tolist(), own.tolist())]
                sizes += own.tolist()
            yield pa.record_batch([*batch.columns, pa.array(topics, pa.string()), pa.array(sizes, pa.int64())], [*batch.schema.names, "topic", "n_words"])

    docs = docs.drop("topic", "n_words").withColumn("text", F.col("text").cast("string"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(assign, f"{fields}, topic string, n_words long")


def rake(words: np.ndarray, sides: list[np.ndarray], targets: list[np.ndarray], total: float, turns: int = 500) -> np.ndarray:
    """Words per cell whose sums over each side come to ``total`` times its target shares, none above ``words``.

    Where the limits allow no exact answer, the last turn's is returned, the nearest that the limits let through.
    """
    fitted = words * (total / max(words.sum(), 1e-300))
    for _ in range(turns):
        before = fitted
        for side, target in zip(sides, targets):
            sums = np.bincount(side, fitted, len(target))
            fitted = np.minimum(fitted * np.divide(total * target, sums, out=np.ones(len(target)), where=sums > 0)[side], words)
        if np.abs(fitted - before).max(initial=0) <= 1e-9 * total:
            break
    return fitted


def _with_shares(cells: DataFrame, side: str, given: dict[str, float] | None, evenness: float) -> DataFrame:
    """``cells`` with the target share of their value of ``side``, as ``share of`` it."""
    sums = cells.groupBy(F.col(side).alias("value")).agg(F.sum("words").alias("own"))
    if given:
        fixed = F.coalesce(*[F.when(F.col("value") == k, F.lit(float(v))) for k, v in given.items()])
        sums = sums.withColumn("fixed", fixed)
        listed, free = sums.agg(F.coalesce(F.sum("fixed"), F.lit(0.0)), F.coalesce(F.sum(F.when(F.col("fixed").isNull(), F.col("own"))), F.lit(0.0))).first()
        share = F.coalesce("fixed", F.col("own") * (max(0.0, 1 - listed) / max(free, 1e-300)))
    else:
        share = F.pow("own", F.lit(1 - evenness))
    total = sums.agg(F.sum(share)).first()[0] or 1.0
    sums = sums.select("value", (share / total).alias(f"share of {side}"))
    return cells.join(sums, F.col(side).eqNullSafe(F.col("value"))).drop("value")


def _raked_locally(cells: DataFrame, total: float) -> DataFrame:
    """``cells`` with their ``fitted`` words, by way of memory."""
    rows = cells.orderBy(*SIDES).collect()
    sides, shares = [], []
    for side in SIDES:
        place = {value: k for k, value in enumerate(dict.fromkeys(r[side] for r in rows))}
        sides.append(np.array([place[r[side]] for r in rows], np.int64))
        shares.append(np.zeros(len(place)))
        shares[-1][sides[-1]] = [r[f"share of {side}"] for r in rows]
    fitted = rake(np.array([r["words"] for r in rows], float), sides, shares, total)
    kind = cells.select(*SIDES, "words", F.col("words").alias("fitted")).schema
    return cells.sparkSession.createDataFrame([(*(r[s] for s in SIDES), r["words"], f) for r, f in zip(rows, fitted.tolist())], kind)


def rake_table(cells: DataFrame, total: float, words: float, turns: int = 500) -> DataFrame:
    """``cells`` with their ``fitted`` words as ``rake`` finds them, without a bound on the number of cells.

    Each turn's table is written over the one before the last.
    """
    folder = work_dir(cells.sparkSession, "raking")
    cells = stage(cells.withColumn("fitted", F.col("words") * (total / words)), f"{folder}/start")
    for turn in range(turns):
        cells = cells.withColumn("before", F.col("fitted"))
        for side in SIDES:
            sums = cells.groupBy(F.col(side).alias("value")).agg(F.sum("fitted").alias("sum"))
            raised = F.when(F.col("sum") > 0, F.col("fitted") * (total * F.col(f"share of {side}") / F.col("sum"))).otherwise(F.col("fitted"))
            cells = cells.join(sums, F.col(side).eqNullSafe(F.col("value"))).withColumn("fitted", F.least(raised, "words")).drop("value", "sum")
        cells = stage(cells, f"{folder}/{turn % 2}")
        if cells.agg(F.max(F.abs(F.col("fitted") - F.col("before")))).first()[0] <= 1e-9 * total:
            break
    return cells


def mix_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = 0.75, evenness: float = 0.2, seed: int = 1) -> DataFrame:
    """The sampled rows of ``docs(doc_id, text, source, lang)`` with ``topic``, ``n_words`` and ``kept_with``, their probability.

    ``targets`` gives shares for values of ``source``, ``lang`` and ``topic``; a side without targets gets its own shares to the power
    1 - ``evenness``, so large ones shrink.  Values that a given target doesn't list keep their share of the rest.  About ``keep`` of all
    words stay.  A null source, language or text is a value of its own; a document without words always stays.  Rows that repeat
    another's ``doc_id`` and text share its fate, other columns stay as they are, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    marked = with_topics(docs, *fit_topics(docs))
    cells = marked.groupBy(*SIDES).agg(F.sum("n_words").cast("double").alias("words")).where("words > 0")
    cells = stage(cells, work_dir(spark, "mixing"))
    size, words = cells.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0.0))).first()
    for side in SIDES:
        cells = _with_shares(cells, side, (targets or {}).get(side), evenness)
    rates = _raked_locally(cells, keep * words) if size <= LOCAL_CELLS else rake_table(cells, keep * words, words)
    rates = rates.select(*[F.col(s).alias(f"mixed by {s}") for s in SIDES], (F.col("fitted") / F.col("words")).alias("kept_with"))
    rates = F.broadcast(rates) if size <= LOCAL_CELLS else rates
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    same = [F.col(s).eqNullSafe(F.col(f"mixed by {s}")) for s in SIDES]
    drawn = marked.drop("kept_with").join(rates, same, "left").drop(*[f"mixed by {s}" for s in SIDES])
    drawn = drawn.withColumn("kept_with", F.when(F.col("n_words") > 0, F.col("kept_with")).otherwise(1.0))
    return drawn.where(chance < F.col("kept_with"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for a mix in which large sources, languages and topics weigh less than they do in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    return mix_documents(docs).select("doc_id", "source", "lang", "topic", "n_words", "kept_with")
