"""Toxic passages as maximum-scoring segments of word log-odds.

Words that toxic documents use more than others get their log-odds, smoothed by a
Dirichlet prior that follows the overall word frequencies; every other word costs a
constant.  One pass over a text finds all its maximal segments.  How high the best
segment of a harmless text of some length rises by chance follows an extreme-value law,
so the evidence is the height beyond that.  A logistic curve fitted on labelled
documents makes it a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.hashed_text import slices, word_hashes
from revlens.llm.labelled import fit_logistic, held_out, probability, training_texts
from revlens.sources.tables import read_table

PRIOR_WORDS = 1000.0
LEAST_Z = 4.0
"""A word counts as toxic if toxic documents use it that many deviations (of a Poisson count) more than others."""
WORD_COST = 0.5


@dataclass
class ToxicWords:
    """The fitted model: hashes of toxic words in order, their log-odds, the decay of chance scores, and the curve's weights."""

    words: np.ndarray
    gains: np.ndarray
    decay: float
    curve: np.ndarray


def maximal_segments(places: np.ndarray, gains: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """(first place, last place, score) of every maximal segment; places in between cost ``cost`` each.  Linear time."""
    found: list[list[float]] = []
    total, after = 0.0, 0
    for place, gain in zip(places.tolist(), gains.tolist()):
        before = total - cost * (place - after)
        total, after = before + gain, place + 1
        segment = [before, total, place, place]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= segment[0]:
                k = int(found[k][4])
            if k < 0 or found[k][1] >= segment[1]:
                break
            segment = [found[k][0], segment[1], found[k][2], place]
            del found[k:]
        found.append([*segment, k])
    return [(int(first), int(last), high - low) for low, high, first, last, _ in found]


def _segments(column: pa.Array, model: ToxicWords) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """(number of words, maximal segments) of each text."""
    for _, data, bounds in slices(column):
        words, _, before = word_hashes(data, bounds, signs=False)
        at = np.searchsorted(model.words, words)
        toxic = np.flatnonzero(model.words[np.minimum(at, len(model.words) - 1)] == words) if len(model.words) else np.zeros(0, np.int64)
        cuts = np.searchsorted(toxic, before)
        for k in range(len(bounds) - 1):
            own = toxic[cuts[k] : cuts[k + 1]]
            yield int(before[k + 1] - before[k]), maximal_segments(own - before[k], model.gains[at[own]], WORD_COST) if len(own) else []


def _evidence(size: int, segments: list[tuple[int, int, float]], decay: float) -> tuple[float, float]:
    """(whether there is a segment, how far the segments rise beyond what chance gives a text of this length)."""
    if not segments:
        return 0.0, 0.0
    beyond = [decay * score - np.log(size + 1) for _, _, score in segments]
    return 1.0, float(min(50.0, max(max(beyond), sum(x for x in beyond if x > 0))))


def _chance_decay(rates: np.ndarray, gains: np.ndarray) -> float:
    """The rate at which high scores get rarer in harmless text: where the mean of exp(rate x score) is 1."""
    low, high = 0.0, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (1 - rates.sum()) * np.exp(-middle * WORD_COST) + (rates * np.exp(middle * gains)).sum()
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def fit_toxic_words(texts: DataFrame) -> ToxicWords:
    """The model for ``texts(text, label)``, whose number of rows is bounded."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, bounds in slices(batch["text"]):
                words, _, before = word_hashes(data, bounds, signs=False)
                for k in range(len(bounds) - 1):
                    own = np.unique(words[before[k] : before[k + 1]]).view(np.int64)
                    yield pa.record_batch([pa.array(own), pa.array(np.full(len(own), batch["label"][start + k].as_py(), np.int64))], ["word", "toxic"])

    used = texts.mapInArrow(count, "word long, toxic long").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    used = used.persist()
    bad_total, total = used.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("all"), F.lit(0))).first()
    prior = F.col("all") * (PRIOR_WORDS / max(total, 1))
    bad, good = F.col("bad") + prior, F.col("all") - F.col("bad") + prior
    gain = F.log(bad / (bad_total + PRIOR_WORDS - bad)) - F.log(good / (total - bad_total + PRIOR_WORDS - good))
    usual = F.col("all") * (bad_total / max(total, 1))
    surprise = F.sqrt(2 * (F.col("bad") * F.log(F.col("bad") / usual) - F.col("bad") + usual))
    scored = used.where((F.col("bad") >= 3) & (F.col("bad") > usual)).select("word", gain.alias("gain"), surprise.alias("z"), (good / (total - bad_total + PRIOR_WORDS)).alias("rate"))
    rows = scored.where(F.col("z") >= LEAST_Z).collect()
    used.unpersist()
    rows.sort(key=lambda r: r["word"] % (1 << 64))
    gains = np.array([r["gain"] for r in rows])
    model = ToxicWords(np.array([r["word"] for r in rows], np.int64).view(np.uint64), gains, 1.0, np.zeros(3))
    if len(rows):
        model.decay = _chance_decay(np.array([r["rate"] for r in rows]), gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [_evidence(*x, model.decay) for x in _segments(batch["text"], model)]
            yield pa.record_batch([pa.array([p[0] for p in pairs], pa.float64()), pa.array([p[1] for p in pairs], pa.float64()), batch["label"].cast(pa.float64())], ["found", "beyond", "label"])

    seen = np.array([tuple(r) for r in texts.mapInArrow(weigh, "found double, beyond double, label double").collect()]).reshape(-1, 3)
    model.curve = fit_logistic(seen[:, :2], seen[:, 2])
    return model


def score_toxicity(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``, the significant segments.

    A passage has the places of its first and last word and its score.  A null, empty or harmless text has none and
    gets the score of texts without toxic words.  Every row is judged by its ``text`` alone; other columns stay.
    """
    kind = "toxicity double, toxic_passages array<struct<first:long,last:long,score:double>>"
    passage = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_segments(batch["text"].cast(pa.string()), model))
            seen = np.array([_evidence(*x, model.decay) for x in found]).reshape(-1, 2)
            high = [[{"first": a, "last": b, "score": s} for a, b, s in segments if model.decay * s > np.log(size + 1)] for size, segments in found]
            yield pa.record_batch([*batch.columns, pa.array(probability(seen, model.curve)), pa.array(high, passage)], [*batch.schema.names, "toxicity", "toxic_passages"])

    docs = docs.drop("toxicity", "toxic_passages")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, {kind}")


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic, from a model that never sees the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxic_words(training_texts(docs, read_table(spark, data_dir, "labels"), "toxic"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")
