"""Text quality by compression: which of two dictionaries, good or bad text, helps more.

Each dictionary is built from labelled texts.  A text is cut into pieces of equal length, so that a long
text can't teach the compressor its own style, and every piece is compressed with both.  The difference of
the compressed sizes over the text's size, and how far it compresses at all, become a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.labelled import fit_logistic, held_out, probability, training_texts
from revlens.sources.tables import read_table

PIECE = 2048
DICTIONARY = 64 << 10
PIECES = 3000
"""A dictionary is built from at most so many pieces of labelled text, drawn by hash from whole texts."""


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    curve: np.ndarray


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[k : k + PIECE] for k in range(0, len(data), PIECE)]


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY:]


def _features(texts: Iterator[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: size difference, compressed share, and both for texts too short to say much."""
    tools = []
    for data in (good, bad):
        shared = zstandard.ZstdCompressionDict(data) if data else None
        tools.append(zstandard.ZstdCompressor(level=1, dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False))
    rows = []
    for text in texts:
        pieces = _pieces(text or "")
        size = sum(map(len, pieces))
        if not size:
            rows.append((0.0, 0.0, 0.0, 1.0))
            continue
        a, b = (sum(len(tool.compress(x)) for x in pieces) / size for tool in tools)
        rows.append((10 * (b - a), 10 * abs(b - a), 5 * min(a, b), 10.0 / (10 + size)))
    return np.array(rows).reshape(-1, 4)


def fit_quality(texts: DataFrame) -> QualityModel:
    """The model for ``texts(text, label)`` with a bounded number of rows; half of them build the dictionaries, half the curve."""
    texts = texts.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                pieces = _pieces(text.as_py())
                yield pa.record_batch([pa.array(pieces, pa.binary()), pa.array([label.as_py()] * len(pieces), pa.int32())], ["piece", "label"])

    cuts = texts.where("half = 0").select("text", F.col("label").cast("int").alias("label")).mapInArrow(cut, "piece binary, label int")
    built = []
    for label in (1, 0):
        drawn = cuts.where(F.col("label") == label).orderBy(F.xxhash64("piece"), "piece").limit(PIECES)
        built.append(_dictionary([bytes(r["piece"]) for r in drawn.collect()]))
    good, bad = built

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _features((t.as_py() for t in batch["text"]), good, bad)
            yield pa.record_batch([pa.array(rows.tolist(), pa.list_(pa.float64())), batch["label"].cast(pa.float64())], ["x", "label"])

    seen = texts.where("half = 1").select("text", "label").mapInArrow(weigh, "x array<double>, label double").collect()
    return QualityModel(good, bad, fit_logistic(np.array([r["x"] for r in seen]).reshape(-1, 4), np.array([r["label"] for r in seen]), 0.01))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, quality)`` per row of ``docs(doc_id, text)``: the probability that a reader would call the text good.

    A null or empty text gets the score of texts without content.  Repeated rows are judged each; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _features((t.as_py() for t in batch["text"]), model.good, model.bad)
            yield pa.record_batch([batch["doc_id"], pa.array(probability(rows, model.curve))], ["doc_id", "quality"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id long, quality double")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being good text, from a model that never sees the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(training_texts(docs, read_table(spark, data_dir, "labels"), "quality"))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))
