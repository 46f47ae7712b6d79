"""Benchmark items that training documents hold, also as edited copies.

Rare word triples of an item are its seeds, and all triples of a short one.  A passage of a document that holds a seed, and
enough of the item's words to reach the required score, is aligned with it by Smith-Waterman, word by word, so changed, missing and added words only lower the score.
Whether a triple is rare follows from how often its words occur in the corpus, not the triple itself;
an item that was copied very often keeps its seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.hashed_text import shingle_hashes, slices, word_hashes
from revlens.llm.sketch import CELLS, cell_counts
from revlens.sources.tables import read_table

SEED_WORDS = 3
SHORT = 50
"""Up to so many words, all triples of an item are seeds: few of them survive in an edited copy."""
BLOCK_BYTES = 8 << 20
"""Items are sent to the tasks in blocks of about this size, one pass over the documents for each."""
MISMATCH, GAP = 0.5, 0.5
LEAST_MATCH = 8


@dataclass
class Seeds:
    """The items of one block: their words, and their seeds in order with the item and place of each."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _seeds(rows: list, common: np.ndarray) -> Seeds:
    words, seeds, item, place = [], [], [], []
    for k, row in enumerate(rows):
        data = np.frombuffer(row["text"].encode(), np.uint8)
        own, _, _ = word_hashes(data, np.array([0, len(data)]), signs=False)
        words.append(own)
        if len(own) < SEED_WORDS:
            continue
        triples = shingle_hashes(own, SEED_WORDS)
        usual = np.log1p(common[own & np.uint64(CELLS - 1)])
        usual = np.convolve(usual, np.ones(SEED_WORDS), "valid")
        rare = np.flatnonzero((usual <= np.median(usual)) | (len(own) <= SHORT))
        seeds.append(triples[rare])
        item.append(np.full(len(rare), k))
        place.append(rare)
    if not seeds:
        return Seeds([], words, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    seeds, item, place = map(np.concatenate, (seeds, item, place))
    order = np.lexsort((place, item, seeds))
    return Seeds([row["item_id"] for row in rows], words, seeds[order], item[order], place[order])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """(best local alignment score, where it ends in the passage): 1 for an equal word, a cost for other words and gaps."""
    slope = GAP * np.arange(1, len(passage) + 1)
    above = np.zeros(len(passage) + 1)
    best, end = 0.0, 0
    for word in item:
        here = np.maximum(above[:-1] + np.where(passage == word, 1.0, -MISMATCH), above[1:] - GAP)
        here = np.maximum.accumulate(np.maximum(here, 0) + slope) - slope
        k = int(here.argmax())
        if here[k] > best:
            best, end = float(here[k]), k + 1
        above[1:] = here
    return best, end


def _leaks(words: np.ndarray, known: Seeds, share: float) -> Iterator[tuple[int, float, int, int]]:
    """(item, score as a share of the item, first word, word after the last) of each item that the text holds, its best passage."""
    if len(words) < SEED_WORDS or not len(known.seeds):
        return
    triples = shingle_hashes(words, SEED_WORDS)
    low = np.searchsorted(known.seeds, triples, "left")
    hits = np.flatnonzero(known.seeds[np.minimum(low, len(known.seeds) - 1)] == triples)
    if not len(hits):
        return
    low, high = low[hits], np.searchsorted(known.seeds, triples[hits], "right")
    at = np.repeat(hits, high - low)
    seed = np.arange(len(at)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
    item, origin = known.item[seed], at - known.place[seed]
    order = np.lexsort((origin, item))
    item, origin = item[order], origin[order]
    # An alignment that reaches the share can skip at most so many words for each of the item's.
    reach = (1 - share) / GAP
    slack = np.array([int(reach * len(w)) + 2 for w in known.words])[item]
    new = np.append(True, (item[1:] != item[:-1]) | (np.diff(origin) > slack[1:]))
    best: dict[int, tuple[float, int, int]] = {}
    for group in np.split(np.arange(len(item)), np.flatnonzero(new)[1:]):
        k = int(item[group[0]])
        own = known.words[k]
        extra = int(slack[group[0]])
        start = max(0, int(origin[group[0]]) - extra)
        passage = words[start : max(0, int(origin[group[-1]]) + len(own) + extra)]
        least = max(share * len(own), min(len(own), LEAST_MATCH))
        if np.isin(own, passage).sum() < least:
            continue
        score, end = align(own, passage)
        if score >= least and score / len(own) > best.get(k, (0.0,))[0]:
            _, back = align(own[::-1], passage[:end][::-1])
            best[k] = (score / len(own), start + end - back, start + end)
    for k, found in sorted(best.items()):
        yield k, *found


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, score, first_word, last_word)`` for each benchmark item that a document holds.

    ``docs(doc_id, text)`` are compared with ``items(item_id, text)``; ``score`` is the alignment's score over the number of the
    item's words, at least ``share``.  Case and punctuation don't matter.  Items under three words and null or empty texts match
    nothing.  Every row is compared, repeated ones too; other columns are ignored.  Without documents or items the result is empty.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()

    def words_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (word_hashes(data, bounds, signs=False)[0] for _, data, bounds in slices(batch["text"]))

    common = cell_counts(texts.select("text"), words_of)
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 8), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    schema = "doc_id long, item_id long, score double, first_word long, last_word long"
    result = None
    for block in range(blocks):
        known = texts.sparkSession.sparkContext.broadcast(_seeds(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect(), common))

        def scan(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for start, data, bounds in slices(batch["text"]):
                    words, _, before = word_hashes(data, bounds, signs=False)
                    for k in range(len(bounds) - 1):
                        for item, score, first, last in _leaks(words[before[k] : before[k + 1]], known.value, share):
                            rows.append((batch["doc_id"][start + k].as_py(), known.value.ids[item], score, first, last - 1))
                columns = list(zip(*rows)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "score", "first_word", "last_word"])

        found = texts.mapInArrow(scan, schema)
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_leaks_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, one row for each document and item."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
