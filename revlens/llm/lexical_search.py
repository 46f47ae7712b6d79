"""Ranked search: the documents in which a text's words weigh most, from a K2-treap over terms and documents.

The documents are indexed in strips.  A strip is a grid with a row for each term and a column for each document; a cell holds how much
the term weighs in the document.  The grid is halved both ways again and again, and each quarter that isn't empty keeps the largest
weight within.  Only the quarters' occupancy (four bits) and these maxima are stored: a quarter's place follows from the number of
occupied quarters before it.

A search walks down the rows of all its terms at once.  The maxima met on the way bound the score of any document in a range of columns,
so the most promising ranges are opened first, and the walk ends when no range left can reach the documents found.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.hashed_text import slices, word_hashes
from revlens.session import stage, work_dir
from revlens.sources.tables import read_table

STRIP_WORDS = 1 << 20
"""A strip ends at the document with which it reaches so many words."""
RANGES = 256
"""How many ranges of documents are opened together."""
BLOCK_BYTES = 8 << 20
"""Searches are sent to the tasks in blocks of about this size."""
NO_ID = np.iinfo(np.int64).max

# For each occupancy of four quarters and each quarter, its place among the occupied ones; -1 if it is empty.
_PLACE = np.array([bin(m & ((1 << q) - 1)).count("1") if m >> q & 1 else -1 for m in range(16) for q in range(4)], np.int32)
_OCCUPIED = np.array([bin(m).count("1") for m in range(16)], np.int32)

INDEX = "ids binary, terms binary, held binary, row binary, height int, quarters binary, maxima binary"


@dataclass
class Corpus:
    """Number of documents with a term, and of all terms in them."""

    documents: int
    terms: int

    def weight(self, held: int) -> int:
        """What a term that so many documents hold is worth."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * held + 1)))

    def impact(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How much a term that occurs ``times`` in documents of so many terms counts, up to a million."""
        size = 50 + (50 * lengths * self.documents) // self.terms
        return (1_000_000_000 * times) // (1000 * times + 20 * size)


def _spread(x: np.ndarray) -> np.ndarray:
    """Numbers below 2**31 with a free bit after each bit."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << shift)) & mask
    return x


def _strip(ids: list, words: list[np.ndarray], corpus: Corpus) -> tuple:
    """One strip of the index over the given documents' words; rows are in the order in which terms first occur, so rare ones lie together."""
    lengths = np.array([len(w) for w in words])
    terms, term = np.unique(np.concatenate(words), return_inverse=True)
    cells, times = np.unique(term * len(words) + np.repeat(np.arange(len(words)), lengths), return_counts=True)
    term, column = np.divmod(cells, len(words))
    first = np.searchsorted(term, np.arange(len(terms)))
    held = np.diff(np.append(first, len(term)))
    row = np.empty(len(terms), np.int64)
    row[np.argsort(column[first], kind="stable")] = np.arange(len(terms))
    code = (_spread(row[term]) << 1) | _spread(column)
    order = np.argsort(code)
    code, top = code[order], corpus.impact(times, lengths[column])[order]
    height = max(len(terms) - 1, len(words) - 1).bit_length()
    quarters, maxima = [], [top]
    for _ in range(height):
        start = np.flatnonzero(np.append(True, code[1:] >> 2 != code[:-1] >> 2))
        quarters.append(np.bitwise_or.reduceat(1 << (code & 3), start).astype(np.uint8))
        top = np.maximum.reduceat(top, start)
        maxima.append(top)
        code = code[start] >> 2
    join = lambda parts, kind: np.concatenate(parts[::-1] or [np.zeros(0)]).astype(kind).tobytes()
    numbers = np.array([NO_ID if i is None else i for i in ids], np.int64)
    return (numbers.tobytes(), terms.tobytes(), held.astype(np.uint32).tobytes(), row.astype(np.uint32).tobytes(), height, join(quarters, np.uint8), join(maxima, np.int32))


def measure(docs: DataFrame) -> Corpus:
    """The size of ``docs(text)`` in documents and terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        for batch in batches:
            for _, data, bounds in slices(batch["text"]):
                own = np.diff(word_hashes(data, bounds, signs=False)[2])
                documents += np.count_nonzero(own)
                terms += int(own.sum())
        yield pa.record_batch([pa.array([documents]), pa.array([terms])], ["documents", "terms"])

    size = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "documents long, terms long")
    return Corpus(*size.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first())


def build_index(docs: DataFrame, corpus: Corpus) -> DataFrame:
    """The strips over ``docs(doc_id, text)``, written to the working folder; documents without terms are in none.

    Each strip is a row group of its own, so a task reads one at a time.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, size = [], [], 0

        def strip() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, _strip(ids, words, corpus)))], schema)

        for batch in batches:
            for start, data, bounds in slices(batch["text"]):
                hashes, _, before = word_hashes(data, bounds, signs=False)
                for k in np.flatnonzero(np.diff(before)):
                    ids.append(batch["doc_id"][start + int(k)].as_py())
                    words.append(hashes[before[k] : before[k + 1]])
                    size += len(words[-1])
                    if size >= STRIP_WORDS:
                        yield strip()
                        ids, words, size = [], [], 0
        if words:
            yield strip()

    schema = pa.schema([(name, pa.int32() if kind == "int" else pa.binary()) for name, kind in (c.split() for c in INDEX.split(", "))])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = work_dir(docs.sparkSession, "search-index")
    texts.mapInArrow(build, INDEX).write.option("parquet.block.row.count.limit", 1).parquet(path)
    return docs.sparkSession.read.parquet(path)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows of binary and number columns; the binary ones are not copied."""
    for k in range(batch.num_rows):
        yield {name: column[k].as_buffer() if pa.types.is_binary(column.type) else column[k].as_py() for name, column in zip(batch.schema.names, batch.columns)}


class Treap:
    """One strip, opened for searching."""

    def __init__(self, strip: dict):
        read = lambda name, kind: np.frombuffer(strip[name], kind)
        self.ids, self.terms, self.row, self.height = read("ids", np.int64), read("terms", np.uint64), read("row", np.uint32), strip["height"]
        self.maxima = read("maxima", np.int32)
        self.quarters = read("quarters", np.uint8)
        self.child = 1 + np.cumsum(_OCCUPIED[self.quarters], dtype=np.int32) - _OCCUPIED[self.quarters]

    def rows(self, terms: np.ndarray) -> np.ndarray:
        """The row of each term, -1 for terms that the strip lacks."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, self.row[at].astype(np.int64), -1)

    def search(self, rows: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids of up to ``k`` documents, best first) after the strip's documents have been considered."""
        least = int(best[0][-1]) if len(best[0]) == k else 1
        term, nodes = np.arange(len(rows)), np.zeros(len(rows), np.int32)
        waiting = [(-int(self.maxima[0] * weights.sum()), 0, self.height, np.zeros(1, np.int64), np.zeros(len(rows), np.int64), term, nodes)]
        turn = 0
        while waiting and -waiting[0][0] >= least:
            _, _, height, columns, owner, term, nodes = heapq.heappop(waiting)
            if height:
                height -= 1
                held, child = self.quarters.take(nodes) * 4 + (rows >> height & 1).take(term) * 2, self.child.take(nodes)
                sides = [_PLACE.take(held + side) for side in (0, 1)]
                full = [np.flatnonzero(place >= 0) for place in sides]
                nodes = np.concatenate([child.take(at) + place.take(at) for place, at in zip(sides, full)])
                owner = np.concatenate([owner.take(full[0]), owner.take(full[1]) + len(columns)])
                term = np.concatenate([term.take(at) for at in full])
                columns = np.concatenate([columns * 2, columns * 2 + 1])
            bounds = np.bincount(owner, self.maxima.take(nodes) * weights.take(term), len(columns)).astype(np.int64)
            if not height:
                good = bounds >= least
                scores, ids = np.append(best[0], bounds[good]), np.append(best[1], self.ids[columns[good]])
                order = np.lexsort((ids, -scores))[:k]
                best = scores[order], ids[order]
                least = int(best[0][-1]) if len(order) == k else 1
                continue
            order = np.argsort(-bounds)[: np.count_nonzero(bounds >= least)]
            for part in (order[:RANGES], order[RANGES:]):
                if len(part):
                    turn += 1
                    place = np.full(len(columns), -1)
                    place[part] = np.arange(len(part))
                    place = place.take(owner)
                    own = np.flatnonzero(place >= 0)
                    heapq.heappush(waiting, (-int(bounds[part[0]]), turn, height, columns[part], place.take(own), term.take(own), nodes.take(own)))
        return best


@dataclass
class Searches:
    """A block of searches: their ids, and for each the places of its terms among ``terms``."""

    ids: list
    terms: np.ndarray
    places: list[np.ndarray]
    weights: np.ndarray | None = None


def _searches(rows: list) -> Searches:
    hashes = []
    for row in rows:
        data = np.frombuffer("\n".join(row["texts"]).encode(), np.uint8)
        hashes.append(np.unique(word_hashes(data, np.array([0, len(data)]), signs=False)[0]))
    terms = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    return Searches([row["item_id"] for row in rows], terms, [np.searchsorted(terms, h) for h in hashes])


def _held(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents of the index each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for strip in _rows(batch):
                own, held = np.frombuffer(strip["terms"], np.uint64), np.frombuffer(strip["held"], np.uint32)
                at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                total += np.where(own[at] == terms, held[at], 0)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found, pa.int32()), pa.array(total[found], pa.int64())], ["place", "held"])

    result = np.zeros(len(terms), np.int64)
    for row in index.select("terms", "held").mapInArrow(count, "place int, held long").groupBy("place").agg(F.sum("held").alias("held")).collect():
        result[row["place"]] = row["held"]
    return result


def search_index(index: DataFrame, corpus: Corpus, items: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each of ``items(item_id, text)`` the ``k`` best documents of the index with a score above 0.

    Equal scores go by ascending ``doc_id``, documents without one last.  Rows with one ``item_id`` are one search with the terms of all of
    them.  Items without a term that some document holds have no row.  Every task keeps the best documents of all strips that it reads.
    """
    spark = index.sparkSession
    texts = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    texts = stage(texts.groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts")), work_dir(spark, "searches"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length(F.array_join("texts", " ")) + 8), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = None
    for block in range(blocks):
        searches = _searches(texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect())
        searches.weights = np.array([corpus.weight(held) for held in _held(index, searches.terms)], np.int64)
        known = spark.sparkContext.broadcast(searches)

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            asked = known.value
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked.ids)
            for batch in batches:
                for strip in _rows(batch):
                    treap = Treap(strip)
                    rows = treap.rows(asked.terms)
                    for k_item, places in enumerate(asked.places):
                        places = places[rows[places] >= 0]
                        if len(places):
                            best[k_item] = treap.search(rows[places], asked.weights[places], best[k_item], k)
            for item, (scores, ids) in zip(asked.ids, best):
                if len(scores):
                    yield pa.record_batch([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

        rows = index.mapInArrow(search, "item_id long, doc_id long, score long")
        found = rows if found is None else found.unionByName(rows)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """:func:`search_index` over a new index of ``docs(doc_id, text)``.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.  Null and empty texts have none.
    Every row is ranked, repeated ones too; other columns are ignored.  Without documents or items the result is empty.
    """
    corpus = measure(docs)
    return search_index(build_index(docs, corpus), corpus, items, k)


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
