"""Near-duplicate texts by the exact Jaccard similarity of their word n-grams.

The overlaps of all pairs of texts are the product of the sparse text-by-n-gram
matrix with its own transpose.  Only the blocks of it that can hold a link are computed:

* Texts with equal n-gram sets become one row of the matrix.
* The n-grams have one global order, rare ones first.  Two texts that are similar
  enough must share one of the first few of each (how many follows from the size
  alone), so only texts that do are put into a block together.
* Of those, only the texts stay that have a partner whose size and whose n-grams
  beyond the shared one could still add up to a link.
* A bitmap with the parity of each column group follows, a fraction of a text's size: where two differ,
  their n-grams differ at least once. So only texts near enough by it are compared in full.
* Blocks that overlap become one while they are small, so most texts are shipped once.
* An n-gram that leads very many texts is dealt to a grid of blocks, each with a
  bounded number of rows, so no task and no row count grows with the square of a group.
* A block adds up its overlaps over ranges of columns and drops the rows whose
  remaining columns can't lift any pair over the bound given by the two sizes.  It
  returns links that join the same rows as all its links do, fewer than it has rows.

No link is missed: a pair's true overlap decides, whatever the order of the n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.hashed_text import mix, shingle_sets
from revlens.llm.sketch import CELLS, cell_counts
from revlens.session import stage, work_dir
from revlens.sources.tables import read_table

BLOCK_ROWS = 512
_COLUMNS = 4096


def _leading(size: int, percent: int) -> int:
    """How many of a set's first items hold one of any similar set's; 0 if only an equal set is similar."""
    if size * (100 - percent) < percent:
        return 0
    return size - -(-percent * size // 100) + 1


def parity_bits(found: np.ndarray) -> bytes:
    """Whether an odd number of items falls into each of 2^k places, about as many as there are items."""
    places = max(64, 1 << int(len(found) - 1).bit_length()) if len(found) else 64
    at = ((found >> np.uint64(20)) & np.uint64(places - 1)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=places) & 1).astype(np.uint8), bitorder="little").tobytes()


def near_by_parity(sizes: np.ndarray, parities: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets can be similar enough: sets differ in at least as many items as their parities in places."""
    least = min(map(len, parities))
    folded = [np.bitwise_xor.reduce(x.reshape(-1, least), axis=0) for x in parities]
    bits = np.unpackbits(np.array(folded), axis=1).astype(np.float32)
    odd = bits.sum(axis=1)
    apart = odd[:, None] + odd[None, :] - 2 * (bits @ bits.T)
    both = sizes[:, None] + sizes[None, :]
    able = (100 + percent) * (both - apart) >= 2 * percent * both
    np.fill_diagonal(able, False)
    return able


def _signatures(texts: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """``(doc_id, n_shingles, set_id, leading, parity)`` per row of ``texts(doc_id, text)``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, leading, parity = [], [], [], []
            for found in shingle_sets(batch["text"], words):
                sizes.append(len(found))
                ids.append(found.sum().tobytes() + mix(found).sum().tobytes() if len(found) else None)
                order = np.lexsort((found, common[found & np.uint64(CELLS - 1)]))
                leading.append(found[order[: _leading(len(found), percent)]].view(np.int64))
                parity.append(parity_bits(found))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(leading, pa.list_(pa.int64())), pa.array(parity, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "leading", "parity"],
            )

    return texts.mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, leading array<long>, parity binary")


def _as_blocks(lists: DataFrame) -> DataFrame:
    """``(block, first, doc_id)`` for ``lists(docs)`` of ascending ids; equal lists are one block, named also by its first id."""
    return lists.select(F.xxhash64("docs").alias("block"), F.element_at("docs", 1).alias("first"), F.explode("docs").alias("doc_id")).distinct()


def _merged(blocks: DataFrame) -> DataFrame:
    """``(block, doc_id)`` with blocks that share texts as one, where all they reach is at most ``BLOCK_ROWS`` texts.

    Near copies share many n-grams, so each would otherwise go to many overlapping blocks.
    Larger groups keep their blocks.
    """
    groups = connected_components(blocks.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    small = groups.groupBy("component").count().where(F.col("count") <= BLOCK_ROWS).select("component")
    small = groups.join(small, "component").select(F.col("node").alias("doc_id"), F.xxhash64(F.array("component")).alias("group"))
    return blocks.join(small, "doc_id", "left").select(F.coalesce("group", "block").alias("block"), "doc_id").distinct()


def _partnered(sizes: np.ndarray, rest: np.ndarray, percent: int) -> np.ndarray:
    """Which texts can be linked to another, if the n-gram that all have is the first shared one and ``rest`` come from it on."""
    able = (100 + percent) * np.minimum(rest[:, None], rest[None, :]) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(able, False)
    return able.any(axis=1)


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``(block, doc_id)``: the texts to compare with each other, for ``sets(doc_id, n_shingles, leading)``."""
    leads = cell_counts(sets.select("leading"), lambda batch: iter([batch["leading"].flatten().to_numpy(False).view(np.uint64)]))
    usual = int(np.median(leads))
    sides = (1 + np.maximum(leads - usual, 0) // BLOCK_ROWS).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["leading"].offsets.to_numpy())
            item = batch["leading"].flatten().to_numpy(False)
            doc = np.repeat(batch["doc_id"].to_numpy(False), lengths)
            size = np.repeat(batch["n_shingles"].to_numpy(False), lengths)
            rest = size - np.arange(len(item)) + np.repeat(np.cumsum(lengths) - lengths, lengths)
            side = sides[item.view(np.uint64) & np.uint64(CELLS - 1)]
            own = (mix(doc.view(np.uint64)) % side.astype(np.uint64)).astype(np.int64)
            copies = np.repeat(np.arange(len(item)), side)
            other = np.arange(len(copies)) - np.repeat(np.cumsum(side) - side, side)
            low, high = np.minimum(own[copies], other), np.maximum(own[copies], other)
            place = low * side[copies] + high
            for k in range(0, len(copies), 1 << 16):
                part = copies[k : k + (1 << 16)]
                yield pa.record_batch(
                    [pa.array(x) for x in (item[part], place[k : k + len(part)], doc[part], size[part], rest[part])],
                    ["item", "place", "doc_id", "size", "rest"],
                )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch["docs"].flatten()
            ids, sizes, rest = (docs.field(k).to_numpy(False) for k in range(3))
            bounds = np.cumsum([0, *np.diff(batch["docs"].offsets.to_numpy())])
            kept = [ids[a:b][_partnered(sizes[a:b], rest[a:b], percent)] for a, b in zip(bounds[:-1], bounds[1:])]
            kept = [np.sort(x) for x in kept if len(x)]
            yield pa.record_batch([pa.array(kept, pa.list_(pa.int64()))], ["docs"])

    dealt = sets.mapInArrow(deal, "item long, place long, doc_id long, size long, rest long").repartition("item", "place")
    met = dealt.groupBy("item", "place").agg(F.collect_list(F.struct("doc_id", "size", "rest")).alias("docs")).where(F.size("docs") > 1)
    return _as_blocks(met.select("docs").mapInArrow(meet, "docs array<long>"))


def _near_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """``blocks(block, doc_id, n_shingles, parity)`` parted into texts that can be linked, directly or through others; lone ones go."""

    def part(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        able = near_by_parity(table["n_shingles"].to_numpy(), [np.frombuffer(x.as_buffer(), np.uint8) for x in table["parity"]], percent)
        groups: dict[int, list[int]] = {}
        for row, root in spanning_links(able):
            groups.setdefault(root, [root]).append(row)
        return pa.table({"docs": pa.array([np.sort(ids[rows]) for rows in groups.values()], pa.list_(pa.int64()))})

    return _as_blocks(blocks.groupBy("block").applyInArrow(part, "docs array<long>"))


def similar_rows(sizes: np.ndarray, row: np.ndarray, column: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of rows of a 0/1 matrix, given as the places of its ones, have the Jaccard similarity asked for."""
    need = percent * (sizes[:, None] + sizes[None, :])
    overlap = np.zeros((len(sizes), len(sizes)), np.float32)
    rest = np.bincount(row, minlength=len(sizes))
    alive = np.arange(len(sizes))
    for start in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        here = (column >= start) & (column < start + _COLUMNS)
        ones = np.zeros((len(sizes), _COLUMNS), np.float32)
        ones[row[here], column[here] - start] = 1
        rest = rest - np.bincount(row[here], minlength=len(sizes))
        grid = np.ix_(alive, alive)
        overlap[grid] += ones[alive] @ ones[alive].T
        most = overlap[grid] + np.minimum(rest[alive, None], rest[None, alive])
        able = (100 + percent) * most.astype(np.float64) >= need[grid]
        np.fill_diagonal(able, False)
        overlap[grid] = np.where(able, overlap[grid], -np.inf)
        alive = alive[able.any(axis=1)]
    linked = (100 + percent) * overlap.astype(np.float64) >= need
    np.fill_diagonal(linked, False)
    return linked


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """(row, first row of its component) for a symmetric table of links."""
    found, free = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not free[root]:
            continue
        free[root] = False
        edge = np.array([root])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & free)
            free[edge] = False
            found += [(int(k), root) for k in edge]
    return found


def _links(blocks: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` within each block of ``(block, doc_id, text)``; texts take less room on their way than their n-grams."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = [found for texts in table["text"].chunks for found in shingle_sets(texts, words)]
        sizes = np.array([len(x) for x in sets])
        items, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = times > 1
        keep = shared[column]
        place = np.cumsum(shared) - 1
        found = spanning_links(similar_rows(sizes, row[keep], place[column[keep]], percent))
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})

    return blocks.groupBy("block").applyInArrow(compare, "a long, b long")


def ngram_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``docs(doc_id, text)``.

    Two texts are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the smallest
    ``doc_id`` that links lead to.  A text with fewer words counts as one shingle.  A null,
    empty or blank text has no shingle and is linked with nothing.  A null ``doc_id``
    has no component.  Rows that repeat a ``doc_id`` are judged each by its own text.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ngram-join")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common = cell_counts(texts.select("text"), lambda batch: shingle_sets(batch["text"], words))
    signed = stage(_signatures(texts, words, percent, common), f"{folder}/signatures")
    named = signed.where("doc_id is not null and set_id is not null")
    firsts = stage(named.groupBy("set_id").agg(F.min("doc_id").alias("first_id")), f"{folder}/firsts")
    sets = named.where(F.size("leading") > 0).join(firsts, "set_id").where("doc_id = first_id")
    sets = stage(sets.select("doc_id", "n_shingles", "leading", "parity").dropDuplicates(["doc_id"]), f"{folder}/sets")
    blocks = _blocks(sets.select("doc_id", "n_shingles", "leading"), percent)
    blocks = stage(_near_blocks(blocks.join(sets.select("doc_id", "n_shingles", "parity"), "doc_id"), percent), f"{folder}/near")
    blocks = stage(_merged(blocks), f"{folder}/blocks")
    met = texts.join(blocks.select("doc_id").distinct(), "doc_id", "leftsemi")
    components = connected_components(_links(blocks.join(met, "doc_id"), words, percent))
    classes = firsts.join(components, firsts["first_id"] == components["node"], "left")
    classes = classes.select("set_id", F.coalesce("component", "first_id").alias("class_id"))
    return signed.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("component_id")
    )


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies: 90% of its three-word shingles in common."""
    return ngram_classes(read_table(spark, data_dir, "documents"), words=3, percent=90)
