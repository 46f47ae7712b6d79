"""Groups words that are one letter apart, and names the usual spelling of each.

Two words are near if one inserted, deleted or replaced character turns one into the other.  The near words of many words are
found in a bit-sliced index: for each position and letter one bit set tells which words of a block have that letter there.  A word
walks once through the index and carries three sets of words: those that agree so far, those with one replaced letter, and those with
one added letter, which are read one position ahead.  Each step is a few operations on whole bit sets.

Two near words share their first or their last half, so the vocabulary is dealt to blocks by those halves.  A half that very many words
share is split into pieces, and every pair of pieces meets in a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import attach
from revlens.session import stage, work_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_LETTERS = 1 << 16
"""Words are indexed in blocks of about so many letters."""

PAIRS = "word string, near string, near_n long"


def document_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of letters in ``docs(doc_id, text)``, with A-Z as a-z; a null text has none."""
    runs = F.regexp_extract_all(F.translate(F.col("text").cast("string"), UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)``: the words of ``words(word)`` with at least ``least_length`` characters and ``least_count`` occurrences."""
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _halves(word: Column, length: Column) -> Column:
    """Hashes of the first and last half of ``word`` as seen from words of ``length``, its own or one less."""
    first = F.floor(length / 2).cast("int")
    return F.array(
        F.xxhash64(length, F.lit("first"), F.substring(word, F.lit(1), first)),
        F.xxhash64(length, F.lit("last"), F.substring(word, F.length(word) - (length - first) + 1, length - first)),
    )


def _dealt(words: DataFrame) -> DataFrame:
    """``(size, half, piece, word, n)``: each word once for every block in which it can meet a near one."""
    own = F.length("word")
    sizes = F.explode(F.when(own > 1, F.array(own, own - 1)).otherwise(F.array(own))).alias("size")
    dealt = words.select("word", "n", sizes).select("word", "n", "size", F.explode(_halves(F.col("word"), F.col("size"))).alias("half"))
    crowded = dealt.groupBy("half").agg(F.sum("size").alias("letters")).where(F.col("letters") > BLOCK_LETTERS)
    crowded = crowded.select("half", F.ceil(F.col("letters") / BLOCK_LETTERS).cast("int").alias("pieces"))
    dealt = attach(dealt, crowded, "half")
    mine = F.pmod(F.xxhash64("word"), F.col("pieces")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda x: x != mine)
    pairs = F.transform(others, lambda x: F.least(x, mine) * F.col("pieces") + F.greatest(x, mine))
    return dealt.select("size", "half", F.explode(F.coalesce(pairs, F.array(F.lit(0)))).alias("piece"), "word", "n")


def _members(bits: int) -> Iterator[int]:
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


def near_pairs(words: list[str], size: int) -> Iterator[tuple[int, int]]:
    """(place, place) of near words: of two with ``size`` characters in both orders, of one with a longer one the shorter first."""
    letters = np.array(words, f"<U{size + 1}").view(np.uint32).reshape(len(words), size + 1)
    index: list[dict[str, int]] = []
    for column in letters.T:
        sets = {}
        for letter in np.unique(column[column > 0]):
            sets[chr(letter)] = int.from_bytes(np.packbits(column == letter, bitorder="little").tobytes(), "little")
        index.append(sets)
    everything = (1 << len(words)) - 1
    longer = sum(index[size].values())
    for k, word in enumerate(words):
        if len(word) != size:
            continue
        equal, replaced, added = everything, 0, 0
        for place, letter in enumerate(word):
            here, ahead = index[place].get(letter, 0), index[place + 1].get(letter, 0)
            added = (added | equal) & ahead
            still = equal & here
            replaced = (replaced & here) | (equal ^ still)
            equal = still
        for other in _members((replaced & ~longer) | ((added | equal) & longer)):
            yield k, other


def _find_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of each block in rows sorted by size, half and piece; small neighbouring blocks share an index."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        size = rows["size"][0].as_py()
        new = _starts(rows)
        length = np.diff(np.append(new, len(rows)))
        rows = rows.filter(pa.array(np.repeat(length > 1, length)))
        words = dict(zip(rows["word"].to_pylist(), rows["n"].to_pylist()))
        names = list(words)
        found = [(names[a], names[b]) for a, b in near_pairs(names, size)] if len(names) > 1 else []
        found += [(b, a) for a, b in found if len(a) != len(b)]
        columns = [pa.array([a for a, _ in found], pa.string()), pa.array([b for _, b in found], pa.string()), pa.array([words[b] for _, b in found], pa.int64())]
        return pa.record_batch(columns, ["word", "near", "near_n"])

    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        blocks = _starts(held)
        begin = 0
        sizes = held["size"].to_numpy()
        for stop in blocks[1:]:
            if sizes[stop] != sizes[begin] or (stop - begin) * sizes[begin] > BLOCK_LETTERS:
                yield search(held.slice(begin, stop - begin))
                begin = stop
        held = held.slice(begin)
    if held is not None and len(held):
        yield search(held)


def _starts(rows: pa.Table) -> np.ndarray:
    """Where each run of equal size, half and piece begins."""
    new = np.ones(len(rows), bool)
    new[1:] = False
    for name in ("size", "half", "piece"):
        column = rows[name].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _with_roots(words: DataFrame) -> DataFrame:
    """``words`` with ``root``: the end of each word's chain of forms.  Every turn doubles the steps taken."""
    folder = work_dir(words.sparkSession, "roots")
    roots = stage(words.where("form is not null").select(F.col("word").alias("from"), F.col("form").alias("root")), f"{folder}/0")
    turn = 0
    while True:
        turn += 1
        ahead = roots.toDF("at", "next")
        roots = stage(roots.join(ahead, roots["root"] == ahead["at"], "left").select("from", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/{turn}")
        moved = not roots.where("moved").isEmpty()
        roots = roots.select("from", "root")
        if not moved:
            break
    return words.join(roots, words["word"] == roots["from"], "left").withColumn("root", F.coalesce("root", "word")).drop("from")


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of the vocabulary ``words(word, n)``.

    ``n_near`` counts the near words.  ``form`` is the near word of largest ``n`` (of several the first in code-point order) if that is at
    least ``ratio`` times the word's own, else null; ``root`` follows the forms to the last, and is the word itself without one.  A word on
    several rows counts with their sum; null and empty words and other columns are left out.  An empty vocabulary gives an empty result.
    """
    words = words.where(F.length("word") > 0).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = stage(words, work_dir(words.sparkSession, "vocabulary"))
    dealt = _dealt(words).repartition("half", "piece").sortWithinPartitions("size", "half", "piece")
    pairs = dealt.mapInArrow(_find_near, PAIRS).repartition("word").dropDuplicates(["word", "near"])
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = pairs.groupBy(F.col("word").alias("found")).agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= F.lit(ratio) * F.col("n")
    named = words.join(near, words["word"] == near["found"], "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")
    )
    return _with_roots(stage(named, work_dir(words.sparkSession, "forms"))).select("word", "form", "root", "n", "n_near", "form_n")
