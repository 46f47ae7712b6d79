"""The languages of a text and their shares, also where several are mixed.

Each language is known by how often it uses each run of three bytes within words.  A text is taken as a mixture: every word comes from one
of its languages, and expectation-maximisation finds the shares under which its words are likeliest.  A language stays in the mixture only
if the text's likelihood without it falls by more than a penalty that grows with the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.hashed_text import slices
from revlens.sources.tables import read_table

FOLDS, HELD_OUT = 3, 1
UNKNOWN = "und"
CELLS = 1 << 16
TURNS = 8
SHARED = 0.02
"""This part of every language's probability is spread over what any language writes, so that no word is impossible."""
FARTHEST = 12.0
"""A word counts as at most e^12 times less likely in one language than in another."""
PIECE = 1 << 22
"""So many probabilities are held at once."""

_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def held_out(doc_id: Column) -> Column:
    """Whether a document's language is kept for testing: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def _prepared(text: str) -> Column:
    """The text in lower case with a space at its end, so that no word reaches into the next text."""
    return F.concat(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), F.lit(" "))


def _runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cell of each run of three bytes, where it ends in ``data``, first run of each word); a word's edges count as a byte."""
    here = np.where(_LETTER[data], data, 0).astype(np.uint32)
    before = np.append(np.uint32(0), here[:-1])
    second = np.where(before > 0, np.append(np.uint32(0), before[:-1]), 0)
    at = np.flatnonzero((here > 0) | (before > 0))
    codes = (here + (before << 8) + (second << 16)).take(at).astype(np.uint32)
    return (codes * np.uint32(2654435761)) >> np.uint32(16), at, np.flatnonzero(before.take(at) == 0)


@dataclass
class Languages:
    """Names, log-probability of each cell in each language, and the languages' shares of all text.  It takes 256 kB for each language."""

    names: list[str]
    cells: np.ndarray
    shares: np.ndarray


def fit_languages(docs: DataFrame) -> Languages:
    """What the languages of ``docs(text, lang)`` look like, from every text with a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names, lang = np.unique(batch["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            for start, data, bounds in slices(batch["text"]):
                cells, at, _ = _runs(data)
                text = np.searchsorted(bounds, at, "right") - 1
                own = lang[start + text]
                for k in np.unique(own):
                    found = np.bincount(cells[own == k], minlength=CELLS)
                    total[names[k]] = total.get(names[k], 0) + found
        for name, counts in total.items():
            cells = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([str(name)] * len(cells)), pa.array(cells, pa.int32()), pa.array(counts[cells], pa.int64())], ["lang", "cell", "n"])

    def gather(table: pa.Table) -> pa.Table:
        counts = np.zeros(CELLS, np.float64)
        counts[table["cell"].to_numpy()] = table["n"].to_numpy()
        return pa.table({"lang": table["lang"][:1], "total": pa.array([counts.sum()]), "shares": pa.array([(counts / counts.sum()).astype(np.float32).tobytes()])})

    known = docs.where("text is not null and lang is not null").select(_prepared("text").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = known.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    rows = sorted(counts.groupBy("lang").applyInArrow(gather, "lang string, total double, shares binary").collect())
    if not rows:
        return Languages([], np.zeros((CELLS, 0), np.float32), np.zeros(0))
    cells = np.array([np.frombuffer(row["shares"], np.float32) for row in rows])
    common = (cells.mean(0) + 1 / CELLS) / 2
    total = np.array([row["total"] for row in rows])
    return Languages([row["lang"] for row in rows], np.log((1 - SHARED) * cells + SHARED * common).T.copy(), total / total.sum())


def mix_languages(words: np.ndarray, first: np.ndarray, usual: np.ndarray, penalty: float) -> np.ndarray:
    """The languages' shares in each text; those that left the mixture have none.

    ``words`` holds each word's log-probability in each language, ``first`` the first word of each text (none is empty), and ``usual`` the
    languages' shares in all texts, which count as one more word.
    """
    size = np.diff(np.append(first, len(words)))
    words = np.exp(np.maximum(words - words.max(1, keepdims=True), -FARTHEST))

    def fit(texts: np.ndarray, shares: np.ndarray, turns: int) -> tuple[np.ndarray, np.ndarray]:
        """The shares in some of the texts after a few turns, and the log-likelihood of the shares before the last."""
        count = size[texts]
        begin = np.cumsum(count) - count
        own = words if len(texts) == len(size) else words[np.repeat(first[texts] - begin, count) + np.arange(count.sum())]
        prior = usual * (shares > 0)
        for _ in range(turns):
            parts = own * np.repeat(shares, count, 0)
            total = parts.sum(1)
            shares = np.add.reduceat(parts / total[:, None], begin) + prior
            shares /= shares.sum(1, keepdims=True)
        return shares, np.add.reduceat(np.log(total), begin)

    everyone = np.arange(len(size))
    shares, _ = fit(everyone, np.tile(usual, (len(size), 1)), TURNS)
    shares[(shares * size[:, None] < 1) & (shares < shares.max(1, keepdims=True))] = 0
    shares /= shares.sum(1, keepdims=True)
    open_texts = np.flatnonzero((shares > 0).sum(1) > 1)
    while len(open_texts):
        mixed, with_it = fit(open_texts, shares[open_texts], 2)
        least = np.where(mixed > 0, mixed, 2).argmin(1)
        fewer = mixed.copy()
        fewer[np.arange(len(least)), least] = 0
        fewer /= fewer.sum(1, keepdims=True)
        fewer, without = fit(open_texts, fewer, 2)
        drop = with_it - without <= penalty * np.log1p(size[open_texts])
        shares[open_texts] = np.where(drop[:, None], fewer, mixed)
        open_texts = open_texts[drop & ((fewer > 0).sum(1) > 1)]
    return shares


def detect_languages(docs: DataFrame, languages: Languages, penalty: float = 3.0) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``languages``.

    ``languages`` lists the languages of the text's mixture and their shares by falling share; ``lang_pred`` is the first, ``score`` its
    share.  A null text, one without a letter, and any text where no language is known is ``und`` with score 0 and an empty list.  Every row
    is judged by its own text, repeated ones too; columns of ``docs`` with one of the three names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(languages)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "languages")]
    schema = pa.schema([("found", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))])

    def judge(data: np.ndarray, bounds: np.ndarray) -> list[list[dict]]:
        names, cells, usual = known.value.names, known.value.cells, known.value.shares
        found: list[list[dict]] = [[] for _ in bounds[1:]]
        runs, at, first = _runs(data)
        if not len(names) or not len(first):
            return found
        words = np.empty((len(first), len(names)), np.float32)
        step = max(1, PIECE // len(names))
        ends = np.append(first[1:], len(runs))
        low = 0
        while low < len(first):
            high = max(low + 1, int(np.searchsorted(ends, first[low] + step, "right")))
            words[low:high] = np.add.reduceat(cells[runs[first[low] : ends[high - 1]]], first[low:high] - first[low])
            low = high
        before = np.searchsorted(at[first], bounds)
        texts = np.flatnonzero(np.diff(before))
        shares = mix_languages(words / 3, before[texts], usual, penalty)
        for text, own in zip(texts, shares):
            order = [k for k in np.argsort(-own, kind="stable") if own[k] > 0]
            found[text] = [{"lang": names[k], "share": float(own[k])} for k in order]
        return found

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, bounds in slices(batch["_text"]):
                found += judge(data, bounds)
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "_text"]
            yield pa.record_batch([*columns, pa.array(found, schema.field("found").type)], [*(n for n in batch.schema.names if n != "_text"), "_found"])

    lettered = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*kept, F.when(lettered, _prepared("text")).otherwise(" ").alias("_text"))
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    found = rows.mapInArrow(detect, f"{kinds}, _found array<struct<lang: string, share: double>>")
    best = F.get("_found", F.lit(0))
    return found.select(*kept, F.coalesce(best["lang"], F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce(best["share"], F.lit(0.0)).alias("score"), F.col("_found").alias("languages"))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's main language and all languages found in it, learned from two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    languages = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = detect_languages(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")
