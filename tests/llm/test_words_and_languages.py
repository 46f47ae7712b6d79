"""Ranked search, spelling variants and languages against brute force, held-out labels and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import lexical_search, spelling_variants
from revlens.llm.languages import detect_languages, fit_languages, languages_of_documents
from revlens.llm.lexical_search import search_documents
from revlens.llm.spelling_variants import document_words, group_variants, vocabulary
from revlens.sources.tables import read_table
from tests.conftest import data_dir

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def best_documents(docs, items, k):
    """Scores straight from the definition, one document at a time."""
    terms = [(i, Counter(TERM.findall(text or ""))) for i, text in docs]
    terms = [(i, c) for i, c in terms if c]
    n, total = len(terms), sum(sum(c.values()) for _, c in terms)
    held = Counter(t for _, c in terms for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in terms:
            size = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * size)) for t in set(TERM.findall(text or "")) if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(item, place + 1, i, -score) for place, (score, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(rows, key=str)


@pytest.mark.parametrize("strip_words,ranges,block_bytes", [(1 << 20, 256, 1 << 20), (60, 2, 100)])
def test_search_equals_brute_force(spark, monkeypatch, strip_words, ranges, block_bytes):
    monkeypatch.setattr(lexical_search, "STRIP_WORDS", strip_words)
    monkeypatch.setattr(lexical_search, "RANGES", ranges)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    draw = random.Random(3)
    words = [f"w{k}" for k in range(40)] + ["é", "ß1"]
    text = lambda size: " ".join(words[min(int(draw.expovariate(0.15)), 41)] for _ in range(size))
    docs = [(k, text(draw.randint(1, 30))) for k in range(80)]
    docs += [(100, docs[5][1]), (100, docs[5][1]), (101, None), (102, ""), (103, ".,;"), (None, "w1 w2"), (104, "w3 " * 3000)]
    items = [(k, text(draw.randint(1, 12))) for k in range(12)] + [(20, None), (21, ""), (22, "unseen"), (23, "w1 w1 w1")]
    found = search_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"), spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect()), key=str) == best_documents(docs, items, 7)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert [(r.item_id, r.doc_id) for r in search_documents(docs, items).collect()] == [(1, 1)]


def variants(counts, ratio=2):
    """Near words by trying every edit of every word."""
    letters = set("".join(counts))
    near = {}
    for w in counts:
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))} | {w[:i] + a + w[i + 1 :] for i in range(len(w)) for a in letters}
        edits |= {w[:i] + a + w[i:] for i in range(len(w) + 1) for a in letters}
        near[w] = sorted((e for e in edits if e in counts and e != w), key=lambda e: (-counts[e], e))
    form = {w: e[0] if e and counts[e[0]] >= ratio * counts[w] else None for w, e in near.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("block", [1 << 16, 40])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK_LETTERS", block)
    draw = random.Random(8)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(1, 7))) for _ in range(350)} | {"x" * 300, "x" * 301, "x" * 299 + "y"}
    counts = {w: int(draw.expovariate(0.05)) + 1 for w in words}
    rows = [(w, n, 0) for w, n in counts.items()] + [(None, 5, 0), ("", 5, 0)]
    found = group_variants(spark.createDataFrame(rows, "word string, n long, near int")).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == variants(counts)


def test_vocabulary_of_odd_documents(spark):
    rows = [(1, "Straße straße STRAßE,strasse"), (2, None), (3, ""), (3, "Äpfel äpfel tiny"), (None, "Äpfel äpfel-Äpfel"), (4, "longword " * 20_000)]
    words = vocabulary(document_words(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {r.word: r.n for r in words.collect()} == {"straße": 3, "Äpfel": 3, "longword": 20_000}
    assert group_variants(words.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark):
    found = languages_of_documents(spark, data_dir("sf0.01")).where("held_out").select("doc_id", "lang_pred")
    right = found.join(read_table(spark, data_dir("sf0.01"), "documents").where("lang is not null"), "doc_id")
    shares = right.groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).collect()
    assert len(shares) == 4 and min(r.right for r in shares) > 0.95


def test_mixed_and_odd_texts(spark):
    # Two made-up languages that share no run of letters.
    draw = random.Random(2)
    first, second = ([" ".join("".join(draw.choice(s) for _ in range(3)) for _ in range(n)) for n in [200] * 20] for s in (["ba", "be", "do"], ["ki", "ku", "ré"]))
    known = fit_languages(spark.createDataFrame([(t, "one") for t in first] + [(t, "two") for t in second] + [(None, "one"), ("no language", None)], "text string, lang string"))
    texts = [first[0], second[0].upper(), first[1] + " " + second[1][:700], None, "", "12 + 30", "ж", first[2] * 60]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, second[3])], "doc_id int, text string").withColumn("score", F.lit("clash"))
    rows = detect_languages(docs, known).collect()
    found = {r.doc_id: r for r in rows[:-1]}
    assert [found[k].lang_pred for k in (0, 1, 2, 7)] == ["one", "two", "one", "one"] and rows[-1].lang_pred == "two"
    assert [(found[k].lang_pred, found[k].score, found[k].languages) for k in (3, 4, 5)] == [("und", 0.0, [])] * 3
    assert found[6].lang_pred in ("one", "two")
    words = np.array([len(first[1].split()), len(second[1][:700].split())])
    assert np.allclose([s.share for s in found[2].languages], words / words.sum(), atol=0.02)
    assert len(found[0].languages) == len(found[7].languages) == 1
    assert detect_languages(docs.limit(0), known).count() == 0
    none = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in detect_languages(docs, none).collect()} == {"und"}
