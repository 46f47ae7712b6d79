"""Held-out accuracy of the two classifiers, the mix's shares, and the pipeline on odd rows."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import mixing
from revlens.llm.mixing import fit_topics, mix_documents, rake
from revlens.llm.quality import quality_of_documents
from revlens.llm.toxicity import maximal_segments, toxicity_of_documents
from tests.conftest import data_dir


def balanced_accuracy(spark, scores, label):
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet")).where(F.col(label).isNotNull())
    rows = scores.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("right")).collect()
    assert len(rows) == 2
    return sum(r.right for r in rows) / 2


def test_classifiers_on_held_out_labels(spark):
    assert balanced_accuracy(spark, toxicity_of_documents(spark, data_dir("sf0.1")), "toxic") > 0.9
    assert balanced_accuracy(spark, quality_of_documents(spark, data_dir("sf0.1")), "quality") > 0.9


def test_segments_equal_brute_force():
    draw = np.random.default_rng(6)
    for _ in range(50):
        scores = np.where(draw.random(14) < 0.4, draw.integers(1, 4, 14), -0.5)

        def search(low, high):
            best = max(((scores[a:b].sum(), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
            return search(low, best[2]) + [(best[2], best[3] - 1, best[0])] + search(best[3], high) if best[0] > 0 else []

        places = np.flatnonzero(scores > 0)
        found = maximal_segments(places, scores[places], 0.5)
        assert np.isclose(sum(s for *_, s in found), sum(s for *_, s in search(0, 14)))
        assert np.isclose(max((s for *_, s in found), default=0), max((s for *_, s in search(0, 14)), default=0))


def test_raked_words_meet_their_targets(spark):
    words = np.array([50.0, 20, 20, 10])
    fitted = rake(words, [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.6, 0.4]), np.array([0.65, 0.35])], 60)
    assert np.allclose([fitted[:2].sum(), fitted[[0, 2]].sum()], [36, 39]) and (fitted <= words + 1e-9).all()
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("some words to count").alias("text"), F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"), F.lit(None).cast("string").alias("lang"))
    drawn = {r.source: r["count"] for r in mix_documents(docs, {"source": {"big": 0.5, "small": 0.5}}, keep=0.6).groupBy("source").count().collect()}
    assert abs(drawn["big"] - 1800) < 150 and abs(drawn["small"] - 1800) < 150


def test_stages_take_odd_and_empty_tables(spark):
    kind = "doc_id long, text string, lang string, source string, n_chars int, topic string"
    rows = [(1, "a plain line of words\nand one more", "en", "s", 34, "clash"), (2, None, None, None, None, None), (3, "", "en", "s", 0, None), (3, "", "en", "s", 0, None), (None, "no id here, none", "en", "s", 16, None), (4, "word " * 50_000, "en", "s", 250_000, None)]
    for table in (rows, []):
        docs = spark.createDataFrame(table, kind)
        for name, step in corpus_pipeline.STAGES:
            kept = step(spark, docs, data_dir("sf0.001"))
            if name != corpus_pipeline.STAGES[-1][0]:
                assert kept.columns == docs.columns
                assert kept.count() == len(table), name
            else:
                assert kept.count() <= len(table)


def test_topics_follow_from_all_documents(spark):
    docs = spark.range(12000).selectExpr("id as doc_id", "if(id % 3 = 0, 'apple pear', 'stone') as text")
    weights, centres = fit_topics(docs)
    expected = {round(math.log(12001 / (n + 1)) + 0.1, 9) for n in (0, 4000, 8000)}
    assert {round(w, 9) for w in weights.tolist()} == expected and len(centres) == 2


def test_each_small_source_has_its_own_share(spark, monkeypatch):
    text = "some words to count"
    kind = "doc_id long, text string, source string, lang string"
    rows = [(k, text, "large", None) for k in range(2000)] + [(k, text, f"small {k}", None) for k in range(2000, 3999)] + [(3999, text, None, None)]
    shares = np.array([2000.0] + [1.0] * 2000) ** 0.8
    one = np.zeros(2001, int)
    words = np.array([8000.0] + [4.0] * 2000)
    expected = rake(words, [np.arange(2001), one, one], [shares / shares.sum(), np.ones(1), np.ones(1)], 12000) / words
    for cells in (mixing.LOCAL_CELLS, 10):
        monkeypatch.setattr(mixing, "LOCAL_CELLS", cells)
        found = {r.source: r.kept_with for r in mix_documents(spark.createDataFrame(rows, kind)).select("source", "kept_with").distinct().collect()}
        assert len(found) == 2001 and np.isclose(found["large"], expected[0]) and expected[0] < 0.6
        assert np.isclose(found[None], 1) and np.isclose(found["small 2000"], 1)
