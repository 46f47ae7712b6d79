"""From raw documents to a training mix, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with the columns of
``documents``; the last also tells with what probability a document was drawn.  ``run`` writes every
stage's result and reads it back, so a lost executor repeats one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.decontaminate import find_leaks
from revlens.llm.labelled import training_texts
from revlens.llm.line_runs import drop_repeated_lines
from revlens.llm.mixing import mix_documents
from revlens.llm.ngram_join import ngram_classes
from revlens.llm.toxicity import fit_toxic_words, score_toxicity
from revlens.session import stage, work_dir
from revlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that are more likely toxic than not."""
    model = fit_toxic_words(training_texts(docs, read_table(spark, data_dir, "labels"), "toxic"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each repeated line in its first document only; a document that loses all its lines goes."""
    left = drop_repeated_lines(docs).where("n_dropped = 0 or n_dropped < n_lines")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80% or more: the one with the smallest id."""
    copies = ngram_classes(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "leftanti")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that hold a benchmark item, edited or not."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("leak_id")).distinct()
    leaks = stage(leaks, work_dir(spark, "leaks"))
    return docs.join(leaks, docs["doc_id"] == leaks["leak_id"], "leftanti")


def draw_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which large sources, languages and topics weigh less."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources to target weights", draw_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "pipeline")
    for k, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, data_dir), f"{folder}/{k}")
    return docs
