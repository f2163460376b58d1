"""Prepare a corpus of documents for training: five stages, each stored before the next reads it.

Run it with ``run(spark, data_dir)`` over a folder with ``documents.parquet``
and ``benchmark.parquet``.  Stages pass on the columns of ``documents``; the
last adds how many words the training mix takes from each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm import decontaminate, exact_dedup, language_id, mixing, ngram_join
from zonescore.llm.store import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters or with an uncertain one go."""
    model = language_id.train(docs)
    return language_id.predict(docs, model).filter("accepted").select(*docs.columns)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest doc_id; the lower half of the ids is the stored snapshot."""
    groups = exact_dedup.deduplicate(*exact_dedup.by_age(docs))
    return docs.join(groups.filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its distinct runs of five words."""
    return ngram_join.one_of_each_group(docs, words=5, percent=80).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.without_items(docs, benchmark).select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the training mix, with the number of words taken from each (repeats counted)."""
    return mixing.mix(docs).filter("taken > 0")


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal_texts),
    ("near copies", one_of_near_copies),
    ("benchmark", without_benchmark),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the training mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
