"""Corpus jobs over stored tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``<table>.parquet``; every job reads its table whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm import (bpe, decontaminate, exact_dedup, language_id, lexical_search, line_dedup, mixing, ngram_join,
                           pii, quality, secrets, url_filter, whitening)

#: Site rules of the URL job: verdict, host, start of the path.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their distinct word triples."""
    return ngram_join.ngram_groups(_table(spark, data_dir, "documents"), words=3, percent=90)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter by hash of doc_id that the model never saw,
    so its accuracy can be read off the result.
    """
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train(documents.filter(~held_out))
    return (language_id.predict(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts across a stored snapshot (the lower half of the ids) and the load after it."""
    documents = _table(spark, data_dir, "documents")
    return exact_dedup.deduplicate(*exact_dedup.by_age(documents))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages, and what was deleted."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by site rules and a block list of hosts."""
    return url_filter.judge(_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes from every document, by source weights 3, 1, 2."""
    return mixing.mix(_table(spark, data_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the place of every span."""
    return pii.personal_data_report(_table(spark, data_dir, "documents"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, learned from the rated ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    ratings = _table(spark, data_dir, "labels").select(
        "doc_id", quality.grade(F.col("quality"), F.col("toxic")).alias("grade"))
    return quality.predict(documents, quality.train(documents, ratings)).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold items of the benchmark."""
    return decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and the place of every span."""
    return secrets.secret_report(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    ``ranks_path`` is a rank file of a byte-level BPE vocabulary, by default
    the one for many languages in the folder that ``TOKENIZER_DIR`` names.
    """
    codec = bpe.Codec(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = _table(spark, data_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(bpe.little_endian("ids"), 256).alias("ids_sha256"),
                          F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 16) -> DataFrame:
    """Every usable embedding along the directions of largest variance, scaled to variance 1; a row per component."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    rows, model, error = whitening.whiten(vectors, "embedding", components)
    shares = [v / model.total for v in model.variances] if model else []
    explained = F.array(*[F.lit(float(x)) for x in shares]).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("i")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
