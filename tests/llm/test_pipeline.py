"""The corpus pipeline on stored documents: every stage acts, and clean documents get through."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_drop_what_they_should(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("*", F.lit("x").alias("size"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_dir).persist()
        assert kept.columns == docs.columns
        left = kept.count()
        assert 0.85 * before < left <= before, name
        assert left < before or name == "language"
        docs, before = kept, left
    assert docs.select("text").distinct().count() == before
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert 0.6 * before < mixed.count() <= before


def test_whole_run_of_odd_rows(spark, tmp_path):
    rows = [(None, None, None, None, 0), (1, "", "en", None, 0), (2, "one two three four", "en", "a", 0),
            (2, "one two three four", "en", "a", 0), (3, "1 2 3", None, "b", 5)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "ab cd")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= {2}
