"""The stages of the corpus pipeline on a small table."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = docs.selectExpr("100000 + doc_id doc_id", "cast(null as string) text", "lang", "source", "n_chars").limit(2)
    docs = docs.union(clean)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).checkpoint()
        assert left.columns == docs.columns and docs.count() * 0.7 < left.count() <= docs.count()
        assert left.filter("text is null").count() == 2
        docs = left
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
