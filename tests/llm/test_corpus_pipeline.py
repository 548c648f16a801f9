"""All stages in a row on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_little(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(step(spark, docs, folder), "test")
        assert docs.columns == columns
        assert before * 0.5 < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
