from __future__ import annotations

import corpus_pipeline
from tests.conftest import scale_dir


def test_each_stage_works_on_what_is_left(spark):
    folder = scale_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert left and left <= ids
        if name in ("repeats", "mixture"):
            assert left == ids
        if name != "mixture":
            assert docs.columns == columns
        ids = left
    assert {"mix_slot", "mix_place"} <= set(docs.columns)
