"""The corpus pipeline keeps what its stages promise."""

from __future__ import annotations

import corpus_pipeline


def test_stages_hand_documents_on(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, small_dir))
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= kept and len(left) > 0.5 * len(kept)
        kept = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept
