"""Every stage's decision shows in what the next one gets."""

from __future__ import annotations

import os

import corpus_pipeline as C


def test_stages(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counts = [docs.count()]
    for name, stage in C.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns, name
        docs = C.materialized(after, "stage")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0
    kept = {r.doc_id: r.text for r in docs.collect()}
    pieces = C.run(spark, tables).collect()
    assert {r.doc_id for r in pieces} == set(kept)
    assert not any("@mail7.example.com" in t for t in kept.values())


def test_empty_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in C.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.count() == 0
