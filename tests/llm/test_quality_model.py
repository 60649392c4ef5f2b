"""Held-out accuracy of the quality model, and texts that are odd."""

from __future__ import annotations

import os

from strokeflow.llm import quality_model as Q


def test_held_out_accuracy(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    scores = Q.quality_scores(spark, tables)
    assert scores.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    kept = sum(r.predicted for r in rows if r.quality) / sum(r.quality for r in rows)
    passed = sum(r.predicted for r in rows if not r.quality) / sum(1 - r.quality for r in rows)
    assert kept > 0.98 and passed < 0.05, (kept, passed)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # Texts made up for the test.
    texts = [None, "", "\x0b", "one plain line of words", "JUNK!! JUNK!! JUNK!!", "word " * 50_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 0.5, 1) for i, t in enumerate(texts)] + [(7, "same", 0.5, 1)], "doc_id long, text string, score double, good int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)] + [(None, 1), (3, None), (3, 0)], "doc_id long, quality int")
    for some in (labels, labels.limit(0), labels.where("quality = 1")):
        scores = [(r.doc_id, r.score) for r in Q.fit(docs, some).score(docs).collect()]
        assert len(scores) == 9 and all(0 <= s <= 1 for _, s in scores)
        assert len({s for i, s in scores if i > 5}) == 1 and len({s for i, s in scores if i < 3}) == 1
    assert Q.fit(docs.limit(0), labels.limit(0)).score(docs.limit(0)).count() == 0


def test_unseen_words_are_known_by_their_form(spark):
    # Made-up texts: good ones are plain, bad ones carry signs; no word occurs in both halves.
    word = lambda i: "".join(chr(97 + (i * 7 + k * 3) % 26) for k in range(3 + i % 5))
    row = lambda i, far: (i, " ".join(word(i * 40 + k + far) + ("###" if i % 2 else "") for k in range(30)))
    docs = spark.createDataFrame([row(i, 0) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int")
    fresh = spark.createDataFrame([row(i, 13) for i in range(100, 110)], "doc_id long, text string")
    assert all((r.score > 0.5) == (r.doc_id % 2 == 0) for r in Q.fit(docs, labels).score(fresh).collect())
