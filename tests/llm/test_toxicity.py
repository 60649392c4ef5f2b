"""Held-out accuracy, and texts that are odd."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strokeflow.llm import toxicity as T


def test_held_out_accuracy(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = T.toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").collect()
    right = sum(r.predicted == r.toxic for r in rows) / len(rows)
    caught = sum(r.predicted for r in rows if r.toxic) / sum(r.toxic for r in rows)
    wrong = sum(r.predicted for r in rows if not r.toxic) / sum(1 - r.toxic for r in rows)
    assert right > 0.93 and caught > 0.5 and wrong < 0.01
    assert all(0 <= r.score <= 1 for r in rows)


def test_recall_in_every_language(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    toxic = spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 1").select("doc_id")
    spoken = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").join(toxic, "doc_id")
    found = T.toxicity_scores(spark, tables).where("held_out").join(spoken, "doc_id").groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()
    recall = {r.lang: r.recall for r in found}
    assert recall.keys() == {"de", "en", "es", "fr"} and min(recall.values()) > 0.8, recall


def test_odd_rows(spark):
    #: Texts made up for the test.
    texts = [None, "", "!", "you are a st*pid 1diot", "word " * 50_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(6, "same", "x")], "doc_id long, text string, features string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(5)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0), labels.where("toxic = 1")):
        scores = [(r.doc_id, r.score) for r in T.fit(docs, some).score(docs).collect()]
        assert len(scores) == 8 and all(0 <= s <= 1 for _, s in scores) and len({s for i, s in scores if i > 4}) == 1
    found = {r.doc_id: r for r in T.with_features(docs).collect()}
    assert found[3].masked_insults >= 1 and found[0].insults == 0
    assert T.with_features(docs).where(F.col("words").isNull()).count() == 0


def test_disguised_insults(spark):
    #: Texts made up for the test, with the number of disguised insults in each.
    texts = {"1diot": 1, "$tupid": 1, "what the f*ck": 1, "an idiot! and an 1diot!": 1, "a m0r0n": 1, "idiot!": 0, "7 days, 3d and r*t": 0, "": 0}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.masked_insults for r in T.with_features(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
