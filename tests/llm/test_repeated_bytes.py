"""Repeated passages against a search by plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np

from strokeflow.llm import repeated_bytes as R


def plain(docs: dict, n: int = R.WINDOW) -> dict:
    data = {i: (t or "").encode() for i, t in docs.items()}
    seen = Counter(d[k : k + n] for d in data.values() for k in range(len(d) - n + 1))
    out = {}
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - n + 1):
            if seen[d[k : k + n]] > 1:
                gone[k : k + n] = True
        spans = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        out[i] = len(d), int(gone.sum()), spans, bytes(np.frombuffer(d, np.uint8)[~gone])
    return out


def check(spark, docs: dict) -> None:
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, runs int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in R.without_repeats(frame).collect()}
    assert got == plain(docs)


def odd_texts() -> dict:
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdé \n\x00") for _ in range(n))
    shared, docs = text(500), {0: None, 1: "", 2: "x" * 199, 3: "x" * 200, 4: "y" * 201, 5: "xyz" * 150}
    for i in range(10, 60):  # copies with an edit each, passages of all lengths, copies of copies
        k = rng.randrange(500)
        docs[i] = text(rng.randrange(60)) + shared[:k] + text(i % 2) + shared[k:]
        docs[i + 100] = text(50) + shared[k : k + rng.randrange(150, 260)] + text(50)
    docs[200], docs[201], docs[202] = docs[20], docs[20] + "!", text(3_000) * 2
    return docs


def test_odd_texts(spark, monkeypatch):
    check(spark, odd_texts())
    check(spark, {1: "only one"})
    check(spark, {})


def test_given_documents(spark, data_dir):
    for scale in ("odd", "sf0.001"):
        frame = spark.read.parquet(os.path.join(data_dir, scale, "documents.parquet"))
        check(spark, {r.doc_id: r.text for r in frame.collect()})


def test_long_texts_and_repeated_rows(spark):
    rng = random.Random(7)
    long = "".join(rng.choice("abcdefgh ") for _ in range(R.BLOCK * 2 + 777))
    part = long[R.BLOCK - 150 : R.BLOCK + 150]
    rows = [(1, long), (2, part), (3, "z" * 50 + part), (4, long[5_000:5_300]), (5, long[5_300:9_000]), (5, long[5_300:9_000]), (None, part)]
    got = {(r.doc_id, r.n_removed) for r in R.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 300 + 300 + 3_700), (2, 300), (3, 300), (4, 300), (5, 3_700), (None, 0)}
