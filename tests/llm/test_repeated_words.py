"""Earlier-seen passages against a search by plain Python."""

from __future__ import annotations

import os
import random
import re

from strokeflow.llm import repeated_words as R

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(docs: dict) -> dict:
    seen, out = set(), {}
    for i in sorted(docs):
        w = WORD.findall(docs[i] or "")
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        out[i] = len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)
    return out


def check(spark, docs: dict) -> None:
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, runs int")
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in R.without_repeats(frame).collect()} == plain(docs)


def test_odd_texts(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "é", "word", "x\x1fy"]) + rng.choice(["", "", "\n", "\t\x0b"]) for _ in range(n))
    shared = text(60).split(" ")
    docs = {0: None, 1: "", 2: "one " * 19, 3: "one " * 20, 4: "two " * 21, 5: "p q r " * 40, 6: text(20_000)}
    for i in range(10, 90):
        k = rng.randrange(60)
        docs[-i if i % 5 == 0 else i] = " ".join([text(rng.randrange(9)), *shared[:k], *["new"] * (i % 2), *shared[k:]])
    docs[300], docs[301] = docs[11], docs[11] + " end"
    check(spark, docs)
    check(spark, {1: "only one"})
    check(spark, {})


def test_one_short_text_to_a_partition(spark):
    docs = {n: " ".join(f"w{k}" for k in range(n)) for n in range(1, 26)}
    frame = spark.createDataFrame(spark.sparkContext.parallelize(list(docs.items()), len(docs)), "doc_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in R.without_repeats(frame).collect()} == plain(docs)


def test_given_documents(spark, data_dir):
    for scale in ("odd", "sf0.01"):
        frame = spark.read.parquet(os.path.join(data_dir, scale, "documents.parquet"))
        check(spark, {r.doc_id: r.text for r in frame.collect()})


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    frame = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "x " + text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in R.without_repeats(frame).collect()) == [(0, 0), (1, 0), (1, 0), (2, 40)]
