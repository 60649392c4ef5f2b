"""Classes against all pairs compared by brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from strokeflow.llm import near_dups as N

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> Counter:
    w = WORD.findall(text or "")
    return Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))


def plain(docs: dict) -> dict:
    """Components of all pairs with a weighted similarity of 0.8 or more."""
    sets = {i: shingles(t) for i, t in docs.items()}
    where = defaultdict(list)
    label = {i: i for i in docs}

    def top(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i in sorted(docs):
        near = {j for s in sets[i] for j in where[s]}
        for j in near:
            shared = (sets[i] & sets[j]).total()
            if 5 * shared >= 4 * (sets[i].total() + sets[j].total() - shared):
                a, b = sorted((top(i), top(j)))
                label[b] = a
        for s in sets[i]:
            where[s].append(i)
    return {i: top(i) for i in docs}


def got(spark, docs: dict) -> dict:
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, bands int")
    return {r.doc_id: r.class_id for r in N.classes(frame).collect()}


def test_edited_copies_and_odd_texts(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(10_000)}"
    docs = {-1: None, -2: "", -3: " \n ", -4: "two words", -5: "two  words", -6: "two word", -7: "rep eat " * 3_000, -8: "rep eat " * 3_010}
    base = [word() for _ in range(300)]
    for i in range(150):  # each like the original, few like each other
        copy = list(base)
        for _ in range(i and 6):
            copy[rng.randrange(300)] = word()
        docs[i] = " ".join(copy)
    docs |= {1000 + i: " ".join(word() for _ in range(80)) for i in range(50)}
    assert got(spark, docs) == plain(docs)
    assert got(spark, {}) == {}


def test_many_groups_with_one_template(spark):
    """Groups share two thirds of their words, so their buckets mix; only members of one group are alike."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10_000)}"
    form = [word() for _ in range(200)]
    docs = {}
    for group in range(40):
        own = [word() for _ in range(100)]
        for copy in range(3):
            docs[group * 3 + copy] = " ".join(form + own[:50] + [word()] * (copy > 0) + own[50:])
    assert got(spark, docs) == plain(docs)


def test_given_documents(spark, data_dir):
    frame = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    docs = {r.doc_id: r.text for r in frame.collect()}
    assert got(spark, docs) == plain(docs)
    kept = {r.doc_id for r in N.keep_one(frame).collect()}
    assert kept == set(plain(docs).values())


def test_signatures_estimate_weighted_similarity():
    a, b = " ".join(f"x{i}" for i in range(400)), " ".join(f"x{i}" for i in range(80, 480))
    c = " ".join(["q"] * 100)
    d = " ".join(["q"] * 50)
    cell, counts = N.cells(pa.array([a, b, c, d]))
    signed = N.signatures(cell, counts, 4000)
    want = [316 / 476, 46 / 96]
    for (i, j), share in zip([(0, 1), (2, 3)], want):
        assert abs((signed[i] == signed[j]).mean() - share) < 0.04
    assert (signed[0] == signed[2]).mean() == 0 and np.unique(signed[0]).size > 390
