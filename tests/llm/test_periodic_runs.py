"""Periodic runs against a search by plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from strokeflow.llm import periodic_runs as P

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(w: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every long enough run, by trying all periods."""
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            k = i
            while k + q < len(w) and w[k] == w[k + q]:
                k += 1
            if k + q - i >= 2 * q:
                found.setdefault((i, k + q - i), q)
            i = k + 1
    return sorted((s, n, q) for (s, n), q in found.items() if n >= max(6, 4 * q))


def test_groups_hold_the_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(400):
        t = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 30))]
        group, length = P.lyndon_groups(t)
        for i in range(len(t)):
            # a longest Lyndon word ends before the next smaller suffix
            smaller = next((j for j in range(i + 1, len(t)) if t[j:] < t[i:]), len(t))
            assert length[i] == smaller - i, t
        for i in range(len(t)):
            for j in range(i):
                assert (group[i] == group[j]) == (t[i : i + length[i]] == t[j : j + length[j]])


def test_runs_of_random_texts():
    rng = random.Random(2)
    for _ in range(600):
        t = [rng.randrange(3) for _ in range(rng.randrange(12))]
        for _ in range(rng.randrange(4)):
            phrase = [rng.randrange(rng.choice([2, 5])) for _ in range(rng.randrange(1, 6))]
            t += (phrase * 8)[: rng.randrange(1, len(phrase) * 7)] + [rng.randrange(3) for _ in range(rng.randrange(3))]
        assert P.runs(np.array(t, np.int64)) == plain_runs(t), t


def check(spark, texts: list) -> None:
    frame = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in P.digests(P.periodic_runs(frame)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        runs = plain_runs(w)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        r = got[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *(best or (None,) * 3)), t
        assert r.exponent_milli == (best and 1000 * best[1] // best[2])
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a " * 5, "a " * 6, "a\x0ba\x0ca\ta\ra a", "a b " * 4, "a b " * 3 + "a", "x " + "é ß\x85 " * 9 + "y", "same " * 7, "same " * 7]
    for _ in range(150):
        phrase = " ".join(rng.choice(["a", "b", "the", "The", "é"]) for _ in range(rng.randrange(1, 9)))
        other = " ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(30)))
        texts.append(f"{other} {' '.join([phrase] * rng.randrange(1, 9))} {other}\n{phrase}")
    check(spark, texts)


def test_long_texts(spark):
    rng = random.Random(4)
    check(spark, [" ".join(str(rng.randrange(50)) for _ in range(5000)) + " tick" * 3000, "tick tack tock " * 1000])


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert P.digests(P.periodic_runs(empty)).count() == 0
