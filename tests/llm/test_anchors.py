"""Anchors with more surroundings than a task should hold."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from strokeflow.llm import anchors, repeated_bytes, repeated_words
from tests.llm import test_repeated_bytes, test_repeated_words

MOST = 30


@pytest.mark.parametrize(("operator", "against"), [(repeated_words, test_repeated_words), (repeated_bytes, test_repeated_bytes)])
def test_no_task_compares_all_surroundings_of_a_frequent_anchor(spark, monkeypatch, operator, against):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(1_000)) for _ in range(n))
    header = text(40)
    docs = {i: f"{text(40)} {header} {text(40)}" for i in range(60)}
    docs |= {100: docs[7], 101: header, 102: f"{header} {header}", 103: text(90), -5: f"x {header[9:]} é"}
    compare = operator._compare

    def counted(batches):
        batches = list(batches)
        pieces = Counter(key for b in batches for key, lead in zip(b.column(0).to_pylist(), b.column(5).to_pylist()) if lead >= 0)
        assert max(pieces.values(), default=0) <= MOST
        yield from compare(iter(batches))

    monkeypatch.setattr(anchors, "FREQUENT", MOST, raising=False)
    monkeypatch.setattr(operator, "_compare", counted)
    against.check(spark, docs)


@pytest.mark.parametrize("lead", [0, -1])
def test_copies_are_listed_in_parts(monkeypatch, lead):
    monkeypatch.setattr(anchors, "LISTED", 10, raising=False)
    n = 95
    columns = [[7] * n, [1] * n, list(range(n)), [0] * n, [1] * n, [lead] * n, [b"piece"] * n]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=list("abcdefg"))
    for both in (True, False):
        parts = list(anchors.distinct_pieces(iter([batch]), both))
        assert max(len(copies) for _, copies in parts) <= 11
        assert sorted(doc for _, copies in parts for doc, _, _ in copies) == list(range(not both, n))
        assert sum(len(firsts) for firsts, _ in parts) == (lead == 0)
