"""The trie of conversations against one built by plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from strokeflow.llm import prefix_trie as T

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(convs: dict) -> set:
    """The nodes of ``convs``, a list of (role, text) per id."""
    members: dict = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    total = {}
    for node in sorted(members, key=len, reverse=True):
        below = [total[n] for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        saved = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        total[node] = len(below), sum(b[1] for b in below) or 1, saved + sum(b[2] for b in below)
    out = set()
    for node, own in members.items():
        ends = ",".join(map(str, sorted(c for c in own if len(convs[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(own), len(node), parent, len(own), *total[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def check(spark, convs: dict) -> None:
    rows = [(c, i if i else None, r or None, t or None, 1) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c, 0) for c in convs], "conv_id long, n int")
    got = [tuple(r) for r in T.prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(convs)


def test_random_conversations(spark):
    # Turns made up for the test.
    rng = random.Random(1)
    texts = ["", "hi", "hi there", "tell me\x0bmore", "é", "no " * 40]
    one = lambda: [(rng.choice(["user", "assistant", ""]), rng.choice(texts)) for _ in range(rng.randrange(7))]
    first, whole = ("user", "hi there"), one()
    convs = {c: one() for c in range(-5, 300)}
    convs |= {c: [first, *one()] for c in range(1000, 1300)}
    convs |= {c * 37: whole for c in range(100, 500)}
    convs |= {7000: [("user", "on and on")] * 300, 7001: [("user", "on and on")] * 299}
    check(spark, convs)


def test_few_conversations(spark):
    check(spark, {5: []})
    check(spark, {5: [("user", "hi")], 4: [("user", "hi")], 3: []})
    assert T.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_queue_in_files():
    rng = random.Random(2)
    queue, plain_queue = T.SpillingQueue(room=10, block=3), []
    for _ in range(3000):
        if plain_queue and rng.random() < 0.4:
            plain_queue.sort()
            assert queue.peek() == plain_queue[0] and queue.pop() == plain_queue.pop(0)
        else:
            item = (rng.randrange(50), rng.randrange(9))
            queue.push(item)
            plain_queue.append(item)
    assert [queue.pop() for _ in plain_queue] == sorted(plain_queue) and queue.peek() is None
