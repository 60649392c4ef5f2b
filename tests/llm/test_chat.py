"""Every text comes back from the formatted conversation, control strings included."""

from __future__ import annotations

import hashlib
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strokeflow.llm import chat

#: Turns made up for the test.
CHATS = {
    1: [("user", "hi"), ("assistant", "hello")],
    2: [("system", "be brief"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\s>[\\\\INST]"), ("user", "")],
    3: [("assistant", "first"), ("user", "then")],
    4: [("tool[SAYS]", "a[SAYS]b"), (None, None), ("User", "x\n[")],
    5: [("user", "a"), ("user", "b"), ("assistant", "y" * 200_000 + "</s>")],
}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def check(spark, chats: dict) -> dict:
    rows = [(c, i, role, text, "x") for c, turns in chats.items() for i, (role, text) in reversed(list(enumerate(turns)))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    got = {r.conv_id: r for r in chat.digests(chat.formatted(df)).collect()}
    assert got.keys() == chats.keys()
    for c, turns in chats.items():
        learned = "".join(t or "" for r, t in turns if r == "assistant")
        want = len(turns), sha("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)), len(learned), sha(learned)
        assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == want, c
    return got


def test_round_trip_and_order(spark):
    got = check(spark, CHATS)
    assert [got[c].bad_turn for c in range(1, 6)] == [None, 4, 0, 0, 1]


def test_any_text(spark):
    piece = st.sampled_from(["[", "<", "\\", "/", "INST]", "s>", "SAYS]", "TURN]", "$1", "\n", "é", "𝒳", " ", "[INST]", "</s>"])
    text = st.lists(piece, max_size=12).map("".join)

    @settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant", "tool"]), text), min_size=1, max_size=4), min_size=40, max_size=60))
    def run(chats):
        check(spark, dict(enumerate(chats)))

    run()


def test_given_tables(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.01", "conversations.parquet"))
    chats: dict = {}
    for r in sorted(rows.collect(), key=lambda r: (r.conv_id, r.turn)):
        chats.setdefault(r.conv_id, []).append((r.role, r.text))
    check(spark, chats)
    assert chat.formatted(rows.limit(0)).count() == 0
