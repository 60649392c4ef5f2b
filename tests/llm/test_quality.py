"""The rule ledger against a plain version, odd texts included."""

from __future__ import annotations

import re
from collections import Counter

from strokeflow.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Texts made up for the test.
TEXTS = [
    None, "", " \n\t ", "a", "a b c a b c a b", "x y z\nx y z\n\nx y z \n", "é ß 𝒳𝒴 # $|<", "\x0bodd\x0cspaces\rhere\x1fjoined",
    "same " * 60, " ".join(f"w{i}" for i in range(70)), " ".join(f"W{i}AB" for i in range(70)), "one two three " * 3 + "four " * 2,
    " ".join(f"v{i % 997}" for i in range(20_000)),
]


def plain(text: str | None) -> tuple:
    text = text or ""
    w = WORD.findall(text)
    grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    count = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    base = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), base


def test_measures_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, None, "x")], "doc_id long, text string, failed string")
    rows = quality.ledger(docs).withColumn("base", ~quality.passes(quality.BASE)).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base) == plain(TEXTS[r.doc_id]), r.doc_id


def test_policies_and_ablation_read_only_the_bits(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    entries = quality.ledger(docs)
    failed = {r.doc_id: r.failed for r in entries.collect()}
    bit = {name: 1 << i for i, (name, _) in enumerate(quality.RULES)}
    got = {(r.policy, r.rule): (r.n_failed, r.n_rejected_alone) for r in quality.ablation(entries).collect()}
    for policy in (quality.BASE, quality.PROSE):
        for rule in policy.rules:
            want = sum(f & bit[rule] > 0 for f in failed.values()), sum(f & policy.mask == bit[rule] for f in failed.values())
            assert got[policy.version, rule] == want
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert kept == {i for i, f in failed.items() if f == 0} and 9 in kept and 10 not in kept


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.ledger(docs).count() == 0 and quality.keep_good(docs).columns == docs.columns


def test_clashing_names(spark):
    docs = spark.createDataFrame([(1, "good plain words here. " * 30, "a", 7, 8), (2, "x", "b", 7, 8)], "doc_id long, text string, _words string, n_words int, failed int")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {(r._words, r.n_words, r.failed) for r in kept.collect()} <= {("a", 7, 8)}
