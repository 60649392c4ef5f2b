"""Pseudonyms keep format and links, and the key turns permuted values back."""

from __future__ import annotations

import datetime
import re

from strokeflow.llm import pseudonyms as P

#: Personal data made up for the test; nobody's.
TEXTS = [
    None, "", "nothing here, version 2.0 of 3.14 and 2024", "card 4111111111111111 and 4111 1111 1111 1111, acct 1234567890123",
    "+1 (017) 555-7713 212-555-0142 +4915112345678", "078-05-1120 born 1985-02-28, 1900-01-01 2099-12-31 but 2023-02-31",
    "host 10.0.0.1. and 255.255.255.255, not 1.2.3 or 256.1.1.1.", 'a.b@mail7.example.com. token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"###',
    "x" * 100_000 + " 7536784127813050 4845168114407329", "4111111111111111",
]


def luhn(number: str) -> bool:
    d = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0


def test_round_trip_and_format(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    hidden = P.pseudonymised(docs, "k")
    new = {r.doc_id: r.text for r in hidden.collect()}
    back = {r.doc_id: r.text for r in P.pseudonymised(hidden, "k", back=True).collect()}
    for i, old in enumerate(TEXTS):
        if i != 7:
            assert back[i] == old
        if i > 2:
            assert new[i] != old and len(re.sub(r"\d+", "9", new[i])) > 0
    assert new[0] is None and new[1] == "" and new[2] == TEXTS[2]
    cards = re.findall(r"\d{4} ?\d{4} ?\d{4} ?\d{4}", new[3])
    assert len(cards) == 2 and all(map(luhn, cards)) and cards[1].replace(" ", "") == cards[0] == new[9]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} \d{3}-\d{3}-\d{4} \+491?\d+", new[4])
    dates = re.findall(r"\d{4}-\d\d-\d\d(?!\d)", new[5])
    assert len(dates) == 4 and dates[3] == "2023-02-31"
    assert all(1900 <= datetime.date.fromisoformat(d).year < 2100 for d in dates[:3])
    assert "10.0.0.1" not in new[6] and "not 1.2.3 or 256.1.1.1." in new[6]
    assert "a.b@" not in new[7] and "2abc3f" not in new[7] and new[7].endswith('"###')


def test_counts_and_other_keys(spark):
    docs = spark.createDataFrame([(1, "5500005555555559", 7)], "doc_id long, text string, n int")
    one, two = (P.pseudonymised(docs, k).first() for k in ("a", "b"))
    assert one.text != two.text and one.n == 7
    assert P.pseudonymised(docs.limit(0), "a").count() == 0
