"""Messages, drawings and the point log they produce."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strokeflow.functions import messages
from strokeflow.plans import drawings as D
from tests import brute
from tests.oracle import assert_same, duck


def _messages(spark, data_dir, scale):
    return spark.read.parquet(os.path.join(data_dir, scale, "drawing_messages.parquet"))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_message_rules_match_brute_force(spark, data_dir, scale):
    msgs = _messages(spark, data_dir, scale)
    rows = {r["message_key"]: r["payload"] for r in msgs.collect()}
    verdicts = {k: brute.message_verdict(p) for k, p in rows.items()}
    rejected = {r["message_key"]: r["reason"] for r in D.rejected_messages_of(msgs).collect()}
    assert rejected == {k: v[0] for k, v in verdicts.items() if v[0] is not None}
    points = {}
    for r in D.ingested_points_of(msgs).collect():
        points.setdefault(r["message_key"], []).append((r["seq"], r["ms"], r["x"], r["y"], r["drawing_id"]))
    expected = {k: v[1] for k, v in verdicts.items() if v[0] is None and v[1]}
    assert set(points) == set(expected)
    ids = set()
    for k, parts in expected.items():
        got = sorted(points[k])
        assert [g[1:4] for g in got] == parts
        assert [g[0] for g in got] == list(range(len(parts)))
        assert len({g[4] for g in got}) == 1
        ids.add(got[0][4])
    assert len(ids) == len(expected)


def test_hand_worked_messages(spark):
    # Made-up payloads covering the decoding rules.
    rows = [
        ("a", '{"parts":[{"ms":2,"x":1,"y":1},{"ms":1,"x":9,"y":9},{"ms":1,"x":3,"y":3}]}'),
        ("b", '{"parts":[{"ms":2,"x":1,"y":1},{"ms":1,"x":9,"y":9},{"ms":1,"x":3,"y":3}]}'),
        ("c", '{"parts":[]}'),
        ("d", '{"parts":[{"ms":1,"x":1,"y":2,"z":0}]}'),
        ("e", '{"parts":[{"ms":1,"y":2}]}'),
        ("f", "{}"),
        ("g", "not json"),
        ("h", '{"parts":[{"ms":1,"x":1.5,"y":2}]}'),
        ("i", None),
        ("j", '{"parts":[{"ms":1,"x":2147483648,"y":2}]}'),
        ("k", '{"parts":null}'),
    ]
    msgs = spark.createDataFrame(
        [(k, 7, None, p) for k, p in rows], "message_key string, client_id long, received_at timestamp, payload string"
    )
    reasons = {r["message_key"]: r["reason"] for r in D.rejected_messages_of(msgs).collect()}
    assert reasons == {"e": "bad_part", "f": "no_parts", "g": "malformed", "h": "bad_part", "i": "missing",
                       "j": "bad_part", "k": "no_parts"}
    pts = D.ingested_points_of(msgs).orderBy("message_key", "seq").collect()
    assert [(r["message_key"], r["x"]) for r in pts] == [("a", 9), ("a", 3), ("a", 1), ("b", 9), ("b", 3), ("b", 1), ("d", 1)]
    assert len({r["drawing_id"] for r in pts if r["message_key"] in "ab"}) == 2


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "name", ["merge_drawings", "flatten_drawings", "drawings_to_point_log"]
)
def test_drawings_match_duckdb(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    query = getattr(D, name)
    sql = getattr(D, f"{name.upper()}_SQL")
    assert_same(query(spark, tables), duck(tables), sql)


def test_ingest_appends_once(spark, data_dir, scratch):
    msgs = _messages(spark, data_dir, "odd")
    log, manifest, bad = (os.path.join(scratch, n) for n in ("log", "manifest", "bad"))
    D.ingest_messages_to(msgs, log, manifest, bad, run_id="1")
    D.ingest_messages_to(msgs, log, manifest, bad, run_id="2")
    D.ingest_messages_to(msgs, log, manifest, bad, run_id="1")
    written = spark.read.option("recursiveFileLookup", "true").text(log)
    assert written.count() == D.ingested_points_of(msgs).count()
    assert spark.read.parquet(bad).count() == D.rejected_messages_of(msgs).count()


def test_messages_too_large_for_a_variant(spark):
    # Payloads made up for the test; small ones must give the same by either way.
    parts = '"parts":[{"ms":2,"x":1,"y":1},{"ms":1,"x":5,"y":-5}]'
    texts = {f'{{"more":[1,2],{parts}}}': True, f'{{"more":[1,2],{parts}}}]': False, f'{{"more":[1,2}}],{parts}}}': False, "[1]": True, '{"parts":"x"}': True}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, payload string")
    mark = F.sha2("payload", 256)
    both = rows.select("i", *(F.size(messages.parts_array(v)).alias(n) for n, v in {"small": messages.parsed("payload"), "large": messages._parsed_large(F.col("payload"), mark)}.items()))
    assert [r["small"] if r["small"] == r["large"] else r for r in both.orderBy("i").collect()] == [2, None, None, None, None]
    valid = rows.select("i", messages._parsed_large(F.col("payload"), mark).isNotNull().alias("valid")).orderBy("i").collect()
    assert [r.valid for r in valid] == list(texts.values())
