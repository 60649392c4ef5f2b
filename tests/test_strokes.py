"""Sessionizing pointer events into strokes, and the reports built on strokes."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from strokeflow.plans import strokes as S
from tests import brute
from tests.oracle import assert_same, duck


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hand_worked_client(spark):
    # One made-up client: strokes are events 2,3,4,4 and 9,10,10; 1, 5, 6 are
    # outside a stroke, 7 and 8 are discarded by the down at 9, 11 never ends.
    kinds = ["move", "down", "move", "up", "move", "up", "down", "move", "down", "up", "down"]
    rows = [(1, i + 1, 100 * (i + 1), k, i, -i, None) for i, k in enumerate(kinds)]
    events = spark.createDataFrame(rows, "client_id long, seq long, ms long, kind string, x int, y int, received_at timestamp")
    got = _rows(S.strokes_of(events))
    assert got == [
        (1, 2, 0, 200, 1, -1), (1, 2, 1, 300, 2, -2), (1, 2, 2, 400, 3, -3), (1, 2, 3, 400, 3, -3),
        (1, 9, 0, 900, 8, -8), (1, 9, 1, 1000, 9, -9), (1, 9, 2, 1000, 9, -9),
    ]


@pytest.mark.parametrize("bucket", [S.SEQ_BUCKET, 997])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sessionize_matches_brute_force(spark, data_dir, scale, bucket):
    tables = os.path.join(data_dir, scale)
    events = spark.read.parquet(os.path.join(tables, "pointer_events.parquet"))
    expected = brute.sessionize(events.toPandas())
    got = _rows(S.strokes_of(events, seq_bucket=bucket))
    assert got == expected


def test_capture_time_stats_and_messages(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    events = spark.read.parquet(os.path.join(tables, "pointer_events.parquet"))
    strokes = brute.sessionize(events.toPandas())
    by_stroke = {}
    for c, s, i, ms, x, y in strokes:
        by_stroke.setdefault((c, s), []).append((i, ms, x, y))
    durations = [max(p[1] for p in v) - min(p[1] for p in v) for v in by_stroke.values()]
    stats = S.capture_time_stats(spark, tables).collect()
    assert len(stats) == 1
    assert stats[0]["min_drawing_time"] == min(durations)
    assert stats[0]["max_drawing_time"] == max(durations)
    assert abs(stats[0]["average_drawing_time"] - sum(durations) / len(durations)) < 1e-6

    messages = {(r["client_id"], r["stroke_seq"]): r for r in S.strokes_to_messages(spark, tables).collect()}
    assert set(messages) == set(by_stroke)
    for key, parts in by_stroke.items():
        m = messages[key]
        assert " " not in m["payload"]
        decoded = json.loads(m["payload"])["parts"]
        assert decoded == [{"ms": ms, "x": x, "y": y} for _, ms, x, y in sorted(parts)]
        assert m["n_parts"] == len(parts)


def test_client_stroke_stats(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    events = spark.read.parquet(os.path.join(tables, "pointer_events.parquet"))
    strokes = brute.sessionize(events.toPandas())
    per = {}
    for c, s, i, ms, x, y in strokes:
        per.setdefault(c, {}).setdefault(s, []).append(ms)
    got = {r["client_id"]: r for r in S.client_stroke_stats(spark, tables).collect()}
    assert set(got) == set(per)
    for c, st in per.items():
        d = [max(v) - min(v) for v in st.values()]
        r = got[c]
        assert (r["n_strokes"], r["n_points"], r["min_duration_ms"], r["max_duration_ms"]) == (
            len(st), sum(len(v) for v in st.values()), min(d), max(d))
        assert abs(r["avg_duration_ms"] - sum(d) / len(d)) < 1e-6


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_curate_pointer_events_matches_duckdb(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    assert_same(S.curate_pointer_events(spark, tables), duck(tables), S.CURATE_POINTER_EVENTS_SQL)


def test_curated_table_rerun_adds_nothing(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "odd")
    events = spark.read.parquet(os.path.join(tables, "pointer_events.parquet"))
    table, quarantine = os.path.join(scratch, "events"), os.path.join(scratch, "bad")
    S.curate_pointer_events_to(events, table, quarantine)
    first = spark.read.parquet(table).count()
    S.curate_pointer_events_to(events, table, quarantine)
    again = spark.read.parquet(table)
    assert again.count() == first == S.curated_events_of(events).count()
    assert again.select("client_id", "seq").distinct().count() == first
    assert spark.read.parquet(quarantine).count() == S.set_aside_events_of(events).count()


def test_set_aside_events_are_picked_before_copies_are_dropped(spark):
    # Made-up events, two of them delivered twice.
    rows = [(1, 1, " Up\t", 1), (1, 2, "wheel", 2), (1, 2, "wheel", 2), (1, 3, None, 3), (2, 3, "DOWN", None), (2, 3, "DOWN", None), (2, 4, "", 4)]
    events = spark.createDataFrame(rows, "client_id long, seq long, kind string, x int").withColumn("y", F.lit(0))
    bad = S.set_aside_events_of(events)
    assert _rows(bad.select("client_id", "seq", "reason")) == [(1, 2, "unknown_kind"), (1, 3, "unknown_kind"), (2, 3, "missing_point"), (2, 4, "unknown_kind")]
    plan = bad._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")  # the filter stands below, next to the input
