"""Stroke speed, load delay, client clock and duplicate payload reports on
small hand-built tables, checked against direct computations."""

from __future__ import annotations

import datetime
import math

import pytest

from strokeflow.plans import drawings as D
from strokeflow.plans import point_reports as R
from strokeflow.plans import strokes as S

UTC = datetime.timezone.utc
POINTS_SCHEMA = "seq bigint, drawing_id string, ms bigint, x int, y int, ingested_at timestamp"
EVENTS_SCHEMA = "client_id bigint, seq bigint, ms bigint, kind string, x int, y int, received_at timestamp"
MESSAGES_SCHEMA = "message_key string, client_id bigint, received_at timestamp, payload string"

T0 = datetime.datetime(2026, 3, 14, 15, 0, tzinfo=UTC)
T0_MS = int(T0.timestamp() * 1000)


def _points(spark):
    loaded = T0 + datetime.timedelta(minutes=5)
    late = T0 + datetime.timedelta(hours=3)
    rows = [
        # a: 3-4-5 segment in 100 ms, then a repeated release point.
        (1, "a", T0_MS, 0, 0, loaded),
        (2, "a", T0_MS + 100, 3, 4, loaded),
        (3, "a", T0_MS + 100, 3, 4, loaded),
        # b: a single point.
        (4, "b", T0_MS + 10, 5, 5, late),
        # c: two points sharing an ms, then a slower segment; seq order differs from ms order.
        (7, "c", T0_MS + 1000, 6, 8, late),
        (5, "c", T0_MS, 0, 0, late),
        (6, "c", T0_MS, 0, 2_000_000_000, late),
        # d: wild coordinates, so widths need 64 bits.
        (8, "d", T0_MS + 3_600_000, -2_000_000_000, 0, loaded),
        (9, "d", T0_MS + 3_600_500, 2_000_000_000, 0, loaded),
    ]
    return spark.createDataFrame(rows, POINTS_SCHEMA)


def test_stroke_speed_stats(spark):
    got = {r.drawing_id: r for r in R.stroke_speed_stats_of(_points(spark)).collect()}
    a = got["a"]
    assert (a.n_points, a.path_length, a.duration_ms) == (3, 5.0, 100)
    assert a.mean_speed == pytest.approx(50.0) and a.peak_speed == pytest.approx(50.0)
    b = got["b"]
    assert (b.n_points, b.path_length, b.duration_ms, b.mean_speed, b.peak_speed) == (1, 0.0, 0, None, None)
    c = got["c"]
    far = math.hypot(6, 8 - 2_000_000_000)
    assert c.path_length == pytest.approx(2_000_000_000 + far)
    # The first segment has no time step, so only the second has a speed.
    assert c.peak_speed == pytest.approx(far)
    assert c.mean_speed == pytest.approx((2_000_000_000 + far))
    assert got["d"].path_length == pytest.approx(4e9)


def test_stroke_bounding_boxes_by_hour(spark):
    got = {r.hour: r for r in R.stroke_bounding_boxes_by_hour_of(_points(spark)).collect()}
    first = got[datetime.datetime(2026, 3, 14, 15, 0)]
    assert first.n_strokes == 3
    assert (first.min_x, first.max_x, first.min_y, first.max_y) == (0, 6, 0, 2_000_000_000)
    assert first.mean_width == pytest.approx((3 + 0 + 6) / 3)
    second = got[datetime.datetime(2026, 3, 14, 16, 0)]
    assert (second.n_strokes, second.mean_width, second.mean_height) == (1, 4e9, 0.0)


def test_late_load_report(spark):
    (row,) = R.late_load_report_of(_points(spark)).collect()
    assert row.day == datetime.date(2026, 3, 14)
    assert (row.n_strokes, row.n_late) == (4, 2)
    assert row.worst_delay_ms == 3 * 3_600_000 - 10


def test_client_clock_skew(spark):
    received = T0
    rows = []
    # Client 1: a good clock, with one event delivered twice (the same row).
    for seq, lag in enumerate([10, 20, 30, 40]):
        rows.append((1, seq, T0_MS - lag, "move", 1, 1, received))
    rows.append(rows[-1])
    # Client 2: three hours behind for most events, one on time.
    for seq in range(5):
        off = 0 if seq == 0 else 3 * 3_600_000
        rows.append((2, seq, T0_MS - off, "move", 1, 1, received))
    # Client 3: a clock set to the year 2000.
    y2k = int(datetime.datetime(2000, 1, 1, tzinfo=UTC).timestamp() * 1000)
    rows.append((3, 0, y2k, "down", 1, 1, received))
    got = {r.client_id: r for r in S.client_clock_skew_of(spark.createDataFrame(rows, EVENTS_SCHEMA)).collect()}
    # Four distinct events: the lower of the two middle values.
    assert (got[1].n_events, got[1].median_skew_ms, got[1].clock) == (4, 20, "ok")
    assert (got[2].n_events, got[2].median_skew_ms, got[2].clock) == (5, 3 * 3_600_000, "hours")
    assert got[3].clock == "years" and got[3].median_skew_ms == T0_MS - y2k


def test_client_clock_skew_of_a_large_client_stays_close(spark):
    # 50,000 events of one client: the sketch's answer stays within n / accuracy ranks.
    events = spark.range(50_000).selectExpr(
        "7L AS client_id", "id AS seq", f"{T0_MS}L - id AS ms", "'move' AS kind", "0 AS x", "0 AS y",
        "timestamp_millis(" + str(T0_MS) + "L) AS received_at",
    )
    (row,) = S.client_clock_skew_of(events).collect()
    assert row.n_events == 50_000
    assert abs(row.median_skew_ms - 24_999) <= 50_000 / S.MEDIAN_ACCURACY + 1


def test_duplicate_payloads(spark):
    t = T0
    later = T0 + datetime.timedelta(seconds=1)
    same = '{"parts":[{"ms":1,"x":2,"y":3}]}'
    rows = [
        ("k1", 1, later, same),
        ("k1", 1, later, same),  # a retry of k1
        ("k2", 2, t, same),
        ("k3", 3, t, '{"parts":[]}'),
        ("k4", 4, t, None),
        ("k5", 5, t, None),
    ]
    got = sorted(D.duplicate_payloads_of(spark.createDataFrame(rows, MESSAGES_SCHEMA)).collect())
    assert [(r.message_key, r.n_rows, r.n_keys, r.n_messages, r.first_key, r.first_client_id) for r in got] == [
        ("k1", 2, 2, 3, "k2", 2),
        ("k2", 1, 2, 3, "k2", 2),
    ]
    assert len({r.payload_hash for r in got}) == 1


def test_brush_density_matches_brute_force(spark):
    # Made-up points: a repeated point, neighbours whose brushes overlap, and a
    # point far from the rest.
    pts = [(0, 0), (0, 0), (3, 4), (10, -2), (-7, 7), (500, 300)]
    df = spark.createDataFrame([(i, "d", 0, x, y, T0) for i, (x, y) in enumerate(pts)], POINTS_SCHEMA)
    expected = {}
    for px, py in pts:
        for dx in range(-5, 6):
            for dy in range(-5, 6):
                expected[(px + dx, py + dy)] = expected.get((px + dx, py + dy), 0) + 1
    got = {(r.x, r.y): r.total for r in R.brush_density_of(df).collect()}
    assert got == expected
    assert sum(got.values()) == 121 * len(pts)


def test_brush_density_fails_beyond_32_bits(spark):
    df = spark.createDataFrame([(1, "d", 0, 2**31 - 3, 0, T0)], POINTS_SCHEMA)
    with pytest.raises(Exception):
        R.brush_density_of(df).collect()


def test_brush_tasks_follow_the_points(spark, monkeypatch, capsys):
    monkeypatch.setattr(R, "BRUSH_ROWS", 2)
    pts = [(i * 7, i % 9) for i in range(60)]
    density = R.brush_density_of(spark.createDataFrame([(i, "d", 0, x, y, T0) for i, (x, y) in enumerate(pts)], POINTS_SCHEMA))
    assert density.agg({"total": "sum"}).first()[0] == 121 * len(pts)
    density.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(y#" in plan and ", 30), REPARTITION_BY_NUM" in plan and ", 165), REPARTITION_BY_NUM" in plan
