"""The run from pointer events to the hourly report, reruns and failures included."""

from __future__ import annotations

import os

import pytest

from strokeflow.plans import capture as C
from tests import brute

HOUR = 3_600_000


def plain_report(events) -> dict:
    hours: dict = {}
    spans: dict = {}
    for client, stroke, _, ms, x, y in brute.sessionize(events):
        hours.setdefault(ms // HOUR, []).append((x, y))
        spans.setdefault((client, stroke), []).append(ms)
    started: dict = {}
    for own in spans.values():
        started.setdefault(min(own) // HOUR, []).append(max(own) - min(own))
    return {h: (len(p), len(set(p)), sum(x for x, _ in p) / len(p), sum(y for _, y in p) / len(p), started.get(h, [])) for h, p in hours.items()}


def check(report, expected: dict) -> None:
    rows = report.selectExpr("unix_millis(hour) as ms", "*").collect()
    assert len(rows) == len(expected)
    for r in rows:
        n, pixels, x, y, durations = expected[r.ms // HOUR]
        assert (r.n_points, r.n_pixels, r.n_started) == (n, pixels, len(durations))
        assert abs(r.x_avg - x) < 1e-6 and abs(r.y_avg - y) < 1e-6
        assert r.avg_duration_ms is None if not durations else abs(r.avg_duration_ms - sum(durations) / len(durations)) < 1e-3


def _counts(spark, out: str) -> tuple:
    log = spark.read.text([f"{out}/point_log/{d}" for d in os.listdir(f"{out}/point_log") if d.startswith("batch=")]).count()
    return tuple(spark.read.parquet(f"{out}/{t}").count() for t in ("set_aside", "drawings", "points")) + (log,)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_report_and_rerun(spark, data_dir, scratch, scale):
    events = spark.read.parquet(f"{data_dir}/{scale}/pointer_events.parquet")
    expected = plain_report(events.toPandas())
    check(C.capture_to_report_to(events, scratch), expected)
    counts = _counts(spark, scratch)
    assert counts[2] == counts[3] == sum(h[0] for h in expected.values())
    check(C.capture_to_report_to(events, scratch), expected)
    assert _counts(spark, scratch) == counts


def test_failures_between_and_inside_steps(spark, data_dir, scratch, monkeypatch):
    events = spark.read.parquet(f"{data_dir}/odd/pointer_events.parquet")
    half = events.where("client_id % 2 = 0")
    C.capture_to_report_to(half, scratch)
    for step in ("append_to_log", "load_points"):
        with monkeypatch.context() as m:
            m.setattr(C, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                C.capture_to_report_to(events, scratch)
    C.append_to_log(spark, scratch)
    C.load_points(spark, scratch)
    # as if writing the newest part of the point table had failed half-way
    newest = max((f"{scratch}/points/{d}" for d in os.listdir(f"{scratch}/points")), key=os.path.getmtime)
    os.remove(f"{newest}/_SUCCESS")
    check(C.capture_to_report_to(events, scratch), plain_report(events.toPandas()))


def test_no_events(spark, data_dir, scratch):
    events = spark.read.parquet(f"{data_dir}/odd/pointer_events.parquet").limit(0)
    assert C.capture_to_report_to(events, scratch).count() == 0


def test_tasks_of_the_report_follow_the_points(spark, monkeypatch, capsys):
    monkeypatch.setattr(C, "PIXEL_ROWS", 10)
    points = spark.createDataFrame([(f"d{i % 7}", i * 60_000, i % 40, i % 9) for i in range(300)], "drawing_id string, ms long, x int, y int")
    report = C.hourly_activity_of(points)
    assert {tuple(r) for r in report.select("n_points", "n_pixels").collect()} == {(60, 60)}
    report.explain()
    assert ", 30), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_points_are_counted_with_their_drawings(spark, monkeypatch):
    # drawings without an id, and a time that no hour holds
    rows = [("a", 0, 1, 1), ("a", HOUR, 1, 1), (None, 5, 2, 3), (None, 7, 4, 3), ("b", 2**63 - 1, 9, 9)]
    points = spark.createDataFrame(rows, "drawing_id string, ms long, x int, y int")
    monkeypatch.setattr(type(points), "count", lambda _: 1 / 0)
    report = C.hourly_activity_of(points).selectExpr("unix_millis(hour)", "n_points", "n_pixels", "n_started", "avg_duration_ms").collect()
    assert sorted(map(tuple, report), key=str) == [(0, 3, 3, 2, (HOUR + 2) / 2), (HOUR, 1, 1, 0, None), (None, 1, 1, 1, 0.0)]
