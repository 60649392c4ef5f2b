"""Redrawn and thinned-out strokes against plain Python with exact fractions."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from strokeflow.plans import canvas as C

SCHEMA = "seq long, drawing_id string, ms long, x int, y int"


def strokes_by_id(rows) -> dict:
    out: dict = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        out.setdefault(r[1], []).append(r)
    return out


def line(x0, y0, x1, y1):
    """The canvas pixels of a line; only steps whose longer axis is on the canvas are tried."""
    dx, dy = x1 - x0, y1 - y0
    n = max(abs(dx), abs(dy))
    if n == 0:
        steps = [0]
    elif abs(dx) == n:
        steps = [abs(x - x0) for x in range(1200) if (x - x0) * dx >= 0 and abs(x - x0) <= n]
    else:
        steps = [abs(y - y0) for y in range(600) if (y - y0) * dy >= 0 and abs(y - y0) <= n]

    def rounded(k, d):
        up = (2 * k * abs(d) + n) // (2 * n) if n else 0
        return up if d >= 0 else -up

    for k in steps:
        x, y = x0 + rounded(k, dx), y0 + rounded(k, dy)
        if 0 <= x < 1200 and 0 <= y < 600:
            yield x, y


def plain_canvas(rows) -> set:
    seen: dict = {}
    for name, points in strokes_by_id(rows).items():
        rank = points[-1][2], name.encode()
        for a, b in zip([points[0], *points], points):
            for pixel in line(*a[3:5], *b[3:5]):
                seen.setdefault(pixel, set()).add(rank)
    return {(*pixel, len(own), max(own)[1].decode()) for pixel, own in seen.items()}


def plain_simplified(rows) -> set:
    out = set()
    for name, points in strokes_by_id(rows).items():
        stay, todo = {0, len(points) - 1}, [(0, len(points) - 1)]
        while todo:
            a, b = todo.pop()
            (ax, ay), (bx, by) = points[a][3:5], points[b][3:5]
            best, at = Fraction(1), None
            for i in range(a + 1, b):
                x, y = points[i][3:5]
                length = (bx - ax) ** 2 + (by - ay) ** 2
                t = min(max(Fraction((x - ax) * (bx - ax) + (y - ay) * (by - ay), length), 0), 1) if length else 0
                far = (ax + t * (bx - ax) - x) ** 2 + (ay + t * (by - ay) - y) ** 2
                if far > best:
                    best, at = far, i
            if at is not None:
                stay.add(at)
                todo += [(a, at), (at, b)]
        out |= {(name, k, points[i][0], points[i][2], *points[i][3:5]) for k, i in enumerate(sorted(stay))}
    return out


def random_strokes(seed: int) -> list:
    rng = random.Random(seed)
    rows = []
    for s in range(150):
        far = rng.choice([3, 50, 1500, 1500, 40_000, 2**31 - 1])
        x, y = rng.randrange(1200), rng.randrange(600)
        for _ in range(rng.choice([1, 2, 3, 20, 60])):
            rows.append((len(rows), f"é{s}" if s % 3 else f"Z{s}", rng.randrange(40), x, y))
            x, y = (min(max(v + rng.randrange(-far, far + 1), -(2**31)), 2**31 - 1) if rng.random() < 0.8 else rng.randrange(600) for v in (x, y))
    return rows


def _tables(spark, data_dir, scale):
    return spark.read.parquet(f"{data_dir}/{scale}/stroke_points.parquet").select("seq", "drawing_id", "ms", "x", "y")


@pytest.mark.parametrize("seed", [1, 2])
def test_random_strokes(spark, seed):
    rows = random_strokes(seed)
    points = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in C.canvas_of(points).collect()} == plain_canvas(rows)
    got = [tuple(r) for r in C.simplified_strokes_of(points).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_simplified(rows)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_tables(spark, data_dir, scale):
    points = _tables(spark, data_dir, scale)
    rows = [tuple(r) for r in points.collect()]
    got = [tuple(r) for r in C.render_canvas(spark, f"{data_dir}/{scale}").collect()]
    assert len(got) == len(set(got)) and set(got) == plain_canvas(rows)
    assert {tuple(r) for r in C.simplify_strokes(spark, f"{data_dir}/{scale}").collect()} == plain_simplified(rows)


def test_far_lines_make_no_far_rows(spark):
    far = 2**31 - 1
    ends = [(-far, -far, far, far), (-far, 5, far, 5), (7, far, 7, -far), (-far, far, -5, far), (0, 0, far, 1), (far, 0, 1199, far)]
    lines = spark.createDataFrame(ends, "x0 int, y0 int, x1 int, y1 int")
    got = [(r.x, r.y) for r in C.line_pixels(lines).collect()]
    assert sorted(got) == sorted(p for e in ends for p in line(*e)) and len(got) < 5000


def test_one_stroke_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(i, "ab"[i // 90], i, i, (i * i) % 17) for i in range(100)]
        got = C.simplified_strokes_of(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
        assert {tuple(r) for r in got} == plain_simplified(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert C.canvas_of(none).count() == C.simplified_strokes_of(none).count() == 0


def test_tasks_follow_the_points(spark, monkeypatch, capsys):
    monkeypatch.setattr(C, "STROKE_ROWS", 100)
    rows = random_strokes(3)
    canvas = C.canvas_of(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in canvas.collect()} == plain_canvas(rows)
    canvas.explain()
    assert f", {-(-len(rows) // 100)}), REPARTITION_BY_NUM" in capsys.readouterr().out
