"""Predictions of the pen: what they may depend on, and how good they are."""

from __future__ import annotations

import math
import random
from statistics import median

import pytest

from strokeflow.plans import pen

SCHEMA = "seq long, drawing_id string, ms long, x int, y int"


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_predictions_beat_the_last_position(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    strokes: dict = {}
    for r in spark.read.parquet(f"{tables}/stroke_points.parquet").collect():
        strokes.setdefault(r.drawing_id, []).append((r.ms, r.seq, r.x, r.y))
    got = {r.seq: r for r in pen.predict_pen_position(spark, tables).collect()}
    steps, expected = [], set()
    for points in strokes.values():
        points.sort()
        steps += [math.dist(a[2:], b[2:]) for a, b in zip(points, points[1:])]
        expected |= {p[1] for p in points[2:]}
    assert got.keys() == expected
    missed = [math.dist((r.x, r.y), (r.predicted_x, r.predicted_y)) for r in got.values()]
    assert all(map(math.isfinite, missed))
    assert median(missed) <= 0.95 * median(steps)


def _rows(strokes: dict) -> list:
    return [(1000 * s + i, name, i, *p) for s, (name, points) in enumerate(strokes.items()) for i, p in enumerate(points)]


def test_a_point_changes_later_predictions_only(spark, scratch):
    rng = random.Random(3)
    strokes = {}
    for name in map(str, range(30)):
        x, y, across, down = rng.randrange(1200), rng.randrange(600), rng.randrange(-9, 9), rng.randrange(-9, 9)
        strokes[name] = [(x + i * across + rng.randrange(3), y + i * down) for i in range(20)]

    def predicted(name: str) -> dict:
        points = spark.createDataFrame(_rows(strokes), SCHEMA)
        model = pen.learn_pen_model_to(points, f"{scratch}/{name}")
        return {r.seq: (r.predicted_x, r.predicted_y) for r in pen.predicted_positions_of(points, model, learned_from=True).collect()}

    before = predicted("before")
    strokes["7"][10] = (2**31 - 1, -(2**31))
    after = predicted("after")
    own = [k for k in before if k // 1000 == 7]
    assert [k for k in own if before[k] != after[k]][0] == 7011 and len(own) == 18

    # the stored model predicts a stroke that it has never seen
    model = spark.read.schema(pen.MODEL).json(f"{scratch}/before")
    new = spark.createDataFrame(_rows({"new": [(5 * i, 3 * i) for i in range(30)]}), SCHEMA)
    assert all(math.dist((r.x, r.y), (r.predicted_x, r.predicted_y)) < 1.5 for r in pen.predicted_positions_of(new, model).collect())


def test_few_strokes(spark):
    assert pen.pen_model_of(spark.createDataFrame([], SCHEMA)).count() == pen.FOLDS + 1
    one = spark.createDataFrame(_rows({"a": [(0, 0), (4, 0), (8, 0)]}), SCHEMA)
    rows = pen.predicted_positions_of(one, pen.pen_model_of(one), learned_from=True).collect()
    assert [(r.x, r.predicted_x, r.predicted_y) for r in rows] == [(8, 4.0, 0.0)]  # nothing else to learn from
