"""Stroke shapes, and the promises that their groups keep."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strokeflow.plans import shapes as S

SCHEMA = "seq long, drawing_id string, ms long, x int, y int"


def walked(points: list) -> list:
    """16 points evenly spaced along ``points``, found by walking them; centred and scaled."""
    steps = [math.dist(a, b) for a, b in zip(points, points[1:])]
    out = []
    for k in range(16):
        left, i = sum(steps) * k / 15, 0
        while i < len(steps) - 1 and left > steps[i]:
            left, i = left - steps[i], i + 1
        share = min(left / steps[i], 1) if steps[i] else 0
        out.append([a + (b - a) * share for a, b in zip(points[i], points[i + 1])])
    out = np.array(out) - np.mean(out, axis=0)
    return list((out / np.sqrt((out**2).sum())).ravel())


def _shapes(spark, strokes: dict) -> dict:
    rows = [(i, name, i, *p) for name, points in strokes.items() for i, p in enumerate(points)]
    return {r.drawing_id: r["shape"] for r in S.stroke_shapes_of(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_shapes(spark):
    zigzag = [(0, 0), (30, 40), (30, 40), (60, 0), (61, 7), (0, 9)]
    strokes = {
        "one": [(5, 5)], "still": [(7, 7)] * 4, "line": [(0, 0), (9, 0)], "zigzag": zigzag,
        "moved": [(3 * x + 500, 3 * y - 70) for x, y in zigzag], "far": [(-(2**31), 0), (2**31 - 1, 5), (0, 2**31 - 1)],
    }
    got = _shapes(spark, strokes)
    assert got.keys() == strokes.keys() - {"one", "still"}
    for name in got:
        assert np.allclose(got[name], walked(strokes[name]), atol=1e-9), name
    assert np.allclose(got["zigzag"], got["moved"])


def _k_means(shapes: np.ndarray, seed: int) -> float:
    """The cost of plain k-means from a random start."""
    centres = shapes[np.random.default_rng(seed).choice(len(shapes), 12, replace=False)]
    apart = lambda: ((shapes[:, None] - centres) ** 2).sum(2)
    for _ in range(50):
        group = apart().argmin(1)
        centres = np.array([shapes[group == k].mean(0) if (group == k).any() else centres[k] for k in range(12)])
    return float(apart().min(1).sum())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_groups_of_tables(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    shapes = {r.drawing_id: r["shape"] for r in S.stroke_shapes_of(spark.read.parquet(f"{tables}/stroke_points.parquet")).collect()}
    rows = S.group_strokes_by_shape(spark, tables).collect()
    assert sorted(r.drawing_id for r in rows) == sorted(shapes)
    own = np.array([shapes[r.drawing_id] for r in rows])
    group = np.array([r.shape_group for r in rows])
    assert sorted(set(group)) == list(range(12))
    centres = np.array([own[group == k].mean(0) for k in range(12)])
    apart = np.sqrt(((own[:, None] - centres) ** 2).sum(2))
    mine = apart[np.arange(len(own)), group]
    assert np.allclose([r.distance for r in rows], mine, atol=1e-6)
    assert (mine > apart.min(1) + 1e-9).mean() <= 0.01
    assert (mine**2).sum() <= 1.2 * min(_k_means(own, seed) for seed in range(10))


def test_few_shapes(spark):
    strokes = {f"{x}{y}{k}": [(k, k), (k + x * (k + 1), k + y * (k + 1))] for x, y in [(1, 0), (0, 1), (2, 3)] for k in range(5)}
    rows = [(i, name, i, *p) for name, points in strokes.items() for i, p in enumerate(points)]
    got = S.shape_groups_of(S.stroke_shapes_of(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(got) == 15 and {r.shape_group for r in got} == {0, 1, 2} and max(r.distance for r in got) < 1e-9
    assert len({(r.drawing_id[:2], r.shape_group) for r in got}) == 3
    assert S.shape_groups_of(S.stroke_shapes_of(spark.createDataFrame([], SCHEMA))).count() == 0
