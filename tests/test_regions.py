"""Connected ink regions against a union-find over the same pixels."""

from __future__ import annotations

import os
import time

import pytest

from strokeflow.plans import regions as G


def _union_find_regions(pixels):
    parent = {p: p for p in pixels}

    def find(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p

    for (x, y) in pixels:
        for dx, dy in G.FORWARD_NEIGHBOURS:
            q = (x + dx, y + dy)
            if q in parent:
                ra, rb = find((x, y)), find(q)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for p in pixels:
        members.setdefault(find(p), []).append(p)
    out = {}
    for ps in members.values():
        low = min(ps)
        for p in ps:
            out[p] = (low[0], low[1], len(ps))
    return out


def test_hand_made_regions(spark):
    # Made-up pixels: a diagonal chain, a lone pixel and a far pair.
    pts = [(0, 0), (1, 1), (2, 2), (2, 3), (10, 10), (-5, 7), (-4, 7), (2, 2)]
    df = spark.createDataFrame(pts, "x int, y int")
    got = {(r["x"], r["y"]): (r["region_x"], r["region_y"], r["region_size"]) for r in G.regions_of(df).collect()}
    assert got == _union_find_regions(set(pts))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_regions_match_union_find(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    pts = spark.read.parquet(os.path.join(tables, "stroke_points.parquet"))
    pixels = {(r["x"], r["y"]) for r in pts.select("x", "y").distinct().collect()}
    t = time.time()
    got = {(r["x"], r["y"]): (r["region_x"], r["region_y"], r["region_size"]) for r in G.ink_regions(spark, tables).collect()}
    print("regions seconds", time.time() - t)
    assert got == _union_find_regions(pixels)


def test_small_tiles_and_batches_split_mid_tile(spark):
    # Made-up pixels: random blobs around the origin, so regions cross many
    # 4 x 4 tiles, plus pixels at the ends of the 32-bit range.
    import random

    rng = random.Random(7)
    pts = {(rng.randint(-12, 12), rng.randint(-12, 12)) for _ in range(300)}
    pts |= {(2**31 - 1, 2**31 - 1), (2**31 - 2, 2**31 - 1), (-(2**31), -(2**31))}
    df = spark.createDataFrame(sorted(pts), "x int, y int")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        got = {(r["x"], r["y"]): (r["region_x"], r["region_y"], r["region_size"]) for r in G.regions_of(df, tile=4).collect()}
    finally:
        spark.conf.set(key, before)
    assert got == _union_find_regions(pts)


def test_component_labels_match_union_find(spark):
    import random

    from strokeflow.operators.graph import component_labels

    rng = random.Random(11)
    nodes = list(range(400))
    # A long chain in shuffled id order, a random sparse graph, repeated edges,
    # self loops, and nodes with no edges at all.
    chain = nodes[:120]
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    edges += [(rng.randrange(120, 380), rng.randrange(120, 380)) for _ in range(200)]
    edges += edges[:30] + [(5, 5), (390, 390)]
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(ms) for ms in members.values() for n in ms}
    got = component_labels(
        spark.createDataFrame([(n,) for n in nodes], "id bigint"),
        spark.createDataFrame(edges, "a bigint, b bigint"),
    )
    assert {r["id"]: r["label"] for r in got.collect()} == expected
