"""Point-log jobs: hand-worked lines, the eleven-output run and curation."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strokeflow.functions.log_lines import split_fields
from strokeflow.plans import log_jobs as L
from tests.oracle import assert_same, duck

# Made-up log: drawing a repeats its last pixel, b crosses an hour and goes
# negative, c has one point.
HAND_LINES = [
    "a,1000,2,4", "a,1500,3,4", "a,2000,3,4",
    "b,3599000,2,4", "b,3600000,-7,1", "b,3602000,0,-2",
    "c,7200000,2,5",
]


def _lines(spark, texts):
    rows = [("drawings/log", i * 100, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, byte_offset long, line string")


def test_hand_worked_log(spark):
    lines = _lines(spark, HAND_LINES)
    parsed = L.parse_once(lines)
    assert L.flat_map_to_neighbourhood_of(parsed).count() == 847
    assert sorted(tuple(r) for r in L.filter_even_points_of(parsed).collect()) == [(0, -2), (2, 4), (2, 4)]
    counts = {(r["x"], r["y"]): r["total"] for r in L.point_count_of(parsed).collect()}
    assert counts == {(2, 4): 2, (3, 4): 2, (-7, 1): 1, (0, -2): 1, (2, 5): 1}
    sums = {r["x"]: r["y_sum"] for r in L.fold_y_sum_by_x_of(parsed).collect()}
    assert sums == {-7: 1, 0: -2, 2: 13, 3: 8}
    cent = sorted((r["hour"].hour, r["x_avg"], r["y_avg"]) for r in L.hourly_centroid_of(parsed).collect())
    assert cent == [(0, 2.5, 4.0), (1, -3.5, -0.5), (2, 2.0, 5.0)]
    stats = L.drawing_time_stats_of(lines).collect()[0]
    assert (stats[0], stats[1], stats[2]) == (4000 / 3, 0, 3000)
    running = sorted((r["hour"].hour, r["n"], r["x"], r["y"]) for r in L.running_centroid_of(parsed).collect())
    assert running == [
        (0, 0, 0, 0), (0, 1, 2, 4), (0, 2, 2, 4), (0, 3, 2, 4), (0, 4, 2, 4),
        (1, 0, 0, 0), (1, 1, -7, 1), (1, 2, -3, 0),
        (2, 0, 0, 0), (2, 1, 2, 5),
    ]
    keys = {r["key"] for r in L.point_count_keyed_of(parsed).collect()}
    assert "-7:1" in keys and "0:-2" in keys


def test_malformed_lines(spark):
    # Made-up malformed lines and the rule each breaks first.
    texts = {
        "a,1,+2,-3": None, "a,1,2,3,,": None, ",1,2,3": None, "a,oops,2,3": "bad_ms",
        "a,1,2": "field_count", "a,1,2,3,4": "field_count", "": "field_count",
        "a,1, 2,3": "bad_x", "a,1,2.0,3": "bad_x", "a,1,2147483648,3": "bad_x",
        "a,1,2,3\r": "bad_y", "a,1,2,3,\r": "field_count", "a,1,2,٣": "bad_y",
    }
    lines = _lines(spark, list(texts))
    got = {r["line"]: r["reason"] for r in L.quarantined_lines_of(lines).collect()}
    assert got == {t: r for t, r in texts.items() if r is not None}
    points = sorted(tuple(r) for r in L.map_to_points_of(L.parse_once(lines)).collect())
    assert points == sorted([(2, -3), (2, 3), (2, 3), (2, 3)])


def test_empty_log_gives_no_stats_row(spark):
    assert L.drawing_time_stats_of(_lines(spark, ["bad", ""])).count() == 0


def test_overflowing_neighbourhood_fails(spark):
    lines = _lines(spark, ["a,1,2147483647,0"])
    with pytest.raises(Exception, match="32-bit"):
        L.flat_map_to_neighbourhood_of(L.parse_once(lines)).collect()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_curate_point_log(spark, data_dir, scale, scratch):
    tables = os.path.join(data_dir, scale)
    assert_same(L.curate_point_log(spark, tables), duck(tables), L.CURATE_POINT_LOG_SQL)
    lines = spark.read.parquet(os.path.join(tables, "log_lines.parquet"))
    table, bad = os.path.join(scratch, "points"), os.path.join(scratch, "bad")
    L.curate_point_log_to(lines, table, bad)
    L.curate_point_log_to(lines, table, bad)
    written = spark.read.parquet(table)
    assert written.count() == L.curated_points_of(lines).count()
    assert written.select("path", "byte_offset").distinct().count() == written.count()
    assert spark.read.parquet(bad).count() == L.quarantined_lines_of(lines).count()


def test_times_that_no_timestamp_holds(spark):
    far = 2**63 - 1
    lines = _lines(spark, ["a,1000,2,4", f"a,{far},3,5", f"b,{-far - 1},5,9", "b,9223372036854775,1,1"])
    parsed = L.parse_once(lines)
    # collected as milliseconds, since Python's own dates end in the year 9999
    hourly = L.hourly_centroid_of(parsed).selectExpr("unix_millis(hour)", "x_avg", "y_avg").collect()
    assert sorted(map(tuple, hourly), key=str) == [(0, 2.0, 4.0), (None, 3.0, 5.0)]
    running = L.running_centroid_of(parsed).selectExpr("unix_millis(hour)", "n", "x", "y").collect()
    assert sorted(map(tuple, running), key=str) == [
        (0, 0, 0, 0), (0, 1, 2, 4), (None, 0, 0, 0), (None, 1, 5, 9), (None, 2, 3, 5), (None, 3, 3, 5),
    ]
    curated = L.curated_points_of(lines).selectExpr("ms", "time IS NULL", "day IS NULL").collect()
    assert {r[0]: (r[1], r[2]) for r in curated} == {1000: (False, False), far: (True, True), -far - 1: (True, True), far // 1000: (True, True)}


def test_tasks_that_expand_lines_follow_their_number(spark, monkeypatch):
    monkeypatch.setattr(L, "EXPANDED_LINES", 5)
    lines = L.flat_map_neighbourhood_of(L.parse_once(_lines(spark, [f"a,{i},{i},{i}" for i in range(100)])))
    assert lines.rdd.getNumPartitions() == 20 and lines.count() == 12_100


def test_trailing_empty_fields(spark):
    lines = {None: None, "": [""], ",,,": [""], "a,1,2,3,,": ["a", "1", "2", "3"], ",,a,, ,": ["", "", "a", "", " "], "a,\n,": ["a", "\n"], "é,": ["é"]}
    df = spark.createDataFrame([(k,) for k in lines], "line string").select("line", split_fields(F.col("line")).alias("fields"))
    assert {r["line"]: r["fields"] for r in df.collect()} == lines
    # lines are filtered by their fields, which splits each of them several times
    assert "regexp" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_lines_are_shuffled_once_before_they_are_expanded(spark, scratch, monkeypatch):
    monkeypatch.setattr(L, "EXPANDED_LINES", 50)
    # Made-up lines: one long file, some lines twice, one malformed, one without an offset.
    rows = [("long", i * 200, f"a,{i},{i},{-i}") for i in range(1000)]
    rows += rows[::10] + [("short", 0, "b,1,2"), ("short", 6, "b,1,2,3"), ("short", None, "b,1,5,6"), (None, 0, "c,1,7,8")]
    spark.createDataFrame(rows, "path string, byte_offset long, line string").write.parquet(f"{scratch}/log_lines.parquet")
    got = L.log_flat_map_neighbourhood(spark, scratch)
    assert got.columns == ["path", "byte_offset", "line", "x", "y"]
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sum(n > 0 for n in got.rdd.mapPartitions(lambda p: [sum(1 for _ in p)]).collect()) > 5
    centres = got.groupBy("path", "byte_offset", "line").agg(F.count("*"), F.avg("x"), F.avg("y")).collect()
    assert {tuple(r) for r in centres} == {(p, o, t, 121, float(t.split(",")[2]), float(t.split(",")[3])) for p, o, t in rows if t != "b,1,2"}
