"""User-code jobs agree with their built-in or SQL twins."""

from __future__ import annotations

import os
import tracemalloc

import pandas as pd
import pytest

from strokeflow.plans import user_code as U
from strokeflow.plans import words as W
from tests.oracle import assert_same, duck

CASES = {
    "udf_filter_even_points": (U.udf_filter_even_points, U.UDF_FILTER_EVEN_POINTS_SQL),
    "udaf_drawing_spans": (U.udaf_drawing_spans, U.UDAF_DRAWING_SPANS_SQL),
    "custom_fold_hash_by_x": (U.custom_fold_hash_by_x, U.CUSTOM_FOLD_HASH_BY_X_SQL),
    "word_count": (W.word_count, W.WORD_COUNT_SQL),
    "split_words": (W.split_words, W.SPLIT_WORDS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_dir, name, scale):
    tables = os.path.join(data_dir, scale)
    query, sql = CASES[name]
    assert_same(query(spark, tables), duck(tables), sql)


def test_neighbourhood_matches_duckdb(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    assert_same(U.udtf_neighbourhood(spark, tables), duck(tables), U.UDTF_NEIGHBOURHOOD_SQL)


def test_scan_matches_python_fold(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    pts = spark.read.parquet(os.path.join(tables, "stroke_points.parquet")).toPandas()
    pts = pts.sort_values(["x", "ms", "drawing_id", "seq"])
    expected, last = {}, {}
    for r in pts.itertuples(index=False):
        state = U.hash_step(last.get(r.x, 0), {"y": int(r.y)})
        last[r.x] = state
        expected[int(r.seq)] = (int(r.x), state)
    got = {r["seq"]: (r["x"], r["state"]) for r in U.custom_scan_hash_by_x(spark, tables).collect()}
    assert got == expected
    folds = {r["x"]: r["fold_hash"] for r in U.custom_fold_hash_by_x(spark, tables).collect()}
    assert folds == last


def test_hash_step_keeps_dividend_sign():
    assert U.hash_step(0, {"y": -7}) == -7
    assert U.hash_step(-1, {"y": 0}) == -31
    assert U.hash_step(40000, {"y": 3}) == (40000 * 31 + 3) % 1000003


def test_merge_handles_hot_key(spark):
    # Made-up spans: one key holds most rows, spread over many partitions.
    rows = [("hot", i) for i in range(5000)] + [(f"k{i}", i) for i in range(50)]
    df = spark.createDataFrame(rows, "drawing_id string, ms long").repartition(16)
    from pyspark.sql import functions as F

    from strokeflow.operators.custom import merge_by_key

    got = merge_by_key(df, ["drawing_id"], {"start_ms": F.col("ms"), "end_ms": F.col("ms")}, U.merge_spans,
                       "drawing_id string, start_ms bigint, end_ms bigint").collect()
    spans = {r["drawing_id"]: (r["start_ms"], r["end_ms"]) for r in got}
    assert spans["hot"] == (0, 4999)
    assert all(spans[f"k{i}"] == (i, i) for i in range(50))
    assert len(spans) == 51


def test_row_function_fails_on_overflow(spark):
    df = spark.createDataFrame([(1, "a", 2147483646, 0)], "seq long, drawing_id string, x int, y int")
    from strokeflow.operators.custom import user_row_function

    with pytest.raises(Exception, match="32-bit"):
        df.select(user_row_function(U.shift_point, "x2 int, y2 int", "x", "y").alias("p")).collect()


def test_merge_goes_on_over_batches(spark):
    from pyspark.sql import functions as F

    from strokeflow.operators.custom import merge_by_key

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = [(None if i % 5 == 0 else f"k{i % 5}", i) for i in range(200)]
        df = spark.createDataFrame(rows, "drawing_id string, ms long").repartition(9)
        merged = merge_by_key(df, ["drawing_id"], {"start_ms": F.col("ms"), "end_ms": F.col("ms")}, U.merge_spans,
                              "drawing_id string, start_ms bigint, end_ms bigint")
        assert sorted(map(tuple, merged.collect()), key=str) == sorted([(None, 0, 195), *((f"k{i}", i, 195 + i) for i in range(1, 5))], key=str)
        # one call of Python for each key would take longer than the merge
        assert "FlatMapGroups" not in merged._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_neighbourhood_rows_take_little_beside_their_result():
    batch = pd.DataFrame({"seq": range(10_000), "x": range(10_000), "y": range(10_000)})
    tracemalloc.start()
    try:
        rows = U.neighbourhood_rows(batch)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(rows) == 1_210_000 and most < 1.5 * rows.memory_usage(index=False).sum()


def test_neighbourhood_rows_at_the_edges():
    point = lambda x, y: pd.DataFrame({"seq": [7, 7], "x": [x, 0], "y": [y, 0]})  # the same number twice
    rows = U.neighbourhood_rows(point(2**31 - 6, 5 - 2**31))
    assert rows["x"].max() == 2**31 - 1 and rows["y"].min() == -(2**31) and len(rows) == 242
    for x, y in ((2**31 - 5, 0), (0, 4 - 2**31), (float("nan"), 0)):
        with pytest.raises(ValueError, match="32-bit"):
            U.neighbourhood_rows(point(x, y))
    assert list(U.neighbourhood_rows(point(0, 0)[:0]).dtypes) == ["int64", "int32", "int32"]
