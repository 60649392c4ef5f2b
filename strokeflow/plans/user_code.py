"""Jobs whose core step is user-written Python, run through the adapters of
:mod:`strokeflow.operators.custom`. Each has a built-in twin elsewhere in the
library that it must agree with."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.operators.custom import flat_map_batches, merge_by_key, ordered_fold, user_predicate, user_row_function
from strokeflow.sources.tables import read_table

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

# The hash fold: state = (state * 31 + y) rem 1000003, from state 0.
HASH_MULTIPLIER = 31
HASH_MODULUS = 1_000_003

# Groups of x columns are taken in time order, ties broken by drawing and point.
COLUMN_ORDER = ["ms", "drawing_id", "seq"]


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stroke_points")


def _checked_int32(values: np.ndarray) -> np.ndarray:
    if len(values) and (values.min() < INT32_MIN or values.max() > INT32_MAX):
        raise ValueError("value leaves the 32-bit range")
    return values.astype("int32")


# --- A user predicate and a user row function ------------------------------------


def both_even(x: pd.Series, y: pd.Series) -> pd.Series:
    """True when x and y are both even (Python's % keeps the true parity)."""
    return (x % 2 == 0) & (y % 2 == 0)


def shift_point(x: pd.Series, y: pd.Series) -> pd.DataFrame:
    """The point translated by (3, -2), computed in 64 bits and range-checked."""
    return pd.DataFrame(
        {
            "x2": _checked_int32(x.to_numpy(dtype="int64") + 3),
            "y2": _checked_int32(y.to_numpy(dtype="int64") - 2),
        }
    )


def udf_filter_even_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir)
    kept = pts.where(user_predicate(both_even, "x", "y"))
    moved = kept.select("seq", "drawing_id", user_row_function(shift_point, "x2 int, y2 int", "x", "y").alias("p"))
    return moved.select("seq", "drawing_id", "p.x2", "p.y2")


# --- A user one-to-many function -------------------------------------------------


def _spread(values: pd.Series, offsets: np.ndarray) -> np.ndarray:
    """Each value plus each of the offsets; only the extremes need a range check."""
    centres = values.to_numpy(dtype="int64")
    if len(centres):
        _checked_int32(np.array([centres.min() + offsets.min(), centres.max() + offsets.max()]))
    return np.add.outer(centres.astype("int32"), offsets.astype("int32")).ravel()


def neighbourhood_rows(batch: pd.DataFrame, radius: int = 5) -> pd.DataFrame:
    """Each point of the batch repeated over the (2r+1)^2 offsets of a square brush."""
    side = np.arange(-radius, radius + 1)
    return pd.DataFrame(
        {
            "seq": np.repeat(batch["seq"].to_numpy(dtype="int64"), len(side) ** 2),
            "x": _spread(batch["x"], np.repeat(side, len(side))),
            "y": _spread(batch["y"], np.tile(side, len(side))),
        },
        copy=False,
    )


def udtf_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir).select("seq", "x", "y")
    return flat_map_batches(pts, neighbourhood_rows, "seq bigint, x int, y int")


# --- A user associative merge ----------------------------------------------------


def merge_spans(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Two time spans merged: the smaller start and the larger end."""
    return pd.DataFrame(
        {
            "start_ms": np.minimum(left["start_ms"].to_numpy(), right["start_ms"].to_numpy()),
            "end_ms": np.maximum(left["end_ms"].to_numpy(), right["end_ms"].to_numpy()),
        }
    )


def udaf_drawing_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir)
    spans = merge_by_key(
        pts,
        ["drawing_id"],
        {"start_ms": F.col("ms"), "end_ms": F.col("ms")},
        merge_spans,
        "drawing_id string, start_ms bigint, end_ms bigint",
    )
    return spans.withColumn("duration_ms", F.col("end_ms") - F.col("start_ms"))


# --- A user order-sensitive fold -------------------------------------------------


def hash_step(state: int, row: dict) -> int:
    """(state * 31 + y) rem 1000003, the remainder taking the dividend's sign."""
    value = state * HASH_MULTIPLIER + row["y"]
    rem = abs(value) % HASH_MODULUS
    return rem if value >= 0 else -rem


def custom_fold_hash_by_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir).select("seq", "drawing_id", "ms", "x", "y")
    return ordered_fold(
        pts,
        ["x"],
        COLUMN_ORDER,
        hash_step,
        0,
        "x int, fold_hash bigint",
        finish=lambda row, state: (row["x"], state),
    )


def custom_scan_hash_by_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir).select("seq", "drawing_id", "ms", "x", "y")
    return ordered_fold(
        pts,
        ["x"],
        COLUMN_ORDER,
        hash_step,
        0,
        "seq bigint, x int, state bigint",
        emit=lambda row, state: (row["seq"], row["x"], state),
    )


UDF_FILTER_EVEN_POINTS_SQL = """
SELECT seq, drawing_id, x + 3 AS x2, y - 2 AS y2 FROM stroke_points WHERE x % 2 = 0 AND y % 2 = 0
"""

UDAF_DRAWING_SPANS_SQL = """
SELECT drawing_id, min(ms) AS start_ms, max(ms) AS end_ms, max(ms) - min(ms) AS duration_ms
FROM stroke_points GROUP BY drawing_id
"""

UDTF_NEIGHBOURHOOD_SQL = """
SELECT seq, CAST(x + dx AS INTEGER) AS x, CAST(y + dy AS INTEGER) AS y
FROM stroke_points, range(-5, 6) a(dx), range(-5, 6) b(dy)
"""

CUSTOM_FOLD_HASH_BY_X_SQL = """
SELECT x, CAST(list_reduce(list_prepend(0::BIGINT, list(y::BIGINT ORDER BY ms, drawing_id, seq)),
                           lambda acc, v: (acc * 31 + v) % 1000003) AS BIGINT) AS fold_hash
FROM stroke_points GROUP BY x
"""
