"""Redrawing curated strokes, and thinning them out.

``stroke_points(seq, drawing_id, ms, x, y, ...)`` holds one row per point. A stroke is a
``drawing_id``; its points follow in order of ``ms``, then ``seq``, and are joined by
straight lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strokeflow.operators.groups import map_groups
from strokeflow.operators.lines import line_pixels
from strokeflow.operators.simplify import needed_points
from strokeflow.operators.spread import spread_by
from strokeflow.sources.tables import read_table


#: Points whose lines one task draws.
STROKE_ROWS = 250_000


def canvas_of(points: DataFrame) -> DataFrame:
    """Every drawn canvas pixel, how many strokes cover it and the stroke on top.

    On top is the stroke whose last point is the latest; of equally late ones, the
    greatest id. Points are shuffled once, by stroke; there each stroke's lines become
    its set of pixels, so the number of tasks follows the number of points. What moves on
    is one partial row per pixel and task.
    """
    stroke = Window.partitionBy("drawing_id").orderBy("ms", "seq")
    whole = stroke.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lines = spread_by(points.select("drawing_id", "seq", "ms", "x", "y"), ["drawing_id"], points.count(), STROKE_ROWS).select(
        "drawing_id",
        F.max("ms").over(whole).alias("last_ms"),
        F.coalesce(F.lag("x").over(stroke), "x").alias("x0"),
        F.coalesce(F.lag("y").over(stroke), "y").alias("y0"),
        F.col("x").alias("x1"),
        F.col("y").alias("y1"),
    )
    covered = line_pixels(lines).groupBy("drawing_id", "x", "y").agg(F.max("last_ms").alias("last_ms"))
    return covered.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n_strokes"), F.max(F.struct("last_ms", "drawing_id"))["drawing_id"].alias("top_drawing_id")
    )


def _thinned(block: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    drawing_id, seq, ms, x, y = block.columns
    stay = needed_points(x.to_numpy().astype(np.int64), y.to_numpy().astype(np.int64), starts)
    upto = np.cumsum(stay) - 1
    number = upto - np.repeat(upto[starts], np.diff(np.append(starts, len(stay))))
    columns = [drawing_id, pa.array(number.astype(np.int32)), seq, ms, x, y]
    return pa.RecordBatch.from_arrays(columns, names=["drawing_id", "point_no", "seq", "ms", "x", "y"]).filter(pa.array(stay))


def simplified_strokes_of(points: DataFrame) -> DataFrame:
    """The points of each stroke that redraw it within one pixel, numbered from 0.

    The first and the last point stay, and between two points that stay the one farthest
    from the line that joins them, while that is more than a pixel away.
    """
    rows = points.select("drawing_id", "seq", "ms", "x", "y")
    return map_groups(rows, ["ms", "seq"], _thinned, "drawing_id string, point_no int, seq long, ms long, x int, y int")


def render_canvas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canvas_of(read_table(spark, tables_dir, "stroke_points"))


def simplify_strokes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simplified_strokes_of(read_table(spark, tables_dir, "stroke_points"))
