"""The shape of a stroke, whatever its place and size, and groups of similar shapes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.operators.groups import map_groups
from strokeflow.session import materialized
from strokeflow.sources.tables import read_table

#: Points that describe a shape.
SAMPLES = 16
GROUPS = 12
#: Times that grouping starts anew; the closest groups stay.
STARTS = 4
#: Times that groups are settled on all strokes at most, and the share of strokes that may still be nearer to another centre.
ROUNDS, RESTLESS = 30, 0.005


def _shape(x: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    """``SAMPLES`` points spaced evenly along the line, centred and scaled to unit length; None if they coincide."""
    x, y = x - x[0], y - y[0]
    along = np.append(0.0, np.cumsum(np.hypot(np.diff(x), np.diff(y))))
    at = np.linspace(0, along[-1], SAMPLES)
    points = np.stack([np.interp(at, along, x), np.interp(at, along, y)], axis=1)
    points -= points.mean(axis=0)
    size = np.sqrt((points**2).sum())
    return (points / size).ravel() if size > 1e-9 * max(1.0, along[-1]) else None


def _shapes(block: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    x, y = (block.column(c).to_numpy().astype(np.float64) for c in ("x", "y"))
    found = [_shape(x[a:b], y[a:b]) for a, b in zip(starts, np.append(starts[1:], len(x)))]
    drawn = np.array([s is not None for s in found], bool)
    shapes = pa.array([s for s in found if s is not None], pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([block.column(0).take(pa.array(starts[drawn])), shapes], names=["drawing_id", "shape"])


def stroke_shapes_of(points: DataFrame) -> DataFrame:
    """``drawing_id`` and ``shape``, the x and y of 16 points, of every stroke that has an extent."""
    return map_groups(points.select("drawing_id", "ms", "seq", "x", "y"), ["ms", "seq"], _shapes, "drawing_id string, shape array<double>")


def _distances(shape: Column, centres: np.ndarray) -> Column:
    """The distance from ``shape`` to each centre."""
    both = lambda centre: F.zip_with(shape, F.lit(centre.tolist()), lambda a, b: (a - b) * (a - b))
    return F.array(*(F.sqrt(F.aggregate(both(c), F.lit(0.0), lambda s, d: s + d)) for c in centres))


def _means(grouped: DataFrame) -> np.ndarray:
    """The mean shape of each group, in order of their numbers; groups are few."""
    rows = grouped.groupBy("shape_group").agg(F.array(*(F.avg(F.col("shape")[k]) for k in range(2 * SAMPLES))).alias("mean")).orderBy("shape_group").collect()
    return np.array([r["mean"] for r in rows])


def _first_centres(shapes: DataFrame, groups: int) -> np.ndarray:
    """Centres to start from: those of the closest of several k-means runs, or every distinct shape if there are no more."""
    same = F.transform("shape", lambda v: F.round(v, 9) + F.lit(0.0))
    distinct = shapes.groupBy(same.alias("same")).agg(F.first("shape").alias("shape")).limit(groups + 1).collect()
    if len(distinct) <= groups:
        return np.array([r["shape"] for r in distinct])
    vectors = shapes.select(array_to_vector("shape").alias("features"))
    fits = [KMeans(k=groups, seed=seed, maxIter=20, tol=1e-3).fit(vectors) for seed in range(STARTS)]
    best = min(fits, key=lambda m: (-len(m.clusterCenters()), m.summary.trainingCost))
    return np.array(best.clusterCenters())


def shape_groups_of(shapes: DataFrame, groups: int = GROUPS) -> DataFrame:
    """``drawing_id``, ``shape_group`` and ``distance`` to the group's mean shape for each of ``shapes``.

    K-means over all strokes: every round reads the stored shapes once and brings back only
    the means. Rounds end when hardly a stroke is nearer to another centre than to its own.
    """
    if shapes.isEmpty():
        return shapes.select("drawing_id", F.lit(0).alias("shape_group"), F.lit(0.0).alias("distance"))
    centres = _first_centres(shapes, groups)
    nearest = lambda to: F.array_position(F.col(to), F.array_min(to)).cast("int") - 1
    for _ in range(ROUNDS):
        grouped = shapes.withColumn("to", _distances(F.col("shape"), centres)).withColumn("shape_group", nearest("to")).drop("to")
        # a centre that no stroke is nearest to goes, and groups are numbered without gaps
        means = _means(grouped)
        if len(means) < len(centres):
            centres = means
            continue
        settled = grouped.withColumn("to", _distances(F.col("shape"), means))
        restless = settled.agg(F.avg((F.col("to")[F.col("shape_group")] > F.array_min("to")).cast("double"))).first()[0]
        if restless <= RESTLESS:
            break
        centres = means
    return settled.select("drawing_id", "shape_group", F.col("to")[F.col("shape_group")].alias("distance"))


def group_strokes_by_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    shapes = materialized(stroke_shapes_of(read_table(spark, tables_dir, "stroke_points")), "stroke-shapes")
    return shape_groups_of(shapes)
