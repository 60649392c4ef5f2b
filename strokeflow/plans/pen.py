"""Where the pen goes next, so that a browser can draw ahead of a pointer that lags.

The model is linear: the next point is the last one plus a weighted sum of how far the pen
moved over its latest 1, 3, 6 and 12 steps. Moves are cut to 100 pixels, so a point far off
the canvas hardly counts. The sums that the weights come from are whole numbers; one small
row per fold of strokes is all that leaves the tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strokeflow.session import fresh_folder
from strokeflow.sources.tables import read_table

#: Numbers of steps over which moves are measured.
SPANS = (1, 3, 6, 12)
#: The longest move that counts, in pixels along each axis.
LONGEST = 100
#: Strokes are dealt into this many folds; each is predicted by a model that did not learn from it.
FOLDS = 5
MODEL = "left_out int, weights array<double>"


def _cut(move: Column) -> Column:
    return F.greatest(F.least(move, F.lit(LONGEST)), F.lit(-LONGEST)).cast("long")


def _with_moves(points: DataFrame) -> DataFrame:
    """Points with two or more before them in their stroke: the last position, and its moves over ``SPANS`` per axis.

    A span that reaches back beyond the first point starts there, and its move is drawn out to full length.
    """
    stroke = Window.partitionBy("drawing_id").orderBy("ms", "seq")
    before = {n: F.lag(F.struct(F.col("x").cast("long").alias("x"), F.col("y").cast("long").alias("y")), n).over(stroke) for n in {1, *(s + 1 for s in SPANS)}}
    first = F.first(F.struct(F.col("x").cast("long").alias("x"), F.col("y").cast("long").alias("y"))).over(stroke)
    past = points.select("seq", "drawing_id", "x", "y", F.row_number().over(stroke).alias("n"), first.alias("p0"), *(p.alias(f"p{n}") for n, p in before.items())).where("p2 is not null")
    move = lambda axis, s: (F.col("p1")[axis] - F.coalesce(f"p{s + 1}", "p0")[axis]) * s / F.least(F.lit(s), F.col("n") - 2)
    moves = lambda axis: F.array(*(_cut(F.round(move(axis, s))) for s in SPANS))
    fold = F.pmod(F.crc32(F.col("drawing_id").cast("binary")), F.lit(FOLDS)).cast("int")
    return past.select("seq", "drawing_id", "x", "y", fold.alias("fold"), F.col("p1").alias("last"), moves("x").alias("dx"), moves("y").alias("dy"))


def pen_model_of(points: DataFrame) -> DataFrame:
    """``weights`` learned from all strokes but those of the fold ``left_out``, and from all (null)."""
    moved = _with_moves(points).withColumns({"tx": _cut(F.col("x") - F.col("last.x")), "ty": _cut(F.col("y") - F.col("last.y"))})
    product = lambda i, j: F.sum(F.col("dx")[i] * F.col("dx")[j] + F.col("dy")[i] * F.col("dy")[j])
    n = range(len(SPANS))
    squares = F.array(*(product(i, j) for i in n for j in n)).alias("squares")
    targets = F.array(*(F.sum(F.col("dx")[i] * F.col("tx") + F.col("dy")[i] * F.col("ty")) for i in n)).alias("targets")
    sums = moved.groupBy("fold").agg(squares, targets).collect()
    rows = []
    for left_out in (None, *range(FOLDS)):
        others = [s for s in sums if s["fold"] != left_out]
        a = np.array([sum(column) for column in zip(*(s["squares"] for s in others))] or [0] * len(SPANS) ** 2, float)
        b = np.array([sum(column) for column in zip(*(s["targets"] for s in others))] or [0] * len(SPANS), float)
        weights = np.linalg.lstsq(a.reshape(len(SPANS), -1), b, rcond=None)[0]  # zeros where there is nothing to learn from
        rows.append((left_out, weights.tolist()))
    return points.sparkSession.createDataFrame(rows, MODEL)


def predicted_positions_of(points: DataFrame, model: DataFrame, learned_from: bool = False) -> DataFrame:
    """``predicted_x`` and ``predicted_y`` for every point with two or more before it in its stroke.

    If the model has ``learned_from`` these strokes, each is predicted by the weights that left it out.
    """
    weights = {r["left_out"]: F.lit(r["weights"]) for r in model.collect()}
    moved = _with_moves(points)
    chosen = F.array(*(weights[k] for k in range(FOLDS)))[F.col("fold")] if learned_from else weights[None]
    moved = moved.withColumn("weights", chosen)
    ahead = lambda moves: F.aggregate(F.zip_with(moves, "weights", lambda m, w: m * w), F.lit(0.0), lambda s, v: s + v)
    return moved.select(
        "seq", "drawing_id", "x", "y",
        (F.col("last.x") + ahead("dx")).alias("predicted_x"), (F.col("last.y") + ahead("dy")).alias("predicted_y"),
    )


def learn_pen_model_to(points: DataFrame, path: str) -> DataFrame:
    """Learns a model, stores it as JSON in the new folder ``path`` and returns it as stored."""
    pen_model_of(points).coalesce(1).write.json(path)
    return points.sparkSession.read.schema(MODEL).json(path)


def predict_pen_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = read_table(spark, tables_dir, "stroke_points")
    return predicted_positions_of(points, learn_pen_model_to(points, fresh_folder(spark, "pen-model")), learned_from=True)
