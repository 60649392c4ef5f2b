"""Pixels of straight lines, clipped to the canvas before any pixel is made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strokeflow.functions.geometry import CANVAS_HEIGHT, CANVAS_WIDTH


def line_pixels(lines: DataFrame) -> DataFrame:
    """One row per canvas pixel that each line from ``(x0, y0)`` to ``(x1, y1)`` covers.

    The four columns are replaced by ``x`` and ``y``; all others stay. A line takes one
    step per pixel of its longer axis and rounds the other axis to the nearest pixel,
    halves away from the start. The steps that can lie on the canvas are found by
    arithmetic, so a line makes at most as many rows as the canvas is wide, however far
    away its ends are. All numbers fit in 64 bits for any 32-bit coordinates.
    """
    others = [c for c in lines.columns if c not in ("x0", "y0", "x1", "y1")]
    wide = lines.selectExpr(*(f"`{c}`" for c in others), *(f"cast({c} as bigint) as {c}" for c in ("x0", "y0", "x1", "y1")))
    steep = "abs(y1 - y0) > abs(x1 - x0)"
    axes = wide.selectExpr(
        *(f"`{c}`" for c in others),
        f"{steep} as _steep",
        # along the longer axis: start, direction, steps and canvas size; along the other: start, direction, way and size
        f"if({steep}, y0, x0) as _a",
        f"if(if({steep}, y1 < y0, x1 < x0), -1L, 1L) as _da",
        "greatest(abs(x1 - x0), abs(y1 - y0)) as _n",
        f"if({steep}, {CANVAS_HEIGHT}L, {CANVAS_WIDTH}L) as _size",
        f"if({steep}, x0, y0) as _b",
        f"if(if({steep}, x1 < x0, y1 < y0), -1L, 1L) as _db",
        "least(abs(x1 - x0), abs(y1 - y0)) as _m",
        f"if({steep}, {CANVAS_WIDTH}L, {CANVAS_HEIGHT}L) as _other",
    )
    reach = axes.selectExpr(
        "*",
        "if(_da > 0, greatest(0L, -_a), greatest(0L, _a - _size + 1)) as _from",
        "if(_da > 0, least(_n, _size - 1 - _a), least(_n, _a)) as _to",
        "if(_db > 0, greatest(0L, -_b), greatest(0L, _b - _other + 1)) as _least",
        "if(_db > 0, _other - 1 - _b, _b) as _most",
    )
    # steps at which the other axis is on the canvas, one too many at each end in case a double is rounded
    steps = reach.selectExpr(
        "*",
        "if(_m = 0, _from, greatest(_from, cast(least(_to + 1D, greatest(0D, floor(_n * (2D * _least - 1) / (2D * _m)) - 1)) as bigint))) as _first",
        "if(_m = 0, _to, cast(least(cast(_to as double), ceil(_n * (2D * _most + 1) / (2D * _m)) + 1) as bigint)) as _last",
        "_from <= _to and _least <= _most and _least <= _m as _seen",
    )
    # first * m = whole * n + part, multiplied in two halves of 16 bits
    halves = steps.selectExpr("*", "greatest(_n, 1L) as _d", "shiftright(_first, 16) * _m as _high")
    rest = halves.selectExpr("*", "(_high % _d) * 65536 + (_first & 65535L) * _m as _low")
    start = rest.selectExpr("*", "(_high div _d) * 65536 + _low div _d as _whole", "_low % _d as _part")
    # Lines off the canvas get a null step here, and the filter below hides its terms in coalesce: from a plain
    # filter or explode Spark derives null checks on each term, and each check repeats all of the above.
    pixels = start.selectExpr("*", "explode_outer(if(_seen and _first <= _last, sequence(0L, _last - _first), array())) as _k").selectExpr(
        *(f"`{c}`" for c in others), "_steep", "_other", "_a + _da * (_first + _k) as _along", "_b + _db * (_whole + (2 * (_part + _k * _m) + _d) div (2 * _d)) as _across"
    )
    return pixels.where("coalesce(_across >= 0 and _across < _other, false)").select(
        *(F.col(f"`{c}`") for c in others),
        F.when(F.col("_steep"), F.col("_across")).otherwise(F.col("_along")).cast("int").alias("x"),
        F.when(F.col("_steep"), F.col("_along")).otherwise(F.col("_across")).cast("int").alias("y"),
    )
