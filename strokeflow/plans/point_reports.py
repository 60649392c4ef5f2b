"""Reports over the curated point table ``stroke_points``.

``stroke_points(seq, drawing_id, ms, x, y, ingested_at)`` holds one row per
point of a finished stroke; ``seq`` is unique. Every row counts, including
each stroke's repeated release point. Columns are read by name, so the Parquet
scan only reads what a report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strokeflow.functions.geometry import offsets, on_canvas, shifted
from strokeflow.functions.time import event_time, hour_bucket, utc_day, utc_day_of_timestamp
from strokeflow.operators.aggregates import (
    group_average,
    group_max,
    group_min,
    group_products,
    group_size,
    group_sum,
)
from strokeflow.operators.ordered import drop_while, group_drop, group_take, take_while
from strokeflow.operators.spread import spread_by
from strokeflow.sources.tables import read_table

POINT_COLUMNS = ["seq", "drawing_id", "ms", "x", "y"]

# Points of a column are taken in time order; ties on ms are broken by the
# drawing and then by the unique point number, so the order is total.
COLUMN_ORDER = ["ms", "drawing_id", "seq"]
STROKE_ORDER = ["ms", "seq"]

# Rows that one task widens to a brush.
BRUSH_ROWS = 500_000


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stroke_points")


# --- Grouped aggregates per x column ---------------------------------------------


def y_stats_by_x_of(points: DataFrame) -> DataFrame:
    """Sum, count, mean, minimum and maximum of y per x, in one aggregate."""
    return points.groupBy("x").agg(
        group_sum("y").alias("y_sum"),
        group_size().alias("y_count"),
        group_average("y").alias("y_avg"),
        group_min("y").alias("y_min"),
        group_max("y").alias("y_max"),
    )


def group_sum_y_by_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _points(spark, tables_dir).groupBy("x").agg(group_sum("y").alias("y_sum"))


def group_product_y_by_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_products(_points(spark, tables_dir), ["x"], "y", "y_prod")


def group_size_by_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _points(spark, tables_dir).groupBy("x").agg(group_size().alias("y_count"))


def group_average_y_by_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _points(spark, tables_dir).groupBy("x").agg(group_average("y").alias("y_avg"))


def group_min_y_by_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _points(spark, tables_dir).groupBy("x").agg(group_min("y").alias("y_min"))


def group_max_y_by_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _points(spark, tables_dir).groupBy("x").agg(group_max("y").alias("y_max"))


def y_stats_by_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    return y_stats_by_x_of(_points(spark, tables_dir))


# --- Ordered per-group selections ------------------------------------------------


def group_take_first_points(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` points of each x column in time order."""
    pts = _points(spark, tables_dir).select(*POINT_COLUMNS)
    return group_take(pts, ["x"], COLUMN_ORDER, n)


def group_drop_first_points(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Every point of each x column after its first ``n`` in time order."""
    pts = _points(spark, tables_dir).select(*POINT_COLUMNS)
    return group_drop(pts, ["x"], COLUMN_ORDER, n, row_key=["seq"])


def group_take_while_low_y(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Points of each x column in time order up to the first with ``y >= limit``."""
    pts = _points(spark, tables_dir).select(*POINT_COLUMNS)
    return take_while(pts, ["x"], COLUMN_ORDER, F.col("y") < limit).select(*POINT_COLUMNS)


def group_drop_while_low_y(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Points of each x column in time order from the first with ``y >= limit`` on."""
    pts = _points(spark, tables_dir).select(*POINT_COLUMNS)
    return drop_while(pts, ["x"], COLUMN_ORDER, F.col("y") < limit).select(*POINT_COLUMNS)


def points_before_leaving_canvas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stroke's points in time order until its first point off the canvas."""
    pts = _points(spark, tables_dir).select(*POINT_COLUMNS)
    return take_while(pts, ["drawing_id"], STROKE_ORDER, on_canvas()).select(*POINT_COLUMNS)


def points_after_leaving_canvas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stroke's points in time order from its first point off the canvas on."""
    pts = _points(spark, tables_dir).select(*POINT_COLUMNS)
    return drop_while(pts, ["drawing_id"], STROKE_ORDER, on_canvas()).select(*POINT_COLUMNS)


# --- Pixel reports ---------------------------------------------------------------


def pixel_counts_of(points: DataFrame) -> DataFrame:
    return points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("total"))


def pixel_counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per pixel within each UTC clock hour."""
    pts = _points(spark, tables_dir)
    return pts.groupBy(hour_bucket("ms").alias("hour"), "x", "y").agg(F.count(F.lit(1)).alias("total"))


def top_pixels(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` pixels hit most often, ranked by total, then x, then y.

    ``orderBy().limit()`` becomes a per-partition top-k and a merge of at most
    ``k`` rows per partition; only the final ``k`` rows are numbered.
    """
    order = [F.col("total").desc(), F.col("x").asc(), F.col("y").asc()]
    top = pixel_counts_of(_points(spark, tables_dir)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "x", "y", "total")


def brush_density_of(points: DataFrame, radius: int = 5) -> DataFrame:
    """Points covering each pixel when every point is widened to a square brush.

    The square brush is separable: count points per pixel, spread the counts
    along x and add them up, then spread along y and add again. That generates
    2(2r+1) rows per distinct pixel instead of (2r+1)^2 per point. The spread
    along x keeps y, so the distinct pixels are partitioned by y first and
    that sum needs no shuffle; likewise its result is partitioned by x before
    the spread along y. Only distinct pixels and the x-spread rows are moved,
    never the 2r+1 copies. Hot pixels are merged in the per-pixel partial
    aggregate before any of this, so a row or column holds at most one row
    per distinct pixel. Points are counted first, and the number of tasks grows
    with them, so each sum stays small. Shifted pixels outside the 32-bit range fail the job.
    """
    rows = points.count()
    per_pixel = spread_by(pixel_counts_of(points), ["y"], rows, BRUSH_ROWS)
    along_x = (
        per_pixel.withColumn("_d", F.explode(offsets(radius)))
        .select(shifted("x", F.col("_d")).alias("x"), "y", "total")
        .groupBy("x", "y")
        .agg(F.sum("total").alias("total"))
    )
    return (
        spread_by(along_x, ["x"], rows * (2 * radius + 1), 2 * BRUSH_ROWS).withColumn("_d", F.explode(offsets(radius)))
        .select("x", shifted("y", F.col("_d")).alias("y"), "total")
        .groupBy("x", "y")
        .agg(F.sum("total").alias("total"))
    )


def brush_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brush_density_of(_points(spark, tables_dir))


def off_canvas_points_by_drawing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strokes with points off the canvas: n_points and n_off_canvas."""
    pts = _points(spark, tables_dir)
    return (
        pts.groupBy("drawing_id")
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.sum((~on_canvas()).cast("bigint")).alias("n_off_canvas"),
        )
        .where(F.col("n_off_canvas") > 0)
    )


# --- Stroke and time reports -----------------------------------------------------


def stroke_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stroke: size, time span, bounding box and centroid."""
    pts = _points(spark, tables_dir)
    agg = pts.groupBy("drawing_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("ms").alias("start_ms"),
        F.max("ms").alias("end_ms"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        group_average("x").alias("x_avg"),
        group_average("y").alias("y_avg"),
    )
    return agg.select(
        "drawing_id",
        "n_points",
        "start_ms",
        "end_ms",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        event_time("start_ms").alias("start_time"),
        "min_x",
        "max_x",
        "min_y",
        "max_y",
        "x_avg",
        "y_avg",
    )


def drawing_spans_of(points: DataFrame) -> DataFrame:
    """Per drawing: smallest and largest ms."""
    return points.groupBy("drawing_id").agg(F.min("ms").alias("start_ms"), F.max("ms").alias("end_ms"))


def hourly_drawing_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration statistics of the drawings that started in each UTC hour."""
    spans = drawing_spans_of(_points(spark, tables_dir))
    d = F.col("end_ms") - F.col("start_ms")
    return spans.groupBy(hour_bucket("start_ms").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_drawings"),
        F.avg(d).alias("average_drawing_time"),
        F.min(d).alias("min_drawing_time"),
        F.max(d).alias("max_drawing_time"),
    )


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points, drawings and distinct pixels per UTC day."""
    pts = _points(spark, tables_dir)
    return pts.groupBy(utc_day("ms").alias("day")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("drawing_id").alias("n_drawings"),
        F.count_distinct("x", "y").alias("n_pixels"),
    )


# --- Approximate reports ---------------------------------------------------------


def approx_distinct_pixels_by_hour(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pixels per UTC hour with HyperLogLog++ sketches.

    With a relative standard deviation of 1% the 5% bound is five standard
    deviations away; small hours are counted nearly exactly by the sketch's
    linear-counting range. Sketches merge as partial aggregates, so a busy hour
    costs one small sketch per partition.
    """
    pts = _points(spark, tables_dir)
    return pts.groupBy(hour_bucket("ms").alias("hour")).agg(
        F.approx_count_distinct(F.struct("x", "y"), rsd).cast("double").alias("pixels_est")
    )


def approx_duration_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of drawing durations.

    ``percentile_approx`` returns input values with a rank error of about
    ``1 / accuracy`` of the count, well inside one percent.
    """
    spans = drawing_spans_of(_points(spark, tables_dir))
    d = F.col("end_ms") - F.col("start_ms")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (
        spans.agg(q.alias("q"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 0)
        .select(
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


# --- DuckDB statements for the exact reports -------------------------------------

GROUP_SUM_Y_BY_X_SQL = "SELECT x, CAST(sum(y) AS BIGINT) AS y_sum FROM stroke_points GROUP BY x"
GROUP_SIZE_BY_X_SQL = "SELECT x, count(*) AS y_count FROM stroke_points GROUP BY x"
GROUP_AVERAGE_Y_BY_X_SQL = "SELECT x, avg(y) AS y_avg FROM stroke_points GROUP BY x"
GROUP_MIN_Y_BY_X_SQL = "SELECT x, min(y) AS y_min FROM stroke_points GROUP BY x"
GROUP_MAX_Y_BY_X_SQL = "SELECT x, max(y) AS y_max FROM stroke_points GROUP BY x"
GROUP_PRODUCT_Y_BY_X_SQL = """
SELECT x, CASE WHEN bool_or(y = 0) THEN 0.0 ELSE product(y::DOUBLE) END AS y_prod
FROM stroke_points GROUP BY x
"""
Y_STATS_BY_X_SQL = """
SELECT x, CAST(sum(y) AS BIGINT) AS y_sum, count(*) AS y_count, avg(y) AS y_avg,
       min(y) AS y_min, max(y) AS y_max
FROM stroke_points GROUP BY x
"""
_COLUMN_RANK = """
  WITH r AS (SELECT seq, drawing_id, ms, x, y,
                    row_number() OVER (PARTITION BY x ORDER BY ms, drawing_id, seq) AS rn
             FROM stroke_points)
"""
GROUP_TAKE_FIRST_POINTS_SQL = _COLUMN_RANK + "SELECT seq, drawing_id, ms, x, y FROM r WHERE rn <= 10"
GROUP_DROP_FIRST_POINTS_SQL = _COLUMN_RANK + "SELECT seq, drawing_id, ms, x, y FROM r WHERE rn > 10"
_LOW_Y = """
  WITH r AS (SELECT seq, drawing_id, ms, x, y,
                    bool_and(y < 100) OVER (PARTITION BY x ORDER BY ms, drawing_id, seq
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ok
             FROM stroke_points)
"""
GROUP_TAKE_WHILE_LOW_Y_SQL = _LOW_Y + "SELECT seq, drawing_id, ms, x, y FROM r WHERE ok"
GROUP_DROP_WHILE_LOW_Y_SQL = _LOW_Y + "SELECT seq, drawing_id, ms, x, y FROM r WHERE NOT ok"
_ON_CANVAS = """
  WITH r AS (SELECT seq, drawing_id, ms, x, y,
                    bool_and(x >= 0 AND x < 1200 AND y >= 0 AND y < 600)
                      OVER (PARTITION BY drawing_id ORDER BY ms, seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ok
             FROM stroke_points)
"""
POINTS_BEFORE_LEAVING_CANVAS_SQL = _ON_CANVAS + "SELECT seq, drawing_id, ms, x, y FROM r WHERE ok"
POINTS_AFTER_LEAVING_CANVAS_SQL = _ON_CANVAS + "SELECT seq, drawing_id, ms, x, y FROM r WHERE NOT ok"
_HOUR = "make_timestamp((ms - ((ms % 3600000) + 3600000) % 3600000) * 1000)"
PIXEL_COUNTS_BY_HOUR_SQL = f"""
SELECT {_HOUR} AS hour, x, y, count(*) AS total FROM stroke_points GROUP BY 1, 2, 3
"""
TOP_PIXELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, x, y) AS INTEGER) AS rank, x, y, total
FROM (SELECT x, y, count(*) AS total FROM stroke_points GROUP BY x, y)
ORDER BY total DESC, x, y LIMIT 100
"""
BRUSH_DENSITY_SQL = """
SELECT x + dx AS x, y + dy AS y, count(*) AS total
FROM stroke_points, range(-5, 6) a(dx), range(-5, 6) b(dy)
GROUP BY 1, 2
"""
OFF_CANVAS_POINTS_BY_DRAWING_SQL = """
SELECT drawing_id, count(*) AS n_points,
       CAST(sum(CASE WHEN x >= 0 AND x < 1200 AND y >= 0 AND y < 600 THEN 0 ELSE 1 END) AS BIGINT) AS n_off_canvas
FROM stroke_points GROUP BY drawing_id HAVING n_off_canvas > 0
"""
STROKE_SUMMARY_SQL = """
SELECT drawing_id, count(*) AS n_points, min(ms) AS start_ms, max(ms) AS end_ms,
       max(ms) - min(ms) AS duration_ms, make_timestamp(min(ms) * 1000) AS start_time,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       avg(x) AS x_avg, avg(y) AS y_avg
FROM stroke_points GROUP BY drawing_id
"""
HOURLY_DRAWING_TIME_STATS_SQL = """
WITH s AS (SELECT drawing_id, min(ms) AS ms, max(ms) - min(ms) AS d FROM stroke_points GROUP BY drawing_id)
SELECT make_timestamp((ms - ((ms % 3600000) + 3600000) % 3600000) * 1000) AS hour,
       count(*) AS n_drawings, avg(d) AS average_drawing_time,
       min(d) AS min_drawing_time, max(d) AS max_drawing_time
FROM s GROUP BY 1
"""
DAILY_ACTIVITY_SQL = """
SELECT CAST(make_timestamp((ms - ((ms % 86400000) + 86400000) % 86400000) * 1000) AS DATE) AS day,
       count(*) AS n_points, count(DISTINCT drawing_id) AS n_drawings,
       count(DISTINCT (x, y)) AS n_pixels
FROM stroke_points GROUP BY 1
"""

HOURLY_CENTROID_SQL = f"""
SELECT {_HOUR} AS hour, avg(x) AS x_avg, avg(y) AS y_avg FROM stroke_points GROUP BY 1
"""


# --- Stroke shape and load reports -----------------------------------------------

# A stroke counts as loaded late when it reached the table more than this long
# after its last point.
LATE_LOAD_MS = 3_600_000


def stroke_speed_stats_of(points: DataFrame) -> DataFrame:
    """Per stroke: points, path length, duration, and mean and peak pen speed.

    Consecutive points are taken in capture order (``seq``). The path length
    is the sum of the straight segments between them, in pixels. Mean speed is
    path length over duration, peak speed the fastest segment, both in pixels
    per second; a segment whose points share an ms (or whose clock steps back)
    adds to the length but has no speed. The window and the aggregate share one
    clustering by ``drawing_id``, so the table is shuffled once.
    """
    w = Window.partitionBy("drawing_id").orderBy("seq")
    dx = F.col("x").cast("double") - F.lag("x").over(w).cast("double")
    dy = F.col("y").cast("double") - F.lag("y").over(w).cast("double")
    segments = points.select(
        "drawing_id",
        "ms",
        F.sqrt(dx * dx + dy * dy).alias("_dist"),
        (F.col("ms") - F.lag("ms").over(w)).alias("_dt"),
    )
    agg = segments.groupBy("drawing_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum("_dist"), F.lit(0.0)).alias("path_length"),
        (F.max("ms") - F.min("ms")).alias("duration_ms"),
        F.max(F.when(F.col("_dt") > 0, F.col("_dist") * 1000.0 / F.col("_dt"))).alias("peak_speed"),
    )
    return agg.select(
        "drawing_id",
        "n_points",
        "path_length",
        "duration_ms",
        F.when(F.col("duration_ms") > 0, F.col("path_length") * 1000.0 / F.col("duration_ms")).alias("mean_speed"),
        "peak_speed",
    )


def stroke_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stroke_speed_stats_of(_points(spark, tables_dir))


def stroke_bounding_boxes_by_hour_of(points: DataFrame) -> DataFrame:
    """Per UTC hour of stroke start: strokes, the union of their bounding boxes,
    and their mean width and height in pixels.

    Each stroke is reduced to its box first (a partial aggregate per stroke),
    so the second grouping only moves one row per stroke. Widths are computed
    in 64 bits, as wild coordinates span more than 32.
    """
    boxes = points.groupBy("drawing_id").agg(
        F.min("ms").alias("start_ms"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )
    return boxes.groupBy(hour_bucket("start_ms").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_strokes"),
        F.min("min_x").alias("min_x"),
        F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"),
        F.max("max_y").alias("max_y"),
        F.avg(F.col("max_x").cast("bigint") - F.col("min_x")).alias("mean_width"),
        F.avg(F.col("max_y").cast("bigint") - F.col("min_y")).alias("mean_height"),
    )


def stroke_bounding_boxes_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stroke_bounding_boxes_by_hour_of(_points(spark, tables_dir))


def late_load_report_of(points: DataFrame, late_ms: int = LATE_LOAD_MS) -> DataFrame:
    """Per UTC day of loading: strokes loaded, how many were loaded more than
    ``late_ms`` after their last point, and the largest load delay in ms.

    The delay is the stroke's load time minus the client clock of its last
    point, so a client clock that runs ahead gives a negative delay.
    """
    strokes = points.groupBy("drawing_id").agg(
        F.max("ms").alias("last_ms"), F.max("ingested_at").alias("loaded_at")
    )
    delay = F.unix_millis("loaded_at") - F.col("last_ms")
    return (
        strokes.select(utc_day_of_timestamp("loaded_at").alias("day"), delay.alias("delay_ms"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_strokes"),
            F.count(F.when(F.col("delay_ms") > late_ms, True)).alias("n_late"),
            F.max("delay_ms").alias("worst_delay_ms"),
        )
    )


def late_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_load_report_of(_points(spark, tables_dir))


STROKE_SPEED_STATS_SQL = """
WITH s AS (
  SELECT drawing_id, ms,
         sqrt((CAST(x AS DOUBLE) - lag(x) OVER w) ^ 2 + (CAST(y AS DOUBLE) - lag(y) OVER w) ^ 2) AS dist,
         ms - lag(ms) OVER w AS dt
  FROM stroke_points WINDOW w AS (PARTITION BY drawing_id ORDER BY seq)),
a AS (
  SELECT drawing_id, count(*) AS n_points, coalesce(sum(dist), 0.0) AS path_length,
         max(ms) - min(ms) AS duration_ms,
         max(CASE WHEN dt > 0 THEN dist * 1000.0 / dt END) AS peak_speed
  FROM s GROUP BY drawing_id)
SELECT drawing_id, n_points, path_length, duration_ms,
       CASE WHEN duration_ms > 0 THEN path_length * 1000.0 / duration_ms END AS mean_speed, peak_speed
FROM a
"""
STROKE_BOUNDING_BOXES_BY_HOUR_SQL = """
WITH b AS (SELECT drawing_id, min(ms) AS ms, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
           FROM stroke_points GROUP BY drawing_id)
SELECT make_timestamp((ms - ((ms % 3600000) + 3600000) % 3600000) * 1000) AS hour,
       count(*) AS n_strokes, min(min_x) AS min_x, max(max_x) AS max_x, min(min_y) AS min_y, max(max_y) AS max_y,
       avg(CAST(max_x AS BIGINT) - min_x) AS mean_width, avg(CAST(max_y AS BIGINT) - min_y) AS mean_height
FROM b GROUP BY 1
"""
LATE_LOAD_REPORT_SQL = """
WITH s AS (SELECT drawing_id, max(ms) AS last_ms, max(ingested_at) AS loaded_at FROM stroke_points GROUP BY drawing_id),
d AS (SELECT CAST(loaded_at AS DATE) AS day, epoch_ms(loaded_at) - last_ms AS delay_ms FROM s)
SELECT day, count(*) AS n_strokes, count(*) FILTER (WHERE delay_ms > 3600000) AS n_late,
       max(delay_ms) AS worst_delay_ms
FROM d GROUP BY day
"""
