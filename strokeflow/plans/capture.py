"""From raw pointer events to an hourly report in one repeatable run.

Every step stores its result under the output folder, and the next one reads it there:

- ``set_aside``: events that cannot be used, with the reason
- ``drawings``: each finished stroke as a typed drawing
- ``point_log``: the drawings as ``drawing_id,ms,x,y`` lines in order of time
- ``points``: the log as a typed table, partitioned by day
- ``report``: one row per hour

A run first finishes what earlier ones left undone, batch by batch, then adds what is new.
So a rerun on the same events adds nothing, also after a failure between or inside steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strokeflow.functions.log_lines import parse_log_lines
from strokeflow.functions.messages import PART_TYPE, stable_id, time_ordered
from strokeflow.functions.time import hour_bucket, utc_day
from strokeflow.operators.spread import spread_by
from strokeflow.plans.strokes import set_aside_events_of, strokes_of
from strokeflow.session import fresh_folder, materialized
from strokeflow.sources.batches import finished_batches, read_batches, write_batch
from strokeflow.sources.tables import read_table

DRAWINGS = f"drawing_id string, client_id bigint, stroke_seq bigint, parts {PART_TYPE}"
POINTS = "drawing_id string, ms bigint, x int, y int, day date"

#: Points whose pixels one task tells apart.
PIXEL_ROWS = 1_000_000


def captured_drawings_of(events: DataFrame) -> DataFrame:
    """Each finished stroke as a drawing; its id follows from the client and the press that began it."""
    part = F.struct("part_no", "ms", "x", "y")
    strokes = strokes_of(events).groupBy("client_id", "stroke_seq").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return strokes.select(
        stable_id(F.concat_ws(":", "client_id", "stroke_seq")).alias("drawing_id"),
        "client_id",
        "stroke_seq",
        F.transform("parts", lambda p: F.struct(p["ms"].alias("ms"), p["x"].alias("x"), p["y"].alias("y"))).alias("parts"),
    )


def hourly_activity_of(points: DataFrame) -> DataFrame:
    """Per hour that holds a point: points, distinct pixels and centroid, and the drawings that started in it.

    Points are reduced to the pixels of each hour first, in as many tasks as their number calls for.
    The pass that finds when drawings started also counts the points.
    """
    spans = points.groupBy("drawing_id").agg(F.min("ms").alias("ms"), F.max("ms").alias("end_ms"), F.count(F.lit(1)).alias("n"))
    started = materialized(
        spans.groupBy(hour_bucket("ms").alias("start_hour")).agg(
            F.count(F.lit(1)).alias("n_started"), F.avg(F.col("end_ms") - F.col("ms")).alias("avg_duration_ms"), F.sum("n").alias("n")
        ),
        "started",
    )
    n_points = started.agg(F.sum("n")).first()[0] or 0
    dealt = spread_by(points.select(hour_bucket("ms").alias("hour"), "x", "y"), ["x"], n_points, PIXEL_ROWS)
    pixels = dealt.groupBy("hour", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    drawn = pixels.groupBy("hour").agg(
        F.sum("n").alias("n_points"),
        F.count(F.lit(1)).alias("n_pixels"),
        (F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("x_avg"),
        (F.sum(F.col("y") * F.col("n")) / F.sum("n")).alias("y_avg"),
    )
    both = drawn.join(started.drop("n"), F.col("hour").eqNullSafe(F.col("start_hour")), "left").drop("start_hour")
    return both.withColumn("n_started", F.coalesce("n_started", F.lit(0)))


def _add_new(rows: DataFrame, path: str, schema: StructType | str, keys: list[str]) -> None:
    """Stores the ``rows`` whose keys no batch has yet as a new batch, if there are any."""
    known = read_batches(rows.sparkSession, path, schema).select(*keys)
    fresh = materialized(rows.join(known, keys, "left_anti"), "captured")
    if not fresh.isEmpty():
        write_batch(fresh, path, uuid.uuid4().hex)


def store_drawings(events: DataFrame, output: str) -> None:
    """Sets unusable events aside and stores finished strokes that are not stored yet.

    A drawing is stored once its release has arrived and does not change after that.
    """
    bad = set_aside_events_of(events)
    _add_new(bad, f"{output}/set_aside", bad.schema, ["client_id", "seq"])
    _add_new(captured_drawings_of(events), f"{output}/drawings", DRAWINGS, ["drawing_id"])


def _undone(spark: SparkSession, before: str, after: str) -> list[str]:
    return sorted(set(finished_batches(spark, before)) - set(finished_batches(spark, after)))


def append_to_log(spark: SparkSession, output: str) -> None:
    """Writes the log lines of stored drawings that have none yet."""
    for batch in _undone(spark, f"{output}/drawings", f"{output}/point_log"):
        drawings = read_batches(spark, f"{output}/drawings", DRAWINGS, [batch])
        points = drawings.select("drawing_id", F.explode(time_ordered(F.col("parts"))).alias("p"))
        write_batch(points.select(F.concat_ws(",", "drawing_id", "p.ms", "p.x", "p.y").alias("value")), f"{output}/point_log", batch, "text")


def load_points(spark: SparkSession, output: str) -> None:
    """Loads the parts of the log that are not in the point table yet."""
    for batch in _undone(spark, f"{output}/point_log", f"{output}/points"):
        lines = spark.read.option("lineSep", "\n").text(f"{output}/point_log/batch={batch}").withColumnRenamed("value", "line")
        points = parse_log_lines(lines).select("drawing_id", "ms", "x", "y", utc_day("ms").alias("day"))
        # a task holds few days at a time, so each day gets few files
        write_batch(points.repartition("day", F.pmod(F.xxhash64("drawing_id"), F.lit(16))), f"{output}/points", batch, partition_by=("day",))


def capture_to_report_to(events: DataFrame, output: str) -> DataFrame:
    """Runs all steps, writes the report and returns it."""
    spark = events.sparkSession
    store_drawings(events, output)
    append_to_log(spark, output)
    load_points(spark, output)
    hourly_activity_of(read_batches(spark, f"{output}/points", POINTS)).write.mode("overwrite").parquet(f"{output}/report")
    return spark.read.parquet(f"{output}/report")


def capture_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture_to_report_to(read_table(spark, tables_dir, "pointer_events"), fresh_folder(spark, "capture"))
