"""The streaming jobs run over a table folder until every file is processed.

Each function streams one table with an ``availableNow`` trigger into a fresh
folder under the shared checkpoint root and returns the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strokeflow.session import fresh_folder
from strokeflow.sources.tables import table_path
from strokeflow.streaming import expiry
from strokeflow.streaming import jobs as J


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def _stream(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """The table as a file stream; a table stored as one file is matched by a
    glob inside its folder, since a file stream watches folders."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("basePath", tables_dir).parquet(path + "*")


def stream_point_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_folder(spark, "stream-point-count")
    J.start_point_count(_stream(spark, tables_dir, "log_lines", J.LOG_LINE_SCHEMA), root).awaitTermination()
    return J.point_count_table(spark, root)


def stream_drawing_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_folder(spark, "stream-drawing-time-stats")
    J.start_drawing_spans(_stream(spark, tables_dir, "log_lines", J.LOG_LINE_SCHEMA), root).awaitTermination()
    return J.drawing_time_stats_table(spark, root)


def stream_hourly_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_folder(spark, "stream-hourly-centroid")
    J.start_hourly_centroid(_stream(spark, tables_dir, "stroke_points", J.STROKE_POINT_SCHEMA), root).awaitTermination()
    return J.hourly_centroid_table(spark, root)


def stream_merge_drawings(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_folder(spark, "stream-merge-drawings")
    J.start_merge_drawings(_stream(spark, tables_dir, "drawings", J.DRAWING_SCHEMA), root).awaitTermination()
    return J.merged_drawings_table(spark, root)


def stream_ingest_drawings(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_folder(spark, "stream-ingest-drawings")
    J.start_ingest_drawings(_stream(spark, tables_dir, "drawing_messages", J.MESSAGE_SCHEMA), root).awaitTermination()
    return J.ingested_points_table(spark, root)


def stream_sessionize_strokes(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_folder(spark, "stream-sessionize")
    J.start_sessionize(_stream(spark, tables_dir, "pointer_events", J.POINTER_EVENT_SCHEMA), root).awaitTermination()
    return J.strokes_table(spark, root)


def stream_expire_open_strokes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strokes closed because their client went idle for 30 minutes of event time."""
    root = fresh_folder(spark, "stream-expire-open-strokes")
    stream = _stream(spark, tables_dir, "pointer_events", J.POINTER_EVENT_SCHEMA)
    expiry.start_expire_open_strokes(stream, root).awaitTermination()
    return expiry.expired_strokes_table(spark, root)
