"""Jobs over raw pointer events: curated events, finished strokes and their reports.

``pointer_events(client_id, seq, ms, kind, x, y, received_at)`` arrives dirty:
repeated rows, kind spelled in other cases or with spaces, foreign kinds, null
coordinates and clocks far off. Rows sharing ``(client_id, seq)`` are one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.functions.pointer import normalized_kind, unusable_reason
from strokeflow.functions.time import event_time, utc_day_of_timestamp
from strokeflow.operators.sessions import SEQ_BUCKET, stroke_points
from strokeflow.plans.log_jobs import duration_stats
from strokeflow.sources.tables import read_table

CURATED_EVENT_COLUMNS = ["client_id", "seq", "ms", "kind", "x", "y", "time", "received_at", "day"]


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pointer_events")


def strokes_of(events: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """One row per point of each finished stroke (see :mod:`strokeflow.operators.sessions`)."""
    return stroke_points(events, seq_bucket=seq_bucket)


def stroke_durations_of(strokes: DataFrame) -> DataFrame:
    """Per finished stroke: client, stroke_seq, point count and duration in ms."""
    return strokes.groupBy("client_id", "stroke_seq").agg(
        F.count(F.lit(1)).alias("n_points"), (F.max("ms") - F.min("ms")).alias("duration_ms")
    )


def client_stroke_stats_of(strokes: DataFrame) -> DataFrame:
    """Per client: finished strokes, points, and mean, minimum and maximum duration."""
    d = F.col("duration_ms")
    return stroke_durations_of(strokes).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_strokes"),
        F.sum("n_points").alias("n_points"),
        F.avg(d).alias("avg_duration_ms"),
        F.min(d).alias("min_duration_ms"),
        F.max(d).alias("max_duration_ms"),
    )


def messages_of(strokes: DataFrame) -> DataFrame:
    """Each finished stroke as the JSON wire message the browser posts.

    Points are gathered per stroke (one stroke is one pen gesture) and ordered
    by part number; ``to_json`` writes keys in the order ms, x, y with no
    white space.
    """
    gathered = strokes.groupBy("client_id", "stroke_seq").agg(
        F.array_sort(F.collect_list(F.struct("part_no", "ms", "x", "y"))).alias("_parts")
    )
    parts = F.transform("_parts", lambda p: F.struct(p["ms"].alias("ms"), p["x"].alias("x"), p["y"].alias("y")))
    return gathered.select(
        "client_id",
        "stroke_seq",
        F.size("_parts").cast("int").alias("n_parts"),
        F.to_json(F.struct(parts.alias("parts"))).alias("payload"),
    )


def curated_events_of(events: DataFrame) -> DataFrame:
    """One row per usable event with normalized kind, event time and UTC day."""
    ev = events.dropDuplicates(["client_id", "seq"]).withColumn("kind", normalized_kind("kind"))
    return ev.where(unusable_reason().isNull()).select(
        "client_id",
        "seq",
        "ms",
        "kind",
        "x",
        "y",
        event_time("ms").alias("time"),
        "received_at",
        utc_day_of_timestamp("received_at").alias("day"),
    )


def set_aside_events_of(events: DataFrame) -> DataFrame:
    """One row per unusable event, as stored, with the reason it was set aside.

    Copies are dropped last, so only unusable events are shuffled.
    """
    bad = events.withColumn("reason", unusable_reason(normalized_kind("kind"))).where(F.col("reason").isNotNull())
    return bad.dropDuplicates(["client_id", "seq"])


def curate_pointer_events_to(events: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Appends newly seen usable events to a Parquet table partitioned by day.

    Events already in the table (by ``client_id, seq``) are skipped, so a rerun
    or a repeated delivery adds nothing. Unusable events go to a quarantine
    table with their reason, under the same rule.
    """
    spark = events.sparkSession
    fresh = curated_events_of(events)
    bad = set_aside_events_of(events)
    for df, path, partition in ((fresh, table_path, "day"), (bad, quarantine_path, None)):
        try:
            seen = spark.read.parquet(path).select("client_id", "seq")
            df = df.join(seen, on=["client_id", "seq"], how="left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
        writer = df.write.mode("append")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(path)


# --- Client clocks ---------------------------------------------------------------

# Bounds of the clock classes, on the absolute median skew.
HOURS_OFF_MS = 3_600_000
YEARS_OFF_MS = 365 * 86_400_000

# Rank accuracy of the median sketch: the rank error is at most n / accuracy.
MEDIAN_ACCURACY = 10_000


def client_clock_skew_of(events: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per client: distinct events, the median of ``received_at`` minus ``ms``
    in milliseconds, and a clock class: ``ok`` below an hour off, ``hours``
    below a year, ``years`` beyond.

    The median comes from a mergeable quantile sketch (``percentile_approx``),
    which is combined per task before the shuffle and never holds a client's
    events in memory, however many a shared kiosk sends; it is exact while a
    client has fewer than ``accuracy`` events and otherwise within ``n /
    accuracy`` ranks. For an even count it is the lower middle value. A
    positive skew means the clock runs behind the collector or the events
    were delivered late.
    """
    distinct = events.groupBy("client_id", "seq").agg(
        F.first("ms").alias("ms"), F.first("received_at").alias("received_at")
    )
    skew = F.unix_millis("received_at") - F.col("ms")
    per_client = distinct.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.percentile_approx(skew, 0.5, accuracy).alias("median_skew_ms"),
    )
    off = F.abs(F.col("median_skew_ms"))
    return per_client.withColumn(
        "clock",
        F.when(off < HOURS_OFF_MS, "ok").when(off < YEARS_OFF_MS, "hours").otherwise("years"),
    )


# --- Named jobs over a folder of tables ------------------------------------------


def sessionize_strokes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strokes_of(_events(spark, tables_dir))


def capture_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_stats(stroke_durations_of(strokes_of(_events(spark, tables_dir))))


def client_stroke_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_stroke_stats_of(strokes_of(_events(spark, tables_dir)))


def strokes_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages_of(strokes_of(_events(spark, tables_dir)))


def curate_pointer_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated_events_of(_events(spark, tables_dir))


def client_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_clock_skew_of(_events(spark, tables_dir))


CURATE_POINTER_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT ON (client_id, seq) * FROM pointer_events),
n AS (SELECT client_id, seq, ms, lower(regexp_replace(kind, '^\\s+|\\s+$', '', 'g')) AS kind, x, y, received_at FROM d)
SELECT client_id, seq, ms, kind, x, y, make_timestamp(ms * 1000) AS time, received_at,
       CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day
FROM n WHERE kind IN ('down', 'move', 'up') AND x IS NOT NULL AND y IS NOT NULL
"""
