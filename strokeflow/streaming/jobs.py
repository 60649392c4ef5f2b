"""Structured Streaming versions of the ingest and report jobs.

Every job keeps its state in a checkpoint folder and publishes through
``foreachBatch`` into a keyed Parquet table (:mod:`strokeflow.sources.keyed_table`).
Writes are idempotent per micro-batch, so a batch replayed after a failure or
restart changes nothing, and each input row counts once.

- Counts, spans and sums are streaming aggregations in update mode: the state
  store holds the running value per key, and each batch upserts the keys it
  changed.
- Repeated log lines are dropped by streaming de-duplication on
  ``(path, byte_offset)``, whose state is also checkpointed.
- Drawing versions are merged by upsert, newest ``received_at`` winning, so
  versions may arrive in any order.
- Message ingest skips message keys already in its manifest and writes each
  micro-batch under its batch id, so a replayed batch overwrites itself.
- Sessionizing stores the curated events and, per batch, recomputes only the
  strokes of the affected clients from their last down before the earliest new
  event, so late or out-of-order events correct strokes already published.

Each ``start_*`` function takes a streaming DataFrame and a folder for the job's
checkpoint and tables and returns the running query; each ``*_table`` function
reads the published result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strokeflow.functions.log_lines import with_log_fields
from strokeflow.functions.time import hour_bucket
from strokeflow.operators.sessions import stroke_points, usable_events
from strokeflow.plans.drawings import ingest_messages_to, merged_drawings_of
from strokeflow.plans.log_jobs import duration_stats
from strokeflow.session import materialized
from strokeflow.sources.batches import finished_batches, read_batches, write_batch
from strokeflow.sources.keyed_table import read_keyed, upsert

LOG_LINE_SCHEMA = "path string, byte_offset bigint, line string"
STROKE_POINT_SCHEMA = "seq bigint, drawing_id string, ms bigint, x int, y int, ingested_at timestamp"
POINTER_EVENT_SCHEMA = "client_id bigint, seq bigint, ms bigint, kind string, x int, y int, received_at timestamp"
MESSAGE_SCHEMA = "message_key string, client_id bigint, received_at timestamp, payload string"
DRAWING_SCHEMA = (
    "drawing_id string, client_id bigint, received_at timestamp, parts array<struct<ms:bigint,x:int,y:int>>"
)

AVAILABLE_NOW = {"availableNow": True}
USABLE_EVENT_SCHEMA = "client_id bigint, seq bigint, ms bigint, kind string, x int, y int"

#: Up to so many clients of a batch are named to the reader, which then skips the files and row groups of others.
FEW_CLIENTS = 1000


# State store providers: Spark's in-memory default and the RocksDB one.
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keeps stream state in RocksDB unless the deployment chose a store.

    De-duplication keys, per-pixel totals and buffered strokes grow with the
    data and would not fit in executor memory with the in-memory default.
    RocksDB keeps state on each executor's disk and copies changes to the
    query's checkpoint folder, so a lost executor's state is restored from
    there. A query keeps the store it started with, so this only affects
    new checkpoints.
    """
    launched = spark.sparkContext.getConf().get(STATE_PROVIDER_KEY, None)
    if launched is None and spark.conf.get(STATE_PROVIDER_KEY, IN_MEMORY_STATE) == IN_MEMORY_STATE:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_STATE)


def _writer(updates: DataFrame, root: str, trigger: dict, mode: str, sink):
    prefer_disk_state(updates.sparkSession)
    return (
        updates.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(sink)
    )


def _valid_log_points(lines: DataFrame, check_ms: bool) -> DataFrame:
    parsed = with_log_fields(lines)
    ok = (F.col("_n") == 4) & F.col("x").isNotNull() & F.col("y").isNotNull()
    if check_ms:
        ok = ok & F.col("ms").isNotNull()
    return parsed.where(ok).drop("_n")


# --- Per-pixel counts from arriving log lines ------------------------------------


def start_point_count(lines: DataFrame, root: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keeps ``x, y, total`` current; a line counts once however often it arrives."""
    points = _valid_log_points(lines, check_ms=False).select("path", "byte_offset", "x", "y")
    counts = points.dropDuplicates(["path", "byte_offset"]).groupBy("x", "y").agg(F.count(F.lit(1)).alias("total"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, f"{root}/table", batch_id, ["x", "y"])

    return _writer(counts, root, trigger, "update", sink).start()


def point_count_table(spark: SparkSession, root: str) -> DataFrame:
    return _table_or_empty(spark, f"{root}/table", "x int, y int, total bigint", ["x", "y"])


# --- Global duration statistics from arriving log lines --------------------------


def start_drawing_spans(lines: DataFrame, root: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keeps each drawing's smallest and largest ms; repeats cannot change them."""
    points = _valid_log_points(lines, check_ms=True)
    spans = points.groupBy("drawing_id").agg(F.min("ms").alias("start_ms"), F.max("ms").alias("end_ms"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, f"{root}/table", batch_id, ["drawing_id"])

    return _writer(spans, root, trigger, "update", sink).start()


def drawing_time_stats_table(spark: SparkSession, root: str) -> DataFrame:
    spans = _table_or_empty(spark, f"{root}/table", "drawing_id string, start_ms bigint, end_ms bigint", ["drawing_id"])
    return duration_stats(spans.select((F.col("end_ms") - F.col("start_ms")).alias("duration_ms")))


# --- Hourly centroid from arriving curated points --------------------------------


def start_hourly_centroid(points: DataFrame, root: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keeps per-hour sums and counts; late points update their own hour.

    No watermark is set, because points may be loaded days late; the state is
    one small row per hour.
    """
    sums = points.groupBy(hour_bucket("ms").alias("hour")).agg(
        F.sum(F.col("x").cast("bigint")).alias("x_sum"),
        F.sum(F.col("y").cast("bigint")).alias("y_sum"),
        F.count(F.lit(1)).alias("n"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, f"{root}/table", batch_id, ["hour"])

    return _writer(sums, root, trigger, "update", sink).start()


def hourly_centroid_table(spark: SparkSession, root: str) -> DataFrame:
    sums = _table_or_empty(spark, f"{root}/table", "hour timestamp, x_sum bigint, y_sum bigint, n bigint", ["hour"])
    return sums.select("hour", (F.col("x_sum") / F.col("n")).alias("x_avg"), (F.col("y_sum") / F.col("n")).alias("y_avg"))


# --- Curated drawings from arriving versions -------------------------------------


def start_merge_drawings(drawings: DataFrame, root: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Upserts each batch of drawing versions; the newest received_at wins."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(merged_drawings_of(batch), f"{root}/table", batch_id, ["drawing_id"], ["received_at"])

    return _writer(drawings, root, trigger, "append", sink).start()


def merged_drawings_table(spark: SparkSession, root: str) -> DataFrame:
    return _table_or_empty(spark, f"{root}/table", DRAWING_SCHEMA + ", n_parts int, start_time timestamp", ["drawing_id"], ["received_at"])


# --- Message ingest --------------------------------------------------------------


def start_ingest_drawings(messages: DataFrame, root: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Decodes each batch of messages and appends new drawings to the point log
    (``root/log``), their points to ``root/points`` and rejects to
    ``root/quarantine``; message keys already ingested are skipped."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest_messages_to(
            batch,
            f"{root}/log",
            f"{root}/manifest",
            f"{root}/quarantine",
            run_id=str(batch_id),
            points_path=f"{root}/points",
        )

    return _writer(messages, root, trigger, "append", sink).start()


def ingested_points_table(spark: SparkSession, root: str) -> DataFrame:
    schema = "message_key string, drawing_id string, seq int, ms bigint, x int, y int"
    try:
        return spark.read.parquet(f"{root}/points").select(*[c.split()[0] for c in schema.split(", ")])
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


# --- Live sessionizing -----------------------------------------------------------


def sessionize_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Applies one batch of pointer events to the stored events and strokes.

    Strokes are cut anew from the last press before a client's earliest new event. Each press
    since then either begins a stroke or is published as one that is gone.
    """
    spark = batch.sparkSession
    name = f"{batch_id:012d}"
    if name not in finished_batches(spark, f"{root}/events"):
        # sorted by client, so that later batches skip what is of others
        write_batch(usable_events(batch).dropDuplicates(["client_id", "seq"]).sortWithinPartitions("client_id"), f"{root}/events", name)
    fresh = read_batches(spark, f"{root}/events", USABLE_EVENT_SCHEMA, [name])
    earliest = materialized(fresh.groupBy("client_id").agg(F.min("seq").alias("_m")), "stream-clients")
    history = read_batches(spark, f"{root}/events", USABLE_EVENT_SCHEMA)
    few = earliest.limit(FEW_CLIENTS + 1).collect()
    if len(few) <= FEW_CLIENTS:
        history = history.where(F.col("client_id").isin([r["client_id"] for r in few]))
    history = history.join(earliest, "client_id")
    last_down = history.where((F.col("kind") == "down") & (F.col("seq") < F.col("_m"))).groupBy("client_id").agg(F.max("seq").alias("_from"))
    tail = history.join(last_down, "client_id", "left").where(F.col("_from").isNull() | (F.col("seq") >= F.col("_from"))).drop("_m", "_from")
    tail = materialized(tail.dropDuplicates(["client_id", "seq"]), "stream-tail")
    strokes = materialized(stroke_points(tail), "stream-strokes")
    keys = ["client_id", "stroke_seq"]
    gone = tail.where("kind = 'down'").select("client_id", F.col("seq").alias("stroke_seq")).join(strokes.select(*keys), keys, "left_anti")
    upsert(strokes, f"{root}/strokes", batch_id, keys, gone=gone)


def start_sessionize(events: DataFrame, root: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Cuts live pointer events into finished strokes, in any arrival order."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        sessionize_batch(batch, root, batch_id)

    return _writer(events, root, trigger, "append", sink).start()


def strokes_table(spark: SparkSession, root: str) -> DataFrame:
    return _table_or_empty(spark, f"{root}/strokes", "client_id bigint, stroke_seq bigint, part_no int, ms bigint, x int, y int", ["client_id", "stroke_seq"])


def _table_or_empty(spark: SparkSession, path: str, schema: str, keys: list[str], newer: Sequence[str] = ()) -> DataFrame:
    table = read_keyed(spark, path, keys, newer)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.select(*[c.split()[0] for c in schema.split(", ")])
