"""Streams equal their batch jobs, whatever the batch split, across restarts."""

from __future__ import annotations

import os
import random
import shutil
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strokeflow.plans import drawings as D
from strokeflow.plans import log_jobs as L
from strokeflow.plans import point_reports as R
from strokeflow.plans import strokes as S
from strokeflow.streaming import expiry
from strokeflow.streaming import jobs as J
from strokeflow.streaming import queries as Q
from tests.oracle import rows_of


def _split(spark, table, scratch, parts, order=None, repeat=0.0):
    """Writes the table as ``parts`` files (optionally in ``order`` and with a
    share of rows repeated in other files) and returns the file folder."""
    df = table
    if repeat:
        df = df.unionByName(df.sample(fraction=repeat, seed=7))
    df = df.repartitionByRange(parts, order) if order is not None else df.repartition(parts)
    staged = os.path.join(scratch, "staged")
    df.write.parquet(staged)
    return staged, sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))


def _run_in_two_parts(spark, staged, files, schema, start, root):
    """Streams the first half of the files, stops, then the rest from the checkpoint."""
    source = os.path.join(root, "source")
    os.makedirs(source)
    half = len(files) // 2
    for chunk in (files[:half], files[half:]):
        for f in chunk:
            shutil.copy(os.path.join(staged, f), os.path.join(source, f))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(source)
        start(stream, root).awaitTermination()


def _same(a, b):
    cols = a.columns
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_point_count_stream(spark, data_dir, scratch):
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "log_lines.parquet"))
    staged, files = _split(spark, lines, scratch, 6, repeat=0.2)
    root = os.path.join(scratch, "job")
    _run_in_two_parts(spark, staged, files, J.LOG_LINE_SCHEMA, J.start_point_count, root)
    _same(J.point_count_table(spark, root), L.point_count_of(L.parse_once(lines)))


def test_drawing_time_stats_stream(spark, data_dir, scratch):
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "log_lines.parquet"))
    staged, files = _split(spark, lines, scratch, 6, repeat=0.2)
    root = os.path.join(scratch, "job")
    _run_in_two_parts(spark, staged, files, J.LOG_LINE_SCHEMA, J.start_drawing_spans, root)
    got = J.drawing_time_stats_table(spark, root).collect()
    exp = L.drawing_time_stats_of(lines).collect()
    assert len(got) == len(exp) == 1
    assert got[0][1:] == exp[0][1:] and abs(got[0][0] - exp[0][0]) < 1e-6


def test_hourly_centroid_stream(spark, data_dir, scratch):
    points = spark.read.parquet(os.path.join(data_dir, "odd", "stroke_points.parquet"))
    staged, files = _split(spark, points, scratch, 6, order="ingested_at")
    root = os.path.join(scratch, "job")
    _run_in_two_parts(spark, staged, files, J.STROKE_POINT_SCHEMA, J.start_hourly_centroid, root)
    exp = points.groupBy(R.hour_bucket("ms").alias("hour")).agg(F.avg("x").alias("x_avg"), F.avg("y").alias("y_avg"))
    got = {r["hour"]: (r["x_avg"], r["y_avg"]) for r in J.hourly_centroid_table(spark, root).collect()}
    want = {r["hour"]: (r["x_avg"], r["y_avg"]) for r in exp.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[h][0] - want[h][0]) < 1e-9 and abs(got[h][1] - want[h][1]) < 1e-9 for h in got)


def test_merge_drawings_stream(spark, data_dir, scratch):
    drawings = spark.read.parquet(os.path.join(data_dir, "odd", "drawings.parquet"))
    staged, files = _split(spark, drawings, scratch, 6, order=F.col("received_at").desc())
    root = os.path.join(scratch, "job")
    _run_in_two_parts(spark, staged, files, J.DRAWING_SCHEMA, J.start_merge_drawings, root)
    _same(J.merged_drawings_table(spark, root).drop("parts"), D.merged_drawings_of(drawings).drop("parts"))
    assert J.merged_drawings_table(spark, root).count() == D.merged_drawings_of(drawings).count()


def test_ingest_stream(spark, data_dir, scratch):
    messages = spark.read.parquet(os.path.join(data_dir, "odd", "drawing_messages.parquet"))
    staged, files = _split(spark, messages, scratch, 6, repeat=0.3)
    root = os.path.join(scratch, "job")
    _run_in_two_parts(spark, staged, files, J.MESSAGE_SCHEMA, J.start_ingest_drawings, root)
    _same(J.ingested_points_table(spark, root), D.ingested_points_of(messages))
    lines = spark.read.option("recursiveFileLookup", "true").text(os.path.join(root, "log"))
    assert lines.count() == D.ingested_points_of(messages).count()


@pytest.mark.parametrize("order", ["received_at", "seq"])
def test_sessionize_stream(spark, data_dir, scratch, order):
    events = spark.read.parquet(os.path.join(data_dir, "odd", "pointer_events.parquet"))
    staged, files = _split(spark, events, scratch, 8, order=order, repeat=0.05)
    root = os.path.join(scratch, "job")
    _run_in_two_parts(spark, staged, files, J.POINTER_EVENT_SCHEMA, J.start_sessionize, root)
    _same(J.strokes_table(spark, root), S.strokes_of(events))


def test_table_level_stream_queries(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    _same(Q.stream_point_count(spark, tables), L.log_point_count(spark, tables))
    _same(Q.stream_sessionize_strokes(spark, tables), S.sessionize_strokes(spark, tables))


def _expired(events, now_ms: int) -> list:
    """Strokes that were open when their client fell silent for half an hour, one event at a time."""
    idle, out = 30 * 60_000, []
    events = events.drop_duplicates(["client_id", "seq"]).sort_values(["client_id", "seq"])
    events["kind"] = events["kind"].map(lambda k: k.strip().lower() if isinstance(k, str) else None)
    events = events[events["kind"].isin(["down", "move", "up"]) & events["x"].notna() & events["y"].notna()]
    for client, own in events.groupby("client_id"):
        stroke, seen = None, None
        for e in own.itertuples():
            at = int(e.received_at.timestamp() * 1000)
            if stroke and at - seen > idle:
                out += stroke
                stroke = None
            seen = max(at, seen or at)
            if e.kind == "down":
                stroke = []
            if e.kind == "up":
                stroke = None
            if stroke is not None:
                stroke.append((client, stroke[0][1] if stroke else e.seq, len(stroke), e.ms, int(e.x), int(e.y)))
        if stroke and seen + idle < now_ms - 10 * 60_000:
            out += stroke
    return sorted(out)


def test_expired_strokes_of_a_table(spark, data_dir):
    events = spark.read.parquet(os.path.join(data_dir, "odd", "pointer_events.parquet"))
    now_ms = events.agg(F.max(F.unix_millis("received_at"))).first()[0]
    want = _expired(events.toPandas(), now_ms)
    got = Q.stream_expire_open_strokes(spark, os.path.join(data_dir, "odd"))
    assert want and sorted(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("batches", [1, 7])
def test_expiry_does_not_depend_on_batches(spark, scratch, batches):
    # Events made up for the test: clients that stop in the middle of strokes, for minutes or for hours.
    rng, rows = random.Random(4), []
    for client in range(8):
        at = 1_772_400_000_000
        for seq in range(60):
            at += rng.choice([5, 400, 60_000, 60_000, 3 * 3_600_000])
            rows.append((client, seq, at, rng.choice(["down", "move", "move", "move", "up"]), seq, client, at))
    events = spark.createDataFrame(rows, "client_id long, seq long, ms long, kind string, x int, y int, at long")
    events = events.withColumn("received_at", F.timestamp_millis("at")).drop("at")
    source = os.path.join(scratch, "source")
    edges = sorted(r[6] for r in rows)[:: len(rows) // batches + 1] + [2**62]
    for low, high in zip(edges, edges[1:]):
        events.where((F.unix_millis("received_at") >= low) & (F.unix_millis("received_at") < high)).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(J.POINTER_EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    expiry.start_expire_open_strokes(stream, scratch).awaitTermination()
    got = sorted(tuple(r) for r in expiry.expired_strokes_table(spark, scratch).collect())
    assert got == _expired(events.toPandas(), max(r[6] for r in rows)) and got


def test_events_of_a_busy_client_are_held_as_numbers():
    # Events made up for the test, the latest first.
    def batches():
        for high in range(200_000, 0, -10_000):
            seq = np.arange(high, high - 10_000, -1)
            at = pd.to_datetime(seq + 1_772_400_000_000, unit="ms")
            yield pd.DataFrame({"seq": seq, "ms": seq, "kind": ["move"] * len(seq), "x": seq.astype("int32"), "y": seq.astype("int32"), "received_at": at})

    tracemalloc.start()
    try:
        events = expiry.client_events(batches(), 100)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert events["seq"].tolist() == list(range(101, 200_001)) and most < 80 * 200_000
