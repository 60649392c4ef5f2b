"""Closing strokes left open when a client goes idle, on a live event stream.

The pencil emits a stroke only on release, so a client that stops sending
events mid-stroke (closed tab, lost connection) leaves a stroke that never
appears. This job keeps, per client, only the currently open stroke in
checkpointed state. Events are applied in seq order by the pencil rules; a
release or a new press replaces the open stroke. A repeated event, or one with a
seq below the last applied one, is skipped.

An open stroke is emitted as it stands, its points numbered from 0, once nothing of its
client was received for ``idle``: either the next event tells so by its ``received_at``,
or the watermark does. So the strokes do not depend on how events are cut into
batches, as long as those of a client arrive in seq order.

The state per client is one stroke and the last seq, so it stays small however long
a client stays connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strokeflow.functions.pointer import DOWN, UP, normalized_kind, unusable_reason
from strokeflow.streaming.jobs import prefer_disk_state

EXPIRED_SCHEMA = "client_id bigint, stroke_seq bigint, part_no int, ms bigint, x int, y int"
OPEN_STROKE_STATE = (
    "stroke_seq bigint, ms array<bigint>, xs array<int>, ys array<int>, last_seen bigint, last_seq bigint"
)


def client_events(batches: Iterator[pd.DataFrame], last_seq: int | None) -> dict[str, np.ndarray]:
    """A client's events after ``last_seq`` in seq order, each once; ``kind`` is 1 for a press, -1 for a release, else 0.

    Events come in no order, so all of a micro-batch are held, but only as numbers: 33 bytes each.
    """
    held: dict[str, list[np.ndarray]] = {c: [] for c in ("seq", "ms", "x", "y", "at", "kind")}
    for batch in batches:
        new = batch if last_seq is None else batch[batch["seq"] > last_seq]
        for name, number in (("seq", "int64"), ("ms", "int64"), ("x", "int32"), ("y", "int32")):
            held[name].append(new[name].to_numpy(number, copy=True))
        held["at"].append(new["received_at"].astype("datetime64[ms]").astype("int64").to_numpy(copy=True))
        held["kind"].append((new["kind"] == DOWN).to_numpy("int8") - (new["kind"] == UP).to_numpy("int8"))
    events = {name: np.concatenate(held.pop(name)) for name in list(held)}
    order = np.argsort(events["seq"], kind="stable")
    seq = events["seq"][order]
    order = order[np.diff(seq, prepend=seq[:1] - 1) != 0]
    for name in events:
        events[name] = events[name][order]
    return events


def _apply_events(stroke, seen: int | None, events: dict[str, np.ndarray], idle_ms: int):
    """The open stroke (None when none is), the latest arrival and the expired strokes after applying events in seq order."""
    at, kind = events["at"], events["kind"]
    if not len(at):
        return stroke, seen, []
    reached = np.maximum.accumulate(np.append(at[0] if seen is None else seen, at))
    idle = at - reached[:-1] > idle_ms

    def drawn(first: int, end: int | None):
        """The stroke that is open from event ``first`` up to ``end``, if one is."""
        if first < 0:
            begun, first = stroke, 0
        else:
            begun = (int(events["seq"][first]), [], [], []) if kind[first] == 1 else None
        return begun and (begun[0], *(old + events[c][first:end].tolist() for old, c in zip(begun[1:], ("ms", "x", "y"))))

    # a press, a release and an idle time each end the stroke before them; only a press begins another
    ends = np.flatnonzero(idle | (kind != 0))
    begins = np.append(-1, ends)
    expired = [drawn(begins[k], ends[k]) for k in np.flatnonzero(idle[ends])]
    return drawn(begins[-1], None), int(reached[-1]), [s for s in expired if s]


def _points(client: int, strokes: list) -> pd.DataFrame:
    """The rows of expired strokes."""
    rows = [(client, seq, k, *point) for seq, ms, xs, ys in strokes for k, point in enumerate(zip(ms, xs, ys))]
    return pd.DataFrame(rows, columns=["client_id", "stroke_seq", "part_no", "ms", "x", "y"])


def expire_open_strokes(events: DataFrame, idle_ms: int = 30 * 60 * 1000, delay: str = "10 minutes") -> DataFrame:
    """A streaming DataFrame of the points of strokes closed by client idleness.

    ``events`` is a streaming pointer-event DataFrame with ``received_at``.
    Use output mode ``append``.
    """
    usable = (
        events.withColumn("kind", normalized_kind("kind"))
        .where(unusable_reason().isNull())
        .select("client_id", "seq", "ms", "kind", "x", "y", "received_at")
        .withWatermark("received_at", delay)
    )

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        client = int(key[0])
        stroke, seen, last_seq = None, None, None
        if state.exists:
            seq, ms, xs, ys, seen, last_seq = state.get
            if seq is not None:
                stroke = (seq, list(ms), list(xs), list(ys))
        if state.hasTimedOut:
            stroke, expired = None, [stroke] if stroke else []
        else:
            new = client_events(batches, last_seq)
            stroke, seen, expired = _apply_events(stroke, seen, new, idle_ms)
            if len(new["seq"]):
                last_seq = int(new["seq"][-1])
        state.update((*(stroke or (None, [], [], [])), seen, last_seq))
        if stroke:
            state.setTimeoutTimestamp(max(seen + idle_ms, state.getCurrentWatermarkMs() + 1))
        yield _points(client, expired)

    return usable.groupBy("client_id").applyInPandasWithState(
        step, EXPIRED_SCHEMA, OPEN_STROKE_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def start_expire_open_strokes(events: DataFrame, root: str, trigger: dict | None = None, idle_ms: int = 30 * 60 * 1000):
    """Appends expired strokes to Parquet under ``root/table``, with its checkpoint."""
    expired = expire_open_strokes(events, idle_ms)
    prefer_disk_state(events.sparkSession)
    return (
        expired.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def expired_strokes_table(spark, root: str) -> DataFrame:
    try:
        return spark.read.schema(EXPIRED_SCHEMA).parquet(f"{root}/table")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], EXPIRED_SCHEMA)
