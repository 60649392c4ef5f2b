"""Handing whole groups of sorted rows to numpy code inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def _starts(key: pa.Array) -> np.ndarray:
    """Where each run of equal values in ``key`` begins."""
    changes = pc.not_equal(key.slice(1), key.slice(0, len(key) - 1)).to_numpy(zero_copy_only=False)
    return np.append(0, np.flatnonzero(changes) + 1)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of complete groups, and where each group begins; the first column tells groups apart.

    Only the group that may go on in the next batch is held back, so memory holds one
    batch and one group.
    """
    held: list[pa.RecordBatch] = []

    def joined(pieces: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
        block = pa.Table.from_batches(pieces).combine_chunks().to_batches()[0]
        return block, _starts(block.column(0))

    for batch in batches:
        if not len(batch):
            continue
        last = int(_starts(batch.column(0))[-1])
        goes_on = held and held[-1].column(0)[-1].equals(batch.column(0)[0])
        if last or (held and not goes_on):
            if done := [*held, *([batch.slice(0, last)] if last else [])]:
                yield joined(done)
            held = []
        held.append(batch.slice(last))
    if held:
        yield joined(held)


def map_groups(rows: DataFrame, order: list[str], body: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """``body`` over whole groups of ``rows``, told apart by their first column and sorted by ``order``.

    ``body`` gets many groups at once. The first column must not hold nulls.
    """
    group = rows.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, starts in whole_groups(batches):
            yield body(block, starts)

    return rows.repartition(group).sortWithinPartitions(group, *order).mapInArrow(run, schema)
