"""Keyed tables that grow by appends, merges and failures included."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from strokeflow.plans import drawings as D


@pytest.mark.parametrize("parts", [1, 3])
def test_merged_drawings(spark, data_dir, scratch, parts):
    drawings = spark.read.parquet(f"{data_dir}/odd/drawings.parquet")
    for part in [*reversed(range(parts)), 0]:
        D.merge_drawings_to(drawings.where(F.pmod(F.xxhash64("received_at"), F.lit(parts)) == part), scratch)
    got, want = (df.orderBy("drawing_id").collect() for df in (D.curated_drawings(spark, scratch), D.merged_drawings_of(drawings)))
    assert [r.asDict(True) for r in got] == [r.asDict(True) for r in want]
    assert len(os.listdir(f"{scratch}/changes")) == parts
