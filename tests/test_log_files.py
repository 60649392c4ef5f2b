"""Checking and packing the files of the point log."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from strokeflow.plans import log_files as L
from strokeflow.sources import packed as K
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_checked_log(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    assert_same(L.check_point_log(spark, tables), duck(tables), L.CHECK_POINT_LOG_SQL)


def test_each_fault(spark):
    # Log lines made up for the test.
    rows = [
        ("d/a", 0, "a,5,1,1"), ("d/a", 8, "a,5,1,1"), ("d/a", 8, "a,5,1,1"),
        ("d/b", 0, "b,5,1,1"), ("d/b", 8, "b,x,1,1"), ("d/b", 16, "b,4,1,1"), ("d/b", 24, "b,9,1,1"),
        ("é", 2, "é,1,1,1"), ("é", 12, "a,1,1,1"), ("é", 20, ""),
    ]
    got = {tuple(r) for r in L.checked_log_of(spark.createDataFrame(rows, "path string, byte_offset long, line string")).collect()}
    assert got == {("d/a", 2, 0, 0, 0, 0, True), ("d/b", 4, 1, 0, 1, 0, False), ("é", 3, 1, 1, 0, 2, False)}


def test_packing(spark, scratch):
    # Files made up for the test: empty, not UTF-8, with carriage returns, odd names.
    root, packs = f"{scratch}/log", f"{scratch}/packs"
    files = {"a": b"", "sub/b c": b"\xff\xfe\r\n\n", "sub/é": "﻿é,1,2,3\n".encode(), **{f"many/{i}": bytes([i % 256]) * 1000 for i in range(100)}}

    def write(names):
        for name in names:
            os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
            with open(f"{root}/{name}", "wb") as f:
                f.write(files[name])

    def check(expected):
        rows = K.restored_files(spark, packs).withColumn("lines", K.line_count(F.col("content"))).collect()
        assert len(rows) == len(expected)
        for r in rows:
            data = expected[r.path]
            assert (bytes(r.content), r.n_bytes, r.lines, r.sha256) == (data, len(data), data.count(b"\n") + 1, hashlib.sha256(data).hexdigest())

    write(files)
    K.pack_folder(spark, root, packs, pack_bytes=50_000)
    check(files)
    parts = sorted(f for f in os.listdir(packs) if f.endswith(".parquet"))
    assert len(parts) <= 3
    K.pack_folder(spark, root, packs)
    assert sorted(f for f in os.listdir(packs) if f.endswith(".parquet")) == parts
    files["later"] = b"x"
    write(["later"])
    K.pack_folder(spark, root, packs)
    check(files)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_restored_drawings(spark, data_dir, scratch, scale):
    tables = os.path.join(data_dir, scale)
    assert_same(L.restore_drawings_from_log(spark, tables), duck(tables), L.RESTORE_DRAWINGS_FROM_LOG_SQL)
    lines = spark.read.parquet(f"{tables}/log_lines.parquet")
    for _ in range(2):
        drawings = L.restore_drawings_to(lines, f"{scratch}/drawings", f"{scratch}/damaged")
    assert drawings.count() == lines.select("path").distinct().count()
    assert drawings.agg(F.sum("n_damaged")).first()[0] == spark.read.parquet(f"{scratch}/damaged").count()
