"""Jobs run by name with input and output paths."""

from __future__ import annotations

import os

from strokeflow import cli


def _log_folder(root):
    # A made-up point log: two drawings, one bad line, no final newline.
    os.makedirs(os.path.join(root, "drawings"))
    with open(os.path.join(root, "drawings", "a"), "w") as f:
        f.write("a,1000,2,4\na,1500,3,4\na,2000,3,4")
    with open(os.path.join(root, "drawings", "b"), "w") as f:
        f.write("b,3599000,2,4\nb,oops,1,1\nb,3602000,0,-2")


def test_drawing_time_stats_by_name(spark, scratch):
    src, out = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    _log_folder(src)
    cli.run(spark, cli.parser().parse_args(["drawing_time_stats", "--input", src, "--output", out]))
    assert [r[0] for r in spark.read.text(out).collect()] == ["2000.0\t1000\t3000"]
    bad = spark.read.parquet(out + "_quarantine").collect()
    assert [(r["path"], r["byte_offset"], r["reason"]) for r in bad] == [("drawings/b", 14, "bad_ms")]
