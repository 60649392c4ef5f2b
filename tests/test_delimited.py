"""Texts that look like what is written for null."""

from __future__ import annotations

import pytest

from strokeflow.sources import delimited as D


@pytest.mark.parametrize("sep", [",", "\t"])
def test_marks_survive(spark, scratch, sep):
    rows = [(1, "\x00null"), (2, "\x00\x00null"), (3, None), (4, ""), (5, "\x00"), (6, "null"), (7, "a\x00null")]
    D.write_delimited(spark.createDataFrame(rows, "n int, `a text` string"), f"{scratch}/t", sep=sep)
    got = D.scan_delimited(spark, f"{scratch}/t", "n int, `a text` string", sep=sep, multi_line=True)
    assert sorted(tuple(r) for r in got.collect()) == rows


def _check_file_size(spark, folder, sep):
    # a file whose fields may hold line breaks is read by one task
    D.write_delimited(spark.range(0, 1_200_000, 1, 1), folder, sep=sep)
    rows = D.scan_delimited(spark, folder, "id long", sep=sep, multi_line=True)
    assert len(rows.inputFiles()) == 3 and rows.distinct().count() == 1_200_000


def test_large_csv_parts_are_cut_into_files(spark, scratch):
    _check_file_size(spark, f"{scratch}/t", ",")


def test_large_tsv_parts_are_cut_into_files(spark, scratch):
    _check_file_size(spark, f"{scratch}/t", "\t")
