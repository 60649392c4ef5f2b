"""Lines of log files with their offsets, whatever the files hold and however they are split."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

from strokeflow.sources.point_log import read_point_log_folder


def plain(files: dict, lf_terminated: bool) -> list:
    out = []
    for name, data in files.items():
        lines, at = data.split(b"\n"), 0
        if lf_terminated and lines[-1] == b"":
            lines.pop()
        for line in lines:
            out.append((name, at, line.decode()))
            at += len(line) + 1
    return sorted(out)


def test_files_are_read_once(spark, scratch, capsys):
    Path(scratch, "log").mkdir()
    for i in range(5):
        Path(scratch, "log", f"d{i}").write_bytes(b"a,1,2,3\nb")
    lines = read_point_log_folder(spark, f"{scratch}/log")
    lines.explain()
    assert "FileScan text" not in capsys.readouterr().out and lines.count() == 10
