"""Exact integer arithmetic helpers on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(c)


def trunc_div(a: Column | str, b: Column | str | int) -> Column:
    """Integer division truncating toward zero (``-7 div 2`` is ``-3``)."""
    return F.call_function("div", _col(a), _col(b))


def floor_div(a: Column | str, b: Column | str | int) -> Column:
    """Integer division rounding toward negative infinity, for positive ``b``."""
    ca, cb = _col(a), _col(b)
    return F.call_function("div", ca - F.pmod(ca, cb), cb)
