"""Time expressions on epoch milliseconds.

All buckets are computed from the epoch value with integer arithmetic, so they
are UTC buckets whatever the session time zone is. A time that no timestamp can hold
(about 292,000 years from 1970) has a null timestamp, hour and day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strokeflow.functions.arith import floor_div

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000
#: Times this far from the epoch, and their hours and days, fit a timestamp's 64-bit microseconds.
FARTHEST_MS = (2**63 - 1) // 1000 - MS_PER_DAY


def _if_held(ms: Column, value: Column) -> Column:
    """``value``, computed only where a timestamp can hold ``ms``."""
    return F.when(ms.between(-FARTHEST_MS, FARTHEST_MS), value)


def event_time(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return _if_held(c, F.timestamp_millis(c))


def hour_floor_ms(ms: Column | str) -> Column:
    """Epoch milliseconds floored to the start of their UTC hour, as milliseconds."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c - F.pmod(c, F.lit(MS_PER_HOUR))


def hour_bucket(ms: Column | str) -> Column:
    """The UTC clock hour of epoch milliseconds as a timestamp; the date is kept."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return _if_held(c, F.timestamp_millis(hour_floor_ms(c)))


def utc_day(ms: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return _if_held(c, F.date_from_unix_date(floor_div(c, MS_PER_DAY).cast("int")))


def utc_day_of_timestamp(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    return F.date_from_unix_date(floor_div(micros, US_PER_DAY).cast("int"))


def with_time(points, time: Column):
    """Replaces the ``time`` column of a point table (a point stamped with its hour)."""
    return points.withColumn("time", time)
