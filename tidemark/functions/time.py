"""Event-time helpers on epoch-millisecond columns.

Window arithmetic is done on longs so that bounds are exact to the
millisecond and floor correctly before the epoch; results are converted to
``TIMESTAMP`` only for output.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "m": 60_000, "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


def to_ms(duration: int | str) -> int:
    """Milliseconds in a duration given as an int (ms) or text like '5 seconds'."""
    if isinstance(duration, int):
        return duration
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", duration)
    if not m or m.group(2).lower() not in _UNITS_MS:
        raise ValueError(f"unknown duration: {duration!r}")
    return int(m.group(1)) * _UNITS_MS[m.group(2).lower()]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_timestamp(ms: str | Column) -> Column:
    """The UTC instant ``ms`` milliseconds after the epoch."""
    return F.timestamp_millis(col_of(ms))


def timestamp_to_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated toward the past."""
    return F.unix_millis(col_of(ts))


def floor_to(ms: str | Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned bucket of width ``size_ms`` holding ``ms``."""
    c = col_of(ms)
    return c - F.pmod(c - F.lit(offset_ms), F.lit(size_ms))


def is_number(c: str | Column) -> Column:
    """True for a non-null, non-NaN double."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)
