"""Event-time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RIDE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CAR_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"


def ride_event_time() -> Column:
    """A ride event's own time: ``start_time`` for START, ``end_time`` for END."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def epoch_ms(ts) -> Column:
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def time_diff_ms(a, b) -> Column:
    """``b - a`` in milliseconds."""
    return epoch_ms(b) - epoch_ms(a)


def micros(ts) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


_UNIT_US = {
    "microsecond": 1, "microseconds": 1,
    "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
    "s": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
    "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
    "hour": 3_600_000_000, "hours": 3_600_000_000,
    "day": 86_400_000_000, "days": 86_400_000_000,
}


def duration_us(duration) -> int:
    """A duration in seconds (number) or as text such as ``'500 milliseconds'``, in microseconds."""
    if isinstance(duration, (int, float)):
        return int(duration * 1_000_000)
    n, unit = str(duration).split()
    return int(float(n) * _UNIT_US[unit.lower()])


def tumbling_end(ts, size) -> Column:
    """End of the epoch-aligned tumbling window ``[s, s + size)`` holding ``ts``."""
    size_us = duration_us(size)
    us = micros(ts)
    start = us - F.pmod(us, F.lit(size_us))
    return F.timestamp_micros(start + F.lit(size_us))
