"""Time helpers: epoch nanoseconds, timestamps and epoch-aligned buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_US = 1_000
NS_PER_MS = 1_000_000
NS_PER_SEC = 1_000_000_000
NS_PER_MIN = 60 * NS_PER_SEC


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: str | Column, n: int) -> Column:
    """Exact floor(c / n) for 64-bit integers.

    Epoch nanoseconds exceed a double's 53-bit mantissa, so ``floor(c / n)``
    (a double division) can land one unit off; this stays in integers.
    """
    c = col_(c)
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def ns_to_timestamp(ns: str | Column) -> Column:
    """Epoch ns to a UTC timestamp, truncated (not rounded) to microseconds."""
    return F.timestamp_micros(floor_div(ns, NS_PER_US))


def timestamp_to_us(ts: str | Column) -> Column:
    return F.unix_micros(col_(ts))


def bucket_start(ts: str | Column, width_us: int) -> Column:
    """Start of the epoch-aligned half-open bucket [b, b + width) holding ``ts``.

    Floor division on epoch microseconds, so times before 1970 and widths that
    do not divide a day are handled too.
    """
    us = timestamp_to_us(ts)
    return F.timestamp_micros(F.floor(us / F.lit(width_us)).cast("long") * F.lit(width_us))


def whole_minutes(minutes: float) -> int:
    """Round a minute count to a whole number, halves up."""
    import math

    return int(math.floor(minutes + 0.5))
