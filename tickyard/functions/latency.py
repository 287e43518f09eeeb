"""Latency columns derived from the nanosecond stage stamps.

Differences are taken exactly on 64-bit integers before dividing, because an
epoch in ns does not fit a double without losing the last digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickyard.functions.timecols import NS_PER_MS, col_


def ns_diff_ms(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in ms as a double; null if either stamp is null."""
    return (col_(later) - col_(earlier)).cast("double") / F.lit(float(NS_PER_MS))


def fh_to_tp_ms() -> Column:
    return ns_diff_ms("tpRecvTimeUtcNs", "fhRecvTimeUtcNs")


def tp_to_rdb_ms() -> Column:
    return ns_diff_ms("rdbApplyTimeUtcNs", "tpRecvTimeUtcNs")


def e2e_ms() -> Column:
    return ns_diff_ms("rdbApplyTimeUtcNs", "fhRecvTimeUtcNs")


HOP_LATENCIES = {
    "fhToTpMs": fh_to_tp_ms,
    "tpToRdbMs": tp_to_rdb_ms,
    "e2eMs": e2e_ms,
}


def market_to_fh_ms() -> Column:
    """Exchange event time to handler receipt, in ms; negative under clock skew."""
    return (F.col("fhRecvTimeUtcNs") - F.col("exchEventTimeMs") * F.lit(NS_PER_MS)).cast(
        "double"
    ) / F.lit(float(NS_PER_MS))
