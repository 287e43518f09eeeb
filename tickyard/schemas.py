"""Declared schemas of every table the jobs read or write.

Schemas are bound by name and never inferred, so a stray column type in a
new file fails loudly instead of silently changing a job's result.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LEVEL = StructType([StructField("price", DoubleType()), StructField("qty", DoubleType())])
LEVELS = ArrayType(LEVEL)

BOOK_DEPTH = 5


def _fields(spec: str) -> StructType:
    types = {
        "string": StringType(),
        "long": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "boolean": BooleanType(),
        "timestamp": TimestampType(),
        "levels": LEVELS,
    }
    out = []
    for item in spec.split(","):
        name, typ = item.split()
        out.append(StructField(name, types[typ]))
    return StructType(out)


FRAMES = _fields(
    "handler string, startTimeUtc timestamp, session long, offset long, kind string, "
    "sym string, payload string, fhRecvTimeUtcNs long, fhParseUs long, fhSendUs long, "
    "connState string"
)

TRADES = _fields(
    "time timestamp, sym string, tradeId long, price double, qty double, "
    "buyerIsMaker boolean, exchEventTimeMs long, exchTradeTimeMs long, "
    "fhRecvTimeUtcNs long, fhParseUs long, fhSendUs long, fhSeqNo long, "
    "tpRecvTimeUtcNs long, rdbApplyTimeUtcNs long"
)

DELTAS = _fields(
    "sym string, session long, offset long, fhRecvTimeUtcNs long, firstUpdateId long, "
    "finalUpdateId long, eventTimeMs long, bids levels, asks levels"
)

SNAPSHOTS = _fields(
    "sym string, session long, offset long, fhRecvTimeUtcNs long, lastUpdateId long, "
    "bids levels, asks levels, success boolean, error string"
)


def level_columns(depth: int = BOOK_DEPTH) -> list[str]:
    """The 20 flat book columns in stored order: bid prices, bid qtys, ask prices, ask qtys."""
    cols = []
    for side in ("bid", "ask"):
        cols += [f"{side}Price{i}" for i in range(1, depth + 1)]
        cols += [f"{side}Qty{i}" for i in range(1, depth + 1)]
    return cols


QUOTES = StructType(
    [StructField("time", TimestampType()), StructField("sym", StringType())]
    + [StructField(c, DoubleType()) for c in level_columns()]
    + list(
        _fields(
            "isValid boolean, exchEventTimeMs long, fhRecvTimeUtcNs long, fhSeqNo long, "
            "tpRecvTimeUtcNs long, rdbApplyTimeUtcNs long"
        ).fields
    )
)

FEED_HEALTH = _fields(
    "time timestamp, handler string, startTimeUtc timestamp, uptimeSec long, "
    "msgsReceived long, msgsPublished long, lastMsgTimeUtc timestamp, "
    "lastPubTimeUtc timestamp, connState string, symbolCount int"
)

SYMBOLS = _fields("sym string")

LATENCY_LIMITS = _fields("metric string, limit double, unit string")

TABLES: dict[str, StructType] = {
    "frames": FRAMES,
    "trades": TRADES,
    "deltas": DELTAS,
    "snapshots": SNAPSHOTS,
    "quotes": QUOTES,
    "feed_health": FEED_HEALTH,
    "symbols": SYMBOLS,
    "latency_limits": LATENCY_LIMITS,
}

# Tables that are journalled by date and can be subscribed to.
JOURNAL_TABLES = ("trades", "quotes", "feed_health")
