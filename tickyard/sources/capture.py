"""Capture: turn decoded trade frames into stored trades.

Accepted trade frames are numbered per handler run, stamped with the stage
clocks and written to a date-partitioned trades journal; rejected frames go
to a rejects table with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickyard.functions.ordered import blocked_row_number
from tickyard.schemas import TRADES
from tickyard.sources.frames import decode_trades

RUN = ["handler", "startTimeUtc"]
SEQUENCE_BLOCK = 100_000  # offsets per numbering block


def assign_sequence(decoded: DataFrame, block: int = SEQUENCE_BLOCK) -> DataFrame:
    """Number accepted frames 1, 2, 3, ... per handler run in (session, offset) order."""
    return blocked_row_number(
        decoded,
        RUN,
        ["session", "offset"],
        [F.col("session"), F.floor(F.col("offset") / F.lit(block)).cast("long")],
        "fhSeqNo",
    )


def sequence_numbers(frames: DataFrame) -> DataFrame:
    return assign_sequence(decode_trades(frames)).select(*RUN, "session", "offset", "fhSeqNo")


def captured_trades(frames: DataFrame, clock_ns: Column | None = None) -> DataFrame:
    """Stored trades from raw frames: decoded, numbered and stamped.

    ``clock_ns`` is the capture clock in epoch ns; it defaults to the query's
    current time, read once, so the tickerplant stamp never exceeds the store
    stamp.
    """
    clock = clock_ns if clock_ns is not None else F.unix_micros(F.current_timestamp()) * F.lit(1000)
    seq = assign_sequence(decode_trades(frames))
    decoded = [
        "time", "sym", "tradeId", "price", "qty", "buyerIsMaker", "exchEventTimeMs", "exchTradeTimeMs",
        "fhRecvTimeUtcNs", "fhParseUs", "fhSendUs",
    ]
    return seq.select(
        *decoded,
        "fhSeqNo",
        clock.cast("long").alias("tpRecvTimeUtcNs"),
        clock.cast("long").alias("rdbApplyTimeUtcNs"),
    ).select(*[f.name for f in TRADES.fields])
