"""Feed-quality audits: trade-id sequence labels, handler sequence holes,
their attribution, and exchange-time jumps.

All comparisons are with the previous arrival (``fhRecvTimeUtcNs``,
``fhSeqNo``, ``tradeId``), not with the largest value so far.  The previous
row is found with ``with_previous``, which splits hot symbols into time blocks
instead of sending a whole symbol, or the whole table, to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.functions.ordered import DEFAULT_BLOCK_NS, running_count, with_previous
from tickyard.operators.common import TRADE_ORDER


def id_label(diff):
    return (
        F.when(diff.isNull(), F.lit("first"))
        .when(diff == 1, F.lit("ok"))
        .when(diff == 0, F.lit("duplicate"))
        .when(diff < 0, F.lit("out_of_order"))
        .otherwise(F.lit("gap"))
    )


def audit_trade_ids(trades: DataFrame, block_ns: int = DEFAULT_BLOCK_NS) -> DataFrame:
    """Label every trade first, ok, duplicate, out_of_order or gap, with the missed count."""
    d = with_previous(
        trades.select("sym", "tradeId", "fhRecvTimeUtcNs", "fhSeqNo"),
        ["sym"], TRADE_ORDER, ["tradeId"], block_ns=block_ns,
    )
    diff = F.col("tradeId") - F.col("prev_tradeId")
    return d.select(
        "sym", "tradeId", "fhRecvTimeUtcNs", "fhSeqNo",
        id_label(diff).alias("status"),
        F.when(diff > 1, diff - 1).otherwise(F.lit(0).cast("long")).alias("missed"),
    )


def trade_quality_report(trades: DataFrame, block_ns: int = DEFAULT_BLOCK_NS) -> DataFrame:
    """Per symbol: rows, distinct ids, and counts of each audit label with total missed ids."""
    audit = audit_trade_ids(trades, block_ns)

    def n(status):
        return F.count(F.when(F.col("status") == status, F.lit(1)))

    return audit.groupBy("sym").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("tradeId").alias("distinctIds"),
        n("ok").alias("okCount"),
        n("gap").alias("gapCount"),
        n("duplicate").alias("duplicateCount"),
        n("out_of_order").alias("outOfOrderCount"),
        F.sum("missed").alias("missedIds"),
    )


def _sequence_rows(trades: DataFrame) -> DataFrame:
    """Distinct (receive stamp, sequence number) rows with the smallest trade id among them."""
    return trades.groupBy("fhRecvTimeUtcNs", "fhSeqNo").agg(F.min("tradeId").alias("tradeId"))


def _holes(seq_rows: DataFrame, block_ns: int) -> DataFrame:
    d = with_previous(seq_rows, [], TRADE_ORDER, ["fhSeqNo", "fhRecvTimeUtcNs"], block_ns=block_ns)
    is_hole = (
        F.col("prev_fhSeqNo").isNotNull()
        & (F.col("fhSeqNo") != 1)
        & (F.col("fhSeqNo") > F.col("prev_fhSeqNo") + 1)
    )
    return d.withColumn("_hole", is_hole)


def sequence_gaps(trades: DataFrame, block_ns: int = DEFAULT_BLOCK_NS) -> DataFrame:
    """Holes in handler sequence numbers across all symbols; a fall back to 1 is a restart."""
    h = _holes(_sequence_rows(trades), block_ns).where("_hole")
    return h.select(
        F.col("prev_fhSeqNo").alias("prevSeqNo"),
        F.col("fhSeqNo").alias("nextSeqNo"),
        (F.col("fhSeqNo") - F.col("prev_fhSeqNo") - 1).alias("missed"),
        F.col("prev_fhRecvTimeUtcNs").alias("prevRecvNs"),
        F.col("fhRecvTimeUtcNs").alias("nextRecvNs"),
    )


def attribute_gaps(trades: DataFrame, block_ns: int = DEFAULT_BLOCK_NS) -> DataFrame:
    """Label each trade-id gap 'pipeline' when a sequence hole lies between the
    gap's trade and the previous trade of its symbol, else 'upstream'.

    Holes are counted with a global running count over the arrival order, so
    "a hole lies in (A, B]" becomes a difference of two running counts.
    """
    holes = _holes(_sequence_rows(trades), block_ns).select(*TRADE_ORDER, "_hole")
    flagged = trades.select("sym", *TRADE_ORDER).join(holes, list(TRADE_ORDER), "left").withColumn(
        "_hole", F.coalesce(F.col("_hole"), F.lit(False))
    )
    counted = running_count(flagged, "_hole", TRADE_ORDER, "_holes", block_ns=block_ns)
    d = with_previous(counted, ["sym"], TRADE_ORDER, ["tradeId", "_holes"], block_ns=block_ns)
    diff = F.col("tradeId") - F.col("prev_tradeId")
    gaps = d.where(diff > 1)
    return gaps.select(
        "sym", "tradeId", "fhRecvTimeUtcNs", "fhSeqNo",
        (diff - 1).alias("missed"),
        F.when(F.col("_holes") - F.col("prev__holes") > 0, F.lit("pipeline")).otherwise(F.lit("upstream")).alias("cause"),
    )


def time_gaps(trades: DataFrame, threshold_ms: int, block_ns: int = DEFAULT_BLOCK_NS) -> DataFrame:
    """Forward jumps in exchange event time larger than ``threshold_ms`` between
    consecutive arrivals of a symbol."""
    if threshold_ms <= 0:
        raise ValueError("threshold_ms must be positive")
    d = with_previous(
        trades.select("sym", "exchEventTimeMs", *TRADE_ORDER), ["sym"], TRADE_ORDER, ["exchEventTimeMs"],
        block_ns=block_ns,
    )
    gap = F.col("exchEventTimeMs") - F.col("prev_exchEventTimeMs")
    return d.where(gap > threshold_ms).select(
        "sym", "fhRecvTimeUtcNs", "tradeId",
        F.col("prev_exchEventTimeMs").alias("prevEventMs"),
        F.col("exchEventTimeMs").alias("eventMs"),
        gap.alias("gapMs"),
    )


def delta_quality_report(deltas: DataFrame, block: int = 100_000) -> DataFrame:
    """Per symbol and session: how the depth updates chain.

    Updates (stored twice: once) are taken in position order; each is
    compared with the previous update of its book: ``first``; ``ok`` when its
    first id follows the previous final id; ``gap`` when ids were skipped
    (``missedIds`` counts them); ``stale`` when it starts at or before the
    previous final id (a repeat or an older resend).  Gaps and stale updates
    are what send a book back to re-synchronise from a snapshot.
    """
    d = deltas.dropDuplicates(["session", "offset"]).select(
        "sym", "session", "offset", "firstUpdateId", "finalUpdateId"
    )
    d = with_previous(
        d, ["sym", "session"], ["offset"], ["finalUpdateId"], ns_col="offset", block_ns=block
    )
    step = F.col("firstUpdateId") - F.col("prev_finalUpdateId")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return d.groupBy("sym", "session").agg(
        F.count(F.lit(1)).alias("updates"),
        n(step == 1).alias("okCount"),
        n(step > 1).alias("gapCount"),
        n(step < 1).alias("staleCount"),
        F.coalesce(F.sum(F.when(step > 1, step - 1)), F.lit(0).cast("long")).alias("missedIds"),
        F.min("firstUpdateId").alias("firstId"),
        F.max("finalUpdateId").alias("lastId"),
    )
