"""Filling holes in the trades journal from a download of past trades.

The journal's missing id ranges are listed first and stored as a table: they are
what to ask an exchange for.  Only downloaded trades that lie in such a range are
appended, so nothing is stored twice, and a recovery that runs again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.functions.ordered import as_of, with_previous
from tickyard.schemas import TRADES
from tickyard.sources.journal import read_journal, write_journal

#: Ids that are compared together; a busy symbol spreads over many such blocks.
ID_BLOCK = 100_000


def missing_ids(trades: DataFrame, block: int = ID_BLOCK) -> DataFrame:
    """``sym, firstId, lastId``: every range of ids that a symbol lacks between its
    smallest and largest.  Exchanges may skip ids, so a missing id need not be a loss."""
    ids = trades.select("sym", "tradeId").distinct()
    d = with_previous(ids, ["sym"], ["tradeId"], ["tradeId"], ns_col="tradeId", block_ns=block)
    return d.where(F.col("tradeId") > F.col("prev_tradeId") + 1).select(
        "sym", (F.col("prev_tradeId") + 1).alias("firstId"), (F.col("tradeId") - 1).alias("lastId")
    )


def trades_in_ranges(download: DataFrame, ranges: DataFrame, block: int = ID_BLOCK) -> DataFrame:
    """The downloaded trades whose id lies in one of the ranges, each id once, as journal rows.

    No handler received them: their receive stamps and sequence numbers are null, and
    their time is the exchange's trade time."""
    values = ["exchTradeTimeMs", "exchEventTimeMs", "price", "qty", "buyerIsMaker"]
    once = download.groupBy("sym", "tradeId").agg(F.min(F.struct(*values)).alias("_t")).select("sym", "tradeId", "_t.*")
    found = as_of(once, ranges, ["sym"], F.col("tradeId"), ["firstId"], "_range", block_ns=block)
    wanted = found.where(F.col("tradeId") <= F.col("_range.lastId")).withColumn("time", F.timestamp_millis("exchTradeTimeMs"))
    known = set(wanted.columns)
    return wanted.select([F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name) for f in TRADES.fields])


def recover_trades(download: DataFrame, journal_root: str, ranges_root: str) -> DataFrame:
    """Append the journal's missing trades from a download; returns all stored trades.

    The missing ranges before and after are written as ``requested`` and
    ``still_missing`` below ``ranges_root``, a new folder.  ``recovered`` marks the
    trades that came from a download, this one or an earlier one."""
    spark = download.sparkSession
    missing_ids(read_journal(spark, journal_root, "trades")).write.parquet(f"{ranges_root}/requested")
    requested = spark.read.parquet(f"{ranges_root}/requested")
    write_journal(trades_in_ranges(download, requested), journal_root, "trades")
    trades = read_journal(spark, journal_root, "trades")
    missing_ids(trades).write.parquet(f"{ranges_root}/still_missing")
    columns = ["time", "sym", "tradeId", "price", "qty", "buyerIsMaker", "exchTradeTimeMs", "fhRecvTimeUtcNs", "fhSeqNo"]
    return trades.select(*columns, F.col("fhRecvTimeUtcNs").isNull().alias("recovered"))
