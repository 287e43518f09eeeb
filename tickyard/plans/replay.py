"""Replays of journalled trades and quotes through the live analytics."""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.operators.quotes import latest_imbalance
from tickyard.operators.trades import DEFAULT_WINDOW_NS, vwap_all
from tickyard.sources.journal import replay


def replay_vwap(spark: SparkSession, journal_root: str, dates: Iterable, window_ns: int = DEFAULT_WINDOW_NS) -> DataFrame:
    """Final trailing VWAP per symbol after replaying the chosen dates' trades,
    with the number of rows replayed; only those date partitions are read."""
    rows, n = replay(spark, journal_root, "trades", dates)
    return vwap_all(rows, window_ns).withColumn("replayedRows", n)


def replay_imbalance(spark: SparkSession, journal_root: str, dates: Iterable) -> DataFrame:
    """Final book imbalance per symbol after replaying the chosen dates' quotes."""
    rows, n = replay(spark, journal_root, "quotes", dates)
    return latest_imbalance(rows).withColumn("replayedRows", n)


def run_timed(replayed: DataFrame, report_root: str) -> DataFrame:
    """Run a replay once and return its stored result.

    Below ``report_root``, a new folder, ``result`` holds the result and ``speed`` one
    JSON row with the rows replayed, the seconds taken and the rows per second.  The
    session's start-up is not part of the time."""
    start = time.perf_counter()
    replayed.write.parquet(f"{report_root}/result")
    seconds = time.perf_counter() - start
    result = replayed.sparkSession.read.schema(replayed.schema).parquet(f"{report_root}/result")
    rows = F.coalesce(F.max("replayedRows"), F.lit(0))
    speed = result.agg(rows.alias("rows"), F.lit(seconds).alias("seconds"), (rows / F.lit(seconds)).alias("rowsPerSec"))
    speed.write.json(f"{report_root}/speed")
    return result


def journal_dates(spark: SparkSession, journal_root: str, table: str) -> list:
    """The dates present in a journal (a handful of values, read from partition names)."""
    from tickyard.sources.journal import read_journal

    return [r[0] for r in read_journal(spark, journal_root, table).select("date").distinct().orderBy("date").collect()]
