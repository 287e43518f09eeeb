"""Streaming aggregates: watermarked telemetry and throughput buckets, and the
latest imbalance per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.functions.book import imbalance, side_depth
from tickyard.functions.latency import HOP_LATENCIES
from tickyard.functions.percentiles import collect_sorted, sorted_percentile

BUCKET = "5 seconds"


def _seconds(interval: str) -> float:
    """Length in seconds of an interval written as '<n> second(s)|minute(s)'."""
    n, unit = interval.split()
    return float(n) * (60.0 if unit.startswith("minute") else 1.0)


def _windowed(stream: DataFrame, bucket: str, lateness: str):
    return stream.withWatermark("time", lateness).groupBy(F.window("time", bucket).alias("w"), "sym")


def stream_throughput(trades_stream: DataFrame, bucket: str = BUCKET, lateness: str = "5 seconds") -> DataFrame:
    """Per closed bucket and symbol: count, quantity, value and trades per second (append mode)."""
    seconds = _seconds(bucket)
    agg = _windowed(trades_stream, bucket, lateness).agg(
        F.count(F.lit(1)).alias("tradeCount"),
        F.sum("qty").alias("totalQty"),
        F.sum(F.col("price") * F.col("qty")).alias("totalValue"),
    )
    return agg.select(
        F.col("w.start").alias("bucket"), "sym", "tradeCount", "totalQty", "totalValue",
        (F.col("tradeCount") / F.lit(seconds)).alias("eventsPerSec"),
    )


def stream_telemetry(trades_stream: DataFrame, bucket: str = BUCKET, lateness: str = "5 seconds") -> DataFrame:
    """Handler and stage latency percentiles per closed bucket and symbol (append mode).

    A bucket is emitted once, after the watermark (newest time seen minus
    ``lateness``) passes its end; later trades for it are dropped.
    """
    metrics = {"parseUs": F.col("fhParseUs"), "sendUs": F.col("fhSendUs")}
    metrics.update({name: f() for name, f in HOP_LATENCIES.items()})
    aggs = []
    for name, c in metrics.items():
        aggs += [collect_sorted(c).alias(f"_{name}"), F.max(c).alias(f"{name}_max")]
    agg = _windowed(trades_stream, bucket, lateness).agg(*aggs, F.count(F.lit(1)).alias("cnt"))
    cols = []
    for name in metrics:
        cols += [
            sorted_percentile(F.col(f"_{name}"), 0.5).alias(f"{name}_p50"),
            sorted_percentile(F.col(f"_{name}"), 0.95).alias(f"{name}_p95"),
            F.col(f"{name}_max"),
        ]
    return agg.select(F.col("w.start").alias("bucket"), "sym", *cols, "cnt")


def stream_imbalance(quotes_stream: DataFrame) -> DataFrame:
    """Latest depth and imbalance per symbol by arrival (complete or update mode)."""
    bid, ask = side_depth("bid"), side_depth("ask")
    q = quotes_stream.select(
        "sym", "time", "fhRecvTimeUtcNs", "fhSeqNo",
        bid.alias("bidDepth"), ask.alias("askDepth"), imbalance(bid, ask).alias("imbalance"),
    )
    agg = q.groupBy("sym").agg(
        F.max_by(
            F.struct("bidDepth", "askDepth", "imbalance", "time"), F.struct("fhRecvTimeUtcNs", "fhSeqNo", "time")
        ).alias("l")
    )
    return agg.select("sym", "l.bidDepth", "l.askDepth", "l.imbalance", "l.time")


def recent_telemetry(telemetry: DataFrame, as_of=None, keep_us: int = 15 * 60_000_000) -> DataFrame:
    """What readers of telemetry see: buckets no older than ``keep`` before
    ``as_of`` (default: the newest bucket's end), so expired rows stay stored
    but hidden."""
    if as_of is None:
        newest_end = telemetry.select(F.max("bucket")).scalar()
        as_of_us = F.unix_micros(newest_end) + F.lit(5_000_000)
    else:
        as_of_us = F.unix_micros(F.lit(as_of).cast("timestamp"))
    return telemetry.where(F.col("bucket") >= F.timestamp_micros(as_of_us - F.lit(keep_us)))
