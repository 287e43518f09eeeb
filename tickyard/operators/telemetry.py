"""Latency and throughput telemetry over the trades table.

Buckets are half-open ``[b, b + width)`` of the receive ``time``, aligned to
the epoch and labelled by their start; empty buckets give no row and every
bucket is computed.  Percentiles use the exact rank rule of
``tickyard.functions.percentiles``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickyard.functions.latency import HOP_LATENCIES
from tickyard.functions.ordered import running_total
from tickyard.functions.percentiles import collect_sorted, exact_percentiles, sorted_percentile
from tickyard.functions.timecols import bucket_start

BUCKET_US = 5_000_000
HANDLER_METRICS = {"parseUs": "fhParseUs", "sendUs": "fhSendUs"}


def _bucketed(trades: DataFrame, bucket_us: int) -> DataFrame:
    return trades.withColumn("bucket", bucket_start("time", bucket_us))


def _percentile_aggs(metrics: dict[str, Column], ps=(("p50", 0.5), ("p95", 0.95)), max_type=None):
    """Aggregations for a bucketed group: sorted values per metric and the max."""
    aggs, finals = [], []
    for name, c in metrics.items():
        aggs.append(collect_sorted(c).alias(f"_{name}_sorted"))
        aggs.append(F.max(c).alias(f"{name}_max"))
        for suffix, p in ps:
            finals.append(sorted_percentile(F.col(f"_{name}_sorted"), p).alias(f"{name}_{suffix}"))
        finals.append(F.col(f"{name}_max") if max_type is None else F.col(f"{name}_max").cast(max_type))
    return aggs, finals


def handler_latency(trades: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """p50, p95 and max of handler parse and send µs, plus the trade count, per bucket and symbol.

    A bucket of one symbol is bounded by the feed rate times the bucket width,
    so its values are sorted within the group.
    """
    metrics = {name: F.col(src) for name, src in HANDLER_METRICS.items()}
    aggs, finals = _percentile_aggs(metrics)
    g = _bucketed(trades.select("time", "sym", *HANDLER_METRICS.values()), bucket_us).groupBy("bucket", "sym")
    return g.agg(*aggs, F.count(F.lit(1)).alias("cnt")).select(
        "bucket",
        "sym",
        *finals,
        "cnt",
    )


def stage_latency(trades: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """p50, p95 and max of fhToTpMs, tpToRdbMs and e2eMs per bucket and symbol."""
    metrics = {name: f() for name, f in HOP_LATENCIES.items()}
    aggs, finals = _percentile_aggs(metrics)
    base = _bucketed(
        trades.select("time", "sym", "fhRecvTimeUtcNs", "tpRecvTimeUtcNs", "rdbApplyTimeUtcNs"), bucket_us
    )
    return base.groupBy("bucket", "sym").agg(*aggs, F.count(F.lit(1)).alias("cnt")).select(
        "bucket", "sym", *finals, "cnt"
    )


def throughput(trades: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """Trade count, quantity, traded value and trades per second per bucket and symbol."""
    seconds = bucket_us / 1_000_000
    return (
        _bucketed(trades.select("time", "sym", "price", "qty"), bucket_us)
        .groupBy("bucket", "sym")
        .agg(
            F.count(F.lit(1)).alias("tradeCount"),
            F.sum("qty").alias("totalQty"),
            F.sum(F.col("price") * F.col("qty")).alias("totalValue"),
        )
        .withColumn("eventsPerSec", F.col("tradeCount") / F.lit(float(seconds)))
    )


def table_growth(tables: dict[str, DataFrame], bucket_us: int = BUCKET_US) -> DataFrame:
    """Rows held by each table at the end of every bucket in which it grew.

    Per-bucket counts are tiny next to the tables; the running total runs per
    day of buckets with earlier days' totals added from a daily summary.
    """
    parts = []
    for component, df in tables.items():
        parts.append(
            _bucketed(df.select("time"), bucket_us)
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("component", F.lit(component))
        )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    day = F.floor(F.unix_micros("bucket") / F.lit(86_400_000_000))
    grown = running_total(counts, ["component"], "bucket", day, [("_n", "sum", "tableRows")])
    return grown.select("bucket", "component", F.col("tableRows").cast("long").alias("tableRows"))


def rank_percentile(trades: DataFrame, column: str = "fhParseUs") -> DataFrame:
    """Exact p50, p95, p99 of a column per symbol over the whole table.

    A symbol over a whole table is unbounded (one may hold a third of all
    rows), so this uses the range-partitioned exact selection.
    """
    ps = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    pct = exact_percentiles(trades.select("sym", column), ["sym"], column, ps)
    syms = trades.select("sym").distinct()
    return syms.join(pct, "sym", "left").select(
        "sym", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"), *ps.keys()
    )


SLO_METRICS = {
    "fhParseUs": lambda: F.col("fhParseUs").cast("double"),
    "fhSendUs": lambda: F.col("fhSendUs").cast("double"),
    **HOP_LATENCIES,
}


def slo_check(trades: DataFrame, limits: DataFrame, window_us: int = 60_000_000) -> DataFrame:
    """Exact p99 of five latencies per epoch-aligned window, tested against strict limits.

    The limits are a configuration table with one row per metric; only the
    known metric names are joined.
    """
    long = _bucketed(trades, window_us).select(
        F.col("bucket").alias("window"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), f().alias("value")) for m, f in SLO_METRICS.items()])
        ).alias("_m"),
    ).select("window", "_m.metric", "_m.value")
    p99 = exact_percentiles(long, ["window", "metric"], "value", {"p99": 0.99})
    lim = limits.where(F.col("metric").isin(list(SLO_METRICS))).select("metric", "limit")
    return p99.join(lim, "metric", "left").select(
        "window", "metric", "n", "p99", "limit", (F.col("p99") < F.col("limit")).alias("pass")
    )


def telemetry_rollup(
    trades: DataFrame,
    span_us: int = 60_000_000,
    as_of=None,
    bucket_us: int = BUCKET_US,
) -> DataFrame:
    """Per symbol over the last ``span``: mean of bucket p50/p95 of parse µs and
    end-to-end ms (an unweighted mean, not a percentile of the span), summed
    trades and volume.  ``as_of`` defaults to the newest ``time``."""
    metrics = {"parseUs": F.col("fhParseUs"), "e2eMs": HOP_LATENCIES["e2eMs"]()}
    aggs, finals = [], []
    for name, c in metrics.items():
        aggs.append(collect_sorted(c).alias(f"_{name}_sorted"))
        for suffix, p in (("p50", 0.5), ("p95", 0.95)):
            finals.append(sorted_percentile(F.col(f"_{name}_sorted"), p).alias(f"{name}_{suffix}"))
    t_as_of = trades.select(F.max("time")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    lower = F.timestamp_micros(F.unix_micros(t_as_of) - F.lit(span_us))
    # a bucket starting after as_of - span can only hold trades after it
    rows = trades.where(F.col("time") > lower - F.expr(f"INTERVAL {bucket_us} MICROSECONDS"))
    buckets = (
        _bucketed(rows, bucket_us)
        .groupBy("bucket", "sym")
        .agg(*aggs, F.count(F.lit(1)).alias("cnt"), F.sum("qty").alias("qty"))
        .select("bucket", "sym", *finals, "cnt", "qty")
        .where(F.col("bucket") > lower)
    )
    names = [f"{m}_{s}" for m in metrics for s in ("p50", "p95")]
    return buckets.groupBy("sym").agg(
        *[F.avg(n).alias(n) for n in names],
        F.sum("cnt").alias("tradeCount"),
        F.sum("qty").alias("totalQty"),
    )


def retain_recent(telemetry: DataFrame, as_of: Column, keep_us: int = 15 * 60_000_000) -> DataFrame:
    """Telemetry rows with bucket >= as_of - keep, as readers of telemetry see them."""
    return telemetry.where(F.col("bucket") >= F.timestamp_micros(F.unix_micros(as_of) - F.lit(keep_us)))


def latest_bucket(trades: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """Handler latency of the newest bucket; only that bucket's trades are aggregated."""
    start = bucket_start(trades.select(F.max("time")).scalar(), bucket_us)
    return handler_latency(trades.where(F.col("time") >= start), bucket_us)


def wide_latency_percentiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 of end-to-end ms per symbol and UTC hour.

    Hour groups grow with the feed rate, so exact sorting is replaced by
    ``percentile_approx``: a mergeable sketch with rank error at most
    n / accuracy, combined map-side like any partial aggregate.
    """
    e2e = HOP_LATENCIES["e2eMs"]()
    g = trades.select("sym", bucket_start("time", 3_600_000_000).alias("hour"), e2e.alias("e2eMs")).where(
        F.col("e2eMs").isNotNull()
    )
    agg = g.groupBy("sym", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("e2eMs", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select("sym", "hour", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])
