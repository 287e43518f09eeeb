"""Trade analytics: trailing VWAP, rolling statistics, last trade, HLOC and
row-level enrichments of the trades table.

Windows are trailing and inclusive at both edges on the receive stamp
``fhRecvTimeUtcNs``: a row counts when ``as_of - window <= ns <= as_of``.
``as_of`` defaults to the newest receive stamp of the input.  Every query is
pure: asking for a short window never changes a later, longer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickyard.functions.latency import HOP_LATENCIES, market_to_fh_ms
from tickyard.functions.timecols import NS_PER_MIN, NS_PER_MS, floor_div, ns_to_timestamp, whole_minutes
from tickyard.operators.common import TRADE_ORDER, as_of_or_newest, order_struct

DEFAULT_WINDOW_NS = 5 * NS_PER_MIN
MIN_VALID_TRADES = 10  # a window is valid with strictly more trades than this


def _window_sums(in_window: Column) -> list[Column]:
    return [
        F.count(F.when(in_window, F.lit(1))).alias("tradeCount"),
        F.coalesce(F.sum(F.when(in_window, F.col("qty"))), F.lit(0.0)).alias("totalQty"),
        F.sum(F.when(in_window, F.col("price") * F.col("qty"))).alias("_notional"),
    ]


def _vwap_columns() -> list[Column]:
    return [
        F.when(F.col("totalQty") > 0, F.col("_notional") / F.col("totalQty")).alias("vwap"),
        F.col("totalQty"),
        F.col("tradeCount"),
        (F.col("tradeCount") > MIN_VALID_TRADES).alias("isValid"),
    ]


def vwap_symbol(
    trades: DataFrame, sym: str, minutes: float = 5, as_of: int | Column | None = None
) -> DataFrame:
    """VWAP of one symbol over the trailing ``minutes`` (rounded, halves up).

    Always one row; an unknown symbol or an empty window gives
    (null, 0.0, 0, false).
    """
    window_ns = whole_minutes(minutes) * NS_PER_MIN
    t_as_of = as_of_or_newest(trades, as_of)
    ns = F.col("fhRecvTimeUtcNs")
    rows = trades.where((F.col("sym") == F.lit(sym)) & (ns <= t_as_of) & (ns >= t_as_of - F.lit(window_ns)))
    agg = rows.agg(
        F.count(F.lit(1)).alias("tradeCount"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("totalQty"),
        F.sum(F.col("price") * F.col("qty")).alias("_notional"),
    )
    return agg.select(F.lit(sym).alias("sym"), *_vwap_columns())


def vwap_all(
    trades: DataFrame, window_ns: int = DEFAULT_WINDOW_NS, as_of: int | Column | None = None
) -> DataFrame:
    """VWAP of every symbol seen at or before ``as_of``, including empty windows."""
    t_as_of = as_of_or_newest(trades, as_of)
    ns = F.col("fhRecvTimeUtcNs")
    rows = trades.select("sym", "price", "qty", "fhRecvTimeUtcNs").where(ns <= t_as_of)
    agg = rows.groupBy("sym").agg(*_window_sums(ns >= t_as_of - F.lit(window_ns)))
    return agg.select("sym", *_vwap_columns())


def rolling_vwap(trades: DataFrame, window_ns: int = DEFAULT_WINDOW_NS) -> DataFrame:
    """The trailing VWAP series: each trade's window is [t - window, t] of its symbol.

    Time is cut into blocks as long as the window, so a window is the end of one
    block and the start of the next.  Each part is a running sum of its block,
    one from either end, and the two are added: nothing is subtracted, so a tiny
    trade keeps its price after a huge one.  A hot symbol spreads over its blocks.
    """
    ns = F.col("fhRecvTimeUtcNs")
    base = trades.select(
        "sym", "fhRecvTimeUtcNs", "fhSeqNo", "tradeId", "price", "qty",
        (F.col("price") * F.col("qty")).alias("_pq"),
        floor_div(ns, window_ns).alias("_blk"),
    )
    own = base.withColumn("_edge", ns).withColumn("_ctx", F.lit(False))
    # A trade of the block before is in the window until its time plus the window has passed.
    earlier = (
        base.withColumn("_blk", F.col("_blk") + 1).withColumn("_edge", ns + F.lit(window_ns)).withColumn("_ctx", F.lit(True))
    )
    rows = own.unionByName(earlier)
    block = Window.partitionBy("sym", "_blk")
    running = (Window.unboundedPreceding, Window.currentRow)
    since_start = block.orderBy("_edge").rangeBetween(*running)
    until_end = block.orderBy(F.desc("_edge")).rangeBetween(*running)

    def total(value: Column) -> Column:
        here = F.coalesce(F.sum(F.when(~F.col("_ctx"), value)).over(since_start), F.lit(0))
        return here + F.coalesce(F.sum(F.when(F.col("_ctx"), value)).over(until_end), F.lit(0))

    out = rows.select(
        "sym", "fhRecvTimeUtcNs", "fhSeqNo", "tradeId", "_ctx",
        total(F.lit(1).cast("long")).alias("tradeCount"),
        total(F.col("qty")).alias("totalQty"),
        total(F.col("_pq")).alias("_notional"),
    ).where(~F.col("_ctx"))
    return out.select(
        "sym", "fhRecvTimeUtcNs", "fhSeqNo", "tradeId",
        F.when(F.col("totalQty") > 0, F.col("_notional") / F.col("totalQty")).alias("vwap"),
        "totalQty",
        "tradeCount",
        (F.col("tradeCount") > MIN_VALID_TRADES).alias("isValid"),
    )


def _fill_pct(as_of: Column, oldest: Column, window_ns: int) -> Column:
    return F.coalesce(F.lit(100.0) * (as_of - oldest).cast("double") / F.lit(float(window_ns)), F.lit(0.0))


def rolling_stats(
    trades: DataFrame,
    window_ns: int = DEFAULT_WINDOW_NS,
    as_of: int | Column | None = None,
    threshold: float = 50.0,
) -> DataFrame:
    """Last and mean price, count, window start, fill percentage and validity per symbol.

    ``fillPct`` is how much of the window the oldest trade in it spans;
    a window is valid once that reaches ``threshold`` percent.
    """
    t_as_of = as_of_or_newest(trades, as_of)
    ns = F.col("fhRecvTimeUtcNs")
    inw = ns >= t_as_of - F.lit(window_ns)
    rows = trades.select("sym", "price", *TRADE_ORDER).where(ns <= t_as_of)
    agg = rows.groupBy("sym").agg(
        F.max_by(F.when(inw, F.col("price")), F.when(inw, order_struct())).alias("lastPrice"),
        F.avg(F.when(inw, F.col("price"))).alias("avgPrice"),
        F.count(F.when(inw, F.lit(1))).alias("tradeCount"),
        F.min(F.when(inw, ns)).alias("_oldest"),
    )
    fill = _fill_pct(t_as_of, F.col("_oldest"), window_ns)
    return agg.select(
        "sym",
        "lastPrice",
        "avgPrice",
        "tradeCount",
        ns_to_timestamp(t_as_of - F.lit(window_ns)).alias("windowStart"),
        (fill >= F.lit(float(threshold))).alias("isValid"),
        fill.alias("fillPct"),
        ns_to_timestamp(t_as_of).alias("updateTime"),
    )


def status_light(is_valid: Column, fill_pct: Column, yellow_above: float = 50.0) -> Column:
    """Green when valid, yellow when the window is over ``yellow_above`` percent full, else red."""
    return (
        F.when(is_valid, F.lit("green"))
        .when(fill_pct > F.lit(float(yellow_above)), F.lit("yellow"))
        .otherwise(F.lit("red"))
    )


def validity_status(
    trades: DataFrame, window_ns: int = DEFAULT_WINDOW_NS, as_of: int | Column | None = None
) -> DataFrame:
    """Traffic-light status per symbol from the trailing window."""
    t_as_of = as_of_or_newest(trades, as_of)
    ns = F.col("fhRecvTimeUtcNs")
    inw = ns >= t_as_of - F.lit(window_ns)
    agg = (
        trades.select("sym", "fhRecvTimeUtcNs")
        .where(ns <= t_as_of)
        .groupBy("sym")
        .agg(F.count(F.when(inw, F.lit(1))).alias("tradeCount"), F.min(F.when(inw, ns)).alias("_oldest"))
    )
    valid = F.col("tradeCount") > MIN_VALID_TRADES
    fill = _fill_pct(t_as_of, F.col("_oldest"), window_ns)
    return agg.select(
        "sym", "tradeCount", valid.alias("isValid"), fill.alias("fillPct"), status_light(valid, fill).alias("status")
    )


def last_trade(trades: DataFrame, as_of: int | Column | None = None) -> DataFrame:
    """Latest price per symbol, its time, and ms elapsed since it."""
    t_as_of = as_of_or_newest(trades, as_of)
    agg = (
        trades.select("sym", "price", "time", *TRADE_ORDER)
        .where(F.col("fhRecvTimeUtcNs") <= t_as_of)
        .groupBy("sym")
        .agg(F.max_by(F.struct("price", "time", "fhRecvTimeUtcNs"), order_struct()).alias("_l"))
    )
    return agg.select(
        "sym",
        F.col("_l.price").alias("lastPrice"),
        F.col("_l.time").alias("lastTime"),
        ((t_as_of - F.col("_l.fhRecvTimeUtcNs")).cast("double") / F.lit(float(NS_PER_MS))).alias("ageMs"),
    )


def recent_series(
    trades: DataFrame, span_ns: int = DEFAULT_WINDOW_NS, as_of: int | Column | None = None
) -> DataFrame:
    """Trades of the last ``span`` (strict lower edge), ordered by symbol then arrival."""
    t_as_of = as_of_or_newest(trades, as_of)
    ns = F.col("fhRecvTimeUtcNs")
    return (
        trades.where((ns > t_as_of - F.lit(span_ns)) & (ns <= t_as_of))
        .select("time", "sym", "price", "qty", "fhRecvTimeUtcNs", "fhSeqNo", "tradeId")
        .orderBy("sym", *TRADE_ORDER)
    )


def count_by_symbol(df: DataFrame) -> DataFrame:
    return df.groupBy("sym").agg(F.count(F.lit(1)).alias("count"))


def hloc(trades: DataFrame) -> DataFrame:
    """High, low, first and last price (by arrival) and volume per symbol."""
    return trades.groupBy("sym").agg(
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.min_by("price", order_struct()).alias("open"),
        F.max_by("price", order_struct()).alias("close"),
        F.sum("qty").alias("vol"),
    )


def merge_hloc(state: DataFrame, batch_hloc: DataFrame) -> DataFrame:
    """Upsert a batch's HLOC into a running HLOC state.

    The state keeps its open; the batch brings the close; highs, lows and
    volumes combine; symbols on one side only keep that side's values.
    """
    s = state.alias("s")
    b = batch_hloc.alias("b")
    j = s.join(b, F.col("s.sym") == F.col("b.sym"), "full")

    def both(f, c):
        return F.coalesce(f(F.col(f"s.{c}"), F.col(f"b.{c}")), F.col(f"s.{c}"), F.col(f"b.{c}"))

    return j.select(
        F.coalesce(F.col("s.sym"), F.col("b.sym")).alias("sym"),
        both(F.greatest, "high").alias("high"),
        both(F.least, "low").alias("low"),
        F.when(F.col("s.sym").isNotNull(), F.col("s.open")).otherwise(F.col("b.open")).alias("open"),
        F.when(F.col("b.sym").isNotNull(), F.col("b.close")).otherwise(F.col("s.close")).alias("close"),
        (F.coalesce(F.col("s.vol"), F.lit(0.0)) + F.coalesce(F.col("b.vol"), F.lit(0.0))).alias("vol"),
    )


def update_hloc(trades: DataFrame, path: str, batch: int) -> DataFrame:
    """Merge a batch of trades into the HLOC stored below ``path`` and return the new state.

    Batches are numbered from 0.  Each writes a state of its own from the one before, so
    readers never see half a state, and a batch that runs again replaces only its own."""
    state = hloc(trades)
    columns = state.schema
    read = trades.sparkSession.read.schema(columns)
    if batch:
        state = merge_hloc(read.parquet(f"{path}/batch={batch - 1}"), state)
    state.write.mode("overwrite").parquet(f"{path}/batch={batch}")
    return read.parquet(f"{path}/batch={batch}")


def dedup_trades(trades: DataFrame) -> DataFrame:
    """One row per (sym, tradeId): the first arrival by (fhRecvTimeUtcNs, fhSeqNo).

    A grouped ``min_by`` combines map-side, so a resent trade never needs its
    whole symbol in one task.  Idempotent.
    """
    cols = trades.columns
    kept = trades.groupBy("sym", "tradeId").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct("fhRecvTimeUtcNs", "fhSeqNo")).alias("_r")
    )
    return kept.select(*[F.col("_r")[c].alias(c) for c in cols])


def dedup_vwap_all(trades: DataFrame, window_ns: int = DEFAULT_WINDOW_NS) -> DataFrame:
    """Trailing VWAP after dropping re-delivered copies; as_of comes from the raw table."""
    return vwap_all(dedup_trades(trades), window_ns, as_of=as_of_or_newest(trades, None))


def restrict_universe(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep rows whose sym equals an upper-cased configured symbol exactly.

    The universe is a configuration list (tens to thousands of entries); it is
    deduplicated and joined as a left-semi join, which Spark broadcasts only
    when its measured size is under the broadcast threshold.
    """
    universe = symbols.select(F.upper("sym").alias("sym")).distinct()
    return df.join(universe, "sym", "left_semi").select(*df.columns)


def stamp_stage(df: DataFrame, column: str, clock_ns: int | Column) -> DataFrame:
    """Set a stage stamp (tpRecvTimeUtcNs or rdbApplyTimeUtcNs) to ``clock_ns`` on every row."""
    if column not in ("tpRecvTimeUtcNs", "rdbApplyTimeUtcNs"):
        raise ValueError("column must be tpRecvTimeUtcNs or rdbApplyTimeUtcNs")
    clock = clock_ns if isinstance(clock_ns, Column) else F.lit(int(clock_ns)).cast("long")
    return df.withColumn(column, clock.cast("long"))


def time_slice(df: DataFrame, start, end, column: str = "time") -> DataFrame:
    """Rows with start <= time < end.  With a ``date`` partition column present the
    matching date predicate is added so only the needed partitions are read."""
    s = start if isinstance(start, Column) else F.lit(start).cast("timestamp")
    e = end if isinstance(end, Column) else F.lit(end).cast("timestamp")
    cond = (F.col(column) >= s) & (F.col(column) < e)
    if "date" in df.columns:
        day = F.lit(86_400_000_000)
        first = F.date_from_unix_date(F.floor(F.unix_micros(s) / day).cast("int"))
        last = F.date_from_unix_date(F.floor(F.unix_micros(e) / day).cast("int"))
        cond = cond & (F.col("date") >= first) & (F.col("date") <= last)
    return df.where(cond)


def hop_latency(trades: DataFrame) -> DataFrame:
    """Add fhToTpMs, tpToRdbMs and e2eMs (exact integer differences, negatives kept)."""
    return trades.withColumns({name: f() for name, f in HOP_LATENCIES.items()})


def source_latency(trades: DataFrame) -> DataFrame:
    """Add exchange-to-handler ms, total handler µs and a clock-skew flag."""
    m = market_to_fh_ms()
    return trades.withColumns(
        {
            "marketToFhMs": m,
            "fhTotalUs": F.col("fhParseUs") + F.col("fhSendUs"),
            "clockSkew": m < 0,
        }
    )


def analytics_health(
    trades: DataFrame,
    bucket_ns: int = 5_000_000_000,
    window_ns: int = DEFAULT_WINDOW_NS,
    threshold: float = 50.0,
    grid_block: int = 720,
) -> DataFrame:
    """Rolling-window validity, fill, count and mean price per symbol, sampled at
    the last nanosecond of every bucket from the first trade's bucket to the
    last one, empty buckets included.

    Trades are reduced to per-(symbol, bucket) partials first, so the sliding
    part runs over bucket rows, never over trades.  The window of bucket k
    covers buckets k - m + 1 .. k (m = window / bucket) plus the last
    nanosecond of bucket k - m, which is kept as its own partial.  The bucket
    grid is generated and windowed in blocks of ``grid_block`` buckets, each
    block also receiving the last m buckets of the block before it, so a
    symbol's history spreads over many tasks.
    """
    if window_ns % bucket_ns:
        raise ValueError("window must be a whole number of buckets")
    m = window_ns // bucket_ns
    if m > grid_block:
        raise ValueError("grid_block must hold at least one window of buckets")
    ns = F.col("fhRecvTimeUtcNs")
    k = floor_div(ns, bucket_ns)
    at_edge = ns == (k + 1) * F.lit(bucket_ns) - 1
    per = trades.select("sym", "price", "fhRecvTimeUtcNs", k.alias("k"), at_edge.alias("_edge")).groupBy("sym", "k").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("price").alias("_p"),
        F.min("fhRecvTimeUtcNs").alias("_old"),
        F.count(F.when(F.col("_edge"), F.lit(1))).alias("_en"),
        F.sum(F.when(F.col("_edge"), F.col("price"))).alias("_ep"),
    )
    last_k = per.select(F.max("k")).scalar()
    size = F.lit(grid_block).cast("long")
    first = per.groupBy("sym").agg(F.min("k").alias("_k0"))
    blocks = first.select(
        "sym", "_k0", F.explode(F.sequence(F.floor(F.col("_k0") / size), F.floor(last_k / size))).alias("_g")
    )
    grid = blocks.select(
        "sym",
        "_g",
        F.explode(
            F.sequence(F.greatest(F.col("_k0"), F.col("_g") * size), F.least(last_k, F.col("_g") * size + size - 1))
        ).alias("k"),
    )
    g = grid.join(per, ["sym", "k"], "left")
    context = g.where(F.col("k") - F.col("_g") * size >= size - m).withColumn("_g", F.col("_g") + 1)
    rows = g.withColumn("_ctx", F.lit(False)).unionByName(context.withColumn("_ctx", F.lit(True)))
    w = Window.partitionBy("sym", "_g").orderBy("k")
    span = w.rangeBetween(-(m - 1), 0)
    edge = w.rangeBetween(-m, -m)
    edge_n = F.coalesce(F.sum("_en").over(edge), F.lit(0))
    n = F.coalesce(F.sum("_n").over(span), F.lit(0)) + edge_n
    total = F.coalesce(F.sum("_p").over(span), F.lit(0.0)) + F.coalesce(F.sum("_ep").over(edge), F.lit(0.0))
    as_of = (F.col("k") + 1) * F.lit(bucket_ns) - 1
    oldest = F.when(edge_n > 0, as_of - F.lit(window_ns)).otherwise(F.min("_old").over(span))
    out = rows.select(
        "sym", "k", "_ctx", n.alias("tradeCount5m"), total.alias("_sum"), oldest.alias("_oldest"), as_of.alias("_as_of")
    ).where(~F.col("_ctx"))
    fill = F.when(
        F.col("tradeCount5m") > 0,
        F.lit(100.0) * (F.col("_as_of") - F.col("_oldest")).cast("double") / F.lit(float(window_ns)),
    ).otherwise(F.lit(0.0))
    return out.select(
        F.timestamp_micros(F.col("k") * F.lit(bucket_ns // 1000)).alias("bucket"),
        "sym",
        (fill >= F.lit(float(threshold))).alias("isValid"),
        fill.alias("fillPct"),
        "tradeCount5m",
        F.when(F.col("tradeCount5m") > 0, F.col("_sum") / F.col("tradeCount5m")).alias("avgPrice5m"),
    )


def split_point(trades: DataFrame) -> Column:
    """Midpoint of the smallest and largest receive stamps (integer ns)."""
    return trades.select(
        (F.min("fhRecvTimeUtcNs") + F.floor((F.max("fhRecvTimeUtcNs") - F.min("fhRecvTimeUtcNs")) / 2)).cast("long")
    ).scalar()
