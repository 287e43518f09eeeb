"""The per-symbol dashboard row: last price and its age, trailing VWAP and
validity, latest book imbalance and a traffic-light status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.functions.timecols import NS_PER_MS
from tickyard.operators.common import TRADE_ORDER, as_of_or_newest, order_struct
from tickyard.operators.quotes import configured_universe, latest_imbalance
from tickyard.operators.trades import DEFAULT_WINDOW_NS, MIN_VALID_TRADES, status_light


def symbol_dashboard(
    trades: DataFrame, quotes: DataFrame, symbols: DataFrame, window_ns: int = DEFAULT_WINDOW_NS
) -> DataFrame:
    as_of = as_of_or_newest(trades, None)
    ns = F.col("fhRecvTimeUtcNs")
    inw = (ns >= as_of - F.lit(window_ns)) & (ns <= as_of)
    t = trades.select("sym", "price", "qty", *TRADE_ORDER).groupBy("sym").agg(
        F.max_by(F.struct("price", "fhRecvTimeUtcNs"), order_struct()).alias("_last"),
        F.count(F.when(inw, F.lit(1))).alias("tradeCount"),
        F.sum(F.when(inw, F.col("qty"))).alias("_q"),
        F.sum(F.when(inw, F.col("price") * F.col("qty"))).alias("_pq"),
        F.min(F.when(inw, ns)).alias("_oldest"),
    )
    imb = latest_imbalance(quotes).select("sym", "imbalance")
    j = configured_universe(symbols).join(t, "sym", "left").join(imb, "sym", "left")
    count = F.coalesce(F.col("tradeCount"), F.lit(0).cast("long"))
    valid = count > MIN_VALID_TRADES
    fill = F.coalesce(F.lit(100.0) * (as_of - F.col("_oldest")).cast("double") / F.lit(float(window_ns)), F.lit(0.0))
    return j.select(
        "sym",
        F.col("_last.price").alias("lastPrice"),
        ((as_of - F.col("_last.fhRecvTimeUtcNs")).cast("double") / F.lit(float(NS_PER_MS))).alias("ageMs"),
        F.when(F.col("_q") > 0, F.col("_pq") / F.col("_q")).alias("vwap"),
        count.alias("tradeCount"),
        valid.alias("isValid"),
        "imbalance",
        status_light(valid, fill).alias("status"),
    )
