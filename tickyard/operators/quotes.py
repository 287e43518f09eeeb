"""Measures over published five-level quotes and recorded snapshot ladders,
and the change-only publication rules (full book, top of book, heartbeats).

Flat quote columns are summed with unrolled column arithmetic, which stays
inside whole-stage code generation; nested ladders use higher-order array
functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickyard.functions.book import (
    flatten_ladders,
    guarded_ratio,
    imbalance,
    ladder_depth,
    ladder_notional,
    side_depth,
    side_notional,
)
from tickyard.functions.ordered import DEFAULT_BLOCK_NS, fill_forward, with_previous
from tickyard.functions.thinning import thin_by_timeout, thin_packed_times
from tickyard.functions.timecols import NS_PER_MS, floor_div, ns_to_timestamp
from tickyard.operators.common import QUOTE_ORDER
from tickyard.schemas import BOOK_DEPTH, level_columns

DEFAULT_TIMEOUT_NS = 50 * NS_PER_MS
SIDES = ("bid", "ask")


def book_imbalance(quotes: DataFrame) -> DataFrame:
    """Bid depth, ask depth and imbalance of every quote; a marker gives 0.0, 0.0, null."""
    bid, ask = side_depth("bid"), side_depth("ask")
    return quotes.select(
        "sym", "fhRecvTimeUtcNs", "fhSeqNo", "time", "isValid",
        bid.alias("bidDepth"), ask.alias("askDepth"), imbalance(bid, ask).alias("imbalance"),
    )


def configured_universe(symbols: DataFrame) -> DataFrame:
    """Distinct upper-cased configured symbols."""
    return symbols.select(F.upper("sym").alias("sym")).distinct()


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """The newest quote per symbol by (fhRecvTimeUtcNs, fhSeqNo), as a grouped
    max_by; two different quotes tied on both resolve to the later ``time``."""
    cols = [c for c in quotes.columns if c != "sym"]
    agg = quotes.groupBy("sym").agg(
        F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in (*QUOTE_ORDER, "time")])).alias("_q")
    )
    return agg.select("sym", *[F.col("_q")[c].alias(c) for c in cols])


def latest_imbalance(quotes: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Newest depth and imbalance per symbol; with ``symbols``, one row per
    configured symbol and nulls for those without quotes."""
    latest = book_imbalance(latest_quotes(quotes)).select("sym", "bidDepth", "askDepth", "imbalance", "time")
    if symbols is None:
        return latest
    return configured_universe(symbols).join(latest, "sym", "left")


def depth_profile(quotes: DataFrame) -> DataFrame:
    """Total quantity and quantity-weighted price of each side of every quote."""
    out = ["sym", "fhRecvTimeUtcNs", "fhSeqNo"]
    for side in SIDES:
        d = side_depth(side)
        out += [d.alias(f"{side}Depth"), guarded_ratio(side_notional(side), d).alias(f"{side}WavgPrice")]
    return quotes.select(*out)


def _sides(quotes: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per quote and side with generic level columns price1..5, qty1..5."""
    parts = []
    for side in SIDES:
        parts.append(
            quotes.select(
                "sym", "fhRecvTimeUtcNs", "fhSeqNo", F.lit(side).alias("side"), *extra,
                *[F.col(f"{side}Price{i}").alias(f"price{i}") for i in range(1, BOOK_DEPTH + 1)],
                *[F.col(f"{side}Qty{i}").alias(f"qty{i}") for i in range(1, BOOK_DEPTH + 1)],
            )
        )
    return parts[0].unionByName(parts[1])


def levels_consumed(quotes: DataFrame, size: float) -> DataFrame:
    """Levels an order of ``size`` uses up completely, per quote and side."""
    if size <= 0:
        raise ValueError("size must be positive")
    s = _sides(quotes)
    total, used = F.lit(0.0), F.lit(0)
    for i in range(1, BOOK_DEPTH + 1):
        total = total + F.col(f"qty{i}")
        used = used + ((F.col(f"qty{i}") > 0) & (total <= F.lit(float(size)))).cast("int")
    return s.select("sym", "fhRecvTimeUtcNs", "fhSeqNo", "side", F.lit(float(size)).alias("size"), used.alias("levels"))


def sweep_price(quotes: DataFrame, sizes: Sequence[float]) -> DataFrame:
    """Average fill price per quote, side and order size; an oversized order
    averages what the five levels hold."""
    if not sizes or any(x <= 0 for x in sizes):
        raise ValueError("sizes must be positive")
    s = _sides(quotes).withColumn("size", F.explode(F.array(*[F.lit(float(x)) for x in sizes])))
    size = F.col("size")
    prev_fill, notional, cum = F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for i in range(1, BOOK_DEPTH + 1):
        cum = cum + F.col(f"qty{i}")
        fill_to = F.least(size, cum)
        f_i = fill_to - prev_fill
        notional = notional + F.col(f"price{i}") * f_i
        prev_fill = fill_to
    filled = prev_fill
    return s.select(
        "sym", "fhRecvTimeUtcNs", "fhSeqNo", "side", "size",
        filled.alias("filledQty"), guarded_ratio(notional, filled).alias("avgPrice"),
    )


def ladder_depth_profile(snapshots: DataFrame) -> DataFrame:
    """Depth, weighted price and level count of each side over a snapshot's full ladder."""
    ok = snapshots.where(F.col("success"))
    out = ["sym", "session", "offset"]
    for side, col in (("bid", "bids"), ("ask", "asks")):
        d = ladder_depth(col)
        out += [
            d.alias(f"{side}Depth"),
            guarded_ratio(ladder_notional(col), d).alias(f"{side}WavgPrice"),
            F.size(col).cast("int").alias(f"{side}Levels"),
        ]
    return ok.select(*out)


def seed_books(snapshots: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Ladders seeded from successful snapshots: the first ``depth`` levels a side, as sent."""
    return snapshots.where(F.col("success")).select(
        "sym", "session", "offset", "fhRecvTimeUtcNs", "lastUpdateId",
        F.slice("bids", 1, depth).alias("bids"), F.slice("asks", 1, depth).alias("asks"),
    )


def flatten_book(books: DataFrame, depth: int = BOOK_DEPTH, valid: str | Column = "success") -> DataFrame:
    """Flat price and quantity columns per level, zero-padded, with a validity flag."""
    v = F.col(valid) if isinstance(valid, str) else valid
    keys = [c for c in ("sym", "session", "offset") if c in books.columns]
    return books.select(
        *keys,
        ns_to_timestamp("fhRecvTimeUtcNs").alias("time"),
        "fhRecvTimeUtcNs",
        *flatten_ladders("bids", "asks", depth),
        v.alias("isValid"),
    )


# -- change-only publication ---------------------------------------------------


def publish_changes(
    quotes: DataFrame,
    timeout_ns: int | None = DEFAULT_TIMEOUT_NS,
    fields: Sequence[str] | None = None,
    block_ns: int = DEFAULT_BLOCK_NS,
) -> DataFrame:
    """Rows that would be published under the change-only rule.

    Per symbol in arrival order, the first matching rule decides: first row,
    publish; validity changed since the last publication, publish; invalid,
    suppress; any of ``fields`` changed, publish; ``timeout`` since the last
    publication, publish; else suppress.

    The last publication always shares validity (and, when valid, the
    compared values) with the previous row, so all but the timeout rule are
    a comparison with the previous row.  The timeout rule is sequential only
    within a run of identical valid rows; those runs are numbered by a
    forward fill and thinned by ``thin_by_timeout``, which streams sorted
    rows instead of holding a run in memory.
    """
    fields = list(fields or level_columns())
    # one (symbol, time block) partitioning serves the dedup, the previous-row
    # comparison and the run labels below
    blk = floor_div("fhRecvTimeUtcNs", block_ns)
    rows = quotes.withColumn("_qb", blk).repartition("sym", "_qb").dropDuplicates()
    content = F.struct(*[F.col(c) for c in fields])
    d = with_previous(
        rows.withColumn("_content", content), ["sym"], QUOTE_ORDER, ["isValid", "_content"], block_col="_qb"
    )
    first = F.col("prev_isValid").isNull()
    changed_validity = F.col("isValid") != F.col("prev_isValid")
    changed_values = F.col("_content") != F.col("prev__content")
    starts_run = first | changed_validity | (F.col("isValid") & changed_values)
    d = d.withColumn("_start", starts_run)
    if timeout_ns is None:
        return d.where("_start").drop("_content", "prev_isValid", "prev__content", "_start")
    # runs of identical valid rows: label each row with its run's first row
    d = d.withColumn("_run", F.when(F.col("_start"), F.struct(*[F.col(c) for c in QUOTE_ORDER])))
    d = fill_forward(d, ["sym"], QUOTE_ORDER, "_run", "_runKey", block_col="_qb")
    runs = d.where(F.col("_start") | F.col("isValid")).select(*quotes.columns, "_runKey")
    kept = thin_by_timeout(runs, ["sym", "_runKey"], QUOTE_ORDER, "fhRecvTimeUtcNs", timeout_ns)
    return kept.select(*quotes.columns)


PUBLISH_OUTPUT = ["sym", "fhRecvTimeUtcNs", "fhSeqNo", "time", "isValid", *level_columns()]


def top_of_book(quotes: DataFrame, timeout_ns: int | None = DEFAULT_TIMEOUT_NS) -> DataFrame:
    """Level-one quotes emitted when the best bid or ask, or validity, change,
    or after ``timeout`` without change."""
    l1 = ["bidPrice1", "bidQty1", "askPrice1", "askQty1"]
    base = quotes.select("sym", "fhRecvTimeUtcNs", "fhSeqNo", "time", "isValid", *l1).dropDuplicates()
    out = publish_changes(base, timeout_ns, fields=l1)
    return out.select(
        "sym", "fhRecvTimeUtcNs", "fhSeqNo", "time",
        F.col("bidPrice1").alias("bidPrice"), F.col("bidQty1").alias("bidQty"),
        F.col("askPrice1").alias("askPrice"), F.col("askQty1").alias("askQty"),
        "isValid",
    )


# -- heartbeats ----------------------------------------------------------------


def heartbeat_quotes(
    quotes: DataFrame,
    clock: DataFrame | None = None,
    timeout_ns: int = DEFAULT_TIMEOUT_NS,
    clock_block_ns: int = 1_000_000_000,
    block_ns: int = DEFAULT_BLOCK_NS,
    by: Sequence[str] = (),
    since: str = "fhRecvTimeUtcNs",
) -> DataFrame:
    """Republish quiet valid books at the clock's times.

    At each clock time ``t`` (default: every distinct quote receive time),
    a symbol whose latest quote is valid and whose last publication is at
    least ``timeout`` old gets a heartbeat carrying that quote.  Between two
    quotes of a symbol the heartbeats form a chain: the first clock time
    ``timeout`` after the quote, then the first clock time ``timeout`` after
    that, and so on until the next quote.  Clock times are packed into one sorted
    array per clock block; a quiet interval meets the arrays of its blocks, not
    single times, and its chain is a binary search in them for each heartbeat.

    With ``by``, a clock time counts only for quotes that share these columns with
    it, and heartbeats carry them.  ``since`` names the time of a row's last publication, for rows that
    weren't published themselves; no heartbeat comes before the row.
    """
    values = level_columns()
    # one (symbol, time block) partitioning serves the dedup, the latest quote
    # per instant and the next-quote lookup; blocks count down so that the
    # lookup can run as a previous-row pass in descending time
    rblk = -floor_div("fhRecvTimeUtcNs", block_ns)
    q = quotes.withColumn("_rb", rblk).repartition("sym", "_rb").dropDuplicates()
    last_at = q.groupBy("sym", "_rb", "fhRecvTimeUtcNs").agg(
        F.max_by(F.struct("isValid", *values, *by, F.col(since).alias("_since")), F.col("fhSeqNo")).alias("_q")
    )
    last_at = last_at.select("sym", "_rb", "fhRecvTimeUtcNs", "_q.*").withColumn("_neg", -F.col("fhRecvTimeUtcNs"))
    nxt = with_previous(last_at, ["sym"], ["_neg"], ["fhRecvTimeUtcNs"], block_col="_rb", prefix="next_")
    clock_times = (clock if clock is not None else q.select("fhRecvTimeUtcNs")).select(
        F.col("fhRecvTimeUtcNs").alias("t"), *by
    ).distinct()
    horizon = clock_times.select(F.max("t")).scalar()
    quiet = nxt.where("isValid").select(
        "sym",
        F.col("fhRecvTimeUtcNs").alias("_from"),
        *by,
        F.greatest(F.col("fhRecvTimeUtcNs"), F.col("_since") + F.lit(timeout_ns)).alias("_lo"),
        F.coalesce(F.col("next_fhRecvTimeUtcNs"), horizon + F.lit(1)).alias("_hi"),
    ).where(F.col("_lo") < F.col("_hi"))
    quiet_blocks = quiet.withColumn(
        "_cb",
        F.explode(F.sequence(floor_div("_lo", clock_block_ns), floor_div(F.col("_hi") - 1, clock_block_ns))),
    )
    clock_blocks = clock_times.groupBy(floor_div("t", clock_block_ns).alias("_cb"), *by).agg(
        F.sort_array(F.collect_list("t")).alias("_times")
    )
    inside = F.filter("_times", lambda t: (t >= F.col("_lo")) & (t < F.col("_hi")))
    met = quiet_blocks.join(clock_blocks, ["_cb", *by]).select("sym", "_from", "_cb", inside.alias("fhRecvTimeUtcNs"))
    beats = thin_packed_times(met.where(F.size("fhRecvTimeUtcNs") > 0), ["sym", "_from"], "_cb", "fhRecvTimeUtcNs", timeout_ns)
    src = last_at.select("sym", F.col("fhRecvTimeUtcNs").alias("_from"), *by, *values)
    out = beats.join(src, ["sym", "_from"])
    return out.select(
        "sym", "fhRecvTimeUtcNs", ns_to_timestamp("fhRecvTimeUtcNs").alias("time"), F.lit(True).alias("isValid"), *by, *values
    )
