"""One callable per job, each taking ``(spark, root)``, with reference SQL.

``root`` is a table root: a folder holding one Parquet dataset per table
(``trades.parquet``, ``quotes.parquet``, ...).  Each job reads whole tables
with their declared schemas, applies its operator with the default
parameters, and returns a DataFrame without collecting it.

Where plain SQL can state a job's result, the job is preceded by a
``<JOB>_SQL`` constant: the same result in the DuckDB dialect over views
named after the tables, with the job's default parameters.  The tests run
both and compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.functions.sqltext import (
    ASK_DEPTH,
    AUDIT_DIFFS,
    BID_DEPTH,
    HOPS,
    NEWEST,
    NEWEST_REPORTS,
    W5,
    bucket_floor,
    bucketed_latency,
    cumulative_qty,
    flat_levels,
    level_fill,
    rank_pct,
    side_profile,
    sides_union,
    sorted_values,
    utc_ts,
    vwap_select,
)
from tickyard.operators import books as bk
from tickyard.operators import health as hl
from tickyard.operators import history as hs
from tickyard.operators import quality as ql
from tickyard.operators import quotes as qt
from tickyard.operators import telemetry as tm
from tickyard.operators import trades as tr
from tickyard.plans import capture as cap
from tickyard.plans import dashboard as db
from tickyard.plans import history as hp
from tickyard.plans import replay as rp
from tickyard.plans import streams as sm
from tickyard.sources import capture as cp
from tickyard.sources import frames as fr
from tickyard.sources import journal as jr
from tickyard.tables import new_run_dir
from tickyard.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# -- trade analytics ---------------------------------------------------------


HOT_SYMBOL = "VORAXUSD"


VWAP_ALL_SQL = vwap_select("trades", NEWEST)


def vwap_all(spark: SparkSession, root: str) -> DataFrame:
    """Trailing five-minute VWAP, quantity, count and validity of every symbol, as of the newest receipt."""
    return tr.vwap_all(_t(spark, root, "trades"))


VWAP_SYMBOL_SQL = f"""
SELECT 'VORAXUSD' AS sym,
  CASE WHEN sum(qty) > 0 THEN sum(price * qty) / sum(qty) END AS vwap,
  coalesce(sum(qty), 0.0) AS totalQty,
  count(*) AS tradeCount,
  count(*) > 10 AS isValid
FROM trades
WHERE sym = 'VORAXUSD' AND fhRecvTimeUtcNs <= {NEWEST} AND fhRecvTimeUtcNs >= {NEWEST} - {W5}"""


def vwap_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Trailing five-minute VWAP of the busiest symbol, always one row."""
    return tr.vwap_symbol(_t(spark, root, "trades"), HOT_SYMBOL, minutes=5)


ROLLING_VWAP_SQL = f"""
WITH w AS (
  SELECT sym, fhRecvTimeUtcNs, fhSeqNo, tradeId,
    count(*) OVER r AS tradeCount, sum(qty) OVER r AS totalQty, sum(price * qty) OVER r AS pq
  FROM trades
  WINDOW r AS (PARTITION BY sym ORDER BY fhRecvTimeUtcNs RANGE BETWEEN {W5} PRECEDING AND CURRENT ROW))
SELECT sym, fhRecvTimeUtcNs, fhSeqNo, tradeId, CASE WHEN totalQty > 0 THEN pq / totalQty END AS vwap,
       totalQty, tradeCount, tradeCount > 10 AS isValid
FROM w"""


def rolling_vwap(spark: SparkSession, root: str) -> DataFrame:
    """The trailing five-minute VWAP as it reads at every trade."""
    return tr.rolling_vwap(_t(spark, root, "trades"))


ROLLING_STATS_SQL = f"""
WITH a AS (SELECT {NEWEST} AS a),
w AS (
  SELECT t.sym, t.price, t.fhRecvTimeUtcNs, t.fhSeqNo, t.tradeId,
         t.fhRecvTimeUtcNs >= a.a - {W5} AS inw, a.a
  FROM trades t, a WHERE t.fhRecvTimeUtcNs <= a.a)
SELECT sym,
  arg_max(price, (fhRecvTimeUtcNs, fhSeqNo, tradeId)) FILTER (WHERE inw) AS lastPrice,
  avg(price) FILTER (WHERE inw) AS avgPrice,
  count(*) FILTER (WHERE inw) AS tradeCount,
  {utc_ts(f'((any_value(a) - {W5}) // 1000)')} AS windowStart,
  coalesce(100.0 * (any_value(a) - min(fhRecvTimeUtcNs) FILTER (WHERE inw)) / {W5}, 0.0) >= 50 AS isValid,
  coalesce(100.0 * (any_value(a) - min(fhRecvTimeUtcNs) FILTER (WHERE inw)) / {W5}, 0.0) AS fillPct,
  {utc_ts('(any_value(a) // 1000)')} AS updateTime
FROM w GROUP BY sym"""


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Last and mean price, count, window start, fill percentage and validity per symbol."""
    return tr.rolling_stats(_t(spark, root, "trades"))


VALIDITY_STATUS_SQL = f"""
WITH a AS (SELECT {NEWEST} AS a),
g AS (
  SELECT sym, count(*) FILTER (WHERE fhRecvTimeUtcNs >= a.a - {W5}) AS tradeCount,
         coalesce(100.0 * (any_value(a.a) - min(fhRecvTimeUtcNs) FILTER (WHERE fhRecvTimeUtcNs >= a.a - {W5})) / {W5}, 0.0)
           AS fillPct
  FROM trades, a WHERE fhRecvTimeUtcNs <= a.a GROUP BY sym)
SELECT sym, tradeCount, tradeCount > 10 AS isValid, fillPct,
  CASE WHEN tradeCount > 10 THEN 'green' WHEN fillPct > 50 THEN 'yellow' ELSE 'red' END AS status
FROM g"""


def validity_status(spark: SparkSession, root: str) -> DataFrame:
    """Green, yellow or red status per symbol from the trailing window."""
    return tr.validity_status(_t(spark, root, "trades"))


LAST_TRADE_SQL = f"""
SELECT sym, arg_max(price, (fhRecvTimeUtcNs, fhSeqNo, tradeId)) AS lastPrice,
       arg_max(time, (fhRecvTimeUtcNs, fhSeqNo, tradeId)) AS lastTime,
       ({NEWEST} - max(fhRecvTimeUtcNs)) / 1e6 AS ageMs
FROM trades GROUP BY sym"""


def last_trade(spark: SparkSession, root: str) -> DataFrame:
    """Latest price per symbol and milliseconds since it."""
    return tr.last_trade(_t(spark, root, "trades"))


RECENT_SERIES_SQL = f"""
SELECT time, sym, price, qty, fhRecvTimeUtcNs, fhSeqNo, tradeId FROM trades
WHERE fhRecvTimeUtcNs > {NEWEST} - {W5} AND fhRecvTimeUtcNs <= {NEWEST}
ORDER BY sym, fhRecvTimeUtcNs, fhSeqNo, tradeId"""


def recent_series(spark: SparkSession, root: str) -> DataFrame:
    """Trades of the last five minutes in symbol and arrival order, for charting."""
    return tr.recent_series(_t(spark, root, "trades"))


COUNT_BY_SYMBOL_SQL = 'SELECT sym, count(*) AS "count" FROM trades GROUP BY sym'


def count_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades per symbol."""
    return tr.count_by_symbol(_t(spark, root, "trades"))


HLOC_SQL = """
SELECT sym, max(price) AS high, min(price) AS low,
       arg_min(price, (fhRecvTimeUtcNs, fhSeqNo, tradeId)) AS open,
       arg_max(price, (fhRecvTimeUtcNs, fhSeqNo, tradeId)) AS close,
       sum(qty) AS vol
FROM trades GROUP BY sym"""


def hloc(spark: SparkSession, root: str) -> DataFrame:
    """High, low, open, close and volume per symbol over all trades."""
    return tr.hloc(_t(spark, root, "trades"))


DEDUP_TRADES_SQL = """
SELECT time, sym, tradeId, price, qty, buyerIsMaker, exchEventTimeMs, exchTradeTimeMs, fhRecvTimeUtcNs,
       fhParseUs, fhSendUs, fhSeqNo, tpRecvTimeUtcNs, rdbApplyTimeUtcNs
FROM trades
QUALIFY row_number() OVER (PARTITION BY sym, tradeId ORDER BY fhRecvTimeUtcNs, fhSeqNo) = 1"""


def dedup_trades(spark: SparkSession, root: str) -> DataFrame:
    """One row per (symbol, trade id): the first arrival."""
    return tr.dedup_trades(_t(spark, root, "trades"))


DEDUP_VWAP_ALL_SQL = vwap_select(f"({DEDUP_TRADES_SQL})", NEWEST)


def dedup_vwap_all(spark: SparkSession, root: str) -> DataFrame:
    """Trailing VWAP after dropping re-delivered copies of trades."""
    return tr.dedup_vwap_all(_t(spark, root, "trades"))


RESTRICT_UNIVERSE_SQL = """
SELECT * FROM trades WHERE sym IN (SELECT upper(sym) FROM symbols)"""


def restrict_universe(spark: SparkSession, root: str) -> DataFrame:
    """Trades of configured symbols only."""
    return tr.restrict_universe(_t(spark, root, "trades"), _t(spark, root, "symbols"))


HOP_LATENCY_SQL = f"""
SELECT *, {HOPS['fhToTpMs']} AS fhToTpMs, {HOPS['tpToRdbMs']} AS tpToRdbMs, {HOPS['e2eMs']} AS e2eMs FROM trades"""


def hop_latency(spark: SparkSession, root: str) -> DataFrame:
    """Trades with handler-to-tickerplant, tickerplant-to-store and end-to-end milliseconds."""
    return tr.hop_latency(_t(spark, root, "trades"))


SOURCE_LATENCY_SQL = """
SELECT *, (fhRecvTimeUtcNs - exchEventTimeMs * 1000000) / 1e6 AS marketToFhMs,
       fhParseUs + fhSendUs AS fhTotalUs,
       (fhRecvTimeUtcNs - exchEventTimeMs * 1000000) < 0 AS clockSkew
FROM trades"""


def source_latency(spark: SparkSession, root: str) -> DataFrame:
    """Trades with exchange-to-handler milliseconds, handler microseconds and a clock-skew flag."""
    return tr.source_latency(_t(spark, root, "trades"))


# -- telemetry ---------------------------------------------------------------


HANDLER_LATENCY_SQL = bucketed_latency(
    {"parseUs": "fhParseUs", "sendUs": "fhSendUs"}, {"parseUs": "BIGINT", "sendUs": "BIGINT"}
)


def handler_latency(spark: SparkSession, root: str) -> DataFrame:
    """p50, p95 and max of handler parse and send times per five-second bucket and symbol."""
    return tm.handler_latency(_t(spark, root, "trades"))


STAGE_LATENCY_SQL = bucketed_latency(HOPS, {k: "DOUBLE" for k in HOPS})


def stage_latency(spark: SparkSession, root: str) -> DataFrame:
    """p50, p95 and max of the three stage latencies per five-second bucket and symbol."""
    return tm.stage_latency(_t(spark, root, "trades"))


THROUGHPUT_SQL = f"""
SELECT {utc_ts(bucket_floor('epoch_us(time)', 5_000_000))} AS bucket, sym, count(*) AS tradeCount, sum(qty) AS totalQty,
       sum(price * qty) AS totalValue, count(*) / 5.0 AS eventsPerSec
FROM trades GROUP BY ALL"""


def throughput(spark: SparkSession, root: str) -> DataFrame:
    """Trades, quantity, value and trades per second per five-second bucket and symbol."""
    return tm.throughput(_t(spark, root, "trades"))


TABLE_GROWTH_SQL = f"""
WITH c AS (
  SELECT 'trades' AS component, {bucket_floor('epoch_us(time)', 5_000_000)} AS b, count(*) AS n FROM trades GROUP BY ALL
  UNION ALL
  SELECT 'quotes', {bucket_floor('epoch_us(time)', 5_000_000)}, count(*) FROM quotes GROUP BY ALL
  UNION ALL
  SELECT 'feed_health', {bucket_floor('epoch_us(time)', 5_000_000)}, count(*) FROM feed_health GROUP BY ALL)
SELECT {utc_ts('b')} AS bucket, component, (sum(n) OVER (PARTITION BY component ORDER BY b))::BIGINT AS tableRows
FROM c"""


def table_growth(spark: SparkSession, root: str) -> DataFrame:
    """Rows held by each stored table at the end of every bucket in which it grew."""
    return tm.table_growth({n: _t(spark, root, n) for n in ("trades", "quotes", "feed_health")})


RANK_PERCENTILE_SQL = f"""
WITH v AS (SELECT sym, {sorted_values('fhParseUs')} AS xs FROM trades GROUP BY sym)
SELECT sym, len(xs)::BIGINT AS n, {rank_pct('xs', 0.5)} AS p50, {rank_pct('xs', 0.95)} AS p95, {rank_pct('xs', 0.99)} AS p99
FROM v"""


def rank_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Exact p50, p95, p99 of handler parse time per symbol over the whole table."""
    return tm.rank_percentile(_t(spark, root, "trades"))


SLO_CHECK_SQL = f"""
WITH m AS (
  SELECT {bucket_floor('epoch_us(time)', 60_000_000)} AS w, x.metric, x.value
  FROM trades, (SELECT unnest([
      {{'metric': 'fhParseUs', 'value': fhParseUs::DOUBLE}},
      {{'metric': 'fhSendUs', 'value': fhSendUs::DOUBLE}},
      {{'metric': 'fhToTpMs', 'value': {HOPS['fhToTpMs']}}},
      {{'metric': 'tpToRdbMs', 'value': {HOPS['tpToRdbMs']}}},
      {{'metric': 'e2eMs', 'value': {HOPS['e2eMs']}}}]) AS x)),
g AS (SELECT w, metric, {sorted_values('value')} AS xs FROM m GROUP BY ALL)
SELECT {utc_ts('w')} AS "window", g.metric, len(xs)::BIGINT AS n, {rank_pct('xs', 0.99)} AS p99, l."limit",
  {rank_pct('xs', 0.99)} < l."limit" AS pass
FROM g LEFT JOIN latency_limits l ON l.metric = g.metric
WHERE len(xs) > 0"""


def slo_check(spark: SparkSession, root: str) -> DataFrame:
    """Exact p99 of five latencies per minute against their limits."""
    return tm.slo_check(_t(spark, root, "trades"), _t(spark, root, "latency_limits"))


TELEMETRY_ROLLUP_SQL = f"""
WITH b AS (
  SELECT {bucket_floor('epoch_us(time)', 5_000_000)} AS b, sym,
    {sorted_values('fhParseUs')} AS p, {sorted_values(HOPS['e2eMs'])} AS e, count(*) AS cnt, sum(qty) AS q
  FROM trades GROUP BY ALL),
k AS (
  SELECT sym, {rank_pct('p', 0.5)} AS parseUs_p50, {rank_pct('p', 0.95)} AS parseUs_p95,
         {rank_pct('e', 0.5)} AS e2eMs_p50, {rank_pct('e', 0.95)} AS e2eMs_p95, cnt, q
  FROM b WHERE b > epoch_us((SELECT max(time) FROM trades)) - 60000000)
SELECT sym, avg(parseUs_p50) AS parseUs_p50, avg(parseUs_p95) AS parseUs_p95, avg(e2eMs_p50) AS e2eMs_p50,
       avg(e2eMs_p95) AS e2eMs_p95, sum(cnt)::BIGINT AS tradeCount, sum(q) AS totalQty
FROM k GROUP BY sym"""


def telemetry_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Last minute of bucket telemetry rolled up per symbol."""
    return tm.telemetry_rollup(_t(spark, root, "trades"))


RETAIN_RECENT_SQL = f"""
SELECT * FROM ({HANDLER_LATENCY_SQL})
WHERE epoch_us(bucket) >= epoch_us((SELECT max(time) FROM trades)) - 900000000"""


def retain_recent(spark: SparkSession, root: str) -> DataFrame:
    """Handler telemetry of the last fifteen minutes, as readers see it."""
    trades = _t(spark, root, "trades")
    newest = trades.select(F.max("time")).scalar()
    # buckets start at or before their trades, so no older trade is in a kept bucket
    recent = trades.where(F.col("time") >= newest - F.expr("INTERVAL 15 MINUTES"))
    return tm.retain_recent(tm.handler_latency(recent), newest)


LATEST_BUCKET_SQL = f"""
WITH h AS ({HANDLER_LATENCY_SQL})
SELECT * FROM h WHERE bucket = (SELECT max(bucket) FROM h)"""


def latest_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Handler telemetry rows of the newest bucket."""
    return tm.latest_bucket(_t(spark, root, "trades"))


def wide_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate end-to-end latency percentiles per symbol and hour."""
    return tm.wide_latency_percentiles(_t(spark, root, "trades"))


# -- feed quality ------------------------------------------------------------


TIME_GAP_THRESHOLD_MS = 1_000


AUDIT_TRADE_IDS_SQL = f"""
SELECT sym, tradeId, fhRecvTimeUtcNs, fhSeqNo,
  CASE WHEN d IS NULL THEN 'first' WHEN d = 1 THEN 'ok' WHEN d = 0 THEN 'duplicate'
       WHEN d < 0 THEN 'out_of_order' ELSE 'gap' END AS status,
  CASE WHEN d > 1 THEN d - 1 ELSE 0 END AS missed
FROM ({AUDIT_DIFFS})"""


def audit_trade_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each trade labelled first, ok, duplicate, out of order or gap against its symbol's previous arrival."""
    return ql.audit_trade_ids(_t(spark, root, "trades"))


TRADE_QUALITY_REPORT_SQL = f"""
SELECT sym, count(*) AS "rows", count(DISTINCT tradeId) AS distinctIds,
  count(*) FILTER (WHERE d = 1) AS okCount, count(*) FILTER (WHERE d > 1) AS gapCount,
  count(*) FILTER (WHERE d = 0) AS duplicateCount, count(*) FILTER (WHERE d < 0) AS outOfOrderCount,
  coalesce(sum(d - 1) FILTER (WHERE d > 1), 0)::BIGINT AS missedIds
FROM ({AUDIT_DIFFS}) GROUP BY sym"""


def trade_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol counts of each audit label, rows, distinct ids and missed ids."""
    return ql.trade_quality_report(_t(spark, root, "trades"))


SEQUENCE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT fhRecvTimeUtcNs, fhSeqNo FROM trades),
l AS (
  SELECT fhRecvTimeUtcNs, fhSeqNo,
         lag(fhSeqNo) OVER (ORDER BY fhRecvTimeUtcNs, fhSeqNo) AS p,
         lag(fhRecvTimeUtcNs) OVER (ORDER BY fhRecvTimeUtcNs, fhSeqNo) AS pns
  FROM s)
SELECT p AS prevSeqNo, fhSeqNo AS nextSeqNo, fhSeqNo - p - 1 AS missed, pns AS prevRecvNs, fhRecvTimeUtcNs AS nextRecvNs
FROM l WHERE p IS NOT NULL AND fhSeqNo <> 1 AND fhSeqNo > p + 1"""


def sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in handler sequence numbers across all symbols; a fall back to one is a restart."""
    return ql.sequence_gaps(_t(spark, root, "trades"))


ATTRIBUTE_GAPS_SQL = """
WITH seq AS (SELECT fhRecvTimeUtcNs, fhSeqNo, min(tradeId) AS tid FROM trades GROUP BY ALL),
l AS (SELECT *, lag(fhSeqNo) OVER (ORDER BY fhRecvTimeUtcNs, fhSeqNo) AS p FROM seq),
holes AS (
  SELECT struct_pack(n := fhRecvTimeUtcNs, s := fhSeqNo, t := tid) AS k FROM l
  WHERE p IS NOT NULL AND fhSeqNo <> 1 AND fhSeqNo > p + 1),
a AS (
  SELECT sym, tradeId, fhRecvTimeUtcNs, fhSeqNo,
    lag(tradeId) OVER w AS pt,
    lag(struct_pack(n := fhRecvTimeUtcNs, s := fhSeqNo, t := tradeId)) OVER w AS ka,
    struct_pack(n := fhRecvTimeUtcNs, s := fhSeqNo, t := tradeId) AS kb
  FROM trades WINDOW w AS (PARTITION BY sym ORDER BY fhRecvTimeUtcNs, fhSeqNo, tradeId))
SELECT sym, tradeId, fhRecvTimeUtcNs, fhSeqNo, tradeId - pt - 1 AS missed,
  CASE WHEN EXISTS (SELECT 1 FROM holes h WHERE h.k > a.ka AND h.k <= a.kb) THEN 'pipeline' ELSE 'upstream' END AS cause
FROM a WHERE tradeId - pt > 1"""


def attribute_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trade-id gaps labelled pipeline loss or upstream gap from sequence holes."""
    return ql.attribute_gaps(_t(spark, root, "trades"))


TIME_GAPS_SQL = """
WITH l AS (
  SELECT sym, fhRecvTimeUtcNs, tradeId, exchEventTimeMs,
         lag(exchEventTimeMs) OVER (PARTITION BY sym ORDER BY fhRecvTimeUtcNs, fhSeqNo, tradeId) AS p
  FROM trades)
SELECT sym, fhRecvTimeUtcNs, tradeId, p AS prevEventMs, exchEventTimeMs AS eventMs, exchEventTimeMs - p AS gapMs
FROM l WHERE exchEventTimeMs - p > 1000"""


def time_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Forward jumps of more than a second in exchange event time per symbol."""
    return ql.time_gaps(_t(spark, root, "trades"), TIME_GAP_THRESHOLD_MS)


DELTA_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT sym, session, "offset", firstUpdateId, finalUpdateId FROM deltas
  QUALIFY row_number() OVER (PARTITION BY session, "offset" ORDER BY fhRecvTimeUtcNs) = 1),
s AS (
  SELECT *, firstUpdateId - lag(finalUpdateId) OVER (PARTITION BY sym, session ORDER BY "offset") AS step FROM d)
SELECT sym, session, count(*) AS updates,
  count(*) FILTER (WHERE step = 1) AS okCount,
  count(*) FILTER (WHERE step > 1) AS gapCount,
  count(*) FILTER (WHERE step < 1) AS staleCount,
  coalesce(sum(step - 1) FILTER (WHERE step > 1), 0)::BIGINT AS missedIds,
  min(firstUpdateId) AS firstId, max(finalUpdateId) AS lastId
FROM s GROUP BY sym, session"""


def delta_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and session: depth updates that chain, skip ids or repeat older ids."""
    return ql.delta_quality_report(_t(spark, root, "deltas"))


# -- handler health ----------------------------------------------------------


HANDLER_STATUS_SQL = """
SELECT handler, time, startTimeUtc, uptimeSec, msgsReceived, connState FROM feed_health
QUALIFY row_number() OVER (PARTITION BY handler ORDER BY time DESC) = 1"""


def handler_status(spark: SparkSession, root: str) -> DataFrame:
    """Newest health report per handler."""
    return hl.handler_status(_t(spark, root, "feed_health"))


STALE_HANDLERS_SQL = f"""
SELECT handler, time, connState,
  floor((epoch_us((SELECT max(time) FROM feed_health)) - epoch_us(time)) / 1000)::BIGINT AS ageMs
FROM ({NEWEST_REPORTS})
WHERE epoch_us((SELECT max(time) FROM feed_health)) - epoch_us(time) > 15000000"""


def stale_handlers(spark: SparkSession, root: str) -> DataFrame:
    """Handlers whose newest report is more than fifteen seconds old."""
    return hl.stale_handlers(_t(spark, root, "feed_health"))


RECENT_RESTARTS_SQL = f"""
SELECT handler, time, startTimeUtc, uptimeSec FROM ({NEWEST_REPORTS}) WHERE uptimeSec < 60"""


def recent_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Handlers whose newest report shows under a minute of uptime."""
    return hl.recent_restarts(_t(spark, root, "feed_health"))


# -- ingest ------------------------------------------------------------------


def ingest_trades(spark: SparkSession, root: str) -> DataFrame:
    """Typed trades decoded from trade frames, with each frame's position."""
    return fr.ingest_trades(_t(spark, root, "frames"))


def ingest_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Typed depth updates decoded from depth frames."""
    return fr.ingest_deltas(_t(spark, root, "frames"))


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed book snapshots decoded from recorded snapshot responses."""
    return fr.ingest_snapshots(_t(spark, root, "frames"))


def frame_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Trade and depth frames that yield nothing, with the first reason."""
    return fr.frame_rejects(_t(spark, root, "frames"))


def assign_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Handler sequence numbers of accepted trade frames per handler run."""
    return cp.sequence_numbers(_t(spark, root, "frames"))


# -- quotes and ladders --------------------------------------------------------


ORDER_SIZE = 1.0


SWEEP_SIZES = (0.5, 1.0, 5.0, 25.0, 100.0)


BOOK_IMBALANCE_SQL = f"""
SELECT sym, fhRecvTimeUtcNs, fhSeqNo, time, isValid, {BID_DEPTH} AS bidDepth, {ASK_DEPTH} AS askDepth,
  CASE WHEN {BID_DEPTH} + {ASK_DEPTH} > 0 THEN ({BID_DEPTH} - {ASK_DEPTH}) / ({BID_DEPTH} + {ASK_DEPTH}) END
    AS imbalance
FROM quotes"""


def book_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Bid depth, ask depth and imbalance of every quote."""
    return qt.book_imbalance(_t(spark, root, "quotes"))


LATEST_IMBALANCE_SQL = f"""
WITH u AS (SELECT DISTINCT upper(sym) AS sym FROM symbols),
l AS (
  SELECT sym, {BID_DEPTH} AS bidDepth, {ASK_DEPTH} AS askDepth, time
  FROM quotes
  QUALIFY row_number() OVER (PARTITION BY sym ORDER BY fhRecvTimeUtcNs DESC, fhSeqNo DESC, time DESC) = 1)
SELECT u.sym, l.bidDepth, l.askDepth,
  CASE WHEN l.bidDepth + l.askDepth > 0 THEN (l.bidDepth - l.askDepth) / (l.bidDepth + l.askDepth) END AS imbalance,
  l.time
FROM u LEFT JOIN l USING (sym)"""


def latest_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Newest depth and imbalance per configured symbol."""
    return qt.latest_imbalance(_t(spark, root, "quotes"), _t(spark, root, "symbols"))


DEPTH_PROFILE_SQL = f"""
SELECT sym, fhRecvTimeUtcNs, fhSeqNo, {side_profile('bid')}, {side_profile('ask')} FROM quotes"""


def depth_profile(spark: SparkSession, root: str) -> DataFrame:
    """Depth and quantity-weighted price of each side of every quote."""
    return qt.depth_profile(_t(spark, root, "quotes"))


LEVELS_CONSUMED_SQL = f"""
SELECT sym, fhRecvTimeUtcNs, fhSeqNo, side, 1.0::DOUBLE AS size,
  ({' + '.join(f'(qty{i} > 0 AND {cumulative_qty(i)} <= 1.0)::INTEGER' for i in range(1, 6))})::INTEGER AS levels
FROM ({sides_union()})"""


def levels_consumed(spark: SparkSession, root: str) -> DataFrame:
    """Levels a one-unit order uses up completely, per quote and side."""
    return qt.levels_consumed(_t(spark, root, "quotes"), ORDER_SIZE)


SWEEP_PRICE_SQL = f"""
WITH s AS (
  SELECT x.*, sz.size FROM ({sides_union()}) x, (SELECT unnest([0.5, 1.0, 5.0, 25.0, 100.0])::DOUBLE AS size) sz)
SELECT sym, fhRecvTimeUtcNs, fhSeqNo, side, size, least(size, {cumulative_qty(5)}) AS filledQty,
  CASE WHEN least(size, {cumulative_qty(5)}) > 0
       THEN ({' + '.join(f'price{i} * {level_fill(i)}' for i in range(1, 6))}) / least(size, {cumulative_qty(5)}) END AS avgPrice
FROM s"""


def sweep_price(spark: SparkSession, root: str) -> DataFrame:
    """Average fill price per quote, side and order size."""
    return qt.sweep_price(_t(spark, root, "quotes"), SWEEP_SIZES)


LADDER_DEPTH_PROFILE_SQL = """
SELECT sym, session, "offset",
  list_sum([l.qty FOR l IN bids]) AS bidDepth,
  CASE WHEN list_sum([l.qty FOR l IN bids]) > 0
       THEN list_sum([l.price * l.qty FOR l IN bids]) / list_sum([l.qty FOR l IN bids]) END AS bidWavgPrice,
  len(bids)::INTEGER AS bidLevels,
  list_sum([l.qty FOR l IN asks]) AS askDepth,
  CASE WHEN list_sum([l.qty FOR l IN asks]) > 0
       THEN list_sum([l.price * l.qty FOR l IN asks]) / list_sum([l.qty FOR l IN asks]) END AS askWavgPrice,
  len(asks)::INTEGER AS askLevels
FROM snapshots WHERE success"""


def ladder_depth_profile(spark: SparkSession, root: str) -> DataFrame:
    """Depth, weighted price and level count over every successful snapshot's full ladder."""
    return qt.ladder_depth_profile(_t(spark, root, "snapshots"))


SEED_BOOKS_SQL = """
SELECT sym, session, "offset", fhRecvTimeUtcNs, lastUpdateId, bids[1:5] AS bids, asks[1:5] AS asks
FROM snapshots WHERE success"""


def seed_books(spark: SparkSession, root: str) -> DataFrame:
    """Five-level ladders seeded from successful snapshots."""
    return qt.seed_books(_t(spark, root, "snapshots"))


FLATTEN_BOOK_SQL = f"""
SELECT sym, session, "offset", {utc_ts('(fhRecvTimeUtcNs // 1000)')} AS time, fhRecvTimeUtcNs,
  {flat_levels('bid', 'bids')}, {flat_levels('ask', 'asks')}, success AS isValid
FROM snapshots"""


def flatten_book(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot ladders as flat five-level columns with a validity flag."""
    return qt.flatten_book(_t(spark, root, "snapshots"))


def publish_changes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes that a change-only publisher with a 50 ms timeout would send."""
    return qt.publish_changes(_t(spark, root, "quotes")).select(*qt.PUBLISH_OUTPUT)


def top_of_book(spark: SparkSession, root: str) -> DataFrame:
    """Level-one quotes sent on change, validity change or after 50 ms."""
    return qt.top_of_book(_t(spark, root, "quotes"))


def heartbeat_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Heartbeat republications of quiet valid books at the quotes' own receive times."""
    return qt.heartbeat_quotes(_t(spark, root, "quotes"))


# -- books -----------------------------------------------------------------------


ALIGN_SNAPSHOTS_SQL = """
WITH d AS (
  SELECT sym, session, "offset", firstUpdateId, finalUpdateId FROM deltas
  QUALIFY row_number() OVER (PARTITION BY session, "offset" ORDER BY fhRecvTimeUtcNs) = 1),
s AS (
  SELECT sym, session, "offset", success, lastUpdateId,
         lead("offset") OVER (PARTITION BY sym, session ORDER BY "offset") AS nxt
  FROM snapshots),
ok AS (SELECT * FROM s WHERE success),
waiting AS (
  SELECT ok.sym, ok.session, ok."offset" AS snapshotOffset, ok.lastUpdateId, d."offset", d.firstUpdateId, d.finalUpdateId
  FROM ok JOIN d ON d.sym = ok.sym AND d.session = ok.session AND d."offset" < ok."offset"
  QUALIFY row_number() OVER (PARTITION BY ok.session, ok."offset" ORDER BY d."offset" DESC) = 1),
later AS (
  SELECT ok.sym, ok.session, ok."offset" AS snapshotOffset, ok.lastUpdateId, d."offset", d.firstUpdateId, d.finalUpdateId
  FROM ok JOIN d ON d.sym = ok.sym AND d.session = ok.session AND d."offset" > ok."offset"
   AND (ok.nxt IS NULL OR d."offset" < ok.nxt)),
stops AS (
  SELECT session, snapshotOffset, min("offset") AS stop FROM later
  WHERE finalUpdateId >= lastUpdateId + 1 GROUP BY ALL),
pairs AS (
  SELECT * FROM waiting
  UNION ALL
  SELECT l.* FROM later l LEFT JOIN stops USING (session, snapshotOffset)
  WHERE stops.stop IS NULL OR l."offset" <= stops.stop)
SELECT sym, session, snapshotOffset, lastUpdateId, "offset", firstUpdateId, finalUpdateId,
  CASE WHEN finalUpdateId < lastUpdateId + 1 THEN 'stale'
       WHEN firstUpdateId > lastUpdateId + 1 THEN 'snapshot_too_old' ELSE 'bridging' END AS label
FROM pairs"""


def align_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each successful snapshot paired with the deltas it is tested against, labelled."""
    return bk.align_snapshots(_t(spark, root, "deltas"), _t(spark, root, "snapshots"))


def apply_levels(spark: SparkSession, root: str) -> DataFrame:
    """Ladders after every delta, seeded from each successful snapshot."""
    return bk.apply_levels(_t(spark, root, "deltas"), _t(spark, root, "snapshots"))


def rebuild_books(spark: SparkSession, root: str) -> DataFrame:
    """Book state, ladders and publications after every delta and snapshot."""
    return bk.rebuild_books(_t(spark, root, "deltas"), _t(spark, root, "snapshots"))


def invalid_markers(spark: SparkSession, root: str) -> DataFrame:
    """All-zero invalid quotes emitted where a book's sequence broke."""
    return bk.invalid_markers(bk.rebuild_books(_t(spark, root, "deltas"), _t(spark, root, "snapshots")))


# -- composed analytics --------------------------------------------------------


ANALYTICS_HEALTH_SQL = f"""
WITH k AS (SELECT sym, min(fhRecvTimeUtcNs // 5000000000) AS k0 FROM trades GROUP BY sym),
last AS (SELECT max(fhRecvTimeUtcNs // 5000000000) AS k1 FROM trades),
grid AS (SELECT sym, unnest(generate_series(k0, (SELECT k1 FROM last))) AS k FROM k),
g AS (
  SELECT g.sym, g.k, (g.k + 1) * 5000000000 - 1 AS a,
    count(t.price) AS n, avg(t.price) AS avgp, min(t.fhRecvTimeUtcNs) AS oldest
  FROM grid g LEFT JOIN trades t
    ON t.sym = g.sym AND t.fhRecvTimeUtcNs <= (g.k + 1) * 5000000000 - 1
   AND t.fhRecvTimeUtcNs >= (g.k + 1) * 5000000000 - 1 - {W5}
  GROUP BY g.sym, g.k)
SELECT {utc_ts('k * 5000000')} AS bucket, sym,
  (CASE WHEN n > 0 THEN 100.0 * (a - oldest) / {W5} ELSE 0.0 END) >= 50 AS isValid,
  CASE WHEN n > 0 THEN 100.0 * (a - oldest) / {W5} ELSE 0.0 END AS fillPct,
  n AS tradeCount5m, avgp AS avgPrice5m
FROM g"""


def analytics_health(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-window validity, fill, count and mean price per symbol at every bucket end."""
    return tr.analytics_health(_t(spark, root, "trades"))


SYMBOL_DASHBOARD_SQL = f"""
WITH a AS (SELECT {NEWEST} AS a),
u AS (SELECT DISTINCT upper(sym) AS sym FROM symbols),
t AS (
  SELECT sym,
    arg_max(price, (fhRecvTimeUtcNs, fhSeqNo, tradeId)) AS lastPrice,
    max(fhRecvTimeUtcNs) AS lastNs,
    count(*) FILTER (WHERE fhRecvTimeUtcNs >= a.a - {W5}) AS tradeCount,
    sum(qty) FILTER (WHERE fhRecvTimeUtcNs >= a.a - {W5}) AS q,
    sum(price * qty) FILTER (WHERE fhRecvTimeUtcNs >= a.a - {W5}) AS pq,
    min(fhRecvTimeUtcNs) FILTER (WHERE fhRecvTimeUtcNs >= a.a - {W5}) AS oldest
  FROM trades, a GROUP BY sym),
i AS (
  SELECT sym, CASE WHEN {BID_DEPTH} + {ASK_DEPTH} > 0
                   THEN ({BID_DEPTH} - {ASK_DEPTH}) / ({BID_DEPTH} + {ASK_DEPTH}) END AS imbalance
  FROM quotes QUALIFY row_number() OVER (PARTITION BY sym ORDER BY fhRecvTimeUtcNs DESC, fhSeqNo DESC, time DESC) = 1)
SELECT u.sym, t.lastPrice, ((SELECT a FROM a) - t.lastNs) / 1e6 AS ageMs,
  CASE WHEN t.q > 0 THEN t.pq / t.q END AS vwap,
  coalesce(t.tradeCount, 0) AS tradeCount,
  coalesce(t.tradeCount, 0) > 10 AS isValid,
  i.imbalance,
  CASE WHEN coalesce(t.tradeCount, 0) > 10 THEN 'green'
       WHEN coalesce(100.0 * ((SELECT a FROM a) - t.oldest) / {W5}, 0.0) > 50 THEN 'yellow'
       ELSE 'red' END AS status
FROM u LEFT JOIN t USING (sym) LEFT JOIN i USING (sym)"""


def symbol_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One dashboard row per configured symbol."""
    return db.symbol_dashboard(_t(spark, root, "trades"), _t(spark, root, "quotes"), _t(spark, root, "symbols"))


MERGE_HLOC_SQL = HLOC_SQL


def merge_hloc(spark: SparkSession, root: str) -> DataFrame:
    """Stored HLOC that the first and then the second half of the table update."""
    trades = _t(spark, root, "trades")
    split = tr.split_point(trades)
    stored = new_run_dir(spark, "hloc")
    tr.update_hloc(trades.where(F.col("fhRecvTimeUtcNs") < split), stored, 0)
    return tr.update_hloc(trades.where(F.col("fhRecvTimeUtcNs") >= split), stored, 1)


TIME_SLICE_SQL = """
WITH b AS (SELECT min(time) AS lo, max(time) AS hi FROM trades)
SELECT t.* FROM trades t, b
WHERE t.time >= b.lo
  AND t.time < make_timestamp((epoch_us(b.lo) + floor((epoch_us(b.hi) - epoch_us(b.lo)) / 2))::BIGINT) AT TIME ZONE 'UTC'"""


def time_slice(spark: SparkSession, root: str) -> DataFrame:
    """The first half of the recorded span."""
    trades = _t(spark, root, "trades")
    bounds = trades.select(F.min("time").alias("lo"), F.max("time").alias("hi"))
    lo = bounds.select("lo").scalar()
    mid = bounds.select(
        F.timestamp_micros(F.unix_micros("lo") + F.floor((F.unix_micros("hi") - F.unix_micros("lo")) / 2).cast("long"))
    ).scalar()
    return tr.time_slice(trades, lo, mid)


STAMP_STAGE_SQL = f"""
SELECT time, sym, tradeId, price, qty, buyerIsMaker, exchEventTimeMs, exchTradeTimeMs, fhRecvTimeUtcNs,
       fhParseUs, fhSendUs, fhSeqNo, ({NEWEST} + 1000000000)::BIGINT AS tpRecvTimeUtcNs, rdbApplyTimeUtcNs
FROM trades"""


def stamp_stage(spark: SparkSession, root: str) -> DataFrame:
    """Stamp the tickerplant arrival with a clock one second after the newest receipt."""
    trades = _t(spark, root, "trades")
    clock = trades.select(F.max("fhRecvTimeUtcNs") + F.lit(1_000_000_000)).scalar()
    return tr.stamp_stage(trades, "tpRecvTimeUtcNs", clock)


# -- history -------------------------------------------------------------------

USABLE = "(isValid AND bidPrice1 > 0 AND askPrice1 > 0)"

#: The latest quote of each symbol at each receive time.
QUOTES_AT = """
  SELECT *, lead(fhRecvTimeUtcNs) OVER (PARTITION BY sym ORDER BY fhRecvTimeUtcNs) AS nextNs
  FROM (SELECT * FROM quotes
        QUALIFY row_number() OVER (PARTITION BY sym, fhRecvTimeUtcNs ORDER BY fhSeqNo DESC) = 1)"""

TRADE_COSTS_SQL = f"""
WITH q AS ({QUOTES_AT}),
j AS (
  SELECT t.*, CASE WHEN {USABLE} THEN bidPrice1 END AS bid, CASE WHEN {USABLE} THEN askPrice1 END AS ask,
    t.fhRecvTimeUtcNs - q.fhRecvTimeUtcNs AS age
  FROM trades t LEFT JOIN q ON q.sym = t.sym AND q.fhRecvTimeUtcNs <= t.fhRecvTimeUtcNs
    AND (q.nextNs IS NULL OR q.nextNs > t.fhRecvTimeUtcNs))
SELECT sym, tradeId, fhRecvTimeUtcNs, fhSeqNo, price, qty,
  CASE WHEN buyerIsMaker THEN 'sell' ELSE 'buy' END AS takerSide, bid, ask, (bid + ask) / 2 AS mid, age / 1e6 AS quoteAgeMs,
  CASE WHEN buyerIsMaker THEN -1 ELSE 1 END * 10000 * (price - (bid + ask) / 2) / ((bid + ask) / 2) AS costBps
FROM j"""


def trade_costs(spark: SparkSession, root: str) -> DataFrame:
    """What the taker of every trade paid against the mid price in force."""
    return hs.trade_costs(_t(spark, root, "trades"), _t(spark, root, "quotes"))


MINUTE_BARS_SQL = f"""
WITH d AS (
  SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY sym, tradeId ORDER BY fhRecvTimeUtcNs, fhSeqNo) = 1),
b AS (
  SELECT sym, fhRecvTimeUtcNs // 60000000000 AS m,
    arg_min(price, (fhRecvTimeUtcNs, fhSeqNo, tradeId)) AS o, max(price) AS h, min(price) AS l,
    arg_max(price, (fhRecvTimeUtcNs, fhSeqNo, tradeId)) AS c, sum(qty) AS v, sum(price * qty) AS pv, count(*) AS n
  FROM d GROUP BY sym, fhRecvTimeUtcNs // 60000000000),
g AS (SELECT sym, unnest(generate_series(min(m), max(m))) AS m FROM b GROUP BY sym),
f AS (
  SELECT g.sym, g.m, o, h, l, v, pv, n, last_value(c IGNORE NULLS) OVER (PARTITION BY g.sym ORDER BY g.m) AS c
  FROM g LEFT JOIN b ON b.sym = g.sym AND b.m = g.m)
SELECT {utc_ts('m * 60000000')} AS minute, sym, coalesce(o, c) AS open, coalesce(h, c) AS high, coalesce(l, c) AS low,
  c AS close, coalesce(v, 0.0) AS volume, CASE WHEN v > 0 THEN pv / v END AS vwap, coalesce(n, 0) AS tradeCount
FROM f"""


def minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Price bars of every minute, stored by date."""
    return jr.store_by_date(hs.minute_bars(_t(spark, root, "trades")), new_run_dir(spark, "minute-bars"), "minute")


HOURLY_LIQUIDITY_SQL = f"""
WITH q AS ({QUOTES_AT}),
i AS (
  SELECT *, fhRecvTimeUtcNs AS a, coalesce(nextNs, (SELECT max(fhRecvTimeUtcNs) FROM quotes)) AS z FROM q),
h AS (SELECT *, unnest(generate_series(a // 3600000000000, (z - 1) // 3600000000000)) AS hr FROM i WHERE a < z),
s AS (
  SELECT *, least(z, (hr + 1) * 3600000000000) - greatest(a, hr * 3600000000000) AS ns, {USABLE} AS ok FROM h)
SELECT {utc_ts('hr * 3600000000')} AS hour, sym, sum(ns) / 1e6 AS coveredMs, coalesce(sum(ns) FILTER (WHERE ok), 0) / 1e6 AS validMs,
  sum(ns * 10000 * (askPrice1 - bidPrice1) / ((askPrice1 + bidPrice1) / 2)) FILTER (WHERE ok) / sum(ns) FILTER (WHERE ok) AS spreadBps,
  sum(ns * {BID_DEPTH}) FILTER (WHERE ok) / sum(ns) FILTER (WHERE ok) AS bidDepth,
  sum(ns * {ASK_DEPTH}) FILTER (WHERE ok) / sum(ns) FILTER (WHERE ok) AS askDepth
FROM s GROUP BY hr, sym"""


def hourly_liquidity(spark: SparkSession, root: str) -> DataFrame:
    """Time with a usable book, spread and depth per symbol and hour."""
    return hs.hourly_liquidity(_t(spark, root, "quotes"))


IMBALANCE_SIGNAL_SQL = f"""
WITH q AS ({QUOTES_AT}),
d AS (SELECT * FROM quotes QUALIFY row_number() OVER (PARTITION BY sym, fhRecvTimeUtcNs, fhSeqNo ORDER BY fhSeqNo) = 1),
c AS (
  SELECT sym, fhRecvTimeUtcNs + 10000000000 AS t, (bidPrice1 + askPrice1) / 2 AS mid,
    ({BID_DEPTH} - {ASK_DEPTH}) / ({BID_DEPTH} + {ASK_DEPTH}) AS imbalance
  FROM d WHERE {USABLE} AND {BID_DEPTH} + {ASK_DEPTH} > 0
    AND fhRecvTimeUtcNs + 10000000000 <= (SELECT max(fhRecvTimeUtcNs) FROM quotes)),
m AS (
  SELECT c.sym, imbalance, 10000 * ((bidPrice1 + askPrice1) / 2 - mid) / mid AS move
  FROM c JOIN q ON q.sym = c.sym AND q.fhRecvTimeUtcNs <= c.t AND (q.nextNs IS NULL OR q.nextNs > c.t)
  WHERE {USABLE})
SELECT sym, count(*) AS quotes, avg(move) AS meanMoveBps,
  CASE WHEN min(imbalance) < max(imbalance) AND min(move) < max(move) THEN corr(imbalance, move) END AS correlation
FROM m GROUP BY sym"""


def imbalance_signal(spark: SparkSession, root: str) -> DataFrame:
    """Whether book imbalance goes before a move of the price, per symbol."""
    return hs.imbalance_signal(_t(spark, root, "quotes"))


PRICE_CORRELATIONS_SQL = """
WITH d AS (
  SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY sym, tradeId ORDER BY fhRecvTimeUtcNs, fhSeqNo) = 1),
c AS (
  SELECT sym, fhRecvTimeUtcNs // 5000000000 AS b, arg_max(price, (fhRecvTimeUtcNs, fhSeqNo, tradeId)) AS c
  FROM d GROUP BY sym, fhRecvTimeUtcNs // 5000000000),
r AS (SELECT c.sym, c.b, c.c / p.c - 1 AS r FROM c JOIN c p ON p.sym = c.sym AND p.b = c.b - 1 WHERE p.c > 0)
SELECT x.sym AS symA, y.sym AS symB, count(*) AS intervals,
  CASE WHEN count(DISTINCT x.r) > 1 AND count(DISTINCT y.r) > 1 THEN corr(x.r, y.r) END AS correlation
FROM r x JOIN r y ON x.b = y.b AND x.sym < y.sym GROUP BY x.sym, y.sym"""


def price_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How closely the prices of every two symbols move together."""
    return hs.price_correlations(_t(spark, root, "trades"))


FEED_INCIDENTS_SQL = """
WITH r AS (SELECT DISTINCT handler, time, startTimeUtc FROM feed_health),
p AS (
  SELECT *, lag(time) OVER (PARTITION BY handler ORDER BY time) AS t0,
    lag(startTimeUtc) OVER (PARTITION BY handler ORDER BY time) AS s0 FROM r),
q AS (
  SELECT sym, fhRecvTimeUtcNs AS ns, fhSeqNo AS seq, isValid,
    lag(isValid) OVER (PARTITION BY sym ORDER BY fhRecvTimeUtcNs, fhSeqNo, isValid) AS v0 FROM quotes),
c AS (
  SELECT *, lead(ns) OVER (PARTITION BY sym ORDER BY ns, seq, isValid) AS n1 FROM q WHERE v0 IS NULL OR v0 != isValid),
i AS (
  SELECT 'restart' AS kind, handler AS subject, t0 AS a, time AS z FROM p WHERE s0 != startTimeUtc
  UNION ALL SELECT 'silent', handler, t0, time FROM p WHERE epoch_us(time) - epoch_us(t0) > 15000000
  UNION ALL SELECT 'silent', handler, max(time), NULL FROM r GROUP BY handler
    HAVING (SELECT max(epoch_us(time)) FROM r) - max(epoch_us(time)) > 15000000
  UNION ALL SELECT 'invalid_book', sym, %s, %s FROM c WHERE NOT isValid)
SELECT kind, subject, a AS startTime, z AS endTime, (epoch_us(z) - epoch_us(a)) / 1000.0 AS durationMs FROM i""" % (
    utc_ts("ns // 1000"),
    utc_ts("n1 // 1000"),
)


def feed_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Restarts, silent handlers and invalid books on one time line."""
    return hs.feed_incidents(_t(spark, root, "feed_health"), _t(spark, root, "quotes"))


FLOW_ALERTS_SQL = f"""
WITH c AS (SELECT sym, fhRecvTimeUtcNs // 5000000000 AS b, count(*) AS n FROM trades GROUP BY sym, fhRecvTimeUtcNs // 5000000000),
f AS (SELECT sym, min(b) AS b0 FROM c GROUP BY sym),
g AS (SELECT sym, b0, unnest(generate_series(b0, (SELECT max(b) FROM c))) AS b FROM f),
w AS (
  SELECT g.sym, g.b, least(180, g.b - 11 - b0) AS known,
    sum(coalesce(n, 0)) OVER (PARTITION BY g.sym ORDER BY g.b ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)::BIGINT AS recent,
    coalesce(sum(coalesce(n, 0)) OVER (PARTITION BY g.sym ORDER BY g.b ROWS BETWEEN 191 PRECEDING AND 12 PRECEDING), 0)::BIGINT AS past
  FROM g LEFT JOIN c ON c.sym = g.sym AND c.b = g.b)
SELECT {utc_ts('b * 5000000')} AS bucket, sym, recent AS recentTrades, 12 * past / known::DOUBLE AS usualTrades,
  CASE WHEN 2 * recent * known < 12 * past THEN 'low' WHEN recent * known > 24 * past THEN 'high' ELSE 'normal' END AS status
FROM w WHERE known >= 12 AND (recent > 0 OR past > 0)"""


def flow_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Symbols that trade less or more than usual, at the end of every bucket."""
    return hs.flow_alerts(_t(spark, root, "trades"))


BUILD_HISTORY_SQL = " UNION ALL ".join(
    f"""
SELECT a.date, '{table}' AS source, a.sym, records, n - records AS repeatsRemoved, firstRecvNs, lastRecvNs
FROM (SELECT (time AT TIME ZONE 'UTC')::DATE AS date, sym, count(*) AS records, min(fhRecvTimeUtcNs) AS firstRecvNs,
        max(fhRecvTimeUtcNs) AS lastRecvNs FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1, 2) a
JOIN (SELECT (time AT TIME ZONE 'UTC')::DATE AS date, sym, count(*) AS n FROM {table} GROUP BY 1, 2) b ON a.date = b.date AND a.sym = b.sym"""
    for table in ("trades", "quotes")
)


def build_history(spark: SparkSession, root: str) -> DataFrame:
    """Trades and quotes stored by day, each record once, and what every day holds."""
    store = new_run_dir(spark, "history")
    journals = {table: _t(spark, root, table) for table in ("trades", "quotes")}
    for table, rows in journals.items():
        hp.add_to_history(rows, store, table, first=True)
    return hp.inventory(journals, store)


# -- capture, journals and replay ----------------------------------------------


HEARTBEAT_CLOCK_SQL = """
SELECT DISTINCT handler, startTimeUtc, session, "offset", fhRecvTimeUtcNs AS tickNs FROM frames WHERE kind = 'depth'"""


def quote_heartbeat_clock(spark: SparkSession, root: str) -> DataFrame:
    """The moments at which depth capture looks for quiet books."""
    return cap.heartbeat_clock(_t(spark, root, "frames"))


def capture_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades captured from raw frames into a dated journal, rejects kept aside."""
    run = new_run_dir(spark, "capture-trades")
    return cap.capture_trades(_t(spark, root, "frames"), f"{run}/journal", f"{run}/rejects")


def capture_depth(spark: SparkSession, root: str) -> DataFrame:
    """Quotes published by rebuilding configured symbols' books from raw frames, journalled by date."""
    run = new_run_dir(spark, "capture-depth")
    return cap.capture_depth(cap.depth_publications(_t(spark, root, "frames"), _t(spark, root, "symbols")), f"{run}/journal")


def depth_to_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Latest imbalance per configured symbol from books rebuilt from raw frames."""
    quotes = cap.depth_quotes(cap.depth_publications(_t(spark, root, "frames"), _t(spark, root, "symbols")))
    return qt.latest_imbalance(quotes, _t(spark, root, "symbols"))


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Health rows per handler run every five seconds, journalled by date."""
    run = new_run_dir(spark, "feed-health")
    health = cap.feed_health(_t(spark, root, "frames"), _t(spark, root, "symbols"))
    jr.write_journal(health, f"{run}/journal", "feed_health")
    return jr.read_journal(spark, f"{run}/journal", "feed_health").drop("date")


def route_feed(spark: SparkSession, root: str) -> DataFrame:
    """One mixed feed routed into the trades, quotes and health journals and views."""
    run = new_run_dir(spark, "route-feed")
    return cap.route_feed(_t(spark, root, "frames"), _t(spark, root, "symbols"), f"{run}/journal", f"{run}/rejects")


def frames_to_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Frames to stored trades (rejects kept, journalled by date), then the trailing VWAP."""
    run = new_run_dir(spark, "frames-to-vwap")
    trades = cap.capture_trades(_t(spark, root, "frames"), f"{run}/journal", f"{run}/rejects")
    return tr.vwap_all(trades)


def write_journal(spark: SparkSession, root: str) -> DataFrame:
    """Trades and quotes journalled by date; the trades journal read back."""
    run = new_run_dir(spark, "journal")
    jr.write_journal(_t(spark, root, "trades"), run, "trades")
    jr.write_journal(_t(spark, root, "quotes"), run, "quotes")
    return jr.read_journal(spark, run, "trades")


#: Rows with the newest UTC date of their table.
NEWEST_DAY = "(SELECT *, max((time AT TIME ZONE 'UTC')::DATE) OVER () AS day FROM {})"

REPLAY_JOURNAL_SQL = f"""
WITH r AS (SELECT *, max(fhRecvTimeUtcNs) OVER () - {W5} AS since
  FROM {NEWEST_DAY.format('trades')} WHERE (time AT TIME ZONE 'UTC')::DATE = day)
SELECT sym, sum(price * qty) FILTER (WHERE fhRecvTimeUtcNs >= since) / nullif(sum(qty) FILTER (WHERE fhRecvTimeUtcNs >= since), 0) AS vwap,
  coalesce(sum(qty) FILTER (WHERE fhRecvTimeUtcNs >= since), 0.0) AS totalQty,
  count(*) FILTER (WHERE fhRecvTimeUtcNs >= since) AS tradeCount,
  count(*) FILTER (WHERE fhRecvTimeUtcNs >= since) > 10 AS isValid, (SELECT count(*) FROM r) AS replayedRows
FROM r GROUP BY sym"""


def replay_journal(spark: SparkSession, root: str) -> DataFrame:
    """Journal the trades table, then replay its newest date through the trailing VWAP."""
    run = new_run_dir(spark, "replay")
    jr.write_journal(_t(spark, root, "trades"), run, "trades")
    dates = rp.journal_dates(spark, run, "trades")[-1:]
    return rp.run_timed(rp.replay_vwap(spark, run, dates), f"{run}/report")


REPLAY_QUOTES_IMBALANCE_SQL = f"""
WITH r AS (SELECT * FROM {NEWEST_DAY.format('quotes')} WHERE (time AT TIME ZONE 'UTC')::DATE = day),
l AS (SELECT *, {BID_DEPTH} AS b, {ASK_DEPTH} AS a FROM r
  QUALIFY row_number() OVER (PARTITION BY sym ORDER BY fhRecvTimeUtcNs DESC, fhSeqNo DESC, time DESC) = 1)
SELECT sym, b AS bidDepth, a AS askDepth, CASE WHEN b + a > 0 THEN (b - a) / (b + a) END AS imbalance, time,
  (SELECT count(*) FROM r) AS replayedRows
FROM l"""


def replay_quotes_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Journal the quotes table, then replay its newest date through the imbalance analytics."""
    run = new_run_dir(spark, "replay-quotes")
    jr.write_journal(_t(spark, root, "quotes"), run, "quotes")
    dates = rp.journal_dates(spark, run, "quotes")[-1:]
    return rp.run_timed(rp.replay_imbalance(spark, run, dates), f"{run}/report")


# -- streaming -------------------------------------------------------------------


def stream_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Trailing VWAP kept per symbol on the trades stream, final state."""
    return sm.stream_vwap(spark, _t(spark, root, "trades"))


def warm_start_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Trailing VWAP seeded from stored trades, then continued on the live stream."""
    return sm.warm_start_vwap(spark, _t(spark, root, "trades"))


def stream_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Latest imbalance per symbol kept on the quotes stream."""
    return sm.stream_imbalance(spark, _t(spark, root, "quotes"))


def stream_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Throughput per closed bucket and symbol from the trades stream."""
    return sm.stream_throughput(spark, _t(spark, root, "trades"))


def stream_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Latency percentiles per closed bucket and symbol from the trades stream."""
    return sm.stream_telemetry(spark, _t(spark, root, "trades"))


def stream_dedup_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades stream without copies seen within a minute."""
    return sm.stream_dedup_trades(spark, _t(spark, root, "trades"))


def stream_trade_audit(spark: SparkSession, root: str) -> DataFrame:
    """Trade-id labels computed on the trades stream."""
    return sm.stream_trade_audit(spark, _t(spark, root, "trades"))


def stream_rebuild_books(spark: SparkSession, root: str) -> DataFrame:
    """Book states rebuilt on a stream of raw frames."""
    return sm.stream_rebuild_books(spark, _t(spark, root, "frames"))


def stream_capture_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades captured live from raw frames, across a stop and a restart."""
    return sm.stream_capture_trades(spark, _t(spark, root, "frames"))


def stream_capture_depth(spark: SparkSession, root: str) -> DataFrame:
    """Quotes captured live from raw depth and snapshot frames, across a stop and a restart."""
    return sm.stream_capture_depth(spark, _t(spark, root, "frames"), _t(spark, root, "symbols"))


def subscribe_table(spark: SparkSession, root: str) -> DataFrame:
    """Every trades journal row delivered once to a consumer that stops and restarts."""
    return sm.subscribe_table(spark, _t(spark, root, "trades"))


def reset_on_reconnect(spark: SparkSession, root: str) -> DataFrame:
    """How each new connection restarted a symbol's book."""
    return bk.reset_on_reconnect(bk.rebuild_books(_t(spark, root, "deltas"), _t(spark, root, "snapshots")))
