"""Building blocks for reference SQL in the DuckDB dialect.

The jobs' reference statements (the ``*_SQL`` constants in
``tickyard.jobs``) are composed from these pieces: timestamps from epoch
microseconds, epoch-aligned bucket floors, the rank-percentile rule on a
sorted list, and the level sums of a five-level quote.
"""

from __future__ import annotations

W5 = 300_000_000_000  # five minutes in ns


def utc_ts(us: str) -> str:
    """A UTC timestamp from epoch microseconds."""
    return f"(make_timestamp(({us})::BIGINT) AT TIME ZONE 'UTC')"


def rank_pct(xs: str, p: float) -> str:
    """Rank percentile of an ascending list: index floor(p * (n - 1) + 0.5)."""
    n = f"len({xs})"
    idx = f"least(greatest(floor({p}::DOUBLE * ({n} - 1) + 0.5), 0), {n} - 1)::BIGINT"
    return f"(CASE WHEN coalesce({n}, 0) > 0 THEN ({xs})[{idx} + 1]::DOUBLE END)"


def sorted_values(x: str) -> str:
    return f"coalesce(list_sort(list({x}) FILTER (WHERE ({x}) IS NOT NULL)), [])"


def bucket_floor(us_expr: str, width_us: int) -> str:
    return f"(floor(({us_expr}) / {width_us})::BIGINT * {width_us})"


BID_DEPTH = "(bidQty1 + bidQty2 + bidQty3 + bidQty4 + bidQty5)"


ASK_DEPTH = "(askQty1 + askQty2 + askQty3 + askQty4 + askQty5)"


def vwap_select(extra_from: str, as_of: str) -> str:
    w = f"fhRecvTimeUtcNs >= {as_of} - {W5}"
    return f"""
SELECT sym,
  CASE WHEN sum(qty) FILTER (WHERE {w}) > 0
       THEN sum(price * qty) FILTER (WHERE {w}) / sum(qty) FILTER (WHERE {w}) END AS vwap,
  coalesce(sum(qty) FILTER (WHERE {w}), 0.0) AS totalQty,
  count(*) FILTER (WHERE {w}) AS tradeCount,
  count(*) FILTER (WHERE {w}) > 10 AS isValid
FROM {extra_from}
WHERE fhRecvTimeUtcNs <= {as_of}
GROUP BY sym"""


NEWEST = "(SELECT max(fhRecvTimeUtcNs) FROM trades)"


def bucketed_latency(metrics: dict[str, str], max_type: dict[str, str]) -> str:
    aggs, cols = [], []
    for name, expr in metrics.items():
        aggs.append(f"{sorted_values(expr)} AS {name}_xs, max({expr}) AS {name}_max")
        cols.append(
            f"{rank_pct(name + '_xs', 0.5)} AS {name}_p50, {rank_pct(name + '_xs', 0.95)} AS {name}_p95, "
            f"{name}_max::{max_type[name]} AS {name}_max"
        )
    return f"""
WITH g AS (
  SELECT {bucket_floor('epoch_us(time)', 5_000_000)} AS b, sym, {', '.join(aggs)}, count(*) AS cnt
  FROM trades GROUP BY ALL)
SELECT {utc_ts('b')} AS bucket, sym, {', '.join(cols)}, cnt FROM g"""


HOPS = {
    "fhToTpMs": "(tpRecvTimeUtcNs - fhRecvTimeUtcNs) / 1e6",
    "tpToRdbMs": "(rdbApplyTimeUtcNs - tpRecvTimeUtcNs) / 1e6",
    "e2eMs": "(rdbApplyTimeUtcNs - fhRecvTimeUtcNs) / 1e6",
}


def side_profile(side: str) -> str:
    d = f"({side}Qty1 + {side}Qty2 + {side}Qty3 + {side}Qty4 + {side}Qty5)"
    n = " + ".join(f"{side}Price{i} * {side}Qty{i}" for i in range(1, 6))
    return f"{d} AS {side}Depth, CASE WHEN {d} > 0 THEN ({n}) / {d} END AS {side}WavgPrice"


def sides_union() -> str:
    parts = []
    for side in ("bid", "ask"):
        cols = ", ".join(
            [f"{side}Price{i} AS price{i}" for i in range(1, 6)] + [f"{side}Qty{i} AS qty{i}" for i in range(1, 6)]
        )
        parts.append(f"SELECT sym, fhRecvTimeUtcNs, fhSeqNo, '{side}' AS side, {cols} FROM quotes")
    return " UNION ALL ".join(parts)


def cumulative_qty(i: int) -> str:
    return "(" + " + ".join(f"qty{j}" for j in range(1, i + 1)) + ")"


def level_fill(i: int) -> str:
    prev = "0.0" if i == 1 else f"least(size, {cumulative_qty(i - 1)})"
    return f"(least(size, {cumulative_qty(i)}) - {prev})"


def flat_levels(side: str, col: str) -> str:
    out = []
    for field, name in (("price", "Price"), ("qty", "Qty")):
        for i in range(1, 6):
            out.append(f"coalesce({col}[{i}].{field}, 0.0) AS {side}{name}{i}")
    return ", ".join(out)


AUDIT_DIFFS = """
SELECT sym, tradeId, fhRecvTimeUtcNs, fhSeqNo,
  tradeId - lag(tradeId) OVER (PARTITION BY sym ORDER BY fhRecvTimeUtcNs, fhSeqNo, tradeId) AS d
FROM trades"""


NEWEST_REPORTS = """
SELECT * FROM feed_health f
WHERE time = (SELECT max(time) FROM feed_health g WHERE g.handler = f.handler)"""
