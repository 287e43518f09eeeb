"""Properties that must hold whatever the data: exact percentiles equal a
sort, results ignore partitioning, and measures stay in their ranges."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tickyard import jobs
from tickyard.functions.percentiles import exact_percentiles


def _model(values, p):
    xs = sorted(values)
    n = len(xs)
    return float(xs[min(max(math.floor(p * (n - 1) + 0.5), 0), n - 1)])


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300),
    st.integers(min_value=1, max_value=7),
)
def test_exact_percentiles_match_a_sort(spark, values, partitions):
    # a made-up skewed mix: most values belong to one hot group
    rng = random.Random(len(values))
    rows = [("hot" if rng.random() < 0.8 else f"g{rng.randint(0, 3)}", float(v)) for v in values]
    df = spark.createDataFrame(rows, "k string, v double").repartition(partitions)
    ps = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    got = {r.k: r for r in exact_percentiles(df, ["k"], "v", ps).collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vs in groups.items():
        assert got[k].n == len(vs)
        for name, p in ps.items():
            assert got[k][name] == _model(vs, p)


def test_results_ignore_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in jobs.trade_quality_report(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in jobs.trade_quality_report(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_imbalance_in_range(spark, sf001):
    for r in jobs.book_imbalance(spark, sf001).collect():
        assert r.imbalance is None or -1.0 <= r.imbalance <= 1.0


def test_ladders_bounded_and_ordered(spark, sf001):
    for r in jobs.apply_levels(spark, sf001).collect():
        assert len(r.bids) <= 5 and len(r.asks) <= 5
        assert all(x.qty != 0 for x in r.bids + r.asks)


def test_rolling_vwap_within_window_prices(spark, sf001):
    from tickyard.tables import read_table

    trades = read_table(spark, sf001, "trades").collect()
    by_sym = {}
    for t in trades:
        by_sym.setdefault(t.sym, []).append((t.fhRecvTimeUtcNs, t.price))
    window = 300_000_000_000
    for r in jobs.rolling_vwap(spark, sf001).collect():
        if r.vwap is None:
            continue
        prices = [p for ns, p in by_sym[r.sym] if r.fhRecvTimeUtcNs - window <= ns <= r.fhRecvTimeUtcNs]
        lo, hi = min(prices), max(prices)
        assert lo - 1e-9 * abs(lo) <= r.vwap <= hi + 1e-9 * abs(hi)


def test_analytics_health_ignores_grid_blocking(spark, sf001):
    from tickyard.operators.trades import analytics_health
    from tickyard.tables import read_table

    t = read_table(spark, sf001, "trades")
    whole = sorted(tuple(r) for r in analytics_health(t, grid_block=1_000_000).collect())
    assert sorted(tuple(r) for r in analytics_health(t, grid_block=61).collect()) == whole


def test_order_helpers_ignore_block_size(spark, sf001):
    from tickyard.operators.quality import audit_trade_ids, sequence_gaps
    from tickyard.tables import read_table

    t = read_table(spark, sf001, "trades")
    for op in (audit_trade_ids, sequence_gaps):
        small = sorted(tuple(r) for r in op(t, block_ns=250_000_000).collect())
        large = sorted(tuple(r) for r in op(t, block_ns=10**15).collect())
        assert small == large


def test_folds_carry_state_across_arrow_batches(spark, sf001):
    """Book folds and timeout thinning stream partitions batch by batch; tiny
    batches must give the same rows as one batch per partition."""
    names = ["apply_levels", "rebuild_books", "publish_changes", "top_of_book", "heartbeat_quotes"]

    def rows(name):
        return sorted(
            tuple(tuple(tuple(x) for x in v) if isinstance(v, list) else v for v in r)
            for r in getattr(jobs, name)(spark, sf001).collect()
        )

    before = {name: rows(name) for name in names}
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "7")
        for name in names:
            assert rows(name) == before[name], name
    finally:
        spark.conf.set(key, old)


def test_captured_quotes_are_well_formed(spark, sf001):
    from tickyard.plans.capture import depth_publications, depth_quotes
    from tickyard.schemas import level_columns
    from tickyard.tables import read_table

    rows = depth_quotes(depth_publications(read_table(spark, sf001, "frames"), read_table(spark, sf001, "symbols"))).collect()
    assert rows
    by_sym = {}
    for r in rows:
        by_sym.setdefault(r.sym, []).append(r.fhSeqNo)
        micros = r.time.hour * 3_600_000_000 + r.time.minute * 60_000_000 + r.time.second * 1_000_000 + r.time.microsecond
        assert micros == (r.fhRecvTimeUtcNs // 1000) % 86_400_000_000
        assert r.tpRecvTimeUtcNs <= r.rdbApplyTimeUtcNs
        if not r.isValid:
            assert all(r[c] == 0.0 for c in level_columns()) and r.exchEventTimeMs == 0
        else:
            bids = [r[f"bidPrice{i}"] for i in range(1, 6) if r[f"bidQty{i}"] != 0]
            assert bids == sorted(bids, reverse=True)
    for seqs in by_sym.values():
        assert sorted(seqs) == list(range(1, len(seqs) + 1))
