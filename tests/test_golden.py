"""Hand-worked cases for the exact rules of each operator.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickyard.functions.percentiles import collect_sorted, exact_percentiles, sorted_percentile
from tickyard.operators import books as bk
from tickyard.operators import quality as ql
from tickyard.operators import quotes as qt
from tickyard.operators import telemetry as tm
from tickyard.operators import trades as tr
from tickyard.schemas import DELTAS, QUOTES, SNAPSHOTS, TRADES, level_columns

T0 = 1_772_409_600_000_000_000  # an epoch in ns, 2026-03-02 00:00 UTC
SEC = 1_000_000_000


def trade(sym, ns, price, qty, trade_id=1, seq=1, parse=10, send=5):
    return (
        dt.datetime.fromtimestamp(ns // 1000 / 1e6, dt.timezone.utc), sym, trade_id, float(price), float(qty), False,
        ns // 1_000_000, ns // 1_000_000, ns, parse, send, seq, ns + 1000, ns + 2000,
    )


def trades_df(spark, rows):
    return spark.createDataFrame(rows, TRADES)


def test_vwap_window_edges(spark):
    as_of = T0 + 300 * SEC
    df = trades_df(
        spark,
        [trade("AAA", T0 - 1_000_000, 50, 9), trade("AAA", T0, 100, 1, 2), trade("AAA", T0 + 100 * SEC, 102, 3, 3)],
    )
    r = tr.vwap_symbol(df, "AAA", minutes=5, as_of=as_of).collect()[0]
    assert (r.vwap, r.totalQty, r.tradeCount, r.isValid) == (101.5, 4.0, 2, False)
    r = tr.vwap_all(df, as_of=as_of).collect()[0]
    assert (r.vwap, r.totalQty, r.tradeCount, r.isValid) == (101.5, 4.0, 2, False)


def test_vwap_validity_and_empty(spark):
    ten = [trade("AAA", T0 + i, 10, 1, i) for i in range(10)]
    eleven = ten + [trade("AAA", T0 + 10, 10, 1, 10)]
    assert tr.vwap_symbol(trades_df(spark, ten), "AAA").collect()[0].isValid is False
    assert tr.vwap_symbol(trades_df(spark, eleven), "AAA").collect()[0].isValid is True
    r = tr.vwap_symbol(trades_df(spark, ten), "ZZZ").collect()[0]
    assert (r.sym, r.vwap, r.totalQty, r.tradeCount, r.isValid) == ("ZZZ", None, 0.0, 0, False)
    zero = [trade("AAA", T0 + i, 10, 0, i) for i in range(11)]
    r = tr.vwap_symbol(trades_df(spark, zero), "AAA").collect()[0]
    assert (r.vwap, r.totalQty, r.tradeCount, r.isValid) == (None, 0.0, 11, True)


def test_vwap_all_keeps_symbols_with_empty_window(spark):
    df = trades_df(spark, [trade("OLD", T0, 10, 1), trade("NEW", T0 + 3600 * SEC, 20, 1)])
    got = {r.sym: (r.vwap, r.totalQty, r.tradeCount, r.isValid) for r in tr.vwap_all(df).collect()}
    assert got == {"OLD": (None, 0.0, 0, False), "NEW": (20.0, 1.0, 1, False)}


def test_short_window_does_not_change_a_later_long_one(spark):
    df = trades_df(spark, [trade("AAA", T0 + i * 30 * SEC, 10 + i, 1, i) for i in range(12)])
    long_before = tr.vwap_all(df, window_ns=10 * 60 * SEC).collect()
    tr.vwap_all(df, window_ns=60 * SEC).collect()
    assert tr.vwap_all(df, window_ns=10 * 60 * SEC).collect() == long_before


def quote_row(sym, ns, bids, asks, valid=True, seq=1):
    values = []
    for side in (bids, asks):
        padded = list(side) + [(0.0, 0.0)] * (5 - len(side))
        values += [float(p) for p, _ in padded] + [float(q) for _, q in padded]
    return (
        dt.datetime.fromtimestamp(ns // 1000 / 1e6, dt.timezone.utc), sym, *values, valid,
        ns // 1_000_000 if valid else 0, ns, seq, None, None,
    )


def test_book_imbalance_and_markers(spark):
    bids = [(100 - i, i + 1) for i in range(5)]
    asks = [(101 + i, 1) for i in range(5)]
    q = spark.createDataFrame(
        [quote_row("AAA", T0, bids, asks, seq=1), quote_row("AAA", T0 + SEC, [], [], valid=False, seq=2)], QUOTES
    )
    rows = sorted(qt.book_imbalance(q).collect(), key=lambda r: r.fhSeqNo)
    assert (rows[0].bidDepth, rows[0].askDepth, rows[0].imbalance) == (15.0, 5.0, 0.5)
    assert (rows[1].bidDepth, rows[1].askDepth, rows[1].imbalance) == (0.0, 0.0, None)
    sym = spark.createDataFrame([("aaa",), ("bbb",)], "sym string")
    latest = {r.sym: r for r in qt.latest_imbalance(q, sym).collect()}
    assert (latest["AAA"].bidDepth, latest["AAA"].askDepth, latest["AAA"].imbalance) == (0.0, 0.0, None)
    assert latest["AAA"].time == rows[1].time
    assert (latest["BBB"].bidDepth, latest["BBB"].imbalance, latest["BBB"].time) == (None, None, None)


@pytest.mark.parametrize(
    "n,p50,p95", [(2, 2.0, 2.0), (4, 3.0, 4.0), (12, 7.0, 11.0), (20, 11.0, 19.0)]
)
def test_rank_percentiles(spark, n, p50, p95):
    df = spark.createDataFrame([("A", float(v)) for v in range(1, n + 1)] + [("A", None)], "k string, v double")
    r = exact_percentiles(df, ["k"], "v", {"p50": 0.5, "p95": 0.95}).collect()[0]
    assert (r.n, r.p50, r.p95) == (n, p50, p95)
    s = df.groupBy("k").agg(collect_sorted(F.col("v")).alias("xs")).select(
        sorted_percentile(F.col("xs"), 0.5).alias("p50"), sorted_percentile(F.col("xs"), 0.95).alias("p95")
    ).collect()[0]
    assert (s.p50, s.p95) == (p50, p95)


def test_bucket_edges(spark):
    rows = [trade("AAA", T0, 1, 1, 1), trade("AAA", T0 + 4_999_999_000, 1, 1, 2), trade("AAA", T0 + 5 * SEC, 1, 1, 3)]
    got = sorted((r.bucket, r.cnt) for r in tm.handler_latency(trades_df(spark, rows)).collect())
    assert [c for _, c in got] == [2, 1]
    assert (got[1][0] - got[0][0]).total_seconds() == 5


def test_audit_labels(spark):
    ids = [10, 11, 11, 15, 13, 14]
    rows = [trade("AAA", T0 + i * SEC, 1, 1, tid, seq=i + 1) for i, tid in enumerate(ids)]
    out = sorted(ql.audit_trade_ids(trades_df(spark, rows), block_ns=2 * SEC).collect(), key=lambda r: r.fhSeqNo)
    assert [(r.status, r.missed) for r in out] == [
        ("first", 0), ("ok", 0), ("duplicate", 0), ("gap", 3), ("out_of_order", 0), ("ok", 0),
    ]


def frame(kind, offset, payload, sym=None, session=1):
    return (
        "trade_fh", dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), session, offset, kind, sym, payload,
        T0 + offset, 10, 5, "connected",
    )


def levels(*pairs):
    return [(float(p), float(q)) for p, q in pairs]


def test_ladder_forgets(spark):
    snap = spark.createDataFrame(
        [("AAA", 1, 1, T0, 10, levels((100, 1), (99, 1), (98, 1), (97, 1), (96, 1)), levels((101, 1)), True, "")],
        SNAPSHOTS,
    )
    updates = [levels((101, 1)), levels((101, 0)), levels((90, 1)), levels((80, 1))]
    deltas = spark.createDataFrame(
        [("AAA", 1, 2 + i, T0 + i, 11 + i, 11 + i, 0, u, []) for i, u in enumerate(updates)], DELTAS
    )
    out = sorted(bk.apply_levels(deltas, snap).collect(), key=lambda r: r.offset)
    prices = [[x.price for x in r.bids] for r in out]
    assert prices == [
        [101, 100, 99, 98, 97],
        [100, 99, 98, 97],
        [100, 99, 98, 97, 90],
        [100, 99, 98, 97, 90],
    ]


def test_depth_measures(spark):
    asks = [(100, 2), (101, 3), (102, 5)]
    q = spark.createDataFrame([quote_row("AAA", T0, [], asks)], QUOTES)
    p = qt.depth_profile(q).collect()[0]
    assert p.askDepth == 10.0 and p.askWavgPrice == pytest.approx(101.3)
    lv = {(r.side, r.size): r.levels for r in qt.levels_consumed(q, 6).collect()}
    assert lv[("ask", 6.0)] == 2 and lv[("bid", 6.0)] == 0
    assert qt.levels_consumed(q, 20).where("side = 'ask'").collect()[0].levels == 3
    sw = {r.size: r for r in qt.sweep_price(q, [6, 20]).where("side = 'ask'").collect()}
    assert sw[6.0].avgPrice == pytest.approx(605 / 6) and sw[6.0].filledQty == 6.0
    assert sw[20.0].avgPrice == pytest.approx(101.3) and sw[20.0].filledQty == 10.0


def test_book_state_machine_trace(spark):
    ms = 1_000_000
    lv = levels((10, 1))
    d = [
        # (offset, time ms, U, u, bids)
        (1, 0, 95, 99, []),
        (3, 10, 100, 102, lv),
        (4, 20, 103, 103, []),
        (5, 70, 104, 104, []),
        (6, 80, 105, 105, levels((9, 1))),
        (7, 90, 108, 109, []),
        (9, 200, 110, 112, []),
        (11, 210, 110, 112, []),
        (12, 220, 113, 113, []),
        (14, 230, 114, 114, []),
    ]
    deltas = spark.createDataFrame(
        [("AAA", 1, o, T0 + t * ms, u0, u1, 1, b, []) for o, t, u0, u1, b in d], DELTAS
    )
    snaps = spark.createDataFrame(
        [
            ("AAA", 1, 2, T0, 100, [], [], True, ""),
            ("AAA", 1, 10, T0 + 200 * ms, 111, [], [], True, ""),
            ("AAA", 1, 13, T0 + 220 * ms, 0, [], [], False, "API error: -1"),
        ],
        SNAPSHOTS,
    )
    out = {r.offset: (r.state, r.publish) for r in bk.rebuild_books(deltas, snaps).collect()}
    assert out == {
        1: ("INIT", None),
        2: ("SYNCING", None),
        3: ("VALID", "quote"),
        4: ("VALID", None),
        5: ("VALID", "quote"),
        6: ("VALID", "quote"),
        7: ("INIT", "marker"),
        9: ("INIT", None),
        10: ("VALID", None),
        11: ("INIT", "marker"),
        12: ("INIT", None),
        13: ("INVALID", None),
        14: ("INIT", None),
    }


def test_waiting_deltas_are_all_kept(spark):
    """The snapshot bridges the first of many waiting deltas; none may be lost."""
    deltas = spark.createDataFrame(
        [("AAA", 1, n, T0 + n, 100 + n, 100 + n, 1, levels((10, n)), []) for n in range(1, 1502)], DELTAS
    )
    snaps = spark.createDataFrame([("AAA", 1, 5000, T0 + 5000, 100, [], [], True, "")], SNAPSHOTS)
    last = bk.rebuild_books(deltas, snaps).where("kind = 'snapshot'").first()
    assert (last.state, last.publish, last.bids[0].qty) == ("VALID", None, 1501.0)


def test_gap_in_waiting_deltas_invalidates_without_a_marker(spark):
    deltas = spark.createDataFrame(
        [("AAA", 1, o, T0 + o, u, u, 1, levels((10, 1)), []) for o, u in ((1, 101), (2, 105), (4, 106), (5, 107))], DELTAS
    )
    snaps = spark.createDataFrame([("AAA", 1, 3, T0 + 3, 100, [], [], True, "")], SNAPSHOTS)
    books = bk.rebuild_books(deltas, snaps)
    assert [(r.state, r.publish) for r in books.orderBy("offset").collect()] == [
        ("INIT", None), ("INIT", None), ("INVALID", None), ("INIT", None), ("INIT", None),
    ]
    assert bk.invalid_markers(books).count() == 0


def test_rolling_vwap_keeps_a_tiny_trade_after_a_huge_one(spark):
    late = 20 * 60 * SEC
    rows = spark.createDataFrame(
        [("AAA", T0, 1, 1, 48.0, 1e16), ("AAA", T0 + late, 2, 2, 50.0, 1e-3)],
        "sym string, fhRecvTimeUtcNs long, fhSeqNo long, tradeId long, price double, qty double",
    )
    last = tr.rolling_vwap(rows).where("tradeId = 2").first()
    assert abs(last.vwap - 50.0) < 1e-9 and last.totalQty == 1e-3 and last.tradeCount == 1


def test_publish_changes_rules(spark):
    ms = 1_000_000
    a = [(10, 1)]
    b = [(11, 1)]
    rows = [
        quote_row("AAA", T0, a, a, seq=1),  # first: publish
        quote_row("AAA", T0 + 10 * ms, a, a, seq=2),  # unchanged: suppress
        quote_row("AAA", T0 + 60 * ms, a, a, seq=3),  # 60 ms since publication: publish
        quote_row("AAA", T0 + 70 * ms, b, a, seq=4),  # changed: publish
        quote_row("AAA", T0 + 80 * ms, [], [], valid=False, seq=5),  # validity changed: publish
        quote_row("AAA", T0 + 200 * ms, [], [], valid=False, seq=6),  # invalid: suppress
        quote_row("AAA", T0 + 210 * ms, b, a, seq=7),  # validity changed: publish
        quote_row("AAA", T0 + 210 * ms, b, a, seq=7),  # exact repeat counts once
    ]
    q = spark.createDataFrame(rows, QUOTES)
    got = sorted(r.fhSeqNo for r in qt.publish_changes(q).collect())
    assert got == [1, 3, 4, 5, 7]
    assert sorted(r.fhSeqNo for r in qt.publish_changes(q, timeout_ns=None).collect()) == [1, 4, 5, 7]


def test_heartbeats_follow_the_clock(spark):
    ms = 1_000_000
    a = [(10, 1)]
    q = spark.createDataFrame(
        [quote_row("AAA", T0, a, a, seq=1), quote_row("BBB", T0 + 30 * ms, a, a, seq=1),
         quote_row("BBB", T0 + 60 * ms, a, a, seq=2), quote_row("BBB", T0 + 100 * ms, a, a, seq=3),
         quote_row("BBB", T0 + 170 * ms, [], [], valid=False, seq=4)],
        QUOTES,
    )
    got = sorted((r.sym, (r.fhRecvTimeUtcNs - T0) // ms) for r in qt.heartbeat_quotes(q).collect())
    # AAA: clock 60 (>= 0 + 50), then 170 (>= 60 + 50); BBB: quiet from 100, clock 170 is invalid
    assert got == [("AAA", 60), ("AAA", 170)]
    assert set(level_columns()) <= set(qt.heartbeat_quotes(q).columns)


def test_delta_chain_report(spark):
    ids = [(100, 102), (103, 103), (103, 103), (107, 109), (105, 106), (110, 110)]
    rows = [("AAA", 1, 1 + i, T0 + i, u0, u1, 1, [], []) for i, (u0, u1) in enumerate(ids)]
    rows.append(("AAA", 1, 2, T0 + 1, 103, 103, 1, [], []))  # stored twice: counts once
    r = ql.delta_quality_report(spark.createDataFrame(rows, DELTAS)).collect()[0]
    # compared with the previous update, not the highest id: 110 after 105-106 is a gap
    assert (r.updates, r.okCount, r.gapCount, r.staleCount, r.missedIds) == (6, 1, 2, 2, 6)
    assert (r.firstId, r.lastId) == (100, 110)


def test_nanosecond_division_is_exact(spark):
    from tickyard.functions.timecols import floor_div, ns_to_timestamp

    ns = 1_772_409_544_977_162_924
    r = spark.createDataFrame([(ns,), (-1001,)], "x long").select(
        floor_div("x", 1000).alias("us"), floor_div("x", 5_000_000_000).alias("b"), ns_to_timestamp("x").alias("t")
    ).collect()
    assert (r[0].us, r[0].b) == (ns // 1000, ns // 5_000_000_000)
    assert r[0].t.microsecond == (ns // 1000) % 1_000_000
    assert r[1].us == -2
