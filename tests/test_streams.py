"""Streaming jobs give the batch answer over the same rows, across several
micro-batches and a restart on the same checkpoint."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickyard import jobs
from tickyard.operators import quotes as qt
from tickyard.operators import trades as tr
from tickyard.sources import journal as jr
from tickyard.tables import new_run_dir, read_table

VWAP_COLS = ["sym", "vwap", "totalQty", "tradeCount", "isValid"]


def test_stream_vwap_equals_batch(spark, sf001):
    got = jobs.stream_vwap(spark, sf001).collect()
    want = tr.vwap_all(read_table(spark, sf001, "trades")).collect()
    assert_same_rows(got, [tuple(r[c] for c in VWAP_COLS) for r in want], VWAP_COLS)


def test_warm_start_equals_batch(spark, sf001):
    got = jobs.warm_start_vwap(spark, sf001).collect()
    want = tr.vwap_all(read_table(spark, sf001, "trades")).collect()
    assert_same_rows(got, [tuple(r[c] for c in VWAP_COLS) for r in want], VWAP_COLS)


def test_stream_trade_audit_equals_batch(spark, root):
    got = Counter(tuple(r) for r in jobs.stream_trade_audit(spark, root).collect())
    want = Counter(tuple(r) for r in jobs.audit_trade_ids(spark, root).collect())
    assert got == want


def test_streams_keep_trades_that_come_days_late(spark):
    """Made-up trades: the last rows were received long before the first ones."""
    import datetime as dt

    from tickyard.plans import streams as sm
    from tickyard.schemas import TRADES

    start = 1_772_409_600

    def trade(sec, trade_id):
        values = {"time": dt.datetime.fromtimestamp(start + sec), "sym": "AAA", "tradeId": trade_id, "price": 1.0, "qty": 1.0,
                  "fhRecvTimeUtcNs": (start + sec) * 10**9, "fhSeqNo": 1, "buyerIsMaker": True}
        return tuple(values.get(f.name, 0) for f in TRADES.fields)

    rows = [trade(0, 10), trade(40, 10), trade(200_000, 12), trade(30, 11), trade(200_010, 12), trade(20, 10), trade(-90, 10)]
    trades = spark.createDataFrame(rows, TRADES).coalesce(1)
    unique = sm.stream_dedup_trades(spark, trades).collect()
    assert Counter(r.tradeId for r in unique) == {10: 2, 11: 1, 12: 1}
    labels = {(r.fhRecvTimeUtcNs // 10**9 - start): r.status for r in sm.stream_trade_audit(spark, trades).collect()}
    assert labels == {-90: "first", 0: "duplicate", 20: "duplicate", 30: "ok", 40: "out_of_order", 200_000: "gap", 200_010: "duplicate"}


@pytest.fixture(scope="module")
def many_files(spark):
    """Made-up trades, one a second, in eight files of growing size."""
    from tickyard.schemas import TRADES

    values = {"time": "timestamp_seconds(1772409600 + id)", "sym": "'AAA'", "tradeId": "id", "price": "1.0", "qty": "2.0",
              "fhRecvTimeUtcNs": "(1772409600 + id) * 1000000000", "fhSeqNo": "id", "buyerIsMaker": "true"}
    rows = spark.range(0, 8000, 1, 8).where("id % 1000 < 100 * (1 + id div 1000)")
    folder = new_run_dir(spark, "many-files")
    rows.select(*[F.expr(values.get(f.name, "0")).cast(f.dataType).alias(f.name) for f in TRADES]).write.parquet(folder)
    trades = spark.read.schema(TRADES).parquet(folder)
    assert len(trades.inputFiles()) == 8
    return trades


def test_micro_batches_do_not_grow_with_the_files_of_an_append(spark, many_files):
    from tickyard.plans import streams as sm

    run, sizes = new_run_dir(spark, "micro-batches"), {}

    def start(source):
        sink = source.writeStream.foreachBatch(lambda batch, batch_id: sizes.update({batch_id: batch.count()}))
        return sink.option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start()

    sm._in_two_runs(spark, many_files, "trades", run, start)
    assert len(sizes) == sm.BATCHES and sum(sizes.values()) == many_files.count()


def test_appends_follow_the_order_of_the_files(spark, many_files):
    parts = [[r.tradeId for r in p.select("tradeId").collect()] for p in jr.in_stored_order(many_files, 4)]
    assert [i for p in parts for i in sorted(p)] == sorted(r.tradeId for r in many_files.collect())
    assert {len(p) for p in parts} == {many_files.count() // 4}


def test_stream_counts_every_trade_of_a_table_in_many_files(spark, many_files):
    from tickyard.operators.telemetry import throughput
    from tickyard.plans import streams as sm

    got = {r.bucket: r.tradeCount for r in sm.stream_throughput(spark, many_files).collect()}
    want = {r.bucket: r.tradeCount for r in throughput(many_files).collect()}
    still_open = sorted(want)[-2:]
    assert {b: n for b, n in got.items() if b not in still_open} == {b: n for b, n in want.items() if b not in still_open}


def test_stream_imbalance_equals_batch(spark, sf001):
    cols = ["sym", "bidDepth", "askDepth", "imbalance", "time"]
    got = jobs.stream_imbalance(spark, sf001).collect()
    want = qt.latest_imbalance(read_table(spark, sf001, "quotes")).collect()
    assert_same_rows(got, [tuple(r[c] for c in cols) for r in want], cols)


def test_stream_dedup_bounds(spark, root):
    rows = read_table(spark, root, "trades").collect()
    out = jobs.stream_dedup_trades(spark, root).collect()
    assert len(out) <= len(rows)
    assert {(r.sym, r.tradeId) for r in out} == {(r.sym, r.tradeId) for r in rows}
    by_key = {}
    for r in out:
        by_key.setdefault((r.sym, r.tradeId), []).append(r.time)
    for times in by_key.values():
        times.sort()
        assert all((b - a).total_seconds() > 60 for a, b in zip(times, times[1:]))
    assert Counter(tuple(r) for r in out) <= Counter(tuple(r) for r in rows)


def test_stream_buckets_match_batch_where_complete(spark, sf001):
    batch = {(r.bucket, r.sym): r for r in jobs.throughput(spark, sf001).collect()}
    got = jobs.stream_throughput(spark, sf001).collect()
    assert len({(r.bucket, r.sym) for r in got}) == len(got)
    equal = 0
    for r in got:
        b = batch[(r.bucket, r.sym)]
        assert r.tradeCount <= b.tradeCount
        if r.tradeCount == b.tradeCount:
            equal += 1
            assert r.totalQty == pytest.approx(b.totalQty) and r.eventsPerSec == b.eventsPerSec
    assert equal >= 0.9 * len(got)


def test_stream_telemetry_matches_batch_where_complete(spark, sf001):
    handler = {(r.bucket, r.sym): r for r in jobs.handler_latency(spark, sf001).collect()}
    stage = {(r.bucket, r.sym): r for r in jobs.stage_latency(spark, sf001).collect()}
    got = jobs.stream_telemetry(spark, sf001).collect()
    assert got
    for r in got:
        h, s = handler[(r.bucket, r.sym)], stage[(r.bucket, r.sym)]
        if r.cnt == h.cnt:
            assert (r.parseUs_p50, r.parseUs_p95, r.parseUs_max) == (h.parseUs_p50, h.parseUs_p95, h.parseUs_max)
            assert r.e2eMs_p95 == pytest.approx(s.e2eMs_p95)


def test_subscription_delivers_each_row_once(spark, sf001):
    got = Counter(tuple(r) for r in jobs.subscribe_table(spark, sf001).collect())
    want = Counter(tuple(r) for r in read_table(spark, sf001, "trades").collect())
    assert got == want


def test_unknown_table_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        jr.subscribe(spark, str(tmp_path), "orders")


def test_journal_round_trip_and_pruning(spark, sf001):
    rows = jobs.write_journal(spark, sf001)
    want = Counter(tuple(r) for r in read_table(spark, sf001, "trades").collect())
    assert Counter(tuple(r)[:-1] for r in rows.collect()) == want
    for r in rows.select("time", "date").collect():
        assert r.time.date() == r.date


def test_recent_telemetry_hides_expired_buckets(spark):
    import datetime as dt

    from tickyard.streaming.aggregates import recent_telemetry

    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [(base + dt.timedelta(minutes=m), "AAA") for m in (0, 10, 15, 16, 30)]
    df = spark.createDataFrame(rows, "bucket timestamp, sym string")
    kept = sorted(r.bucket for r in recent_telemetry(df, as_of=base + dt.timedelta(minutes=30)).collect())
    assert kept == [base + dt.timedelta(minutes=m) for m in (15, 16, 30)]


def test_streaming_journal_append_survives_a_restart(spark, sf001):
    from pyspark.sql import functions as F

    from tickyard.schemas import TRADES
    from tickyard.tables import new_run_dir

    trades = read_table(spark, sf001, "trades")
    run = new_run_dir(spark, "journal-stream-test")
    split = trades.select(F.percentile_approx("fhRecvTimeUtcNs", 0.5)).collect()[0][0]
    for part in (trades.where(F.col("fhRecvTimeUtcNs") < split), trades.where(F.col("fhRecvTimeUtcNs") >= split)):
        jr.land_in_batches(part, f"{run}/landing", 2)
        src = spark.readStream.schema(TRADES).parquet(f"{run}/landing")
        q = jr.write_journal_stream(src, f"{run}/journal", "trades", f"{run}/checkpoint")
        q.awaitTermination()
        assert q.exception() is None
    got = jr.read_journal(spark, f"{run}/journal", "trades")
    assert Counter(tuple(r)[:-1] for r in got.collect()) == Counter(tuple(r) for r in trades.collect())


def test_live_quotes_equal_batch_capture(spark, sf0001):
    """Frames come late and the stream stops half-way; only the clock stamps differ from the batch job."""
    from tickyard.plans.capture import depth_publications, depth_quotes
    from tickyard.plans.streams import stream_capture_depth

    frames, symbols = read_table(spark, sf0001, "frames"), read_table(spark, sf0001, "symbols")
    stamps = ["tpRecvTimeUtcNs", "rdbApplyTimeUtcNs"]
    got = stream_capture_depth(spark, frames, symbols).drop(*stamps)
    want = depth_quotes(depth_publications(frames, symbols)).drop(*stamps)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_stored_hloc_after_every_batch(spark, sf001):
    trades = read_table(spark, sf001, "trades")
    cuts = trades.approxQuantile("fhRecvTimeUtcNs", [0.3, 0.6], 0.01)
    ns, stored = F.col("fhRecvTimeUtcNs"), new_run_dir(spark, "hloc-test")
    parts = [trades.where(ns < cuts[0]), trades.where((ns >= cuts[0]) & (ns < cuts[1])), trades.where(ns >= cuts[1])]
    for batch in (0, 1, 1, 2):  # one batch runs twice
        state = tr.update_hloc(parts[batch], stored, batch)
    key, volume = ["sym", "high", "low", "open", "close"], {r.sym: r.vol for r in tr.hloc(trades).collect()}
    assert {tuple(r[c] for c in key) for r in state.collect()} == {tuple(r[c] for c in key) for r in tr.hloc(trades).collect()}
    assert {r.sym: r.vol for r in state.collect()} == pytest.approx(volume)
