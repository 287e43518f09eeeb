"""Each job with reference SQL returns the same rows as the SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tickyard import jobs

CASES = {
    "vwap_symbol": jobs.VWAP_SYMBOL_SQL,
    "vwap_all": jobs.VWAP_ALL_SQL,
    "latest_imbalance": jobs.LATEST_IMBALANCE_SQL,
    "rank_percentile": jobs.RANK_PERCENTILE_SQL,
    "handler_latency": jobs.HANDLER_LATENCY_SQL,
    "stage_latency": jobs.STAGE_LATENCY_SQL,
    "table_growth": jobs.TABLE_GROWTH_SQL,
    "count_by_symbol": jobs.COUNT_BY_SYMBOL_SQL,
    "throughput": jobs.THROUGHPUT_SQL,
    "rolling_stats": jobs.ROLLING_STATS_SQL,
    "seed_books": jobs.SEED_BOOKS_SQL,
    "depth_profile": jobs.DEPTH_PROFILE_SQL,
    "levels_consumed": jobs.LEVELS_CONSUMED_SQL,
    "sweep_price": jobs.SWEEP_PRICE_SQL,
    "dedup_vwap_all": jobs.DEDUP_VWAP_ALL_SQL,
    "trade_quality_report": jobs.TRADE_QUALITY_REPORT_SQL,
    "symbol_dashboard": jobs.SYMBOL_DASHBOARD_SQL,
    "ladder_depth_profile": jobs.LADDER_DEPTH_PROFILE_SQL,
    "stamp_stage": jobs.STAMP_STAGE_SQL,
    "time_slice": jobs.TIME_SLICE_SQL,
    "hop_latency": jobs.HOP_LATENCY_SQL,
    "source_latency": jobs.SOURCE_LATENCY_SQL,
    "book_imbalance": jobs.BOOK_IMBALANCE_SQL,
    "flatten_book": jobs.FLATTEN_BOOK_SQL,
    "audit_trade_ids": jobs.AUDIT_TRADE_IDS_SQL,
    "sequence_gaps": jobs.SEQUENCE_GAPS_SQL,
    "time_gaps": jobs.TIME_GAPS_SQL,
    "stale_handlers": jobs.STALE_HANDLERS_SQL,
    "recent_restarts": jobs.RECENT_RESTARTS_SQL,
    "dedup_trades": jobs.DEDUP_TRADES_SQL,
    "restrict_universe": jobs.RESTRICT_UNIVERSE_SQL,
    "telemetry_rollup": jobs.TELEMETRY_ROLLUP_SQL,
    "handler_status": jobs.HANDLER_STATUS_SQL,
    "last_trade": jobs.LAST_TRADE_SQL,
    "hloc": jobs.HLOC_SQL,
    "merge_hloc": jobs.MERGE_HLOC_SQL,
    "slo_check": jobs.SLO_CHECK_SQL,
    "retain_recent": jobs.RETAIN_RECENT_SQL,
    "latest_bucket": jobs.LATEST_BUCKET_SQL,
    "recent_series": jobs.RECENT_SERIES_SQL,
    "validity_status": jobs.VALIDITY_STATUS_SQL,
    "rolling_vwap": jobs.ROLLING_VWAP_SQL,
    "analytics_health": jobs.ANALYTICS_HEALTH_SQL,
    "align_snapshots": jobs.ALIGN_SNAPSHOTS_SQL,
    "attribute_gaps": jobs.ATTRIBUTE_GAPS_SQL,
    "delta_quality_report": jobs.DELTA_QUALITY_REPORT_SQL,
    "flow_alerts": jobs.FLOW_ALERTS_SQL,
    "build_history": jobs.BUILD_HISTORY_SQL,
    "trade_costs": jobs.TRADE_COSTS_SQL,
    "minute_bars": jobs.MINUTE_BARS_SQL,
    "hourly_liquidity": jobs.HOURLY_LIQUIDITY_SQL,
    "imbalance_signal": jobs.IMBALANCE_SIGNAL_SQL,
    "price_correlations": jobs.PRICE_CORRELATIONS_SQL,
    "replay_journal": jobs.REPLAY_JOURNAL_SQL,
    "replay_quotes_imbalance": jobs.REPLAY_QUOTES_IMBALANCE_SQL,
    "feed_incidents": jobs.FEED_INCIDENTS_SQL,
    "quote_heartbeat_clock": jobs.HEARTBEAT_CLOCK_SQL,
}

ORDERED = {"recent_series"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, name, tables):
    root = os.path.join(data_dir(), tables)
    df = getattr(jobs, name)(spark, root)
    rows = df.collect()
    ref = duck(root).sql(CASES[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in ref.columns]
    assert_same_rows(rows, ref.fetchall(), df.columns, ordered=name in ORDERED)
