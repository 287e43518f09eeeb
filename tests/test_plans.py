"""Plan shape: stateless jobs stay in the JVM, scans read only what they need,
and order-dependent jobs never window a whole symbol or table in one task."""

from __future__ import annotations

import re

import pytest

from tickyard import jobs

PYTHON_NODES = ("MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDF")

STATELESS = [
    "vwap_all", "vwap_symbol", "rolling_vwap", "rolling_stats", "handler_latency", "stage_latency", "throughput",
    "rank_percentile", "slo_check", "audit_trade_ids", "sequence_gaps", "attribute_gaps", "time_gaps",
    "ingest_trades", "ingest_deltas", "frame_rejects", "book_imbalance", "depth_profile", "sweep_price",
    "latest_imbalance", "analytics_health", "dedup_trades", "hloc", "symbol_dashboard", "trade_quality_report",
    "table_growth", "assign_sequence", "align_snapshots", "wide_latency_percentiles",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", STATELESS)
def test_no_python_in_stateless_jobs(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in text]


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_scan_reads_only_needed_columns(spark, sf001):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", formatted(spark, jobs.vwap_all(spark, sf001)))
    assert schemas
    for s in schemas:
        fields = {f.split(":")[0] for f in s.split(",")}
        assert fields <= {"sym", "price", "qty", "fhRecvTimeUtcNs"}


def test_symbol_filter_reaches_the_scan(spark, sf001):
    assert "EqualTo(sym,VORAXUSD)" in formatted(spark, jobs.vwap_symbol(spark, sf001))


@pytest.mark.parametrize("name", ["audit_trade_ids", "trade_quality_report", "time_gaps", "rolling_vwap", "apply_levels"])
def test_windows_are_partitioned(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    windows = [line for line in text.splitlines() if line.strip().lstrip("+-: ").startswith("Window [")]
    assert windows
    assert not [w for w in windows if re.search(r"\], \[\], \[", w)]


def test_replay_reads_only_chosen_dates(spark, sf001):
    from tickyard.plans.replay import journal_dates, replay_vwap
    from tickyard.sources import journal as jr
    from tickyard.tables import new_run_dir, read_table

    run = new_run_dir(spark, "replay-plan-test")
    jr.write_journal(read_table(spark, sf001, "trades"), run, "trades")
    dates = journal_dates(spark, run, "trades")
    assert len(dates) == 2
    text = formatted(spark, replay_vwap(spark, run, dates[-1:]))
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", text)
    assert filters and all("date" in f for f in filters)
    files = {r[0] for r in jr.read_journal(spark, run, "trades", dates[-1:]).selectExpr("input_file_name()").collect()}
    assert files and all(f"date={dates[-1]}" in f for f in files)
