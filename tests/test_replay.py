"""A replay stores its result and reports how fast it went."""

from __future__ import annotations

import pytest

from tickyard.plans.replay import replay_vwap, run_timed
from tickyard.sources.journal import write_journal
from tickyard.tables import new_run_dir, read_table


def test_replay_reports_its_speed(spark, sf0001):
    run = new_run_dir(spark, "speed-test")
    trades = read_table(spark, sf0001, "trades")
    write_journal(trades, run, "trades")
    dates = [r[0] for r in trades.selectExpr("cast(time AS date)").distinct().collect()]
    run_timed(replay_vwap(spark, run, dates), f"{run}/all")
    speed = spark.read.json(f"{run}/all/speed").first()
    assert speed.rows == trades.count() and speed.rowsPerSec == pytest.approx(speed.rows / speed.seconds)
    assert run_timed(replay_vwap(spark, run, ["1999-01-01"]), f"{run}/none").count() == 0
    assert spark.read.json(f"{run}/none/speed").first().rows == 0
