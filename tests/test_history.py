"""The historical store and the as-of join, on small made-up rows and on the odd tables."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickyard.functions.ordered import as_of
from tickyard.plans.history import add_to_history, read_history
from tickyard.tables import new_run_dir, read_table


def test_history_is_the_same_after_batches_and_repeats(spark):
    trades = read_table(spark, os.path.join(data_dir(), "odd"), "trades")
    root = new_run_dir(spark, "history-test")
    odd_ids = F.col("tradeId") % 2 == 1
    add_to_history(trades.where(odd_ids), root, "trades", first=True)
    add_to_history(trades.where(~odd_ids), root, "trades")
    add_to_history(trades.limit(100), root, "trades")
    stored = read_history(spark, root, "trades").drop("date")
    assert Counter(map(tuple, stored.collect())) == Counter(set(map(tuple, trades.collect())))


def test_as_of_finds_the_latest_row_however_old(spark):
    right = spark.createDataFrame([("a", 5, 1, "x"), ("a", 5, 2, "y"), ("a", 90, 1, "z"), ("b", 7, 1, "w")], "k string, t long, n int, v string")
    left = spark.createDataFrame([("a", 4), ("a", 5), ("a", 89), ("a", 1000), ("b", 6), ("c", 9)], "k string, t long")
    for block in (1, 10, 10_000):
        got = as_of(left, right, ["k"], F.col("t"), ["t", "n"], "m", block_ns=block).select("k", "t", "m.v")
        expected = {("a", 4, None), ("a", 5, "y"), ("a", 89, "y"), ("a", 1000, "z"), ("b", 6, None), ("c", 9, None)}
        assert set(map(tuple, got.collect())) == expected
