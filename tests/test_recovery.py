"""Recovery of missing trades: small made-up journals and downloads."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickyard.plans.recovery import missing_ids, recover_trades
from tickyard.schemas import TRADES
from tickyard.sources.journal import read_journal, write_journal
from tickyard.tables import new_run_dir

DAY_MS = 86_400_000


def made_trades(spark, ids, received=True):
    """Rows invented for the test: trade n of a symbol happened on day n."""
    rows = spark.createDataFrame(ids, "sym string, tradeId long").withColumn("exchTradeTimeMs", F.col("tradeId") * DAY_MS)
    stamp = F.col("tradeId") if received else F.lit(None)
    rows = rows.select(
        "*",
        F.timestamp_millis("exchTradeTimeMs").alias("time"),
        F.lit(1.5).alias("price"),
        F.lit(2.0).alias("qty"),
        F.lit(True).alias("buyerIsMaker"),
        stamp.cast("long").alias("fhRecvTimeUtcNs"),
        stamp.cast("long").alias("fhSeqNo"),
    )
    return rows.select([F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRADES.fields])


def ranges(df):
    return sorted(map(tuple, df.select("sym", "firstId", "lastId").collect()))


def test_missing_ids_do_not_depend_on_blocks(spark):
    trades = made_trades(spark, [("a", i) for i in (3, 4, 4, 9, 30, 31)] + [("b", 5)])
    for block in (1, 7, 1000):
        assert ranges(missing_ids(trades, block)) == [("a", 5, 8), ("a", 10, 29)]


def test_recovery_fills_holes_once(spark):
    run = new_run_dir(spark, "recovery-test")
    write_journal(made_trades(spark, [("a", 1), ("a", 1), ("a", 2), ("a", 6), ("b", 4)]), f"{run}/journal", "trades")
    download = made_trades(spark, [("a", i) for i in (0, 2, 3, 3, 5, 6, 7)] + [("b", 4), ("b", 5), ("c", 1)], received=False)
    got = recover_trades(download, f"{run}/journal", f"{run}/first")
    found = sorted((r.sym, r.tradeId, r.recovered) for r in got.collect())
    expected = [("a", 1, False), ("a", 1, False), ("a", 2, False), ("a", 3, True), ("a", 5, True), ("a", 6, False), ("b", 4, False)]
    assert found == expected
    assert ranges(spark.read.parquet(f"{run}/first/requested")) == [("a", 3, 5)]
    assert ranges(spark.read.parquet(f"{run}/first/still_missing")) == [("a", 4, 4)]
    stored = read_journal(spark, f"{run}/journal", "trades").where("tradeId = 5").first()
    assert (stored.date - stored.time.date()).days == 0 and stored.fhSeqNo is None and stored.qty == 2.0
    again = recover_trades(download, f"{run}/journal", f"{run}/second")
    assert again.count() == len(expected)


def test_recovery_of_empty_tables(spark):
    run = new_run_dir(spark, "recovery-test")
    some, none = made_trades(spark, [("a", 1), ("a", 3)]), made_trades(spark, []).where("false")
    write_journal(some, f"{run}/journal", "trades")
    assert recover_trades(none, f"{run}/journal", f"{run}/first").count() == 2
    write_journal(none, f"{run}/empty", "trades")
    assert recover_trades(some, f"{run}/empty", f"{run}/second").count() == 0
