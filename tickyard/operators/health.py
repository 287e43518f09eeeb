"""Handler health: latest status, staleness and restarts from ``feed_health``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def handler_status(health: DataFrame) -> DataFrame:
    """Newest report per handler by time (file order ignored)."""
    cols = ["time", "startTimeUtc", "uptimeSec", "msgsReceived", "connState"]
    agg = health.groupBy("handler").agg(F.max_by(F.struct(*cols), F.col("time")).alias("_r"))
    return agg.select("handler", *[F.col("_r")[c].alias(c) for c in cols])


def newest_reports(health: DataFrame) -> DataFrame:
    """All rows carrying their handler's newest time; ties (copies) are kept."""
    newest = health.groupBy("handler").agg(F.max("time").alias("time"))
    return health.join(newest, ["handler", "time"], "left_semi")


def stale_handlers(health: DataFrame, after_us: int = 15_000_000, as_of=None) -> DataFrame:
    """Handlers whose newest report is strictly older than ``after`` at ``as_of``."""
    t_as_of = health.select(F.max("time")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    age_us = F.unix_micros(t_as_of) - F.unix_micros(F.col("time"))
    return newest_reports(health).where(age_us > after_us).select(
        "handler", "time", "connState", F.floor(age_us / F.lit(1000)).cast("long").alias("ageMs")
    )


def recent_restarts(health: DataFrame, under_sec: int = 60) -> DataFrame:
    """Handlers whose newest report shows an uptime under ``under_sec``."""
    return newest_reports(health).where(F.col("uptimeSec") < under_sec).select(
        "handler", "time", "startTimeUtc", "uptimeSec"
    )
