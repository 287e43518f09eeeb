"""Capture of trades and quotes on a stream of raw frames.

For trades, the stream decodes every trade frame and stores the record with the frame's position,
good or bad, by date.  The file sink's commit log makes each micro-batch land exactly
once, also after a stop.  Nothing waits in the stream's state and nothing comes too late:
copies of a frame are resolved from storage, and so are sequence numbers, which count a
handler run's accepted frames by position and therefore shift when a frame comes late.

For quotes, the stream stores the depth and snapshot frames as they are, since a late
frame can change every later state of its book; the books are rebuilt from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickyard.functions.ordered import running_total
from tickyard.functions.timecols import NS_PER_SEC, floor_div, ns_to_timestamp
from tickyard.plans.capture import depth_publications, depth_quotes, feed_health
from tickyard.schemas import FRAMES, TRADES
from tickyard.sources.capture import RUN, assign_sequence
from tickyard.sources.frames import POSITION, accepted_trades, trade_records
from tickyard.sources.journal import DATE, store_by_date, utc_date
from tickyard.tables import cut_lineage


def _records(frames: DataFrame) -> DataFrame:
    clock = (F.unix_micros(F.current_timestamp()) * F.lit(1000)).alias("capturedNs")
    return trade_records(frames).select("*", clock, utc_date(ns_to_timestamp("fhRecvTimeUtcNs")).alias(DATE))


def capture_frames(frames_stream: DataFrame, store: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Decode the trade frames of a stream into ``store``; start it again to go on after a stop."""
    return _store(_records(frames_stream), store, checkpoint, **trigger)


def keep_depth_frames(frames_stream: DataFrame, store: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Store the depth and snapshot frames of a stream; start it again to go on after a stop."""
    wanted = frames_stream.where(F.col("kind").isin("depth", "snapshot"))
    return _store(wanted.withColumn(DATE, utc_date(ns_to_timestamp("fhRecvTimeUtcNs"))), store, checkpoint, **trigger)


def _store(stream: DataFrame, store: str, checkpoint: str, **trigger) -> StreamingQuery:
    return (
        stream.writeStream.format("parquet")
        .partitionBy(DATE)
        .option("path", store)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def captured_records(spark: SparkSession, store: str) -> DataFrame:
    """Every trade frame captured so far, once, with its record and reject reason."""
    schema = _records(spark.createDataFrame([], FRAMES)).schema
    return spark.read.schema(schema).parquet(store).dropDuplicates(POSITION)


def captured_trades(records: DataFrame) -> DataFrame:
    """Accepted trades, numbered from 1 in each handler run in the order of their frames."""
    numbered = assign_sequence(accepted_trades(records, "capturedNs"))
    stamps = [F.col("capturedNs").alias(c) for c in ("tpRecvTimeUtcNs", "rdbApplyTimeUtcNs")]
    return numbered.select("*", *stamps).select(*[f.name for f in TRADES.fields])


def rejected_frames(records: DataFrame) -> DataFrame:
    """Frames that are no well-formed trades, with the first reason."""
    return records.select("handler", "session", "offset", F.col("_r.reason").alias("reason")).where("reason is not null")


def capture_health(records: DataFrame, every_ns: int = 5 * NS_PER_SEC) -> DataFrame:
    """Trade frames received and trades published by each handler run, up to the end of every
    bucket in which it received any."""
    bucket = floor_div("fhRecvTimeUtcNs", every_ns).alias("_b")
    accepted = F.count(F.when(F.col("_r.reason").isNull(), 1))
    per = records.groupBy(*RUN, bucket).agg(F.count("*").alias("_n"), accepted.alias("_ok"), F.max("fhRecvTimeUtcNs").alias("_last"))
    day = floor_div(F.col("_b") * F.lit(every_ns), 86_400 * NS_PER_SEC)
    total = running_total(per, RUN, "_b", day, [("_n", "sum", "msgsReceived"), ("_ok", "sum", "msgsPublished")])
    return total.select(ns_to_timestamp("_last").alias("time"), *RUN, "msgsReceived", "msgsPublished")


def publish_capture(spark: SparkSession, store: str, root: str) -> DataFrame:
    """Write what has been captured so far as tables by date below ``root`` and return the trades.

    ``trades``, ``rejects`` and ``health`` are written whole, so that running it again
    after more frames, or after a failure, replaces what it wrote before."""
    records = captured_records(spark, store)
    rejected_frames(records).write.mode("overwrite").parquet(f"{root}/rejects")
    store_by_date(capture_health(records), f"{root}/health", "time")
    return store_by_date(captured_trades(records), f"{root}/trades", "time")


def publish_depth(spark: SparkSession, store: str, symbols: DataFrame, root: str) -> DataFrame:
    """Rebuild the books from all frames stored so far, write ``quotes`` and ``health`` by
    date below ``root``, and return the quotes.  Running it again replaces what it wrote."""
    frames = spark.read.schema(FRAMES).parquet(store)
    published = cut_lineage(depth_publications(frames, symbols))
    store_by_date(feed_health(frames, symbols, published), f"{root}/health", "time")
    return store_by_date(depth_quotes(published), f"{root}/quotes", "time")
