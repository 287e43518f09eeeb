"""Finite runs of the streaming jobs over stored tables.

Each run journals a table in several appends (keeping its stored row order,
late rows included), subscribes to the journal as a stream taking one append
per micro-batch, runs the streaming job to the end of the journal with
``availableNow``, and reads the job's sink.  Every job stops after half of the
appends and starts again on the same checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickyard.operators.trades import DEFAULT_WINDOW_NS, split_point
from tickyard.schemas import FRAMES, TRADES
from tickyard.sources import journal as jr
from tickyard.streaming import aggregates as ag
from tickyard.streaming import arrivals as ar
from tickyard.streaming import books as sb
from tickyard.streaming import capture as sc
from tickyard.streaming import stateful as st
from tickyard.tables import new_run_dir

BATCHES = 4


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query to drain its source; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_sink(stream: DataFrame, path: str, checkpoint: str, mode: str = "append") -> StreamingQuery:
    return (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )


def _overwrite_sink(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .trigger(availableNow=True)
        .start()
    )


def _appended(
    spark: SparkSession, runs: list[list[DataFrame]], folder: str, schema: StructType,
    append: Callable[[DataFrame], None], seen: int = 0,
) -> Iterator[int]:
    """Append the parts of one run after another; after each run, yield how many files make up one append.

    Large appends write many files, in no fixed order.  A stream that takes them one by one has
    more micro-batches the larger the table is, and its watermark passes trades of the same append.
    ``seen`` files were in the folder before.
    """
    for parts in runs:
        for part in parts:
            append(part)
        files = len(spark.read.schema(schema).parquet(folder).inputFiles())
        yield max(1, -(-(files - seen) // len(parts)))
        seen = files


def _journaled(spark: SparkSession, runs: list[list[DataFrame]], root: str, table: str, seen: int = 0) -> Iterator[int]:
    folder, schema = jr.journal_path(root, table), jr.journal_schema(table)
    return _appended(spark, runs, folder, schema, lambda part: jr.write_journal(part, root, table), seen)


def _halves(rows: DataFrame) -> list[list[DataFrame]]:
    parts = jr.in_stored_order(rows, BATCHES)
    return [parts[: BATCHES // 2], parts[BATCHES // 2 :]]


def _in_two_runs(
    spark: SparkSession, rows: DataFrame, table: str, run: str, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Journal ``rows`` in stored order and let ``start`` consume the journal twice, half of the appends each time."""
    for files in _journaled(spark, _halves(rows), f"{run}/journal", table):
        run_to_end(start(jr.subscribe(spark, f"{run}/journal", table, max_files_per_trigger=files)))


def stream_vwap(spark: SparkSession, trades: DataFrame, window_ns: int = DEFAULT_WINDOW_NS) -> DataFrame:
    """Trailing VWAP kept per symbol as trades stream in, after the whole table."""
    run = new_run_dir(spark, "stream-vwap")

    def start(src: DataFrame) -> StreamingQuery:
        return st.write_snapshots(st.stream_vwap_state(src, window_ns), f"{run}/snapshots", f"{run}/checkpoint")

    _in_two_runs(spark, trades, "trades", run, start)
    return st.vwap_from_snapshots(spark, f"{run}/snapshots", window_ns)


def warm_start_vwap(spark: SparkSession, trades: DataFrame, window_ns: int = DEFAULT_WINDOW_NS) -> DataFrame:
    """Seed the VWAP state from stored trades inside the window before ``split``,
    stop, then restart on the same checkpoint and consume the live trades."""
    run = new_run_dir(spark, "warm-start")
    split = split_point(trades)
    ns = F.col("fhRecvTimeUtcNs")
    history = trades.where(ns < split)
    seed = history.where(ns >= split - F.lit(window_ns))
    live = trades.where(ns >= split)
    jr.write_journal(seed, f"{run}/journal", "trades")
    src = jr.subscribe(spark, f"{run}/journal", "trades")
    run_to_end(st.write_snapshots(st.stream_vwap_state(src, window_ns), f"{run}/snapshots", f"{run}/checkpoint"))
    seen = len(jr.read_journal(spark, f"{run}/journal", "trades").inputFiles())
    for files in _journaled(spark, [jr.in_stored_order(live, BATCHES)], f"{run}/journal", "trades", seen):
        src = jr.subscribe(spark, f"{run}/journal", "trades", max_files_per_trigger=files)
        run_to_end(st.write_snapshots(st.stream_vwap_state(src, window_ns), f"{run}/snapshots", f"{run}/checkpoint"))
    return st.vwap_from_snapshots(spark, f"{run}/snapshots", window_ns, symbols=history.select("sym").distinct())


def stream_imbalance(spark: SparkSession, quotes: DataFrame) -> DataFrame:
    run = new_run_dir(spark, "stream-imbalance")
    _in_two_runs(
        spark, quotes, "quotes", run,
        lambda src: _overwrite_sink(ag.stream_imbalance(src), f"{run}/latest", f"{run}/checkpoint"),
    )
    return spark.read.parquet(f"{run}/latest")


def _bucketed(spark: SparkSession, trades: DataFrame, label: str, job) -> DataFrame:
    run = new_run_dir(spark, label)
    _in_two_runs(spark, trades, "trades", run, lambda src: _append_sink(job(src), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(job(trades).schema).parquet(f"{run}/out")


def stream_throughput(spark: SparkSession, trades: DataFrame) -> DataFrame:
    return _bucketed(spark, trades, "stream-throughput", ag.stream_throughput)


def stream_telemetry(spark: SparkSession, trades: DataFrame, view: str | None = "telemetry_recent") -> DataFrame:
    """Every closed bucket the stream emitted; readers get the last fifteen
    minutes of it through the ``view`` registered over the same sink."""
    out = _bucketed(spark, trades, "stream-telemetry", ag.stream_telemetry)
    if view:
        ag.recent_telemetry(out).createOrReplaceTempView(view)
    return out


def stream_dedup_trades(spark: SparkSession, trades: DataFrame) -> DataFrame:
    """Trades without copies within a minute; trades that come late are compared with what was delivered."""
    run = new_run_dir(spark, "stream-dedup")
    columns = TRADES.fieldNames()
    _in_two_runs(
        spark, trades, "trades", run,
        lambda src: ar.deliver_unique(src.select(*columns), f"{run}/out", f"{run}/checkpoint"),
    )
    return ar.unique_trades(spark, f"{run}/out", TRADES)


def stream_trade_audit(spark: SparkSession, trades: DataFrame) -> DataFrame:
    """Trade-id labels kept up to date by the stream, trades that come late included."""
    run = new_run_dir(spark, "stream-audit")
    _in_two_runs(
        spark, trades, "trades", run, lambda src: ar.audit_arrivals(src, f"{run}/audit", f"{run}/checkpoint")
    )
    return ar.audited_trades(spark, f"{run}/audit")


def subscribe_table(spark: SparkSession, trades: DataFrame, table: str = "trades", consumer: str = "reader") -> DataFrame:
    """One consumer of a journal table, stopped after the first half of the rows
    was appended and restarted after the second; returns what it received."""
    run = new_run_dir(spark, f"subscribe-{consumer}")
    split = split_point(trades)
    schema = None
    for part in (trades.where(F.col("fhRecvTimeUtcNs") < split), trades.where(F.col("fhRecvTimeUtcNs") >= split)):
        jr.write_journal(part, f"{run}/journal", "trades")
        src = jr.subscribe(spark, f"{run}/journal", table)
        schema = src.schema
        run_to_end(jr.deliver(src, f"{run}/{consumer}", f"{run}/checkpoints/{consumer}"))
    return spark.read.schema(schema).parquet(f"{run}/{consumer}").select(*[f.name for f in TRADES.fields])


def _captured(spark: SparkSession, frames: DataFrame, run: str, capture, publish) -> DataFrame:
    """Frames landed in stored order, late ones included, with a stop and a restart after
    half of them; the tables are published after each run."""
    landing = f"{run}/frames"
    for files in _appended(
        spark, _halves(frames), landing, FRAMES, lambda part: part.select(frames.columns).write.mode("append").parquet(landing)
    ):
        source = spark.readStream.schema(FRAMES).option("maxFilesPerTrigger", files).parquet(landing)
        run_to_end(capture(source, f"{run}/captured", f"{run}/checkpoint"))
        table = publish(f"{run}/captured", f"{run}/tables")
    return table


def stream_rebuild_books(spark: SparkSession, frames: DataFrame) -> DataFrame:
    """Books rebuilt from a stream of raw frames that stops and restarts."""
    run = new_run_dir(spark, "stream-books")
    return _captured(spark, frames, run, sb.follow_books, lambda store, _: sb.followed_books(spark, store))


def stream_capture_trades(spark: SparkSession, frames: DataFrame) -> DataFrame:
    """Trades captured from a stream of raw frames that stops and restarts."""
    run = new_run_dir(spark, "stream-capture")
    return _captured(spark, frames, run, sc.capture_frames, lambda store, root: sc.publish_capture(spark, store, root))


def stream_capture_depth(spark: SparkSession, frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Quotes captured from a stream of raw frames that stops and restarts."""
    run = new_run_dir(spark, "stream-depth")
    return _captured(spark, frames, run, sc.keep_depth_frames, lambda store, root: sc.publish_depth(spark, store, symbols, root))
