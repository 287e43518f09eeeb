"""Date-partitioned Parquet journals, their replay, and subscriptions.

A journal is one folder per table below a journal root, partitioned by the
UTC date of ``time``.  Appending never merges, replaces or deduplicates.
Replays read only the partitions of the requested dates.  A subscription
is a file-source stream over a journal with one checkpoint per consumer, so
every consumer receives every appended row exactly once, across restarts.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from tickyard.schemas import JOURNAL_TABLES, TABLES

DATE = "date"
US_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column = "time") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(US_PER_DAY)).cast("int"))


def journal_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def journal_schema(table: str) -> StructType:
    if table not in JOURNAL_TABLES:
        raise ValueError(f"{table!r} is not a journal table; choose one of {JOURNAL_TABLES}")
    return StructType(list(TABLES[table].fields) + [StructField(DATE, DateType())])


def with_date(df: DataFrame) -> DataFrame:
    return df.withColumn(DATE, utc_date("time"))


def write_journal(df: DataFrame, root: str, table: str) -> None:
    """Append rows to the table's journal, partitioned by UTC date."""
    journal_schema(table)
    with_date(df).write.mode("append").partitionBy(DATE).parquet(journal_path(root, table))


def store_by_date(df: DataFrame, path: str, ts: str) -> DataFrame:
    """Write a derived table partitioned by the UTC date of ``ts``, and read it back.

    Dates that are written again replace what is stored for them."""
    writer = df.withColumn(DATE, utc_date(ts)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(DATE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_journal_stream(stream: DataFrame, root: str, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append a stream to a journal; the file sink's commit log makes each
    micro-batch land exactly once, also after a restart."""
    journal_schema(table)
    return (
        with_date(stream)
        .writeStream.format("parquet")
        .partitionBy(DATE)
        .option("path", journal_path(root, table))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _as_dates(dates: Iterable) -> list[dt.date]:
    out = []
    for d in dates:
        out.append(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))
    return out


def read_journal(spark: SparkSession, root: str, table: str, dates: Iterable | None = None) -> DataFrame:
    """Read a journal; with ``dates``, only those date partitions are listed and read."""
    df = spark.read.schema(journal_schema(table)).parquet(journal_path(root, table))
    if dates is not None:
        df = df.where(F.col(DATE).isin([F.lit(d) for d in _as_dates(dates)]))
    return df


def replay(spark: SparkSession, root: str, table: str, dates: Iterable) -> tuple[DataFrame, Column]:
    """Replayed rows of the chosen dates and their count as a scalar column."""
    rows = read_journal(spark, root, table, dates)
    return rows, rows.select(F.count(F.lit(1))).scalar()


def timed_replay(spark: SparkSession, root: str, table: str, dates: Iterable, analytics) -> dict:
    """Run ``analytics`` over a replay and report rows, seconds and rows per second.

    The replay is counted with ``observe`` on the same pass that feeds the
    analytics, so counting does not read the journal twice.
    """
    from pyspark.sql import Observation

    obs = Observation("replay")
    rows = read_journal(spark, root, table, dates).observe(obs, F.count(F.lit(1)).alias("rows"))
    start = time.perf_counter()
    result = analytics(rows).collect()
    seconds = time.perf_counter() - start
    n = int(obs.get.get("rows", 0))
    return {"result": result, "rows": n, "seconds": seconds, "rowsPerSec": n / seconds if seconds > 0 else None}


def subscribe(
    spark: SparkSession,
    root: str,
    table: str,
    symbols: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of every row appended to a journal table.

    ``symbols`` is accepted and ignored: every consumer gets every row.  An
    unknown table name raises ``ValueError``.
    """
    del symbols
    reader = spark.readStream.schema(journal_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(journal_path(root, table))


def append_in_batches(df: DataFrame, root: str, table: str, batches: int) -> None:
    """Append a table to a journal in ``batches`` successive appends that keep
    the table's stored row order, as a capture process appends over time."""
    for part in in_stored_order(df, batches):
        write_journal(part, root, table)


def land_in_batches(df: DataFrame, folder: str, batches: int) -> None:
    """Append rows (for example raw frames) to a landing folder in ``batches``
    successive appends that keep their stored order, for a file-source stream."""
    for part in in_stored_order(df, batches):
        part.write.mode("append").parquet(folder)


def _stored_place(df: DataFrame) -> list[Column]:
    """File and offset that a row was read from; nothing for rows that are not read from files.

    Spark deals out large files first, so the order of its partitions is not the order of the files."""
    place = [F.col("_metadata.file_path"), F.col("_metadata.file_block_start")]
    try:
        _ = df.select(*place).schema
    except AnalysisException:
        return [F.lit(""), F.lit(0).cast("long")]
    return place


def in_stored_order(df: DataFrame, batches: int) -> list[DataFrame]:
    """``df`` split into consecutive parts of its stored row order: by file name, then by place in the file.

    The split points follow from one row count per stretch of a file; no row
    positions reach the driver.
    """
    file, start = _stored_place(df)
    pos = F.struct(file.alias("file"), start.alias("start"), F.monotonically_increasing_id().alias("row"))
    with_pos = df.select("*", pos.alias("_pos"))
    # A row's number is its partition's number above 33 bits that count the rows of the partition.
    stretches = with_pos.groupBy("_pos.file", "_pos.start", F.shiftright("_pos.row", 33).alias("part"))
    counts = stretches.agg(F.min("_pos.row").alias("first"), F.count(F.lit(1)).alias("rows")).orderBy("file", "start", "part").collect()
    total, cuts = sum(r["rows"] for r in counts), []
    for i in range(1, batches):
        left = total * i // batches
        for r in counts:
            if left <= r["rows"]:
                row = F.lit(r["first"] + left - 1).cast("long")
                cuts.append(F.struct(F.lit(r["file"]).alias("file"), F.lit(r["start"]).alias("start"), row.alias("row")))
                break
            left -= r["rows"]
    edges = [None, *cuts, None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = with_pos
        if lo is not None:
            part = part.where(F.col("_pos") > lo)
        if hi is not None:
            part = part.where(F.col("_pos") <= hi)
        parts.append(part.drop("_pos"))
    return parts


def deliver(stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Run one consumer of a subscription until the journal is drained, appending
    what it receives to ``out_path``; its checkpoint remembers what it has seen."""
    return (
        stream.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
