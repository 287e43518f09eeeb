"""The book state machine on a stream of raw depth and snapshot frames.

Every micro-batch stores its events, folds them into the books where they stood, and
stores the new rows and the books.  A frame that comes late, by whatever time, changes
all later states of its book, so that book is folded again from its first event; other
books go on as usual.  Deltas that wait for a snapshot aren't part of a stored book: they
are read again from storage when more of its frames come.

A micro-batch writes folders of its own and reads only those before it, so one that runs
again after a failure gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickyard.operators.books import SAVED, SAVED_SCHEMA, book_events, fold_books, with_ladders
from tickyard.schemas import BOOK_DEPTH
from tickyard.sources.frames import ingest_deltas, ingest_snapshots

#: A book's key; as a struct it also joins books without a symbol.
BOOK = "struct(sym, session) AS _book"
#: ``offset``: events after it are still to be folded; ``done``: the last event seen;
#: ``since``: the micro-batch that brought the book's first event.
BOOKS = StructType(
    [StructField("sym", StringType()), *[StructField(c, LongType()) for c in ("session", "offset", "done", "since")], StructField("saved", StringType())]
)


def _folder(store: str, part: str, batch_id: int) -> str:
    return f"{store}/{part}/batch={batch_id}"


def update_books(frames: DataFrame, store: str, batch_id: int, depth: int = BOOK_DEPTH, timeout_ns: int | None = 50_000_000) -> None:
    """Fold one micro-batch of frames, numbered from 0, into the books below ``store``."""
    spark = frames.sparkSession
    events = book_events(ingest_deltas(frames), ingest_snapshots(frames))
    events.write.mode("overwrite").parquet(_folder(store, "events", batch_id))
    new = spark.read.schema(events.schema).parquet(_folder(store, "events", batch_id))
    before = spark.createDataFrame([], BOOKS)
    if batch_id:
        before = spark.read.schema(BOOKS).parquet(_folder(store, "books", batch_id - 1))
    first = new.groupBy(F.expr(BOOK)).agg(F.min("offset").alias("_first"))
    met = first.join(before.select(F.expr(BOOK), "offset", "done", "since", "saved"), "_book", "left")
    late = F.coalesce(F.col("_first") <= F.col("done"), F.lit(False))
    oldest = met.where(late | (F.col("offset") < F.col("done"))).agg(F.min("since")).first()[0]
    if oldest is not None:
        folders = [_folder(store, "events", b) for b in range(oldest, batch_id + 1)]
        new = spark.read.schema(events.schema).parquet(*folders).dropDuplicates(["session", "offset"])
    known = met.where(~late & F.col("saved").isNotNull()).select("_book.*", "offset", "saved")
    wanted = met.select("_book", F.when(~late, F.col("offset")).alias("_after"))
    rows = new.selectExpr("*", BOOK).join(wanted, "_book").where("_after is null or offset > _after").select(new.columns)
    fold_books(rows, depth, timeout_ns, known).write.mode("overwrite").parquet(_folder(store, "states", batch_id))
    ends = spark.read.schema(SAVED_SCHEMA).parquet(_folder(store, "states", batch_id)).where(F.col("kind") == SAVED)
    since = met.select("_book", F.coalesce("since", F.lit(batch_id)).alias("since"))
    changed = ends.selectExpr("*", BOOK).join(since, "_book").select(BOOKS.names)
    kept = before.selectExpr("*", BOOK).join(met, "_book", "left_anti").select(BOOKS.names)
    kept.unionAll(changed).write.mode("overwrite").parquet(_folder(store, "books", batch_id))


def follow_books(frames_stream: DataFrame, store: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the books below ``store`` up to date with a stream of frames; start it again to go on after a stop."""
    query = frames_stream.writeStream.foreachBatch(lambda frames, batch_id: update_books(frames, store, batch_id))
    return query.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def followed_books(spark: SparkSession, store: str) -> DataFrame:
    """Book state and ladders after every delta and snapshot so far, as the newest
    micro-batch that folded it left them."""
    schema = StructType([*SAVED_SCHEMA.fields, StructField("batch", LongType())])
    states = spark.read.schema(schema).parquet(f"{store}/states").where(F.col("kind") != SAVED)
    newest = states.groupBy("session", "offset").agg(F.max_by(F.struct("*"), "batch").alias("_r"))
    return with_ladders(newest.select("_r.*"))
