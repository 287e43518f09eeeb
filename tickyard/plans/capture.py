"""Capture pipelines: raw frames to stored trades, quotes and health rows.

``capture_trades`` decodes trade frames, quarantines bad ones with a reason,
numbers accepted trades per handler run, stamps the stage clocks and appends
them to the trades journal.  ``capture_depth`` decodes depth frames and
snapshot responses of the configured symbols, rebuilds five-level books,
publishes changed books, invalid markers and heartbeats as quotes, numbers
them per symbol and appends them to the quotes journal.  ``feed_health``
summarises each handler run every five seconds.  ``route_feed`` runs all
three over one mixed feed and exposes the results as SQL views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickyard.functions.ordered import blocked_row_number, fill_forward, running_total
from tickyard.functions.timecols import NS_PER_MIN, NS_PER_SEC, floor_div, ns_to_timestamp
from tickyard.operators.books import flat_books, published_quotes, rebuild_books
from tickyard.operators.quotes import configured_universe, heartbeat_quotes
from tickyard.schemas import QUOTES, TRADES, level_columns
from tickyard.sources.capture import captured_trades
from tickyard.sources.frames import decode_trades, frame_rejects, ingest_deltas, ingest_snapshots, unique_frames
from tickyard.sources.journal import read_journal, write_journal
from tickyard.tables import cut_lineage


def _clock(clock_ns: Column | int | None) -> Column:
    if clock_ns is None:
        return F.unix_micros(F.current_timestamp()) * F.lit(1000)
    return clock_ns if isinstance(clock_ns, Column) else F.lit(int(clock_ns)).cast("long")


def capture_trades(frames: DataFrame, journal_root: str, rejects_path: str, clock_ns=None) -> DataFrame:
    """Decode, number, stamp and journal trades; write rejects; return the journal."""
    spark = frames.sparkSession
    frame_rejects(frames.where(F.col("kind") == "trade")).write.mode("append").parquet(rejects_path)
    write_journal(captured_trades(frames, _clock(clock_ns)), journal_root, "trades")
    return read_journal(spark, journal_root, "trades").select(*[f.name for f in TRADES.fields])


def discarded_books(frames: DataFrame, published: DataFrame) -> DataFrame:
    """One row per published book whose connection ended: ``sym`` and the time at which
    the handler's next connection received its first frame."""
    starts = frames.where(F.col("kind") == "depth").groupBy("handler", "session").agg(F.min("fhRecvTimeUtcNs").alias("_start"))
    following = F.lead("_start").over(Window.partitionBy("handler").orderBy("session"))
    ends = starts.select("session", following.alias("fhRecvTimeUtcNs")).where(F.col("fhRecvTimeUtcNs").isNotNull())
    return published.select("sym", "session").distinct().join(ends, "session").select("sym", "fhRecvTimeUtcNs")


def heartbeat_clock(frames: DataFrame) -> DataFrame:
    """The moments at which depth capture looks for quiet books: the receive time of every
    depth frame, whatever it holds.  There is no timer, so a silent connection has none."""
    return unique_frames(frames, ["depth"]).select(
        "handler", "startTimeUtc", "session", "offset", F.col("fhRecvTimeUtcNs").alias("tickNs")
    )


def depth_publications(frames: DataFrame, symbols: DataFrame, timeout_ns: int = 50_000_000) -> DataFrame:
    """Everything that depth capture publishes for the configured symbols, with its session.

    Changed books and invalid markers are published as they arise.  At every moment of
    the session's ``heartbeat_clock``, a valid book whose last publication is ``timeout``
    old is published again, with the event time of its last delta.  That includes a book
    that a snapshot has made valid, if its symbol was published before.
    """
    universe = configured_universe(symbols)
    deltas = ingest_deltas(frames).join(universe, "sym", "left_semi")
    snaps = ingest_snapshots(frames).join(universe, "sym", "left_semi")
    # the fold's output feeds several branches below; materialise it once
    books = cut_lineage(rebuild_books(deltas, snaps, timeout_ns=None))
    values = level_columns()
    pub = published_quotes(books)
    # a book speaks when it is published and when a snapshot makes it valid
    spoken = books.where("publish is not null or (kind = 'snapshot' and event = 'snapshot' and state = 'VALID')")
    spoken = spoken.withColumn("_published", F.expr("CASE WHEN publish IS NOT NULL THEN fhRecvTimeUtcNs END"))
    spoken = fill_forward(spoken, ["sym"], ["fhRecvTimeUtcNs", "session", "offset"], "_published", "publishedNs")
    state = ["sym", "session", "fhRecvTimeUtcNs", F.col("offset").alias("fhSeqNo"), "isValid", "publishedNs", *values]
    spoken = flat_books(spoken.where("publishedNs is not null"), keep=["publishedNs"]).select(*state)
    ended = discarded_books(frames, pub).select(
        "*", F.lit(-1).cast("long").alias("fhSeqNo"), F.lit(False).alias("isValid"), *[F.lit(0.0).alias(c) for c in values]
    )
    clock = heartbeat_clock(frames).select("session", F.col("tickNs").alias("fhRecvTimeUtcNs"))
    # each step below reads its input more than once, so both results are kept
    states = cut_lineage(spoken.unionByName(ended, allowMissingColumns=True))
    beats = cut_lineage(heartbeat_quotes(states, clock, timeout_ns, by=["session"], since="publishedNs"))
    image = ["sym", "session", "fhRecvTimeUtcNs", "isValid", *values]
    # a heartbeat takes the event time of the last delta at or before it
    events = books.where(F.col("state") == "VALID").select("sym", "fhRecvTimeUtcNs", "exchEventTimeMs", F.lit(0).alias("_k"))
    timed = events.unionByName(beats.select(*image, F.lit(1).alias("_k")), allowMissingColumns=True)
    timed = fill_forward(timed, ["sym"], ["fhRecvTimeUtcNs", "_k", "exchEventTimeMs"], "exchEventTimeMs", "_event").where("_k = 1")
    return pub.select(*image, "exchEventTimeMs", F.lit(False).alias("heartbeat")).unionByName(
        timed.select(*image, F.col("_event").alias("exchEventTimeMs"), F.lit(True).alias("heartbeat"))
    )


def depth_quotes(publications: DataFrame, clock_ns=None) -> DataFrame:
    """Quotes from ``depth_publications``; ``fhSeqNo`` counts the publications of a symbol."""
    values = level_columns()
    numbered = blocked_row_number(
        publications, ["sym"], ["fhRecvTimeUtcNs", "heartbeat"], [floor_div("fhRecvTimeUtcNs", NS_PER_MIN)], "fhSeqNo"
    )
    clock_col = _clock(clock_ns)
    return numbered.select(
        ns_to_timestamp("fhRecvTimeUtcNs").alias("time"),
        "sym",
        *values,
        "isValid",
        "exchEventTimeMs",
        "fhRecvTimeUtcNs",
        "fhSeqNo",
        clock_col.cast("long").alias("tpRecvTimeUtcNs"),
        clock_col.cast("long").alias("rdbApplyTimeUtcNs"),
    ).select(*[f.name for f in QUOTES.fields])


def capture_depth(publications: DataFrame, journal_root: str, clock_ns=None) -> DataFrame:
    """Number and stamp what depth capture publishes, journal it by date; return the journal."""
    write_journal(depth_quotes(publications, clock_ns), journal_root, "quotes")
    return read_journal(publications.sparkSession, journal_root, "quotes").select(*[f.name for f in QUOTES.fields])


def feed_health(
    frames: DataFrame, symbols: DataFrame, publications: DataFrame | None = None, every_ns: int = 5 * NS_PER_SEC
) -> DataFrame:
    """Health rows per handler run and non-empty bucket of received trade and depth frames.

    ``msgsReceived`` counts every trade and depth frame received before the
    bucket's end (junk included, snapshot responses excluded).
    ``msgsPublished`` and ``lastPubTimeUtc`` count what the run published up to the
    bucket's end: accepted trades, and quotes, markers and heartbeats.  The latter are
    ``publications``, rebuilt from the frames if not given.
    """
    run = ["handler", "startTimeUtc"]
    f = unique_frames(frames, ["trade", "depth"])
    b = floor_div("fhRecvTimeUtcNs", every_ns)
    per = f.withColumn("_b", b).groupBy(*run, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("fhRecvTimeUtcNs").alias("_last"),
        F.max_by("connState", F.struct("session", "offset")).alias("connState"),
    )
    accepted_trades = decode_trades(frames).select(*run, "fhRecvTimeUtcNs")
    if publications is None:
        publications = depth_publications(frames, symbols)
    connections = f.where("kind = 'depth'").select("session", *run).distinct()
    published_depth = publications.join(connections, "session").select(*run, "fhRecvTimeUtcNs")
    acc = accepted_trades.unionByName(published_depth).withColumn("_b", b).groupBy(*run, "_b").agg(
        F.count(F.lit(1)).alias("_pub"), F.max("fhRecvTimeUtcNs").alias("_lastPub")
    )
    # cumulative counts per run, computed per day of buckets with earlier days
    # added from a daily summary, so a long run is not one task
    day = floor_div(F.col("_b") * F.lit(every_ns), 86_400 * NS_PER_SEC)
    j = per.join(acc, [*run, "_b"], "left").withColumn("_pub", F.coalesce(F.col("_pub"), F.lit(0).cast("long")))
    j = running_total(
        j, run, "_b", day,
        [("_n", "sum", "_received"), ("_pub", "sum", "_published"), ("_lastPub", "max", "_lastPubSoFar")],
    )
    symbol_count = configured_universe(symbols).select(F.count(F.lit(1)).cast("int")).scalar()
    t = ns_to_timestamp("_last")
    return j.select(
        t.alias("time"),
        "handler",
        "startTimeUtc",
        F.floor((F.unix_micros(t) - F.unix_micros("startTimeUtc")) / F.lit(1_000_000)).cast("long").alias("uptimeSec"),
        F.col("_received").cast("long").alias("msgsReceived"),
        F.col("_published").cast("long").alias("msgsPublished"),
        t.alias("lastMsgTimeUtc"),
        ns_to_timestamp("_lastPubSoFar").alias("lastPubTimeUtc"),
        "connState",
        symbol_count.alias("symbolCount"),
    )


def route_feed(frames: DataFrame, symbols: DataFrame, journal_root: str, rejects_path: str, clock_ns=None) -> DataFrame:
    """Route a mixed feed into the trades, quotes and health journals and
    register ``trades``, ``quotes`` and ``feed_health`` views over them.

    Returns one row per table: its name, rows and distinct symbols or handlers.
    """
    spark = frames.sparkSession
    clock = _clock(clock_ns)
    trades = capture_trades(frames, journal_root, rejects_path, clock)
    published = cut_lineage(depth_publications(frames, symbols))
    quotes = capture_depth(published, journal_root, clock)
    health = feed_health(frames, symbols, published)
    write_journal(health, journal_root, "feed_health")
    health = read_journal(spark, journal_root, "feed_health").drop("date")
    trades.createOrReplaceTempView("trades")
    quotes.createOrReplaceTempView("quotes")
    health.createOrReplaceTempView("feed_health")
    return spark.sql(
        """
        SELECT 'trades' AS `table`, count(*) AS `rows`, count(DISTINCT sym) AS `keys` FROM trades
        UNION ALL SELECT 'quotes', count(*), count(DISTINCT sym) FROM quotes
        UNION ALL SELECT 'feed_health', count(*), count(DISTINCT handler) FROM feed_health
        """
    )
