"""Order-book reconstruction from recorded depth deltas and snapshots.

A book is a sequential fold per symbol and connection.  The fold runs in
Spark tasks: rows are hash-partitioned by book key, sorted by position inside
each partition, and streamed through ``mapInPandas`` in Arrow batches with the
state of the current book carried from one batch to the next, so no task ever
loads a whole book history at once.  Different books run in parallel; a new
connection (session) starts a new book, which is how books are discarded on a
reconnect.

``apply_levels`` splits further: every successful snapshot starts an
independent segment, so even one busy symbol spreads over many tasks.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import repeat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tickyard.functions.ladder import apply_side
from tickyard.functions.ordered import fill_forward
from tickyard.schemas import BOOK_DEPTH, LEVELS

POSITION_BLOCK = 100_000  # offsets per block when carrying values along a session
DOUBLES = ArrayType(DoubleType())


def _split_levels(col: str) -> list:
    return [F.col(col)["price"].alias(f"{col}_px"), F.col(col)["qty"].alias(f"{col}_qty")]


def _zip_levels(px: str, qty: str):
    return F.transform(
        F.arrays_zip(F.col(px).alias("price"), F.col(qty).alias("qty")),
        lambda z: F.struct(z["price"].alias("price"), z["qty"].alias("qty")),
    ).cast(LEVELS)


def unique_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.dropDuplicates(["session", "offset"])


# -- snapshot alignment ----------------------------------------------------------


def align_snapshots(deltas: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Pair each successful snapshot with the deltas it is tested against.

    Candidates are the delta waiting just before the snapshot and the deltas
    after it, up to the next snapshot row of the book, through the first one
    that is not stale.  Labels: ``stale`` (u < S + 1), ``bridging``
    (U <= S + 1 <= u) or ``snapshot_too_old`` (U > S + 1).
    """
    d = unique_deltas(deltas).select("sym", "session", "offset", "firstUpdateId", "finalUpdateId")
    s = snapshots.select("sym", "session", "offset", "success", "lastUpdateId")
    rows = d.select(
        "sym", "session", "offset", "firstUpdateId", "finalUpdateId",
        F.lit(None).cast("long").alias("_snap"),
        F.lit(None).cast("long").alias("_S"),
        F.lit(None).cast("boolean").alias("_ok"),
    ).unionByName(
        s.select(
            "sym", "session", "offset",
            F.lit(None).cast("long").alias("firstUpdateId"), F.lit(None).cast("long").alias("finalUpdateId"),
            F.col("offset").alias("_snap"), F.col("lastUpdateId").alias("_S"), F.col("success").alias("_ok"),
        )
    ).withColumn("_key", F.when(F.col("_snap").isNotNull(), F.struct("_snap", "_S", "_ok")))
    # the latest snapshot row at or before each delta
    rows = fill_forward(rows, ["sym", "session"], ["offset"], "_key", "_seg", ns_col="offset", block_ns=POSITION_BLOCK)
    after = rows.where(F.col("_snap").isNull() & F.col("_seg._ok")).select(
        "sym", "session", "offset", "firstUpdateId", "finalUpdateId",
        F.col("_seg._snap").alias("snapshotOffset"), F.col("_seg._S").alias("lastUpdateId"),
    )
    s1 = F.col("lastUpdateId") + 1
    stale = F.col("finalUpdateId") < s1
    # candidates after the snapshot stop at the first one that is not stale
    first_live = after.where(~stale).groupBy("sym", "session", "snapshotOffset").agg(F.min("offset").alias("_stop"))
    after = after.join(first_live, ["sym", "session", "snapshotOffset"], "left").where(
        F.col("_stop").isNull() | (F.col("offset") <= F.col("_stop"))
    ).drop("_stop")
    # the waiting delta: the last delta before the snapshot
    snaps = s.where("success").select(
        "sym", "session", F.col("offset").alias("snapshotOffset"), "lastUpdateId"
    )
    before = rows.where(F.col("_snap").isNull()).select(
        "sym", "session", "offset", "firstUpdateId", "finalUpdateId",
    )
    prev = fill_forward(
        before.select("sym", "session", "offset", F.struct("offset", "firstUpdateId", "finalUpdateId").alias("_d"))
        .unionByName(snaps.select("sym", "session", F.col("snapshotOffset").alias("offset"), F.lit(None).cast(
            "struct<offset:bigint,firstUpdateId:bigint,finalUpdateId:bigint>").alias("_d"))),
        ["sym", "session"], ["offset"], "_d", "_prev", ns_col="offset", block_ns=POSITION_BLOCK,
    )
    waiting = prev.where(F.col("_d").isNull() & F.col("_prev").isNotNull()).select(
        "sym", "session", F.col("offset").alias("snapshotOffset"),
        F.col("_prev.offset").alias("offset"), F.col("_prev.firstUpdateId").alias("firstUpdateId"),
        F.col("_prev.finalUpdateId").alias("finalUpdateId"),
    ).join(snaps, ["sym", "session", "snapshotOffset"])
    cols = ["sym", "session", "snapshotOffset", "lastUpdateId", "offset", "firstUpdateId", "finalUpdateId"]
    pairs = waiting.select(*cols).unionByName(after.select(*cols))
    label = (
        F.when(F.col("finalUpdateId") < s1, F.lit("stale"))
        .when(F.col("firstUpdateId") > s1, F.lit("snapshot_too_old"))
        .otherwise(F.lit("bridging"))
    )
    return pairs.withColumn("label", label)


# -- ladders under level updates -------------------------------------------------

_LADDER_SCHEMA = StructType(
    [
        StructField("sym", StringType()),
        StructField("session", LongType()),
        StructField("offset", LongType()),
        StructField("snapshotOffset", LongType()),
        StructField("bids_px", DOUBLES),
        StructField("bids_qty", DOUBLES),
        StructField("asks_px", DOUBLES),
        StructField("asks_qty", DOUBLES),
    ]
)


def _as_list(a) -> list:
    return [] if a is None else [float(x) for x in a]


def _ladder_fold(depth: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = None
        bp, bq, ap, aq = [], [], [], []
        for pdf in batches:
            out = []
            cols = [pdf[c].to_numpy() for c in (
                "sym", "session", "snapshotOffset", "offset", "_isSnap",
                "bids_px", "bids_qty", "asks_px", "asks_qty",
            )]
            for sym, session, seg, off, is_snap, bpx, bqt, apx, aqt in zip(*cols):
                k = (sym, int(session), int(seg))
                if is_snap:
                    key = k
                    bp, bq = _as_list(bpx)[:depth], _as_list(bqt)[:depth]
                    ap, aq = _as_list(apx)[:depth], _as_list(aqt)[:depth]
                    continue
                if k != key:
                    continue
                apply_side(bp, bq, zip(_as_list(bpx), _as_list(bqt)), True, depth)
                apply_side(ap, aq, zip(_as_list(apx), _as_list(aqt)), False, depth)
                out.append((sym, int(session), int(off), int(seg), list(bp), list(bq), list(ap), list(aq)))
            if out:
                yield pd.DataFrame(out, columns=[f.name for f in _LADDER_SCHEMA.fields])

    return run


def apply_levels(deltas: DataFrame, snapshots: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Ladders after each delta, seeded from each successful snapshot and
    updated by the following deltas of its book up to the next successful
    snapshot; update ids are not checked."""
    d = unique_deltas(deltas).select(
        "sym", "session", "offset", F.lit(False).alias("_isSnap"), *_split_levels("bids"), *_split_levels("asks"),
        F.lit(None).cast("long").alias("_seed"),
    )
    s = snapshots.where("success").select(
        "sym", "session", "offset", F.lit(True).alias("_isSnap"), *_split_levels("bids"), *_split_levels("asks"),
        F.col("offset").alias("_seed"),
    )
    rows = fill_forward(
        d.unionByName(s), ["sym", "session"], ["offset"], "_seed", "snapshotOffset",
        ns_col="offset", block_ns=POSITION_BLOCK,
    ).where(F.col("snapshotOffset").isNotNull())
    keys = ["sym", "session", "snapshotOffset"]
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, "offset")
    out = ordered.mapInPandas(_ladder_fold(depth), _LADDER_SCHEMA)
    return out.select(
        "sym", "session", "offset", "snapshotOffset",
        _zip_levels("bids_px", "bids_qty").alias("bids"), _zip_levels("asks_px", "asks_qty").alias("asks"),
    )


# -- the book state machine --------------------------------------------------------

INIT, SYNCING, VALID, INVALID = "INIT", "SYNCING", "VALID", "INVALID"
#: Kind of the rows that tell a book beforehand when snapshots will come.
OUTLOOK = "outlook"
#: Kind of the rows that hold a whole book, to go on from later.
SAVED = "saved"

_BOOK_SCHEMA = StructType(
    [
        StructField("sym", StringType()),
        StructField("session", LongType()),
        StructField("offset", LongType()),
        StructField("kind", StringType()),
        StructField("fhRecvTimeUtcNs", LongType()),
        StructField("exchEventTimeMs", LongType()),
        StructField("state", StringType()),
        StructField("event", StringType()),
        StructField("publish", StringType()),
        StructField("bids_px", DOUBLES),
        StructField("bids_qty", DOUBLES),
        StructField("asks_px", DOUBLES),
        StructField("asks_qty", DOUBLES),
    ]
)


#: With the last position that a saved book has seen, and the book as text.
SAVED_SCHEMA = StructType([*_BOOK_SCHEMA.fields, StructField("done", LongType()), StructField("saved", StringType())])


class _Book:
    """State of one book: machine state, ladders, ids and last publication."""

    def __init__(self, depth: int):
        self.depth = depth
        self.state = INIT
        self.snap_id = 0
        self.last_id = 0
        self.event_ms = 0
        self.buffer: list[tuple] = []
        self.bp: list[float] = []
        self.bq: list[float] = []
        self.ap: list[float] = []
        self.aq: list[float] = []
        self.pub_ns: int | None = None
        self.pub_valid: bool | None = None
        self.pub_image: tuple | None = None

    def image(self) -> tuple:
        return (tuple(self.bp), tuple(self.bq), tuple(self.ap), tuple(self.aq))

    def row(self) -> list:
        return [list(self.bp), list(self.bq), list(self.ap), list(self.aq)]

    def apply(self, delta: tuple) -> None:
        _, _, bpx, bqt, apx, aqt, _, self.event_ms = delta
        apply_side(self.bp, self.bq, zip(_as_list(bpx), _as_list(bqt)), True, self.depth)
        apply_side(self.ap, self.aq, zip(_as_list(apx), _as_list(aqt)), False, self.depth)

    def should_publish(self, ns: int, timeout_ns: int | None) -> bool:
        img = self.image()
        if self.pub_ns is None or self.pub_valid is not True:
            return True
        if img != self.pub_image:
            return True
        return timeout_ns is not None and ns >= self.pub_ns + timeout_ns

    def mark_published(self, ns: int, valid: bool) -> None:
        self.pub_ns, self.pub_valid = ns, valid
        self.pub_image = self.image() if valid else None

    def reset(self) -> None:
        self.state, self.event_ms = INIT, 0
        self.bp, self.bq, self.ap, self.aq = [], [], [], []

    def follows(self, delta: tuple) -> bool:
        """Whether no update is missing between the book and this delta."""
        first = delta[0]
        return first <= self.snap_id + 1 if self.state == SYNCING else first == self.last_id + 1

    def handle(self, kind, ns, ev, first, final, snap_id, ok, bpx, bqt, apx, aqt, timeout_ns, replayed_after=-1):
        """Process one delta or snapshot row of this book; returns (event, publication).

        ``replayed_after`` is the id of the next snapshot, if that is known: deltas that
        it already holds needn't wait for it, and with None, none need."""
        depth = self.depth
        if kind == "snapshot":
            if self.state != INIT:
                return "ignored", None
            if not bool(ok):
                self.state = INVALID
                self.buffer.clear()
                return "snapshot_failed", None
            self.bp, self.bq = _as_list(bpx)[:depth], _as_list(bqt)[:depth]
            self.ap, self.aq = _as_list(apx)[:depth], _as_list(aqt)[:depth]
            self.snap_id, self.state = int(snap_id), SYNCING
            pending, self.buffer = self.buffer, []
            for delta in pending:
                if not self.follows(delta):
                    self.reset()
                    self.state = INVALID
                    break
                self.step(delta, ns, timeout_ns, replay=True)
            return "snapshot", None
        delta = (int(first), int(final), _as_list(bpx), _as_list(bqt), _as_list(apx), _as_list(aqt), ns, int(ev))
        if self.state == INIT:
            if replayed_after is not None and (self.buffer or delta[1] > replayed_after):
                self.buffer.append(delta)
            return "buffered", None
        if self.state == INVALID:
            self.state = INIT
            return "dropped", None
        return self.step(delta, ns, timeout_ns, replay=False)

    def to_json(self) -> str:
        """The whole book as text, for a state store."""
        return json.dumps(
            {
                "state": self.state, "snap": self.snap_id, "last": self.last_id, "event": self.event_ms, "buffer": self.buffer,
                "bp": self.bp, "bq": self.bq, "ap": self.ap, "aq": self.aq,
                "pub": [self.pub_ns, self.pub_valid, self.pub_image],
            }
        )

    @classmethod
    def from_json(cls, text: str, depth: int) -> "_Book":
        d = json.loads(text)
        book = cls(depth)
        book.state, book.snap_id, book.last_id = d["state"], d["snap"], d["last"]
        book.event_ms = d["event"]
        book.buffer = [tuple(x) for x in d["buffer"]]
        book.bp, book.bq, book.ap, book.aq = d["bp"], d["bq"], d["ap"], d["aq"]
        book.pub_ns, book.pub_valid, image = d["pub"]
        book.pub_image = None if image is None else tuple(tuple(x) for x in image)
        return book

    def step(self, delta: tuple, ns: int, timeout_ns: int | None, replay: bool) -> tuple[str, str | None]:
        """Apply the id tests to one delta; returns (event, publication)."""
        first, final = delta[0], delta[1]
        if self.state == SYNCING:
            if first > self.snap_id + 1:
                self.reset()
                self.mark_published(ns, False)
                return "snapshot_too_old", "marker"
            if final < self.snap_id + 1:
                return "stale", None
            self.apply(delta)
            self.state, self.last_id = VALID, final
        elif self.state == VALID:
            if first != self.last_id + 1:
                self.reset()
                self.mark_published(ns, False)
                return "sequence_break", "marker"
            self.apply(delta)
            self.last_id = final
        if replay:
            return "applied", None
        if self.should_publish(ns, timeout_ns):
            self.mark_published(ns, True)
            return "applied", "quote"
        return "applied", None


def _book_fold(depth: int, timeout_ns: int | None, save: bool = False):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, book = None, None
        last, waits = -1, None  # the last position, and the one before the first delta that waits
        ahead: deque[tuple] = deque()  # snapshots still to come: offset, and the id if it succeeds
        names = [f.name for f in (SAVED_SCHEMA if save else _BOOK_SCHEMA).fields]
        unsaved = (0, None) if save else ()

        def saved_row() -> tuple:
            book.buffer.clear()
            resume = last if waits is None else waits
            return (*key, resume, SAVED, 0, 0, book.state, None, None, [], [], [], [], last, book.to_json())

        for pdf in batches:
            out = []
            cols = [pdf[c].to_numpy() for c in (
                "sym", "session", "offset", "kind", "fhRecvTimeUtcNs", "eventTimeMs",
                "firstUpdateId", "finalUpdateId", "lastUpdateId", "success",
                "bids_px", "bids_qty", "asks_px", "asks_qty",
            )]
            texts = pdf["saved"].to_numpy() if save else repeat(None)
            for sym, session, off, kind, ns, ev, first, final, snap_id, ok, bpx, bqt, apx, aqt, text in zip(*cols, texts):
                k = (sym, int(session))
                if k != key:
                    if save and key:
                        out.append(saved_row())
                    key, book, last, waits = k, _Book(depth), -1, None
                    ahead.clear()
                if kind == SAVED:
                    book, last = _Book.from_json(text, depth), int(off)
                    continue
                if kind == OUTLOOK:
                    ahead.append((off, int(snap_id) if ok else None))
                    continue
                while ahead and ahead[0][0] <= off:
                    ahead.popleft()
                ns, next_id = int(ns), ahead[0][1] if ahead else None
                event, publish = book.handle(kind, ns, ev, first, final, snap_id, ok, bpx, bqt, apx, aqt, timeout_ns, next_id)
                out.append(
                    (sym, int(session), int(off), kind, ns, book.event_ms,
                     book.state, event, publish, list(book.bp), list(book.bq), list(book.ap), list(book.aq), *unsaved)
                )
                if event != "buffered":
                    waits = None
                elif waits is None:
                    waits = last
                last = int(off)
            if out:
                yield pd.DataFrame(out, columns=names)
        if save and key:
            yield pd.DataFrame([saved_row()], columns=names)

    return run


def book_events(deltas: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Deltas and snapshot responses of every book as one positioned stream."""
    d = unique_deltas(deltas).select(
        "sym", "session", "offset", F.lit("delta").alias("kind"), "fhRecvTimeUtcNs", "eventTimeMs",
        "firstUpdateId", "finalUpdateId", F.lit(None).cast("long").alias("lastUpdateId"),
        F.lit(None).cast("boolean").alias("success"), *_split_levels("bids"), *_split_levels("asks"),
    )
    s = snapshots.dropDuplicates(["session", "offset"]).select(
        "sym", "session", "offset", F.lit("snapshot").alias("kind"), "fhRecvTimeUtcNs",
        F.lit(0).cast("long").alias("eventTimeMs"),
        F.lit(None).cast("long").alias("firstUpdateId"), F.lit(None).cast("long").alias("finalUpdateId"),
        "lastUpdateId", "success", *_split_levels("bids"), *_split_levels("asks"),
    )
    return d.unionByName(s)


def rebuild_books(
    deltas: DataFrame,
    snapshots: DataFrame,
    depth: int = BOOK_DEPTH,
    timeout_ns: int | None = 50_000_000,
) -> DataFrame:
    """Reconcile snapshots and deltas into a book and a state after every row.

    States: INIT buffers deltas until a snapshot arrives; a successful
    snapshot seeds the ladders (first ``depth`` levels as sent) and replays the
    buffer by the id tests (SYNCING: skip stale deltas, then bridge into VALID).
    A gap during that replay makes the book INVALID without a marker; a gap
    between the snapshot and a later delta falls back to INIT with one.  VALID applies a delta only
    when its first id follows the last applied id and otherwise falls back to
    INIT, even for a duplicate; a failed snapshot makes the book INVALID, and
    the next delta is dropped on the way back to INIT.  Snapshots arriving in
    any other state are ignored.  Each new session starts a fresh book.

    ``publish`` marks rows that publish a quote (the book changed, validity
    changed, or ``timeout`` passed since the last publication) or an invalid
    marker (the delta sequence broke).  ``exchEventTimeMs`` is the event time of the
    last delta in the book (0: none).  Buffered deltas replayed at a snapshot
    do not publish.

    Each book first learns where its snapshots are, so that only deltas which a
    snapshot will replay are kept for it: a book whose snapshot never comes, fails or
    comes late takes no more memory than others.
    """
    return with_ladders(fold_books(book_events(deltas, snapshots), depth, timeout_ns))


def fold_books(ev: DataFrame, depth: int, timeout_ns: int | None, saved: DataFrame | None = None) -> DataFrame:
    """Run the state machine over ``book_events``, one task for each book.

    ``saved`` holds books to go on from: ``sym, session, offset, saved``, their events
    being those after ``offset``.  With it, the result ends every book with a row of kind
    ``saved``, whose ``offset`` lies before the deltas that still wait for a snapshot.
    """
    # times are kept: a null would turn the whole column of a batch into doubles, which round them
    times = ["fhRecvTimeUtcNs", "eventTimeMs"]
    outlook = ev.where("kind = 'snapshot'").select("sym", "session", "offset", F.lit(OUTLOOK).alias("kind"), *times, "lastUpdateId", "success")
    keys = ["sym", "session"]
    rows = ev.unionByName(outlook, allowMissingColumns=True)
    if saved is not None:
        zero = [F.lit(0).cast("long").alias(c) for c in times]
        begun = saved.select("sym", "session", "offset", F.lit(SAVED).alias("kind"), *zero, "saved")
        rows = rows.unionByName(begun, allowMissingColumns=True)
    rank = F.when(F.col("kind") == SAVED, 0).when(F.col("kind") == OUTLOOK, 1).otherwise(2)
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, rank, "offset")
    return ordered.mapInPandas(_book_fold(depth, timeout_ns, saved is not None), _BOOK_SCHEMA if saved is None else SAVED_SCHEMA)


def with_ladders(folded: DataFrame) -> DataFrame:
    """Rows of ``fold_books`` with each side of the book as one list of levels."""
    return folded.select(
        "sym", "session", "offset", "kind", "fhRecvTimeUtcNs", "exchEventTimeMs", "state", "event", "publish",
        _zip_levels("bids_px", "bids_qty").alias("bids"), _zip_levels("asks_px", "asks_qty").alias("asks"),
    )


def flat_books(books: DataFrame, depth: int = BOOK_DEPTH, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of ``rebuild_books`` with their ladders as the 20 level columns of quotes,
    and the further columns ``keep``.

    A row that publishes an invalid marker is all zeros with ``isValid`` false."""
    from tickyard.functions.book import flatten_ladders
    from tickyard.functions.timecols import ns_to_timestamp

    is_quote = ~F.col("publish").eqNullSafe("marker")
    empty = F.array().cast(LEVELS)
    return books.select(
        ns_to_timestamp("fhRecvTimeUtcNs").alias("time"),
        "sym",
        *flatten_ladders(
            F.when(is_quote, F.col("bids")).otherwise(empty), F.when(is_quote, F.col("asks")).otherwise(empty), depth
        ),
        is_quote.alias("isValid"),
        F.when(is_quote, F.col("exchEventTimeMs")).otherwise(F.lit(0).cast("long")).alias("exchEventTimeMs"),
        "fhRecvTimeUtcNs",
        "session",
        "offset",
        *keep,
    )


def published_quotes(books: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Quote images and invalid markers published by ``rebuild_books``."""
    return flat_books(books.where(F.col("publish").isNotNull()), depth)


def invalid_markers(books: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """The all-zero invalid quotes emitted where a book's delta sequence broke."""
    return published_quotes(books.where(F.col("publish") == "marker"), depth)


def reset_on_reconnect(books: DataFrame) -> DataFrame:
    """How each new connection restarted a symbol's book: the first row of every
    session after the first, with the state and depth the book started from,
    next to the state the previous session ended in.

    Sessions are few per symbol, so the comparison with the previous session
    runs over one summary row per (symbol, session).
    """
    from pyspark.sql import Window

    per = books.groupBy("sym", "session").agg(
        F.min_by(F.struct("offset", "state", F.size("bids").alias("bidLevels"), F.size("asks").alias("askLevels")),
                 F.col("offset")).alias("_first"),
        F.max_by(F.struct("offset", "state"), F.col("offset")).alias("_last"),
    )
    w = Window.partitionBy("sym").orderBy("session")
    prev = F.lag("_last").over(w)
    prev_session = F.lag("session").over(w)
    return per.select(
        "sym",
        "session",
        F.col("_first.offset").alias("firstOffset"),
        F.col("_first.state").alias("stateAfterFirst"),
        F.col("_first.bidLevels").alias("bidLevelsAfterFirst"),
        F.col("_first.askLevels").alias("askLevelsAfterFirst"),
        prev_session.alias("previousSession"),
        prev["state"].alias("previousEndState"),
    ).where(F.col("previousSession").isNotNull())
