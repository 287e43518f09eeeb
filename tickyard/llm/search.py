"""Ranked lexical search by pipelined term partitioning.

The documents are indexed in shards: for every term of the queries, which documents
of the shard hold it and how often.  The terms have a few owners, the rarest terms
the first.  A bundle of queries visits all owners in turn, for each shard on its own,
and carries the scores that its queries have collected so far, for the documents that
have any.  Each owner adds the contributions of its terms; the last one keeps the
best documents of the shard, of which the best of all shards are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickyard.llm.common import text_or_empty
from tickyard.llm.terms import count_terms
from tickyard.tables import cut_lineage

TOP = 20
#: Least weights of the terms of each owner but the last, which are held by about
#: 0.7 % and 8 % of the documents.  Late owners have the frequent terms, so that
#: bundles carry few scores.
OWNERS = (5000, 2500)
#: Queries that travel together.
BUNDLE = 256
#: Most documents of a shard.
SHARD = 16_384
#: Size of the filter that most terms of no query fail, in bits.  The rest fail a join.
FILTER = 1 << 20
#: Stands for a null id, which sorts first.
NULL_ID = -(2**63)


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term, times`` of the texts of ``item_id, text``.

    Exact repeats of a row count once; rows that share an id are one query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for found in count_terms(b["text"].to_pylist()):
                terms = found.terms.take(pa.array(found.term))
                yield pa.RecordBatch.from_arrays([b["item_id"].take(pa.array(found.row)), terms, pa.array(found.count)], ["item_id", "term", "times"])

    texts = queries.select(F.coalesce(F.col("item_id").cast("long"), F.lit(NULL_ID)).alias("item_id"), text_or_empty().cast("binary").alias("text"))
    return texts.distinct().mapInArrow(run, "item_id long, term binary, times long").groupBy("item_id", "term").agg(F.sum("times").alias("times"))


class _Shard:
    """Index of up to ``SHARD`` documents."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.lengths: list[np.ndarray] = []
        self.terms: dict[bytes, list[tuple[np.ndarray, np.ndarray]]] = {}

    def add(self, ids: list[int], texts: list[bytes], listed: np.ndarray) -> None:
        lengths = np.zeros(len(ids), np.int64)
        for found in count_terms(texts):
            lengths += np.bincount(found.row, found.count, len(ids)).astype(np.int64)
            terms = found.terms.to_pylist()
            known = listed[[xxhash.xxh64_intdigest(t, 42) % FILTER for t in terms]] if terms else np.zeros(0, bool)
            starts = np.searchsorted(found.term, np.arange(len(terms) + 1))
            for term in np.flatnonzero(known):
                part = slice(starts[term], starts[term + 1])
                self.terms.setdefault(terms[term], []).append((found.row[part] + len(self.ids), found.count[part]))
        self.ids += ids
        self.lengths.append(lengths)

    def rows(self, number: int) -> pa.RecordBatch:
        """A row for the documents (ids and lengths) and one for each term (places and counts)."""
        lengths = np.concatenate([np.zeros(0, np.int64), *self.lengths])
        rows = [(None, np.array(self.ids, np.int64).tobytes(), lengths.tobytes(), int((lengths > 0).sum()), int(lengths.sum()))]
        for term, parts in self.terms.items():
            at, count = map(np.concatenate, zip(*parts))
            if len(parts) > 1:  # a long text may come in several parts
                at, same = np.unique(at, return_inverse=True)
                count = np.bincount(same, count)
            rows.append((term, at.astype(np.uint16).tobytes(), count.astype(np.int32).tobytes(), len(at), 0))
        kinds = (pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays([pa.array([number] * len(rows), pa.int64()), *columns], ["shard", "term", "docs", "counts", "held", "length"])


def index_documents(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Index of all documents for the ``term`` column of ``terms``, in shards.

    Each shard has a row without a term, with the ids and lengths of its documents,
    how many of them have terms (``held``) and their total ``length``, and a row for
    each term with the places and counts of the documents that hold it.  Some terms
    that aren't in ``terms`` may be listed too."""
    bits = F.pmod(F.xxhash64("term"), F.lit(FILTER)).cast("int")
    listed = np.zeros(FILTER, bool)
    listed[[r[0] for r in terms.select(bits).distinct().collect()]] = True  # at most FILTER numbers
    packed = np.packbits(listed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed).astype(bool)
        number, shard = TaskContext.get().partitionId() << 32, _Shard()
        for b in batches:
            for low in range(0, b.num_rows, 1000):
                part = b.slice(low, 1000)
                if len(shard.ids) + part.num_rows > SHARD:
                    yield shard.rows(number)
                    number, shard = number + 1, _Shard()
                shard.add(part["doc_id"].to_pylist(), part["text"].to_pylist(), known)
        if shard.ids:
            yield shard.rows(number)

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(run, "shard long, term binary, docs binary, counts binary, held long, length long")


CARRIED = "shard long, bundle int, item_id long, docs binary, scores binary"
FOUND = "item_id long, doc_id long, score long"


def _owner(n_docs: int, length: int, top: int | None):
    """The step of one owner, for a bundle of queries and a shard.

    The first table is what the bundle carries: the shard's documents (no item) and
    the scores of each item; the second the owner's terms.  The last owner gets
    ``top`` and returns results instead."""

    def step(key: tuple, carried: pa.Table, owned: pa.Table) -> pa.Table:
        items: dict[int, np.ndarray] = {}
        ids = lengths = np.zeros(0, np.int64)
        rows = list(zip(*(carried[c].to_pylist() for c in ("item_id", "docs", "scores"))))
        for item, docs, scores in rows:
            if item is None:
                ids, lengths = np.frombuffer(docs, np.int64), np.frombuffer(scores, np.int64)
        for item, docs, scores in rows:
            if item is not None:
                items[item] = np.zeros(len(ids), np.int64)
                items[item][np.frombuffer(docs, np.uint16)] = np.frombuffer(scores, np.int64)
        long = 100 - 25 + 25 * lengths * n_docs // max(length, 1)
        for docs, counts, asked in zip(*(owned[c].to_pylist() for c in ("docs", "counts", "asked"))):
            at, count = np.frombuffer(docs, np.uint16), np.frombuffer(counts, np.int32).astype(np.int64)
            share = 1_000_000_000 * count // (1000 * count + 12 * long[at])
            for ask in asked:
                if ask["item_id"] not in items:
                    items[ask["item_id"]] = np.zeros(len(ids), np.int64)
                items[ask["item_id"]][at] += ask["weight"] * share
        if top is None:
            found = [(None, ids.tobytes(), lengths.tobytes())]
            for item, scores in items.items():
                at = np.flatnonzero(scores)
                found.append((item, at.astype(np.uint16).tobytes(), scores[at].tobytes()))
            shard, bundle = (k.as_py() for k in key)
            columns = [[shard] * len(found), [bundle] * len(found), *zip(*found)]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
            return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["shard", "bundle", "item_id", "docs", "scores"])
        best = [np.zeros((3, 0), np.int64)]
        for item, scores in items.items():
            at = np.flatnonzero(scores)
            if len(at) > top:
                at = at[scores[at] >= np.partition(scores[at], -top)[-top]]
            at = at[np.lexsort((ids[at], -scores[at]))[:top]]
            best.append(np.stack([np.full(len(at), item), ids[at], scores[at]]))
        return pa.table(list(np.concatenate(best, axis=1)), ["item_id", "doc_id", "score"])

    return step


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of every query: ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id, text``; documents are ``doc_id, text``.  Terms are runs
    of ASCII letters and digits and of any characters beyond ASCII; only A-Z are
    lower-cased.  A term that few documents hold weighs more; further occurrences in
    a document add less and less, and less in a long document.  Scores are whole
    numbers, so they don't depend on the order of additions.  Equal scores rank by id.

    Null and empty texts have no terms: such documents are never found, and such
    queries find nothing.  Every row of ``docs`` is a document, repeats too.  Null
    ids sort first.
    """
    asked = cut_lineage(query_terms(queries))
    index = cut_lineage(index_documents(docs, asked))
    totals = index.where("term is null").agg(F.sum("held"), F.sum("length")).first()
    n_docs, length = (x or 0 for x in totals)

    held = index.where("term is not null").groupBy("term").agg(F.sum("held").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    bundles = max(-(-asked.select("item_id").distinct().count() // BUNDLE), 1)
    weighted = asked.join(held, "term").withColumn("weight", weight)
    owner = sum(((F.col("weight") < least).cast("int") for least in OWNERS), F.lit(0))
    asks = cut_lineage(
        weighted.groupBy(owner.alias("owner"), "term", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int").alias("bundle")).agg(
            F.collect_list(F.struct("item_id", (F.col("weight") * F.col("times")).alias("weight"))).alias("asked")
        )
    )
    start = index.where("term is null").withColumnsRenamed({"shard": "number", "docs": "ids", "counts": "lengths"})
    carried = start.select(
        F.col("number").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"),
        F.lit(None).cast("long").alias("item_id"),
        F.col("ids").alias("docs"),
        F.col("lengths").alias("scores"),
    )
    for number in range(len(OWNERS) + 1):
        last = number == len(OWNERS)
        owned = index.join(asks.where(F.col("owner") == number), "term").select("shard", "bundle", "docs", "counts", "asked")
        visit = carried.groupBy("shard", "bundle").cogroup(owned.groupBy("shard", "bundle"))
        carried = visit.applyInArrow(_owner(n_docs, length, top if last else None), FOUND if last else CARRIED)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    known = (F.when(F.col(c) != NULL_ID, F.col(c)).alias(c) for c in ("item_id", "doc_id"))
    item, doc = known
    return carried.withColumn("rank", rank).where(F.col("rank") <= top).select(item, F.col("rank").cast("int").alias("rank"), doc, "score")
