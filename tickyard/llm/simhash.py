"""SimHash near-duplicate detection over a grid of bit counts.

A document's fingerprint has 64 bits, each the majority over the hashes of its
word shingles.  Fingerprints link at a few differing bits.  To find the links,
a fingerprint is cut into 2-bit segments and mapped to their bit counts.  The
Manhattan distance of two count vectors is at most the number of differing
bits, so linked points lie within ``max_bits`` steps of each other and, in one
half of the vector, within half as many.  Every point enters the grid cells
within a quarter of ``max_bits`` steps of each of its halves: two points that
are close in a half then share a cell.  Pairs in a cell pass the Manhattan
bound first and the exact bit distance last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.llm.common import packed, slim
from tickyard.llm.components import connected_components
from tickyard.tables import cut_lineage

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_BITS = 4
#: Segments in one half of a fingerprint; each counts 0, 1 or 2 bits.
HALF_SEGMENTS = 16
#: Shingles hashed at a time, so that a long text needs little memory.
SHINGLE_CHUNK = 200_000
#: Groups up to this size are compared whole with array operations.
SMALL_GROUP = 32
LOW_BITS = np.uint64(0x5555555555555555)


def fingerprint(text: bytes, width: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """Fingerprint of one text as an unsigned number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends.tolist()[width - 1 :] or [len(flat)]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLE_CHUNK):
        h = np.array([digest(flat[s:e], seed) for s, e in zip(starts[at:], ends[at : at + SHINGLE_CHUNK])], ">u8")
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> DataFrame:
    """``doc_id, text_key, fp`` of every row; ``fp`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = np.array([fingerprint(t, width, seed) for t in map(pa.BinaryScalar.as_py, b["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["text_key"], pa.array(fp.view(np.int64))], ["doc_id", "text_key", "fp"])

    binary = slim(docs).withColumn("text", F.col("text").cast("binary"))
    return binary.mapInArrow(run, "doc_id long, text_key long, fp long")


def segment_counts(fp: np.ndarray) -> np.ndarray:
    """Bit counts of the 2-bit segments, lowest segment first."""
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    pair = (fp[:, None] >> shifts) & np.uint64(3)
    return ((pair & np.uint64(1)) + (pair >> np.uint64(1))).astype(np.int64)


def grid_cells(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells that each fingerprint enters: both halves' own cell and all cells one step away.

    Returns the index of the fingerprint and the cell of every entry."""
    counts = segment_counts(fp)
    place = 3 ** np.arange(HALF_SEGMENTS, dtype=np.int64)
    index, cells = [], []
    rows = np.arange(len(fp))
    for half in (0, 1):
        c = counts[:, half * HALF_SEGMENTS : (half + 1) * HALF_SEGMENTS]
        own = c @ place + half * 3**HALF_SEGMENTS
        index.append(rows)
        cells.append(own)
        for step in (-1, 1):
            i, segment = np.nonzero((c + step >= 0) & (c + step <= 2))
            index.append(i)
            cells.append(own[i] + step * place[segment])
    return np.concatenate(index), np.concatenate(cells)


def unary_counts(fp: np.ndarray) -> np.ndarray:
    """Segment counts in unary, so that differing bits give the Manhattan distance."""
    high = fp >> np.uint64(1)
    return ((fp | high) & LOW_BITS) | ((fp & high & LOW_BITS) << np.uint64(1))


def near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs are linked: the Manhattan bound first, then the exact distance."""
    out = np.bitwise_count(unary_counts(a) ^ unary_counts(b)) <= max_bits
    out[out] = np.bitwise_count((a ^ b)[out]) <= max_bits
    return out


def _spanning_links(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within one large cell.

    A reached fingerprint is compared only with those not reached yet, so a
    dense cluster costs a few passes and yields fewer links than members."""
    todo = fps
    while len(todo):
        reached, todo = [todo[0]], todo[1:]
        while reached and len(todo):
            p = np.full(1, reached.pop())
            hit = near(np.broadcast_to(p, len(todo)), todo, max_bits)
            if hit.any():
                yield np.broadcast_to(p, hit.sum()), todo[hit]
                reached.extend(todo[hit])
                todo = todo[~hit]


def cell_links(cell: np.ndarray, fp: np.ndarray, max_bits: int) -> np.ndarray:
    """Linked pairs of fingerprints, given whole cells in order."""
    bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
    sizes = np.diff(bounds)
    found = []
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    c, f = cell[small], fp[small]
    for lag in range(1, SMALL_GROUP):
        at = np.flatnonzero(c[lag:] == c[:-lag])
        if not len(at):
            break
        at = at[near(f[at], f[at + lag], max_bits)]
        found.append((f[at], f[at + lag]))
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        found.extend(_spanning_links(fp[bounds[k] : bounds[k + 1]], max_bits))
    if not found:
        return np.empty((0, 2), np.int64)
    a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
    return np.unique(np.stack([a, b], 1), axis=0)


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints connected at ``max_bits`` or fewer bits.

    ``fps`` has distinct values in a long column ``fp``."""
    if not 0 <= max_bits <= 5:
        raise ValueError("the grid of single steps finds up to 5 differing bits")

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = b["fp"].to_numpy(zero_copy_only=False)
            for at in range(0, len(fp), 5_000):
                part = fp[at : at + 5_000]
                i, cells = grid_cells(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(part[i])], ["cell", "fp"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(cell: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            pairs = cell_links(cell, fp.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for b in batches:
            cell, fp = (b[c].to_numpy(zero_copy_only=False) for c in ("cell", "fp"))
            if not len(cell):
                continue
            first_of_last = int(np.searchsorted(cell, cell[-1]))
            if first_of_last:
                whole = [*held, (cell[:first_of_last], fp[:first_of_last])]
                yield emit(*(np.concatenate(x) for x in zip(*whole)))
                held = []
            elif held and held[-1][0][-1] != cell[0]:
                yield emit(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((cell[first_of_last:], fp[first_of_last:]))
        if held:
            yield emit(*(np.concatenate(x) for x in zip(*held)))

    entries = fps.select("fp").mapInArrow(enter, "cell long, fp long")
    ordered = entries.repartition("cell").sortWithinPartitions("cell")
    return ordered.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and the smallest id it is connected to.

    Returns ``doc_id, text_key, fp, root, component_id``, one row per input row;
    ``root`` is a fingerprint that names the component even where ids repeat.
    Documents without words have fingerprint 0 and link like any other.  Null
    ids never name a component unless all its ids are null.
    """
    prints = cut_lineage(fingerprints(docs, width))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")))
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    return prints.join(named, "fp").select("doc_id", "text_key", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies: of each group, the row with the smallest
    id (of rows that share it, the one with the smallest text hash) stays whole."""
    members = near_duplicates(docs, width, max_bits)
    chosen = (
        members.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root", "component_id")
        .agg(F.min("text_key").alias("kept_key"), F.count("*").alias("rows"))
    )
    rows = packed(docs)
    kept = rows.join(chosen, rows["doc_id"].eqNullSafe(chosen["component_id"]) & (rows["text_key"] == chosen["kept_key"]))
    repeated = kept.where("rows > 1").dropDuplicates(["root"])
    return kept.where("rows = 1").unionAll(repeated).select("row.*")
