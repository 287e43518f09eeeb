"""Document fingerprints that tell how much two versions share.

A text is a set of passages (sentences and lines, long ones cut further at places
that depend on the words there only).  Their digests go into an
invertible Bloom lookup table: each digest is added to one cell in each of three
parts.  Subtracting two tables cancels what both texts hold, and peeling cells
with a single digest recovers the rest.  If the tables are too small for the
difference, larger ones are made until peeling succeeds.

The tables of a batch of documents lie side by side in arrays, so every step
serves all of them at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.llm.units import units

#: Cells in each part of a fingerprint.
CELLS = 4
BATCH = 500
_CHECK = np.uint64(0x9E3779B97F4A7C15)
#: Odd multipliers that place a digest in each part.
_PLACES = (np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9), np.uint64(0x27D4EB2F165667C5))


def all_digests(texts: list[str]) -> list[np.ndarray]:
    """For each text one digest per passage; a passage that repeats counts with its occurrence."""
    cut = units([t.encode("utf-8") for t in texts])
    begins, starts, first = cut.begins.tolist(), cut.starts.tolist(), cut.first.tolist()
    out = []
    for begin, end, low, high in zip(begins, begins[1:], first, first[1:]):
        times: Counter[bytes] = Counter()
        digests = []
        edges = [begin, *starts[low + 1 : high], end - 1]
        for a, z in zip(edges, edges[1:]):
            passage = cut.data[a:z].strip(b"\n").removesuffix(b" ")
            if passage:
                digests.append(xxhash.xxh64_intdigest(passage, times[passage]))
                times[passage] += 1
        out.append(np.array(digests, np.uint64).view(np.int64))
    return out


def passage_digests(text: str) -> np.ndarray:
    return all_digests([text])[0]


class LookupTables:
    """Lookup tables side by side; a cell holds a count, a sum of digests and a sum of their checks."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells
        self.begin = np.cumsum(len(_PLACES) * cells) - len(_PLACES) * cells
        self.sums = np.zeros((3, int(len(_PLACES) * cells.sum())), np.int64)

    def add(self, table: np.ndarray, digest: np.ndarray, sign: np.ndarray) -> np.ndarray:
        """Add digests to their tables, or subtract them; returns the cells they touch."""
        cells = self.cells[table]
        spread = digest.view(np.uint64)
        places = np.concatenate(
            [self.begin[table] + n * cells + ((spread * m) >> np.uint64(20)).astype(np.int64) % cells for n, m in enumerate(_PLACES)]
        )
        for total, value in zip(self.sums, (sign, digest * sign, _check(digest) * sign)):
            np.add.at(total, places, np.tile(value, len(_PLACES)))
        return places

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out every digest that can be told apart: its table, itself and its sign."""
        found = [(np.empty(0, np.int64),) * 3]
        cells = np.arange(self.sums.shape[1])
        while len(cells):
            cells = cells[np.abs(self.sums[0, cells]) == 1]
            sign = self.sums[0, cells]
            digest = self.sums[1, cells] * sign
            single = _check(digest) * sign == self.sums[2, cells]
            table = np.searchsorted(self.begin, cells[single], "right") - 1
            digest, sign = digest[single], sign[single]
            order = np.lexsort((digest, table))
            table, digest, sign = table[order], digest[order], sign[order]
            new = np.ones(len(table), bool)
            new[1:] = (table[1:] != table[:-1]) | (digest[1:] != digest[:-1])
            found.append((table[new], digest[new], sign[new]))
            cells = np.unique(self.add(table[new], digest[new], -sign[new]))
        return tuple(map(np.concatenate, zip(*found)))

    def left_over(self) -> np.ndarray:
        """Which tables still hold anything."""
        return np.logical_or.reduceat(self.sums.any(axis=0), self.begin) if len(self.begin) else np.zeros(0, bool)


def _check(digest: np.ndarray) -> np.ndarray:
    """Not linear in the digest, so that a sum of digests doesn't pass for one."""
    mixed = digest.view(np.uint64) * _CHECK
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _CHECK
    return (mixed >> np.uint64(32)).astype(np.int64)


def _filled(texts: list[np.ndarray], cells: np.ndarray, sign: int = 1, into: LookupTables | None = None) -> LookupTables:
    tables = into or LookupTables(cells)
    digest = np.concatenate([np.empty(0, np.int64), *texts])
    tables.add(np.repeat(np.arange(len(texts)), list(map(len, texts))), digest, np.full(len(digest), sign))
    return tables


def fingerprints(texts: list[np.ndarray]) -> list[str]:
    """The first table of every text, given its digests, in hexadecimal."""
    tables = _filled(texts, np.full(len(texts), CELLS))
    each = tables.sums.reshape(3, len(texts), -1).transpose(1, 2, 0).astype("<i8")
    return [t.tobytes().hex() for t in each]


def changed_passages(old: list[np.ndarray], new: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests that only one version of a pair holds: the pair, the digest, and 1 (old) or -1 (new).

    Fingerprint-sized tables are tried first; where they don't suffice, tables
    with room for all digests of both, and from there twice the size each time."""
    pairs = np.arange(len(old))
    cells = np.full(len(old), CELLS)
    room = np.array([len(a) + len(b) for a, b in zip(old, new)], np.int64) // 2
    found = [(np.empty(0, np.int64),) * 3]
    while len(pairs):
        tables = _filled([old[i] for i in pairs], cells)
        tables = _filled([new[i] for i in pairs], cells, -1, tables)
        table, digest, sign = tables.peel()
        failed = tables.left_over()
        done = ~failed[table]
        found.append((pairs[table[done]], digest[done], sign[done]))
        pairs, cells = pairs[failed], np.maximum(2 * cells[failed], room[pairs[failed]])
    return tuple(map(np.concatenate, zip(*found)))


def likeness(old: list[np.ndarray], new: list[np.ndarray]) -> np.ndarray:
    """Shared passages as a part of all, for each pair; 1 if both texts have none."""
    pair, _, sign = changed_passages(old, new)
    gone = np.bincount(pair[sign == 1], minlength=len(old))
    come = np.bincount(pair[sign == -1], minlength=len(old))
    shared = np.array(list(map(len, old)), np.int64) - gone
    every = shared + gone + come
    return np.where(every > 0, shared / np.maximum(every, 1), 1.0)


def compare_versions(texts: DataFrame, first: str, others: list[str]) -> DataFrame:
    """Fingerprints of text columns and their likeness to the first one.

    Adds ``<column>_print`` for ``first`` and every column of ``others``, and
    ``<column>_likeness`` (0 to 1) for the others, and drops the texts.  Null
    texts are empty; equal texts have equal fingerprints and likeness 1.
    """
    columns = [first, *others]
    rest = [c for c in texts.columns if c not in columns]
    plain = texts.select(*rest, *(F.coalesce(c, F.lit("")).alias(c) for c in columns))
    schema = texts.select(
        *rest, *(F.lit("").alias(f"{c}_print") for c in columns), *(F.lit(0.0).alias(f"{c}_likeness") for c in others)
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for low in range(0, b.num_rows, BATCH):
                part = b.slice(low, BATCH)
                digests = [all_digests(part[c].to_pylist()) for c in columns]
                made = [*(pa.array(fingerprints(d)) for d in digests), *(pa.array(likeness(digests[0], d)) for d in digests[1:])]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in rest), *made], [f.name for f in schema])

    return plain.mapInArrow(run, schema)
