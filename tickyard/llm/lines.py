"""Removal of repeated passages by overlapping windows of three lines or short units.

A passage may be part of a line, so besides whole lines the windows also run
over sentences and parts of long sentences.  Those windows have a minimum number
of words, so that phrases which occur again by chance stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickyard.llm.common import packed, slim
from tickyard.llm.units import Units, units

WINDOW_LINES = 3
#: Least number of words in a window that isn't made of whole lines.
WINDOW_WORDS = 24
#: Documents cut at a time.
BATCH = 500
#: The lower half of a hash.
LOW = 2**32 - 1


def _unit_windows(cut: Units, width: int) -> tuple[np.ndarray, np.ndarray]:
    """From every unit on, the fewest units that are ``width`` or more and have enough words."""
    at = np.arange(len(cut.starts))
    after = np.maximum(at + width, np.searchsorted(cut.words, cut.words[:-1] + WINDOW_WORDS))
    whole = after <= np.repeat(cut.first[1:], np.diff(cut.first))
    return cut.starts[whole], cut.ends[after[whole] - 1]


def _line_windows(cut: Units, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``width`` whole lines that aren't all blank."""
    ends = np.flatnonzero(np.frombuffer(cut.data, np.uint8) == 10)
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    start, end = starts[: max(len(ends) - width + 1, 0)], ends[width - 1 :]
    same = np.searchsorted(cut.begins, start, "right") == np.searchsorted(cut.begins, end, "right")
    filled = np.searchsorted(cut.ends, start, "right") < np.searchsorted(cut.starts, end)
    return start[same & filled], end[same & filled]


def _compared(rank: np.ndarray, start: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a batch in an order that groups equal ones, the first of each
    group, and which come later than it (in a document of higher rank or further on)."""
    order = np.lexsort((start, rank, hashes[:, 1], hashes[:, 0]))
    new = np.append(True, (np.diff(hashes[order], axis=0) != 0).any(axis=1))[: len(order)]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return order, first, (rank[order] != rank[first]) | (start[order] != start[first])


def repeated_ranges(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Byte ranges to remove, as ``doc_id, text_key, ranges`` (an array per document).

    ``text_key`` is the lower half of the text's hash.

    Of equal windows in the whole corpus the first stays (smallest id, then text
    hash, then position; null ids first); each later one is a range to remove,
    without what it shares with the first one where the two overlap.

    Equal windows are compared within a batch of documents first, and only the
    first of them with those of other batches, so that a very frequent passage
    doesn't burden one task.  If that one turns out to be a repeat too, it is
    removed as well, and with it what the later ones share with it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for low in range(0, b.num_rows, BATCH):
                part = b.slice(low, BATCH)
                cut = units(part["text"].to_pylist(), short=False)
                start, end = map(np.concatenate, zip(_unit_windows(cut, width), _line_windows(cut, width)))
                if not len(start):
                    continue
                data, digest = memoryview(cut.data), xxhash.xxh3_128_digest
                hashes = np.frombuffer(b"".join([digest(data[a:z]) for a, z in zip(start.tolist(), end.tolist())]), "<i8").reshape(-1, 2)
                row = np.searchsorted(cut.begins, start, "right") - 1
                start, size = start - cut.begins[row], end - start
                places = [(i is not None, i or 0, k) for i, k in zip(part["doc_id"].to_pylist(), part["text_key"].to_pylist())]
                ranks = {p: n for n, p in enumerate(sorted(set(places)))}
                rank = np.array([ranks[p] for p in places])[row]
                order, first, later = _compared(rank, start, hashes)
                shared = np.where(rank[order] == rank[first], start[first] + size[first] - start[order], 0)
                shared = np.where(later, np.maximum(shared, 0), 0)
                row, start, size, hashes = row[order], start[order] + shared, size[order] - shared, hashes[order]
                # Known repeats need no comparison; their places deal them out evenly.
                h1, h2 = (np.where(later, n, h) for n, h in zip((start, row), hashes.T))
                text_keys = part["text_key"].to_numpy()[row]
                columns = [part["doc_id"].take(pa.array(row)), start << 32 | size << 1 | later, h1, h2 << 32 | text_keys & LOW]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "place", "h1", "keys"])

    texts = slim(docs).select(F.col("doc_id").cast("long"), "text_key", F.col("text").cast("binary").alias("text"))
    # Shuffled rows are short: place, size and whether it is a known repeat are one number,
    # and so are the second half of the window's hash (32 bits) and the text's.
    windows = texts.mapInArrow(run, "doc_id long, place long, h1 long, keys long").repartition("h1")
    windows = windows.select("doc_id", "place", "h1", F.shiftright("keys", 32).alias("h2"), F.col("keys").bitwiseAND(F.lit(LOW)).alias("text_key"))
    first = F.min(F.struct("doc_id", "text_key", "place")).over(Window.partitionBy("h1", "h2"))
    known = F.col("place").bitwiseAND(F.lit(1)) == 1
    pos, before = F.shiftright("place", 32), F.shiftright("first.place", 32)
    end = pos + F.shiftright(F.col("place").bitwiseAND(F.lit(2**32 - 1)), 1)
    same_doc = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    start = F.when(same_doc & ~known, F.greatest(pos, before + end - pos)).otherwise(pos)
    return (
        windows.withColumn("first", first)
        .where(known | ~same_doc | (pos > before))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct(start.alias("start"), end.alias("end"))).alias("ranges"))
    )


def without_ranges(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the byte ranges, and how many lines lost something.

    Lines that are removed whole take their line feed along."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and (start <= merged[-1][1] or text[merged[-1][1] : start].isspace()):
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    kept, at, lines, last = [], 0, 0, None
    for start, end in merged:
        opens = start == 0 or text[start - 1] == 10
        touched = start if opens or text[start] != 10 else start + 1
        line = text.rfind(b"\n", 0, touched)
        lines += text.count(b"\n", touched, end) + (line != last)
        last = text.rfind(b"\n", 0, end)
        if not text[start : start + 1].isspace() or opens:
            while text[end : end + 1] in (b" ", b"\t", b"\r"):
                end += 1
        if opens and end == len(text):
            start = max(start - 1, at)
        elif opens and text[end] == 10:
            end += 1
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), lines


@F.arrow_udf(StructType().add("text", "string").add("lines", "integer"))
def _cut(text: pa.Array, ranges: pa.Array) -> pa.Array:
    made = [
        (None, 0) if r is None else without_ranges(t, [(x["start"], x["end"]) for x in r])
        for t, r in zip(text.to_pylist(), ranges.to_pylist())
    ]
    texts = pa.array([t for t, _ in made], pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([texts, pa.array([n for _, n in made], pa.int32())], ["text", "lines"])


def drop_repeated_passages(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """All documents, their text without passages that occur earlier.

    Returns the columns of ``docs`` and ``lines_removed``, the number of lines
    removed whole or in part (it replaces a column of that name).  ``n_chars``, where present, follows the new text.
    Null texts stay null; a text that is wholly repeated becomes empty.  Rows
    repeating both id and text count as one document and get the same text.
    Texts of fewer than ``width`` lines and ``WINDOW_WORDS`` words stay.
    """
    hits = repeated_ranges(docs, width).withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    rows = packed(docs)
    same = rows["doc_id"].eqNullSafe(hits["hit_id"]) & (rows["text_key"].bitwiseAND(F.lit(LOW)) == hits["hit_key"])
    joined = rows.join(hits, same, "left")
    hit = F.col("ranges").isNotNull()
    new = joined.withColumn("cut", _cut(F.when(hit, F.col("row.text").cast("binary")), F.col("ranges")))
    text = F.when(hit, F.col("cut.text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.coalesce(F.length(text), F.lit(0)).cast("long")}
    columns = [changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns if c != "lines_removed"]
    return new.select(*columns, F.coalesce("cut.lines", F.lit(0)).alias("lines_removed"))
