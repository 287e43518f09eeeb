"""Exact removal of long repeated byte strings over sorted suffixes.

Every 100-byte string of a text is assigned to the smallest-hashed 32-byte gram
in it, its anchor; equal strings have equal anchors.  Consecutive strings with
one anchor form a tile, and the suffixes at the anchors, about one in 36, stand
for all others.  Sampled splitters range-partition them by their leading bytes;
each bucket sorts its suffixes, and those whose leading gram occurs once are
done (boundaries lie between leading grams, so no neighbour is in another
bucket).  Grams that fill whole buckets of the sample count as repeated, and
their tiles are spread over all buckets.  The repeated tiles go to the bucket
of their leading gram, where a multikey quicksort orders the strings
themselves and the first of equal strings stays.  Of equal tiles a task sends
the text of the first only, so a passage that many documents share stays small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickyard.llm.common import text_key, text_or_empty

LENGTH = 100
GRAM = 32
#: Documents that are read for the splitters, and splitters for each shuffle partition.
SAMPLED_DOCUMENTS = 2_000
#: Strings sorted at a time; a larger group of one leading gram is still sorted whole.
SORTED_STRINGS = 1_000_000
#: Different tiles that a task remembers while it drops equal ones before the shuffle.
HELD_TILES = 200_000
NULL_ID = -(2**63)
WORD = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MOST = np.uint64(2**64 - 1)
_PLACE_BITS, _PLACE = np.uint64(7), np.uint64(127)


def words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one big-endian number (zeros follow the end)."""
    padded = np.concatenate([data, np.zeros(WORD, np.uint8)])
    view = np.lib.stride_tricks.as_strided(padded, (len(data), WORD), (1, 1))
    return np.ascontiguousarray(view).view(">u8").ravel().astype(np.uint64)


def tiles(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leading key, first string and number of strings of every tile of one text.

    A tile has at most ``length - gram + 1`` strings.  The key is the anchor gram's first three bytes and then 40 bits of its hash,
    so suffixes with common leading bytes lie together in key order."""
    strings = len(data) - length + 1
    if strings < 1:
        none = np.empty(0, np.int64)
        return none, none, none
    words = words_at(data)
    grams = len(data) - gram + 1
    h = words[:grams].copy()
    for at in range(WORD, gram, WORD):
        h = (h ^ (h >> np.uint64(29))) * _ODD + words[at : at + grams]
    h = (h ^ (h >> np.uint64(32))) * _ODD
    h ^= h >> np.uint64(29)
    width = length - gram + 1
    # The low bits hold the gram's place in its block of grams, so that of equal grams the first wins.
    h = (h & ~_PLACE) | (np.arange(grams) % width).astype(np.uint64)
    full = np.full(-(-grams // width) * width, _MOST)
    full[:grams] = h
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind, ahead = behind[:strings], ahead[width - 1 : width - 1 + strings]
    least = np.where(behind >> _PLACE_BITS <= ahead >> _PLACE_BITS, behind, ahead)
    start = np.arange(strings)
    anchor = start + ((least & _PLACE).astype(np.int64) - start) % width
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    count = np.diff(np.append(first, strings))
    key = (words[anchor[first]] >> np.uint64(40) << np.uint64(39)) | (least[first] >> np.uint64(25))
    return key.view(np.int64), first, count


def sort_strings(group: np.ndarray, data: np.ndarray, at: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which strings repeat an earlier one of their group, by multikey quicksort.

    Strings of a group are split by their first word, then those that tie by the
    next, and so on; the sort keeps the given order among equals."""
    words = words_at(data)
    order = np.arange(len(at))
    for depth in [*range(0, length - WORD, WORD), length - WORD]:
        if not len(order):
            break
        word = words[at[order] + depth]
        by = np.lexsort((word, group))
        order, group, word = order[by], group[by], word[by]
        starts = np.concatenate([[True], (group[1:] != group[:-1]) | (word[1:] != word[:-1])])
        group = np.cumsum(starts)
        tied = ~(starts & np.append(starts[1:], True))
        order, group = order[tied], group[tied]
    repeated = np.zeros(len(at), bool)
    if len(order):
        repeated[order[1:][group[1:] == group[:-1]]] = True
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Sorted batches regrouped so that no ``key`` is divided, with about ``least`` rows each."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for b in batches:
        if not b.num_rows:
            continue
        held.append(b)
        rows += b.num_rows
        if rows < least or b["key"][-1] == held[0]["key"][0]:
            continue
        table = pa.Table.from_batches(held)
        keys = table["key"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            rows = len(keys) - cut
    if held:
        yield pa.Table.from_batches(held)


class _Suffixes:
    """Plan pieces that share the splitters of one corpus."""

    def __init__(self, docs: DataFrame, length: int):
        self.length = length
        self.texts = docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("id"),
            text_key().alias("text_key"),
            text_or_empty().cast("binary").alias("text"),
        )
        self.partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sampled = self._sampled()
        #: Keys that fill whole quantiles, fewer than partitions; their tiles count as repeated and are spread.
        self.splitters, counts = np.unique(sampled, return_counts=True)
        self.frequent = self.splitters[counts > 1]

    def _tiles(self, docs: DataFrame, splitters: np.ndarray, frequent: np.ndarray) -> DataFrame:
        length, partitions = self.length, self.partitions

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["bucket", "key", "text_key", "place", "id"]
            for b in batches:
                for low in range(0, b.num_rows, 500):
                    part = b.slice(low, 500)
                    found = [tiles(np.frombuffer(t.as_py(), np.uint8), length) for t in part["text"]]
                    sizes = [len(f[0]) for f in found]
                    key, first, count = (np.concatenate(x) for x in zip(*found))
                    keys = np.repeat(part["text_key"].to_numpy(), sizes)
                    ids = np.repeat(part["id"].to_numpy(), sizes)
                    bucket = np.where(np.isin(key, frequent), keys % partitions, np.searchsorted(splitters, key, "right")).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (bucket, key, keys, first << 8 | count, ids)], names)

        return docs.mapInArrow(run, "bucket int, key long, text_key long, place long, id long")

    def _sampled(self) -> np.ndarray:
        """Quantiles of the leading keys in a bounded sample of documents."""
        none = np.empty(0, np.int64)
        count = self.texts.select("id").count()
        part = self.texts.sample(min(1.0, SAMPLED_DOCUMENTS / max(count, 1)), seed=7)
        thinned = self._tiles(part, none, none).where(F.pmod(F.xxhash64("text_key", "place"), F.lit(8)) == 0).select("key")
        keys = np.sort(np.array([r[0] for r in thinned.collect()], np.int64))
        return keys[len(keys) * np.arange(1, self.partitions) // self.partitions] if len(keys) else keys

    def repeated_grams(self) -> DataFrame:
        """Tiles whose leading gram occurs elsewhere too, as ``key, id, text_key, place``.

        Of documents with equal texts only the first (smallest id) takes part."""
        frequent = self.frequent

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last: pa.RecordBatch | None = None  # a row that still waits for its right neighbour
            shared = False  # whether it equals its left one
            names = ["key", "text_key", "place", "id"]
            for b in batches:
                b = b.select(names)
                if last is not None:
                    b = pa.Table.from_batches([last, b]).combine_chunks().to_batches()[0]
                if not b.num_rows:
                    continue
                key, text, place = (b[c].to_numpy() for c in names[:3])
                copy = np.concatenate([[False], (key[1:] == key[:-1]) & (text[1:] == text[:-1]) & (place[1:] == place[:-1])])
                b, key = b.filter(pa.array(~copy)), key[~copy]
                same = key[1:] == key[:-1]
                left = np.concatenate([[shared], same]) | np.isin(key, frequent)
                keep = left[:-1] | same
                last, shared = b.slice(len(key) - 1), bool(left[-1])
                yield b.slice(0, len(key) - 1).filter(pa.array(keep))
            if last is not None and shared:
                yield last

        ordered = self._tiles(self.texts, self.splitters, frequent).repartitionById(self.partitions, F.col("bucket"))
        ordered = ordered.sortWithinPartitions("key", "text_key", "place", "id").select("key", "text_key", "place", "id")
        return ordered.mapInArrow(run, "key long, text_key long, place long, id long")

    def repeated_strings(self) -> DataFrame:
        """Runs of strings that occur earlier, as ``id, text_key, runs`` with first and end."""
        length, splitters, partitions = self.length, self.splitters, self.partitions
        wanted = self.repeated_grams().groupBy("id", "text_key").agg(F.collect_list(F.struct("key", "place")).alias("tiles"))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["bucket", "key", "id", "text_key", "place", "tile"]
            seen: dict[tuple[int, bytes], tuple[int, int, int]] = {}
            for b in batches:
                for low in range(0, b.num_rows, 200):
                    part = b.slice(low, 200)
                    sizes = pc.list_value_length(part["tiles"]).to_numpy()
                    flat = part["tiles"].flatten()
                    key, place = (flat.field(i).to_numpy() for i in (0, 1))
                    row = np.repeat(np.arange(part.num_rows), sizes)
                    texts = part["text"].to_pylist()
                    ids, text_keys = part["id"].to_numpy()[row], part["text_key"].to_numpy()[row]
                    first, count = place >> 8, place & 255
                    pieces = [texts[r][s : s + n + length - 1] for r, s, n in zip(row.tolist(), first.tolist(), count.tolist())]
                    if len(seen) > HELD_TILES:
                        seen.clear()
                    for i, (tile, at) in enumerate(zip(zip(key.tolist(), pieces), zip(ids.tolist(), text_keys.tolist(), first.tolist()))):
                        if seen.setdefault(tile, at) < at:
                            pieces[i] = None
                        else:
                            seen[tile] = at
                    # A tile known to repeat an earlier one needs no comparison and goes anywhere.
                    known = np.array([p is None for p in pieces], bool)
                    bucket = np.where(known, text_keys % partitions, np.searchsorted(splitters, key, "right")).astype(np.int32)
                    columns = [bucket, np.where(known, text_keys, key), ids, text_keys, place]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(pieces, pa.binary())], names)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["id", "text_key", "first", "end"]
            for table in _whole_groups(batches, SORTED_STRINGS // 40):
                decided = table.filter(pc.is_null(table["tile"]))
                place = decided["place"].to_numpy()
                out = [decided["id"].to_numpy(), decided["text_key"].to_numpy(), place >> 8, (place >> 8) + (place & 255)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names)
                table = table.filter(pc.is_valid(table["tile"]))
                # Rows with one id and text are one document, whose tiles lie side by side.
                if not table.num_rows:
                    continue
                row = np.stack([table[c].to_numpy() for c in ("key", "id", "text_key", "place")])
                table = table.filter(pa.array(np.concatenate([[True], (row[:, 1:] != row[:, :-1]).any(axis=0)])))
                key = table["key"].to_numpy()
                pieces = table["tile"].to_pylist()
                seen: dict[tuple[int, bytes], int] = {}
                known = np.array([seen.setdefault(x, i) != i for i, x in enumerate(zip(key.tolist(), pieces))])
                strings = np.fromiter(map(len, pieces), np.int64, len(pieces)) - length + 1
                new = np.flatnonzero(~known)
                data = np.frombuffer(b"".join([pieces[i] for i in new.tolist()]), np.uint8)
                begins = np.cumsum(strings[new] + length - 1) - (strings[new] + length - 1)
                tile = np.repeat(np.arange(len(new)), strings[new])
                inner = np.arange(len(tile)) - np.repeat(np.cumsum(strings[new]) - strings[new], strings[new])
                repeated = sort_strings(key[new][tile], data, begins[tile] + inner, length)
                # Runs within a tile; a tile seen before is one run.
                edge = inner == 0
                before = np.concatenate([[False], repeated[:-1]]) & ~edge
                after = np.concatenate([repeated[1:], [False]]) & np.append(~edge[1:], False)
                low, high = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after)
                rows = np.concatenate([np.flatnonzero(known), new[tile[low]]])
                start = np.concatenate([np.zeros(known.sum(), np.int64), inner[low]])
                end = np.concatenate([strings[known], inner[high] + 1])
                first = table["place"].to_numpy()[rows] >> 8
                out = [table["id"].to_numpy()[rows], table["text_key"].to_numpy()[rows], first + start, first + end]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names)

        pieces = self.texts.join(wanted, ["id", "text_key"]).select("id", "text_key", "text", "tiles")
        pieces = pieces.mapInArrow(cut, "bucket int, key long, id long, text_key long, place long, tile binary")
        ordered = pieces.repartitionById(self.partitions, F.col("bucket")).sortWithinPartitions("key", "id", "text_key", "place")
        found = ordered.mapInArrow(compare, "id long, text_key long, first long, end long")
        return found.groupBy("id", "text_key").agg(F.collect_list(F.struct("first", "end")).alias("runs"))

    def copies(self) -> DataFrame:
        """Documents whose whole text stands in a document with a smaller id."""
        ids = self.texts.select("id", "text_key")
        first = ids.groupBy("text_key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        copied = first.where("last_id > first_id").select("text_key", "first_id")
        return ids.join(copied, "text_key").where("id > first_id").select("id", "text_key").distinct()


def covered_spans(runs: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Bytes covered by the strings of all runs, as maximal spans."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        stop = end + length - 1
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], stop)
        else:
            out.append((first, stop))
    return out


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that starts earlier in the corpus.

    Earlier means a smaller ``doc_id`` (null: smallest), or the same document and
    an earlier start.  Texts are judged as given, as UTF-8; strings never cross
    documents.  Returns one row per input row: ``doc_id, n_bytes, spans`` (removed
    bytes, ends exclusive), ``kept`` (the other bytes) and ``kept_sha256``.  Rows
    that repeat id and text count as one document; texts that share an id are
    ordered by their hash.
    """
    plan = _Suffixes(docs, length)
    whole = plan.copies().select("id", "text_key", F.array().cast("array<struct<first:bigint,end:bigint>>").alias("runs"), F.lit(True).alias("copied"))
    hits = plan.repeated_strings().withColumn("copied", F.lit(False)).unionAll(whole)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, text, runs, copied in zip(*(b[c].to_pylist() for c in ("id", "text", "runs", "copied"))):
                if copied:
                    spans = [(0, len(text))] if len(text) >= length else []
                else:
                    spans = covered_spans([(r["first"], r["end"]) for r in runs or ()], length)
                edges = [0, *(x for s in spans for x in s), len(text)]
                kept = b"".join(text[a:z] for a, z in zip(edges[::2], edges[1::2]))
                rows.append(
                    {
                        "doc_id": None if doc_id == NULL_ID else doc_id,
                        "n_bytes": len(text),
                        "spans": [{"start": a, "end": z} for a, z in spans],
                        "kept": kept,
                        "kept_sha256": hashlib.sha256(kept).hexdigest(),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, RESULT)

    joined = plan.texts.join(hits, ["id", "text_key"], "left").select("id", "text", "runs", "copied")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept binary, kept_sha256 string")


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(_SPAN)), ("kept", pa.binary()), ("kept_sha256", pa.string())]
)
