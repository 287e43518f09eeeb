"""Finding benchmark items in documents, edits included.

Items and item-sized windows of documents are sequences of words.  A random
walk (after Chakraborty, Goldenberg and Koucky) maps each to a string of fixed
length: every step writes the word under the pointer and moves on or stays, as a
random function of step and word decides.  A few edits change few steps, so edit
distance becomes Hamming distance.  Samples of steps serve as hash keys, many
times over, until an item with the most allowed edits is found with the wanted
probability.  Candidates are then checked by their exact edit distance.  Short
items, which with edits would occur by chance, are looked for word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.llm.common import packed, slim

#: Edits allowed as a share of an item's words.
MAX_EDITS = 0.2
#: Shorter items are found without edits only: the share allows them none.
MIN_WORDS = 5
#: Independent walks, samples of each, and steps in a sample.
WALKS, SAMPLES, STEPS = 5, 12, 3
#: Size of the hashed set of the items' word pairs.
PAIR_PLACES = 1 << 24
#: Documents searched at a time.
BATCH = 500
#: Items held by a task at a time; more are searched in further passes.
ITEMS_PER_PASS = 20_000
_WORD_BYTES = bytes(32 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Characters of scripts without spaces (Thai to Tibetan, Burmese, Khmer, Chinese, Japanese) in UTF-8.
_ALONE = re.compile(
    rb"\xe0[\xb8-\xbf][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|\xe2[\xba-\xbf][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2}"
    rb"|\xef[\xa4-\xab][\x80-\xbf]|\xf0[\xa0-\xbf][\x80-\xbf]{2}"
)


def words_of(text: bytes) -> list[bytes]:
    """Words with A-Z lower-cased and without ASCII punctuation; in scripts without
    spaces every character is a word."""
    if not text.isascii():
        text = _ALONE.sub(rb" \g<0> ", text)
    return text.translate(_WORD_BYTES).split()


def pair_place(words: np.ndarray) -> np.ndarray:
    """Place of each pair of neighbouring words in a hashed set."""
    return (words[:-1].astype(np.int64) * 1_000_003 + words[1:]) % PAIR_PLACES


class ItemIndex:
    """Hash tables of the items of one pass, by length class (lengths within an eighth)."""

    def __init__(self, items: list[tuple[int, bytes]], max_edits: float = MAX_EDITS, min_words: int = MIN_WORDS):
        split = [(i, words_of(t)) for i, t in items]
        short = [(i, w) for i, w in split if 0 < len(w) < min_words]
        split = [(i, w) for i, w in split if len(w) >= max(min_words, 1)]
        vocabulary = sorted({w for _, words in split + short for w in words})
        self.number = {w: n for n, w in enumerate(vocabulary, 1)}  # 0: any other word
        self.names = [i for i, _ in split]
        self.items = [np.array([self.number[w] for w in words], np.int32) for _, words in split]
        self.edits = [int(max_edits * len(w)) for w in self.items]
        self.longest = max((len(w) + e for w, e in zip(self.items, self.edits)), default=0)
        self.short: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        for k, (i, words) in enumerate(short, len(split)):
            self.names.append(i)
            self.short[len(words)][np.array([self.number[w] for w in words], np.int32).tobytes()].append(k)
        self.longest = max([self.longest, *self.short])
        self.pairs = np.zeros(PAIR_PLACES, bool)
        for item in self.items:
            self.pairs[pair_place(item)] = True
        rng = np.random.default_rng(7)
        classes = defaultdict(list)
        for k, w in enumerate(self.items):
            classes[int(np.log(len(w)) / np.log(1.125))].append(k)
        self.classes = []
        for members in classes.values():
            shortest = min(len(self.items[k]) for k in members)
            # The pointer moves every other step on average, so this many steps stay within the item.
            length = int(1.6 * shortest)
            moves = rng.integers(0, 1 << 32, (WALKS, length, 2), np.uint32)
            moves[:, :, 0] |= 1
            samples = [[np.sort(rng.choice(length, STEPS, replace=False)) for _ in range(SAMPLES)] for _ in range(WALKS)]
            reach = min(len(self.items[k]) - self.edits[k] for k in members)
            needed = reach - 1 - 2 * max(self.edits[k] for k in members)
            padded = np.concatenate([np.append(self.items[k], np.zeros(length, np.int32)) for k in members])
            starts = np.cumsum([0, *(len(self.items[k]) + length for k in members)])[:-1]
            tables = []
            for walk in range(WALKS):
                steps = self.walk(padded, starts, moves[walk])
                for sample in samples[walk]:
                    keys = self.keys(steps, sample)
                    order = np.argsort(keys, kind="stable")
                    tables.append((keys[order], np.array(members)[order]))
            self.classes.append((needed, reach, moves, samples, tables))

    @staticmethod
    def walk(words: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
        """The embedding of the windows at all starts, one row per step.

        The pointer moves on where the highest bit of a hash of step and word is set."""
        at = starts.copy()
        out = np.empty((len(moves), len(starts)), np.int32)
        for t, (factor, shift) in enumerate(moves):
            out[t] = words[at]
            at += (out[t].view(np.uint32) * factor + shift) >> np.uint32(31)
        return out

    @staticmethod
    def keys(steps: np.ndarray, sample: np.ndarray) -> np.ndarray:
        key = np.zeros(steps.shape[1], np.int64)
        for t in sample:
            key = key * 1_000_003 + steps[t]
        return key

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Pairs of window start and item that share a key; ``words`` ends in ``longest`` zeros."""
        found = [np.empty((0, 2), np.int64)]
        known = np.concatenate([[0], np.cumsum(self.pairs[pair_place(words)])])
        for needed, reach, moves, samples, tables in self.classes:
            # An edit breaks at most two word pairs; the others in a window stand in an item too.
            starts = np.flatnonzero(known[reach - 1 :] - known[: 1 - reach] >= needed)
            tables = iter(tables)
            for walk in range(WALKS if len(starts) else 0):
                steps = self.walk(words, starts, moves[walk])
                for sample in samples[walk]:
                    keys, members = next(tables)
                    own = self.keys(steps, sample)
                    low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
                    hit = np.flatnonzero(high > low)
                    for k in range(int((high - low)[hit].max()) if len(hit) else 0):
                        more = hit[low[hit] + k < high[hit]]
                        found.append(np.stack([starts[more], members[low[more] + k]], 1))
        return np.unique(np.concatenate(found), axis=0)

    def exact(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Start, item, end and 0 for every place of a short item."""
        for size, items in self.short.items():
            opening = np.zeros(len(self.number) + 1, bool)
            opening[[np.frombuffer(w, np.int32)[0] for w in items]] = True
            data = words.tobytes()
            for at in np.flatnonzero(opening[words]).tolist():
                for k in items.get(data[4 * at : 4 * (at + size)], ()):
                    yield at, k, at + size, 0

    def verified(self, words: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Start, item, end and edit distance of the pairs within the item's bound."""
        for k in np.unique(pairs[:, 1]).tolist():
            item, edits = self.items[k], self.edits[k]
            starts = pairs[pairs[:, 1] == k, 0]
            for at in range(0, len(starts), 10_000):
                part = starts[at : at + 10_000]
                window = words[part[:, None] + np.arange(len(item) + edits)]
                distance = prefix_distances(item, window)[:, len(item) - edits :]
                length = distance.argmin(axis=1)
                best = distance[np.arange(len(part)), length]
                for i in np.flatnonzero(best <= edits).tolist():
                    yield int(part[i]), k, int(part[i] + len(item) - edits + length[i]), int(best[i])


def prefix_distances(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Edit distance of the item to every prefix (also the empty one) of each window.

    Words outside the items' vocabulary are 0 and equal nothing."""
    along = np.arange(windows.shape[1] + 1)
    row = np.broadcast_to(along, (len(windows), len(along)))
    for n, word in enumerate(item.tolist(), 1):
        new = np.empty_like(row)
        new[:, 0] = n
        np.minimum(row[:, 1:] + 1, row[:, :-1] + (windows != word), out=new[:, 1:])
        row = np.minimum.accumulate(new - along, axis=1) + along
    return row


def benchmark_hits(docs: DataFrame, items: DataFrame, max_edits: float = MAX_EDITS, min_words: int = MIN_WORDS) -> DataFrame:
    """Items found in documents within ``max_edits`` of their words.

    ``items`` has ``item_id, text``.  Returns ``doc_id, text_key, item_id,
    first_word, end_word, edits``: the best place of each item in each document
    (fewest edits, then the first).  Items of fewer than ``min_words`` words are
    found without edits only.  Null or empty texts hold nothing, null items and
    those without words are not looked for, and repeated rows are found as often
    as they occur.  Every pass over the documents takes a block of items, whose
    number a task can hold.
    """
    items = items.where("text is not null")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))

    def search(block: list[tuple[int, bytes]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, max_edits, min_words)
            gap, number = [0] * index.longest, index.number.get
            for b in batches:
                for low in range(0, b.num_rows, BATCH):
                    part = b.slice(low, BATCH)
                    flat: list[int] = []
                    begins, ends = [], []
                    for text in part["text"]:
                        begins.append(len(flat))
                        flat.extend([number(w, 0) for w in words_of(text.as_py())])
                        ends.append(len(flat))
                        flat.extend(gap)
                    words = np.array(flat, np.int32)
                    best: dict[tuple[int, int], tuple[int, int, int]] = {}
                    for start, k, end, edits in chain(index.verified(words, index.candidates(words)), index.exact(words)):
                        row = int(np.searchsorted(begins, start, "right")) - 1
                        if start >= ends[row]:  # in the gap before the next document
                            continue
                        place = edits, start - begins[row], min(end, ends[row]) - begins[row]
                        best[row, k] = min(place, best.get((row, k), place))
                    rows = [r for r, _ in best]
                    columns = [part["doc_id"].take(pa.array(rows, pa.int64())), part["text_key"].take(pa.array(rows, pa.int64()))]
                    found = [(index.names[k], a, z, e) for (_, k), (e, a, z) in best.items()]
                    columns += [pa.array([f[i] for f in found], pa.int64()) for i in range(4)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "item_id", "first_word", "end_word", "edits"])

        return texts.mapInArrow(run, "doc_id long, text_key long, item_id long, first_word long, end_word long, edits long")

    texts = slim(docs).withColumn("text", F.col("text").cast("binary"))
    found = None
    for n in range(passes):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).select("item_id", F.col("text").cast("binary"))
        hits = search([(r[0], bytes(r[1])) for r in block.collect()])
        found = hits if found is None else found.unionAll(hits)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    hits = benchmark_hits(docs, items, max_edits).select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    rows = packed(docs)
    same = rows["doc_id"].eqNullSafe(hits["hit_id"]) & (rows["text_key"] == hits["hit_key"])
    return rows.join(hits, same, "left_anti").select("row.*")
