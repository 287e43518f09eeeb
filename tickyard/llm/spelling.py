"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Such words share their first half or their last half, so words
meet only with those that have a half in common.  There they are laid out as
matrices of characters, and blocks of rows are compared with each other: the
words are near if their common start and common end together reach the length
of the longer word minus one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickyard.llm.common import text_or_empty
from tickyard.llm.terms import count_terms, latin_letters
from tickyard.tables import cut_lineage

#: Least length and least number of occurrences of a word that takes part.
SHORTEST, LEAST = 7, 2
#: A word is a variant of a near one that is so many times as frequent.
RATIO = 10
#: Words that share a half are dealt to tiles of about so many.
TILE = 4096
#: Most rows of a block, and most pairs of words compared at a time.
BLOCK, CELLS = 256, 1 << 20


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word, times``: the runs of Latin letters (a-z and U+00C0 to U+00FF)
    of every text, with only A-Z lower-cased, and how often each stands in it.

    Null and empty texts have none.  A very long text may repeat a word in several rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for found in count_terms(b["text"].to_pylist(), latin_letters):
                columns = [b["doc_id"].take(pa.array(found.row)), found.terms.cast(pa.string()).take(pa.array(found.term)), pa.array(found.count)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "word", "times"])

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, word string, times long")


def _halves(words: DataFrame, shortest: int) -> DataFrame:
    """A row for every half that a word can share with a near word.

    ``size`` is the length of the shorter word of a pair, so a word takes part
    with its own length and with one less.  Halves are compared by a hash."""
    length = F.length("word")
    sized = words.withColumn("size", F.explode(F.array(length, length - 1))).where(F.col("size") >= shortest)
    half = (F.col("size") / 2).cast("int")
    start = F.xxhash64(F.left("word", half))
    end = F.xxhash64(F.right("word", F.col("size") - half))
    sides = F.array(*(F.struct(F.lit(at_end).alias("at_end"), h.alias("half")) for at_end, h in ((False, start), (True, end))))
    return sized.select("word", "n", "size", F.inline(sides))


def _tiles(halves: DataFrame, tile: int) -> DataFrame:
    """Deals groups of more than ``tile`` words to parts, each pair of which meets in one tile.

    ``part`` is zero where all rows of a tile are compared; else rows of part 1
    are compared with rows of part 2."""
    keys = ["size", "at_end", "half"]
    large = halves.groupBy(*keys).agg(F.count("*").alias("rows")).where(F.col("rows") > tile)
    parts = F.coalesce(F.ceil(F.col("rows") / tile), F.lit(1)).cast("int")
    placed = halves.join(large, keys, "left").withColumn("parts", parts)
    own = F.pmod(F.hash("word"), F.col("parts"))
    met = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    own, other = F.col("own"), F.col("other")
    return met.select(
        "word",
        "n",
        *keys,
        (F.least(own, other).cast("long") * F.col("parts") + F.greatest(own, other)).alias("tile"),
        F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("part"),
    )


def _tile_pairs(start: np.ndarray, stop: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pairs of blocks of at most ``BLOCK`` rows that cover all pairs in the groups.

    Yields stacks of such pairs: the width of a block, and the first row of both
    blocks in every pair.  Small groups lie in narrow blocks."""
    blocks = -(-(stop - start) // BLOCK)
    for count in np.unique(blocks):
        first = start[blocks == count]
        x, y = np.triu_indices(count)
        x, y = (np.add.outer(first, i * BLOCK).ravel() for i in (x, y))
        rows = np.repeat((stop - start)[blocks == count], count * (count + 1) // 2) if count == 1 else np.full(len(x), BLOCK)
        width = 1 << np.ceil(np.log2(rows)).astype(int)
        for w in np.unique(width[rows > 1]):
            at = np.flatnonzero(width == w)
            for low in range(0, len(at), max(CELLS // w**2, 1)):
                some = at[low : low + max(CELLS // w**2, 1)]
                yield int(w), x[some], y[some]


def _common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Number of equal characters from the first on, for all pairs in each pair of blocks.

    ``x`` and ``y`` have the axes character, pair of blocks, row."""
    run = np.ones((*x.shape[1:], y.shape[2]), bool)
    total = np.zeros(run.shape, np.int32 if len(x) > 100 else np.uint8)
    for a, b in zip(x, y):
        run &= a[:, :, None] == b[:, None]
        if not run.any():
            break
        total += run
    return total


def _near(rows: pa.Table, size: int) -> pa.RecordBatch:
    """Near words of the rows of one ``size``, which lie in order of their tiles."""
    words = np.array(rows["word"].to_pylist())
    codes = words.view(np.uint32).reshape(len(words), -1)
    codes = codes.astype(np.uint8 if codes.max() < 256 else np.uint32)
    at_end, half, tile, part, n = (rows[c].to_numpy() for c in ("at_end", "half", "tile", "part", "n"))
    long = (codes > 0).sum(axis=1) > size
    padded = np.pad(codes, ((0, 0), (1, size + 1 - codes.shape[1])))
    heads = np.ascontiguousarray(padded[:, 1:].T)
    tails = np.ascontiguousarray(np.where(long[:, None], padded[:, 1:], padded[:, :-1]).T[::-1])
    need = long.astype(np.int32 if size >= 100 else np.uint8)
    edges = np.flatnonzero((np.diff(half) != 0) | (np.diff(tile) != 0) | (at_end[1:] != at_end[:-1])) + 1
    start, stop = np.append(0, edges), np.append(edges, len(words))
    group = np.repeat(np.arange(len(start)), stop - start)

    order = np.lexsort((words, -n))
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for width, x, y in _tile_pairs(start, stop):
        i, j = (np.minimum(np.add.outer(first, np.arange(width)), len(words) - 1) for first in (x, y))
        total = _common(heads[:, i], heads[:, j])
        total += _common(tails[:, i], tails[:, j])
        # Two words of the greater length don't reach this; they meet under their own size.
        pair, a, b = np.unravel_index(np.flatnonzero(total >= size - 1 + need[i][:, :, None] + need[j][:, None]), total.shape)
        i, j = x[pair] + a, y[pair] + b
        inside = (i < j) & (j < stop[group[x[pair]]])  # a block may reach into the next group
        i, j = i[inside], j[inside]
        share_start = (heads[: size // 2, i] == heads[: size // 2, j]).all(axis=0)
        once = (share_start != at_end[i]) & ((part[i] == 0) | (part[i] != part[j]))
        i, j = i[once], j[once]
        for a, b in ((i, j), (j, i)):
            count += np.bincount(a, minlength=len(words))
            np.minimum.at(best, a, place[b])
    found = np.flatnonzero(count)
    other = order[best[found]]
    word = rows["word"].combine_chunks()
    columns = [word.take(pa.array(found)), pa.array(count[found]), word.take(pa.array(other)), pa.array(n[other])]
    return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "near", "near_n"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the words of whole tiles; the last tile of a batch waits for the next batch."""
    held: list[pa.RecordBatch] = []

    def done(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        sizes = rows["size"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield _near(rows.slice(a, b - a), int(sizes[a]))

    for b in batches:
        if not b.num_rows:
            continue
        rows = pa.Table.from_batches([*held, b])
        keys = np.stack([rows[c].to_numpy().astype(np.int64) for c in ("size", "at_end", "half", "tile")])
        changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
        cut = int(changes[-1]) + 1 if len(changes) else 0
        yield from done(rows.slice(0, cut))
        held = rows.slice(cut).to_batches()
    if held:
        yield from done(pa.Table.from_batches(held))


def near_words(words: DataFrame, shortest: int = SHORTEST, tile: int = TILE) -> DataFrame:
    """``word, n_near, near, near_n``: for every word with near words their number
    and the most frequent of them (of equal ones the first in code-point order).

    ``words`` holds distinct words as ``word, n``, of ``shortest`` characters or more."""
    keys = ["size", "at_end", "half", "tile"]
    dealt = _tiles(_halves(words, shortest), tile).repartition(*keys).sortWithinPartitions(*keys)
    found = dealt.mapInArrow(_compare, "word string, n_near long, near string, near_n long")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", F.col("first.near").alias("near"), (-F.col("first.order")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form that is reached from each word.

    Every form is more frequent than its word by a factor, so chains are short
    and have no circles.  Each pass doubles the steps taken."""
    links = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        links = cut_lineage(links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"))
        if links.where("onward is not null").isEmpty():
            return links.select("word", "root")
        links = links.drop("onward")


def spelling_groups(words: DataFrame, shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO, tile: int = TILE) -> DataFrame:
    """Every word with the word that it is a variant of.

    ``words`` has rows of a ``word`` (null: none) and how many ``times`` it occurs;
    a word may have many rows, and other columns are ignored.  Words of fewer than ``shortest`` characters or ``least``
    occurrences don't take part.  Returns

    - ``word`` and its number of occurrences ``n``;
    - ``n_near``, the number of near words;
    - ``form`` and ``form_n``: the most frequent near word, if it is at least
      ``ratio`` (2 or more) times as frequent, else null;
    - ``root``: where the forms lead in the end, the word itself if it has none.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("times").alias("n"))
    counts = cut_lineage(counted.where(F.col("n") >= least))
    near = counts.join(near_words(counts, shortest, tile), "word", "left")
    variant = F.col("near_n") >= ratio * F.col("n")

    def if_variant(c: str) -> Column:
        return F.when(variant, F.col(c))

    known = cut_lineage(
        near.select("word", if_variant("near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), if_variant("near_n").alias("form_n"))
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
