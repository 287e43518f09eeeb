"""Packing token sequences over several context sizes.

Documents are tokenised and routed to a tier by length: whole windows of the
longest context leave at once, and what remains of a document waits in the
tier of the smallest context that holds it (a quarter, a half or all of the
longest).  Every tier is packed into windows of its own size, the longest first.
A window opens with the tier's largest waiting piece; the gap behind it is filled
from the same and shorter tiers, cutting the last piece to fit.  Windows are dealt to step groups so that
every group has the same number of tokens and a similar attention cost.

Packing runs inside each input partition, so no token is shuffled; only the end
of a partition can leave a window part full, and that remainder is spread over
contexts that halve.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.llm.common import text_or_empty

CONTEXT = 1024
SEPARATOR_ID = 0
#: Tiers of context sizes, each half of the next.
TIERS = 3
#: Windows of one training step.
STEP_WINDOWS = 16
#: Distinct words whose ids are remembered by a task; then it starts afresh.
REMEMBERED_WORDS = 400_000
#: White space that the fast encoder can't take in one run; such texts go to the full tokenizer.
LONG_SPACE = 5_000
#: The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step_id long"
)


class WordEncoder:
    """Token ids of whole texts, remembering the ids of words seen before.

    The vocabulary never joins two words across a single space, so a text
    without runs of white space around its spaces is encoded word by word.
    Texts that name a special token or hold very long white space go to the full tokenizer.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        import base64

        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.bpe = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.full = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.long_space = re.compile(r"\s{%d}" % LONG_SPACE)
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers, the text taken as one."""
        if self._slow(text):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()

    def _slow(self, text: str) -> bool:
        """Whether only the full tokenizer encodes the text rightly."""
        return any(s in text for s in self.special) or len(text) >= LONG_SPACE and self.long_space.search(text) is not None

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one run and cut the ids at the words' ends."""
        ids = np.array(self.bpe.encode_ordinary(" " + " ".join(words)), "<u4")
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
        data, at = ids.tobytes(), 0
        for w, end in zip(words, (cuts * 4).tolist()):
            self.known[w] = data[at:end]
            at = end

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            words = text.split(" ")
            first = words.pop(0)
            if len(words) < 2 or not all(words) or _loose_space(text) or self._slow(text):
                yield self.whole(text)
                continue
            new = [w for w in words if w not in self.known]
            if new:
                if len(self.known) > REMEMBERED_WORDS:
                    self.known.clear()
                    new = words
                self._learn(list(dict.fromkeys(new)))
            yield (self.whole(first) if first else b"") + b"".join(map(self.known.__getitem__, words))


def _loose_space(text: str) -> bool:
    """Whether white space touches a space, which ties neighbouring words together."""
    return re.search(r" \s|\s ", text) is not None or text[-1:].isspace() or text[:1].isspace()


class TierPacker:
    """Waiting pieces of documents, by length; windows leave as soon as they are full."""

    def __init__(self, context: int = CONTEXT):
        self.context = context
        self.waiting: dict[int, list[tuple[int, int]]] = {}  # length: (document, start)
        self.sizes: list[int] = []
        self.tiers = [context >> n for n in reversed(range(TIERS)) if context >> n]
        self.tokens = [0] * len(self.tiers)

    def add(self, doc: int, tokens: int) -> Iterator[list[tuple[int, int, int]]]:
        """Route one document; yields its whole windows as lists of (document, start, length)."""
        whole = tokens - tokens % self.context
        for start in range(0, whole, self.context):
            yield [(doc, start, self.context)]
        if tokens > whole:
            self._wait(doc, whole, tokens - whole)

    def _wait(self, doc: int, start: int, length: int) -> None:
        if length not in self.waiting:
            self.waiting[length] = []
            insort(self.sizes, length)
        self.waiting[length].append((doc, start))
        self.tokens[bisect_left(self.tiers, length)] += length

    def _take(self, gap: int) -> tuple[int, int, int]:
        """The largest waiting piece that fits the gap, else the start of the smallest."""
        at = bisect_right(self.sizes, gap) - 1
        length = self.sizes[max(at, 0)]
        doc, start = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
            self.sizes.remove(length)
        self.tokens[bisect_left(self.tiers, length)] -= length
        if length > gap:
            self._wait(doc, start + gap, length - gap)
            length = gap
        return doc, start, length

    def windows(self, last: bool = False) -> Iterator[list[tuple[int, int, int]]]:
        """Full windows of every tier; with ``last`` also the rest, in contexts that halve."""
        for tier in reversed(range(len(self.tiers))):
            while self.tokens[tier] and sum(self.tokens[: tier + 1]) >= self.tiers[tier]:
                yield self._window(self.tiers[tier])
        size = self.context
        while last and (left := sum(self.tokens)):
            if left < size:
                size //= 2
            else:
                yield self._window(size)

    def _window(self, size: int) -> list[tuple[int, int, int]]:
        window, gap = [], size
        while gap:
            window.append(self._take(gap))
            gap -= window[-1][2]
        return window


def balanced_steps(costs: list[int], size: int) -> list[int]:
    """Step of every window: windows sorted by cost are dealt out there and back."""
    steps = max(1, -(-len(costs) // size))
    out = [0] * len(costs)
    for rank, i in enumerate(sorted(range(len(costs)), key=lambda i: -costs[i])):
        turn, at = divmod(rank, steps)
        out[i] = steps - 1 - at if turn % 2 else at
    return out


def pack(
    docs: DataFrame, tokenizer_dir: str | None = None, context: int = CONTEXT, step_windows: int = STEP_WINDOWS
) -> DataFrame:
    """Pieces of all documents and their places in sequences of at most ``context`` tokens.

    A document's tokens are its text's ids and then the separator id, so an
    empty or null text is one token.  Every id lies in exactly one piece.
    ``context`` is a power of two; sequences hold exactly ``context`` tokens, a
    half or a quarter of it, by the length of the documents' pieces, but for the
    last few of an input partition, whose lengths may be smaller powers of two,
    so nothing is padded.  ``step_id`` groups sequences of equal
    context; ids of sequences and steps are unique, not gapless.  Repeated rows
    are packed as often as they occur.  ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR on the executors.
    """
    if context < 1 or context & (context - 1):
        raise ValueError("the context is a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        separator = np.array([SEPARATOR_ID], "<u4").tobytes()
        base = TaskContext.get().partitionId() << 40
        packer = TierPacker(context)
        names: dict[int, tuple[int | None, bytes]] = {}  # documents with pieces still waiting
        count = sequence = step = 0

        def emit(windows: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
            nonlocal sequence, step
            rows = []
            for size in sorted({sum(p[2] for p in w) for w in windows}, reverse=True):
                group = [w for w in windows if sum(p[2] for p in w) == size]
                steps = balanced_steps([sum(p[2] ** 2 for p in w) for w in group], step_windows)
                for w, s in zip(group, steps):
                    offset = 0
                    for doc, start, length in w:
                        doc_id, ids = names[doc]
                        crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                        rows.append((doc_id, start, length, crc, len(ids) // 4, base + sequence, offset, size, base + step + s))
                        offset += length
                    sequence += 1
                step += max(steps) + 1
            names_ = [f.split()[0] for f in PIECES.split(", ")]
            kinds = [pa.int32() if f.endswith(" int") else pa.int64() for f in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names_)

        for b in batches:
            for at in range(0, b.num_rows, 1_000):
                part = b.slice(at, 1_000)
                windows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    names[count] = doc_id, ids + separator
                    windows.extend(packer.add(count, len(ids) // 4 + 1))
                    count += 1
                windows.extend(packer.windows())
                if windows:
                    yield emit(windows)
                open_docs = {doc for places in packer.waiting.values() for doc, _ in places}
                names = {doc: names[doc] for doc in open_docs}
        if rest := list(packer.windows(last=True)):
            yield emit(rest)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(run, PIECES)
