"""Terms of many texts at once, found and counted over their joined bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text taken at a time; longer texts are cut between terms.
PIECE = 4 << 20
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BYTES = np.arange(256)
_LETTER = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_TERM = _LETTER | (_BYTES >= 0x80) | ((_BYTES >= ord("0")) & (_BYTES <= ord("9")))


class Counts(NamedTuple):
    """How often terms occur in rows: one entry for each row and term."""

    #: Distinct terms (UTF-8).
    terms: pa.BinaryArray
    row: np.ndarray
    #: Number of the term in ``terms``.
    term: np.ndarray
    count: np.ndarray


def any_script(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to runs of ASCII letters, digits and characters beyond ASCII."""
    return _TERM[data]


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to runs of a-z and the characters from U+00C0 to U+00FF.

    In UTF-8 the latter are the two-byte characters that begin with 0xC3."""
    lead = data == 0xC3
    inside = _LETTER[data] | lead
    inside[1:] |= lead[:-1]
    return inside


def _pieces(texts: list[bytes], inside) -> Iterator[tuple[list[int], list[bytes]]]:
    """Rows and texts of up to ``PIECE`` bytes; a longer text is cut outside its terms."""
    rows: list[int] = []
    held: list[bytes] = []
    size = 0
    for row, text in enumerate(texts):
        while len(text) > PIECE:
            outside = np.flatnonzero(~inside(np.frombuffer(text[:PIECE], np.uint8)))
            cut = int(outside[-1]) + 1 if len(outside) else 0
            if not cut:  # a term longer than a piece
                outside = np.flatnonzero(~inside(np.frombuffer(text, np.uint8)))
                cut = int(outside[0]) + 1 if len(outside) else len(text)
            yield [row], [text[:cut]]
            text = text[cut:]
        if size + len(text) > PIECE:
            yield rows, held
            rows, held, size = [], [], 0
        rows.append(row)
        held.append(text)
        size += len(text) + 1
    if rows:
        yield rows, held


def count_terms(texts: list[bytes], inside=any_script) -> Iterator[Counts]:
    """Counts of the terms of all texts, lower-casing only A-Z.

    Rows are places in ``texts``; those of a very long text may come in several parts."""
    for rows, held in _pieces([t.translate(_LOWER) for t in texts], inside):
        data = np.frombuffer(b"\n".join([*held, b""]), np.uint8)
        mask = inside(data)
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[mask])]
        coded = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
        begins = np.cumsum([0, *(len(t) + 1 for t in held)])
        row = np.searchsorted(begins, starts, "right") - 1
        pair, count = np.unique(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(held) + row, return_counts=True)
        term, row = np.divmod(pair, len(held))
        yield Counts(coded.dictionary, np.array(rows)[row], term, count)
