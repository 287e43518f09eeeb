"""Short units of text whose ends depend on nearby words only.

Lines and sentences are units.  Longer ones are cut again, before words whose
hash is the smallest around, so that a passage is cut alike wherever it stands;
where no word qualifies (one word repeated, for instance), after a fixed number
of words.  Long stretches without white space are cut into words the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Words of the longest unit.
LONGEST = 12
#: A cut is made before a word whose hash is the smallest of so many to each side.
REACH = 3
#: Most bytes without white space that count as one word, and of the parts of a longer stretch.
LONG_WORD, LONG_PART = 40, 8
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STOP = np.isin(np.arange(256), list(b".!?"))
_VALUES = np.where(_SPACE, 0, np.random.default_rng(7).integers(1, 2**63, 256)).astype(np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Units:
    """Units of several texts, which lie in ``data`` with a line feed after each."""

    data: bytes
    #: Where each text begins, and at the end the length of ``data``.
    begins: np.ndarray
    #: Byte ranges of the units, without white space around them.
    starts: np.ndarray
    ends: np.ndarray
    #: Number of each unit's first word, and at the end the number of all words.
    words: np.ndarray
    #: First unit of each text, and at the end the number of all units.
    first: np.ndarray


def _steps(starts: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
    """Places that cut the ranges into parts of ``longest``."""
    more = np.maximum(ends - starts - 1, 0) // longest
    number = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
    return np.repeat(starts, more) + (number + 1) * longest


def _long_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places that cut long stretches, never inside a character."""
    size = ends - starts - 1
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(starts, size) + 1
    into = at - np.repeat(starts, size)  # bytes before the stretch don't count
    near = sum(np.where(into >= n, data[at - n], 0).astype(np.uint64) << np.uint64(8 * n) for n in range(4))
    cuts = at[((near * _MIX) >> np.uint64(61) == 0) & (data[at] & 0xC0 != 0x80)]
    parts = np.sort(np.concatenate([starts, cuts]))
    stop = np.minimum(np.append(parts[1:], len(data)), ends[np.searchsorted(starts, parts, "right") - 1])
    fixed = _steps(parts, stop, LONG_PART)
    for _ in range(3):
        fixed = fixed - (data[fixed] & 0xC0 == 0x80)
    return np.concatenate([cuts, fixed])


def units(texts: list[bytes], longest: int = LONGEST, reach: int = REACH, short: bool = True) -> Units:
    """Cut texts into units of at most ``longest`` words.

    Without ``short``, neighbouring short sentences stay together: a sentence
    start is then only preferred to other words near it."""
    joined = b"\n".join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    space = np.concatenate([[True], _SPACE[data]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Units(joined, begins, none, none, np.zeros(1, np.int64), np.zeros(len(begins), np.int64))
    feeds = np.searchsorted(np.flatnonzero(data == 10), edges)
    opens = np.concatenate([[True], (feeds[2::2] > feeds[1:-1:2]) | _STOP[data[ends[:-1] - 1]]])
    long = ends - starts > LONG_WORD
    words = starts
    if long.any():
        words = np.sort(np.concatenate([starts, _long_words(data, starts[long], ends[long])]))
        words = words[np.diff(words, prepend=-1) > 0]
    sentence = np.searchsorted(words, starts[opens])
    length = np.diff(np.append(sentence, len(words)))

    value = np.add.reduceat(_VALUES[data], words) * _MIX
    value ^= value >> np.uint64(32)
    if short:
        cut = np.repeat(length > longest, length)
    else:
        cut = np.ones(len(words), bool)
        value >>= np.uint64(1)
        value[sentence] >>= np.uint64(16)
    padded = np.pad(value, reach, constant_values=np.uint64(2**64 - 1))
    text = np.searchsorted(begins, words, "right")
    texts_around = np.pad(text, reach)
    for n in range(1, reach + 1):
        before, after = slice(reach - n, len(padded) - reach - n), slice(reach + n, len(padded) - reach + n)
        cut &= (value < padded[before]) | (texts_around[before] != text)  # words of other texts don't count
        cut &= (value <= padded[after]) | (texts_around[after] != text)
    always = sentence if short else np.searchsorted(words, begins[:-1])
    cut[always[always < len(words)]] = True
    cuts = np.flatnonzero(cut)
    cut[_steps(cuts, np.append(cuts[1:], len(words)), longest)] = True
    cuts = np.flatnonzero(cut)

    begin = words[cuts]
    after = np.append(begin[1:], len(data))
    end = np.minimum(after, ends[np.searchsorted(ends, after, "right") - 1])
    end = np.where(space[after], end, after)  # a cut inside a long stretch
    return Units(joined, begins, begin, end, np.append(cuts, len(words)), np.searchsorted(begin, begins))
