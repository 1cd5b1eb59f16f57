"""Words of many texts at once, as arrays over the UTF-8 bytes of an Arrow column.

A word is a run of bytes that a 256-entry table marks. All separators are ASCII, so cutting
bytes cuts whole characters. Words are compared by 64-bit names that depend on nothing but
their bytes, so every task gives equal words equal names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; one longer text is worked on alone.
SLICE_BYTES = 1 << 20

#: True for bytes of words that end at a space, tab, line feed, vertical tab, form feed or return.
UNSPACED = np.ones(256, bool)
UNSPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BYTE_NAME = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Words:
    """data: the bytes, a line feed after each text; start, end: of each word in data;
    first: number of words before text i, and of all words at the end; offset: of text i;
    kept: which bytes belong to words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offset: np.ndarray
    kept: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def spaced(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """All words with one space before and after each, and where each word starts and ends there."""
        size = self.end - self.start + 1
        end = np.cumsum(size)
        kept = self.kept[self.data]
        kept[self.end] = True
        data = self.data.copy()
        data[self.end] = 0x20
        return b" " + data[kept].tobytes(), end - size + 1, end


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most `limit` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(sizes)])
    row = 0
    while row < len(sizes):
        end = max(row + 1, int(np.searchsorted(total, total[row] + limit, "right")) - 1)
        yield row, end
        row = end


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, a line feed after each, and where each begins (and the end). Null is empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    texts = pc.binary_join_element_wise(texts, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
    offset = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offset[0] : offset[-1]]
    return data, offset - offset[0]


def words_of(column: pa.Array, kept: np.ndarray = UNSPACED, lower: bool = False) -> Words:
    """The words of each text. kept: which bytes (after lower-casing, if asked for) belong to words."""
    data, offset = joined(column)
    if lower:
        data = LOWER[data]
    start, end = runs(data, kept)
    return Words(data, start, end, np.searchsorted(start, offset), offset, kept)


def runs(data: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest runs of marked bytes start and end. The last byte is not marked."""
    inside = np.zeros(len(data) + 1, bool)
    np.take(kept, data, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def characters_before(data: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte, and in all."""
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return before


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def pair_names(left: np.ndarray, right: np.ndarray, seed: int = 1) -> np.ndarray:
    """A name for each ordered pair of names."""
    return mixed(left * np.uint64(0xD6E8FEB86659FD93) + mixed(right + np.uint64(seed * 0x9E3779B9)))


def window_names(names: np.ndarray, width: int, seed: int = 1) -> np.ndarray:
    """A name for each window of `width` consecutive names, built from names of pairs of windows."""
    out, done, half, size = None, 0, names, 1
    while True:
        if width & size:
            part = half[done:] if done else half
            out = part if out is None else pair_names(out[: len(part)], part[: len(out)], seed)
            done += size
        if 2 * size > width:
            return out[: max(0, len(names) - width + 1)]
        half = pair_names(half[: max(0, len(half) - size)], half[size:], seed + size)
        size *= 2


def range_names(names: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A name for each range of consecutive names. Ranges are short and in order of their beginnings."""
    out = np.empty(len(begin), np.uint64)
    for row in range(0, len(begin), SLICE_BYTES):
        first, last = begin[row : row + SLICE_BYTES], end[row : row + SLICE_BYTES]
        part = names[first[0] : last.max()]
        power, inverse = _powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[:-1], out=total[1:])
        out[row : row + SLICE_BYTES] = mixed((total[last - first[0]] - total[first - first[0]]) * inverse[first - first[0]])
    return out


def repeated(names: np.ndarray) -> np.ndarray:
    """Which names occur at least twice in the array."""
    ordered = np.sort(names)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return contains(twice, names)


def contains(ordered: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which names occur in an ordered array."""
    if not len(ordered):
        return np.zeros(len(names), bool)
    return ordered[np.minimum(np.searchsorted(ordered, names), len(ordered) - 1)] == names


def covered(begins: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of `size` positions lie in a window that begins at a marked one."""
    steps = np.zeros(size + width + 1, np.int64)
    at = np.flatnonzero(begins)
    steps[at] += 1
    steps[at + width] -= 1
    return np.cumsum(steps)[:size] > 0


def word_names(words: Words) -> np.ndarray:
    """A 64-bit name of each word's bytes."""
    out = np.empty(len(words.start), np.uint64)
    row = 0
    while row < len(out):
        at = words.start[row]
        to = max(row + 1, int(np.searchsorted(words.end, at + SLICE_BYTES, "right")))
        part = words.data[at : words.end[to - 1]]
        power, inverse = _powers(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_NAME[part] * power, out=total[1:])
        start, end = words.start[row:to] - at, words.end[row:to] - at
        out[row:to] = mixed((total[end] - total[start]) * inverse[start])
        row = to
    return out


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(size, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS[0][:size], _POWERS[1][:size]
