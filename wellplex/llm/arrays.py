"""Columns of texts as flat numpy arrays, with hashes of any stretch of them.

Tasks take texts from Arrow without making a Python string for each. Work on a slice of a few
megabytes at a time keeps a task's memory the same however many rows a batch holds; a longer text
is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20240108).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that the texts of each part hold at most `limit` bytes, or are one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, begin = np.cumsum(sizes, dtype=np.int64), 0
        while begin < len(sizes):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text begins, with the end of the last; a null has no bytes."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all their bits, one to one."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of base, modulo 2 to the 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(1 << 12, 1 << (n - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size <= 1 << 20:
            _powers[base] = known
    return known[:n]


class Stretches:
    """Hashes of any stretch of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=self.sums[1:])
        self.shift = _power(_INVERSE, len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each start and end."""
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of every stretch of this length, by start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length : length + n] - self.sums[:n]) * self.shift[:n])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def word_table(separators: Iterable[int]) -> np.ndarray:
    """For each byte what it counts as in a word: itself, A-Z in lower case, 0 for a separator. The zero byte counts as 65, which is free."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 65
    table[[*separators]] = 0
    return table


class Words:
    """The words of a column of texts: hashes, and the text that each belongs to."""

    def __init__(self, column: pa.Array, table: np.ndarray):
        data, texts = flat(column)
        codes = table[data]
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = codes != 0
        first = np.zeros(len(data) + 1, bool)
        first[texts] = True
        before = np.concatenate([[False], inside[:-1]])
        starts = np.flatnonzero(inside & (~before | first))
        ends = np.flatnonzero(before & (~inside | first))
        #: Words in the form that counts, one after the other: word i is codes[starts[i] : ends[i]].
        self.codes, self.starts, self.ends = codes, starts, ends
        self.hashes = Stretches(BYTE_VALUES[codes]).of(starts, ends)
        #: The words of text i are those from bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(starts, texts)
        self.counts = np.diff(self.bounds)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` values that follow each other."""
    have = 1
    while have * 2 <= width:
        values, have = np.minimum(values[:-have], values[have:]), have * 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :]) if width > have else values
