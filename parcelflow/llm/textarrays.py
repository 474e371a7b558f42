"""Whole-column text kernels: words and their hashes as numpy arrays.

Arrow hands a task many texts as one byte buffer. These helpers find all words
of that buffer at once, so no Python object is made per word. A word is a
maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return; those are single bytes in UTF-8, so bytes suffice.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def frugal(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, returning its memory to the machine when it has ended.

    Spark keeps Python processes for later tasks. Without this, each would also
    keep the memory of its largest task so far.
    """

    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library only
        if trim:
            trim(0)

    return run


_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_values(fold_case: bool = False) -> np.ndarray:
    """A random 64-bit value for each byte; A-Z have those of a-z if ``fold_case``."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_VALUES = {fold: byte_values(fold) for fold in (False, True)}
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n``."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        back = np.full(size, _BASE_INVERSE, dtype=np.uint64)
        back[0] = 1
        powers, inverses = np.cumprod(steps), np.cumprod(back)
        if size > 16 * SLICE_BYTES:  # one huge text: don't keep its tables
            return powers, inverses
        _powers, _inverses = powers, inverses
    return _powers, _inverses


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, with the offsets of each text in it.

    A null text counts as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    ends = ends[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or len(ends) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes, so that work arrays stay small.

    A single longer text forms a range of its own; texts are never cut.
    """
    _, offsets = flat_text(column)
    start, n = 0, len(column)
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end
        start = end


class Words:
    """The words of many texts: byte spans, and for each text its first word.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        separator = _SEPARATOR[data]
        before = np.ones(len(data) + 1, dtype=bool)
        before[1:] = separator
        before[offsets] = True  # a text begins or ends here
        word = ~separator
        self.starts = np.flatnonzero(word & before[:-1])
        after = np.ones(len(data) + 1, dtype=bool)
        after[:-1] = separator
        after[offsets] = True
        self.ends = np.flatnonzero(word & after[1:]) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """A 64-bit hash of each word; A-Z count as a-z if ``fold_case``."""
        return span_hashes(self.data, self.starts, self.ends, fold_case)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False
) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; A-Z count as a-z if ``fold_case``."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[fold_case][data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words; entry i starts at word i.

    Runs that would pass the end of ``words`` are left out. Callers drop the
    runs that cross from one text into the next.
    """
    n = max(len(words) - width + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * _BASE + words[k : k + n]
    return mix(total)
