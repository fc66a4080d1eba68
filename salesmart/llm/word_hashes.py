"""64-bit hashes of the words and character n-grams of texts, computed with numpy.

A word is a longest run of characters other than the space and U+0009 to
U+000D (or, on request, of letters, digits and non-ASCII characters).  The code reads the UTF-8 buffer of an Arrow string column directly,
so no Python object is made per text or word, and works through it in runs of
about a megabyte, so memory does not grow with the batch.  Every hash is a
polynomial in the bytes modulo 2**64: a prefix sum gives that of any slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20

# Which bytes stand between words: white space, or every ASCII character but letters and digits.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)

# One random 64-bit value per byte, and the same with A-Z counted as a-z.
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls for runs of the usual size."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, RUN_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * RUN_BYTES:
            _powers[base] = table
    return table[:n]


class HashedTexts:
    """The hashes of some consecutive texts: text i lies between ``ends[i]`` and ``ends[i + 1]`` of ``raw``."""

    def __init__(self, raw: np.ndarray, ends: np.ndarray, lower: bool = True, between: np.ndarray = SPACES):
        self.data, self.ends = raw[ends[0] : ends[-1]], ends - ends[0]
        n = len(self.data)
        self.inside = ~between[self.data]
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((_LOWER_VALUES if lower else _VALUES)[self.data] * _power_table(_BASE, n), out=self.sums[1:])
        begins, stops = self.inside.copy(), self.inside.copy()
        if n:
            begins[1:] &= ~self.inside[:-1]
            stops[:-1] &= ~self.inside[1:]
            edges = self.ends[1:-1]  # the end of a text also ends its last word
            edges = edges[(edges > 0) & (edges < n)]
            begins[edges] = self.inside[edges]
            stops[edges - 1] = self.inside[edges - 1]
        self.begin, self.stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1

    def slices(self, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The hash of every slice ``begin[i]:stop[i]``."""
        return mix((self.sums[stop] - self.sums[begin]) * _power_table(_INVERSE, len(self.data) + 1)[begin])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """(hash of every word, first word of every text and, last, the number of words)."""
        return self.slices(self.begin, self.stop), np.searchsorted(self.begin, self.ends)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash of every run of ``n`` characters inside a word, first one of every text and, last, their number)."""
        first = (self.data & 0xC0) != 0x80  # where a character begins in UTF-8
        starts = np.flatnonzero(first & self.inside)
        word_stops = np.repeat(self.stop, self.stop - self.begin)[first[self.inside]]
        begin, last = starts[: max(0, len(starts) - n + 1)], starts[n - 1 :]
        whole = last < word_stops[: len(begin)]  # else the nth character on belongs to another word
        stop = np.append(starts[n:], len(self.data))[: len(begin)][whole]
        begin, stop = begin[whole], np.minimum(stop, word_stops[: len(whole)][whole])
        return self.slices(begin, stop), np.searchsorted(begin, self.ends)


def hashed_runs(column: pa.Array, lower: bool = True, between: np.ndarray = SPACES) -> Iterator[tuple[int, int, HashedTexts]]:
    """Cut a string column (null: empty text) into runs of about RUN_BYTES: (first row, row after the last, hashes).

    A longer text is a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + RUN_BYTES, side="right")) - 1)
        yield first, last, HashedTexts(raw, ends[first : last + 1], lower, between)
        first = last
