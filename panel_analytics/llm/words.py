"""Splitting whole texts into words and hashing them, many texts at a time in numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts are taken in slices of whole texts, so memory stays bounded by the slice
size or by the longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
WHITESPACE = b" \t\n\x0b\x0c\r"

_is_word_byte = np.ones(256, bool)
_is_word_byte[list(WHITESPACE)] = False
#: For words without punctuation: ASCII letters and digits, and all other characters beyond ASCII.
_is_letter_byte = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
#: Powers are kept in multiples of this number, no more than the longest slice so far needs.
POWERS = 1 << 16


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full((n // POWERS + 1) * POWERS, base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, out=steps)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit changes about half the output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, equal for equal runs wherever they lie."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    # In place, as these are the largest arrays that a task holds.
    terms = sums[1:]
    terms[:] = values
    terms += np.uint64(1)
    terms *= _power_table(_BASE, n)
    np.cumsum(terms, out=terms)
    found = (sums[ends] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Words:
    """The words of a slice of texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)

    @cached_property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text in the slice."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within one text, and the words they start at."""
        starts = np.arange(len(self.starts))
        starts = starts[starts + n <= self.first[1:][self.text_of]]
        return range_hashes(self.hashes, starts, starts + n), starts


def split(data: np.ndarray, offsets: np.ndarray, lower: bool = False, letters: bool = False) -> Words:
    """Splits the texts ``data[offsets[i]:offsets[i + 1]]`` into words.

    With ``letters``, punctuation separates words too.
    """
    inside = (_is_letter_byte if letters else _is_word_byte)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(_lower[data] if lower else data, starts, ends, np.searchsorted(starts, offsets))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a text column into runs of whole texts: first row, end row, bytes, offsets.

    Null texts count as empty. A run is at most ``limit`` bytes unless one text is longer.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_slices(
    column: pa.Array, lower: bool = False, letters: bool = False, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int, Words]]:
    """The words of each slice of a text column, with its first and end row."""
    for row, end, data, offsets in text_slices(column, limit):
        yield row, end, split(data, offsets, lower, letters)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    if reach < width:
        values = np.minimum(values[: len(values) - (width - reach)], values[width - reach :])
    return values
