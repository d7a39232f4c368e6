"""Vectorised scanning of UTF-8 text columns: words and 64-bit content hashes.

A word is a maximal run of bytes other than space and 0x09-0x0D. All separators
are ASCII, so byte positions never cut a character. Equal content always hashes
equally. Different content collides only if two polynomials, modulo two 31-bit
primes, both vanish: a chance of about one in 2**62 per compared pair, whatever
patterns the content holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 21
# Slices hashed at a time, so that intermediate values stay in the processor's cache.
_AT_ONCE = 1 << 14


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each starts (one more entry at the end). NULL counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


class _Field:
    """Arithmetic modulo ``2**31 - below``, a prime, with powers of ``base`` and of its inverse grown on demand."""

    def __init__(self, below: int, base: int) -> None:
        self.below, self.base, self.prime = np.uint64(below), base, 2**31 - below
        self.up = self.down = np.ones(1, np.uint64)

    def fold(self, values: np.ndarray) -> np.ndarray:
        """Values below ``2**32`` that equal ``values`` modulo the prime; as 2**31 equals ``below`` there, high bits fold onto low ones."""
        low, bits = np.uint64(2**31 - 1), np.uint64(31)
        for _ in range(2):
            high = values >> bits
            high *= self.below
            values = values & low
            values += high
        return values

    def reduce(self, values: np.ndarray) -> np.ndarray:
        """``values`` modulo the prime."""
        values = self.fold(values)
        with np.errstate(over="ignore"):  # below the prime, the difference wraps around to a larger number
            return np.minimum(values, values - np.uint64(self.prime))

    def powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            up, down = pow(self.base, k, self.prime), pow(self.base, -k, self.prime)
            self.up = np.append(self.up, self.reduce(self.up * np.uint64(up)))
            self.down = np.append(self.down, self.reduce(self.down * np.uint64(down)))
        return self.up[:n], self.down[:n]


_FIELDS = (_Field(1, 1_220_703_125), _Field(19, 1_162_261_467))
# Sums of longer data could pass 64 bits unless their terms are reduced.
_SHORT = 1 << 24


def prefix_sums(data: np.ndarray) -> list[np.ndarray]:
    """Sums, one array for each prime, from which the hash of any slice of ``data`` follows in constant time."""
    found = []
    for field in _FIELDS:
        terms = (data.astype(np.uint64) + np.uint64(1)) * field.powers(len(data) + 1)[0][:-1]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms if len(data) < _SHORT else field.reduce(terms), dtype=np.uint64, out=sums[1:])
        found.append(sums)
    return found


def slice_hashes(sums: list[np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice ``[start, end)``, the same wherever the slice stands."""
    found = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _AT_ONCE):
        here = slice(at, at + _AT_ONCE)
        a, b = starts[here], ends[here]
        one, other = (
            field.reduce(field.fold(s[b] - s[a]) * field.powers(len(s))[1][a]) for field, s in zip(_FIELDS, sums)
        )
        with np.errstate(over="ignore"):
            found[here] = mix((one << np.uint64(32) | other) + (b - a).astype(np.uint64) * _MULTIPLIER)
    return found


@dataclass
class Words:
    """Words of a batch of texts in order: content hash, text index, and the number of words before each text."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray


def _pieces(data: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Slices of a few megabytes that end between words (at a text's end or at white space)."""
    start = 0
    while start < len(data):
        end = start + _PIECE
        if end < len(data):
            after = int(cuts[np.searchsorted(cuts, end)])
            step = 4096
            space = -1
            while space < 0 and end < after:
                found = np.flatnonzero(IS_SPACE[data[end : min(end + step, after)]])
                space = end + int(found[0]) if len(found) else -1
                end, step = min(end + step, after), step * 2
            end = space if space >= 0 else after
        else:
            end = len(data)
        yield start, end
        start = end


def words(column: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z to a-z first."""
    data, starts = text_bytes(column)
    all_hashes, all_starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in _pieces(data, starts):
        part = TO_LOWER[data[a:b]] if lower else data[a:b]
        begins, ends = word_spans(part, starts[np.searchsorted(starts, a) : np.searchsorted(starts, b)] - a)
        all_hashes.append(slice_hashes(prefix_sums(part), begins, ends))
        all_starts.append(begins + a)
    at = np.concatenate(all_starts)
    first = np.searchsorted(at, starts)
    return Words(np.concatenate(all_hashes), np.repeat(np.arange(len(starts) - 1), np.diff(first)), first)


def word_spans(data: np.ndarray, cuts: np.ndarray, is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are no gap; none reaches over a position in ``cuts``."""
    solid = ~is_gap[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    begins[cuts] = solid[cuts]
    before = cuts[cuts > 0] - 1
    ends[before] = solid[before]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def windows(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words within one text, and the index of its first word."""
    n = len(found.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(found.text[:n] == found.text[length - 1 :])
    with np.errstate(over="ignore"):
        value = np.zeros(len(at), np.uint64)
        for k in range(length):
            value = mix(value + found.hashes[at + k]) * _MULTIPLIER + np.uint64(k + 1)
    return mix(value), at


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one holds at most ``limit`` bytes of text, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        start, before = 0, 0
        while start < len(ends):
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start, before = end, int(ends[end - 1])
