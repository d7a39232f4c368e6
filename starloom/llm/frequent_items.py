"""Find every item that occurs often, in memory bounded by how many can.

Items are 64-bit hashes. Each belongs to one of many hash partitions. A
Misra-Gries summary of a partition holds more counters than its mass divided by
the threshold, so no frequent item can be lost from it. What survives is a
slightly too large set, for a second pass to count exactly. It is handed to that
pass as a Bloom filter of bounded size; a fuller filter costs time, not results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.bytescan import mix

# Counters for each one that the threshold requires; more of them let fewer infrequent items survive.
COUNTERS = 4
MAX_FILTER_BITS = 1 << 29
FILTER_BITS_PER_ITEM = 16
FILTER_PROBES = 4
SUMMARY_SCHEMA = "part int, step int, mass long, items binary, counts binary"


def _packed(values: np.ndarray) -> bytes:
    """32-bit numbers byte by byte, so that bytes which are mostly 0 stand together and compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def summarize(items: np.ndarray, partitions: int) -> pa.RecordBatch:
    """Counts of ``items`` (64-bit hashes), two rows for each of ``partitions`` (a power of two): its mass, then its counts.

    Within a partition, 32 bits tell items apart. Two that look alike are counted
    together, which lets them survive, never get lost.
    """
    bits = partitions.bit_length() - 1
    short, counts = np.unique(items >> np.uint64(32 - bits), return_counts=True)
    edges = np.searchsorted(short, np.arange(partitions + 1, dtype=np.uint64) << np.uint64(32))
    parts = np.flatnonzero(np.diff(edges))
    rows: list[tuple] = []
    for part in parts.tolist():
        a, b = edges[part], edges[part + 1]
        low = (short[a:b] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        rows.append((part, 0, int(counts[a:b].sum()), None, None))
        rows.append((part, 1, None, _packed(np.diff(low, prepend=0)), _packed(np.minimum(counts[a:b], 0xFFFFFFFF))))
    types = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
    columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)]
    return pa.RecordBatch.from_arrays(columns, ["part", "step", "mass", "items", "counts"])


class Summary:
    """Misra-Gries counters: an item occurs at least ``counts`` and at most ``counts + lost`` times."""

    def __init__(self, mass: int, threshold: int) -> None:
        self.capacity = COUNTERS * (mass // threshold + 1)
        self.threshold, self.lost = threshold, 0
        self.items, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting = 0

    def add(self, items: np.ndarray, counts: np.ndarray) -> None:
        self._new.append((items, counts))
        self._waiting += len(items)
        if self._waiting > self.capacity:
            self._merge()

    def _merge(self) -> None:
        items, place = np.unique(np.concatenate([self.items, *[i for i, _ in self._new]]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([self.counts, *[c for _, c in self._new]]), len(items)).astype(np.int64)
        if len(items) > self.capacity:
            # Taking the same from all counters uses up at least that much mass for each of more than ``capacity`` items.
            cut = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.lost += cut
            items, counts = items[counts > cut], counts[counts > cut] - cut
        self.items, self.counts, self._new, self._waiting = items, counts, [], 0

    def frequent(self) -> np.ndarray:
        """Every item that occurs ``threshold`` times or more, and a few others."""
        self._merge()
        return self.items[self.counts + self.lost >= self.threshold]


def survivors(summaries: DataFrame, threshold: int) -> DataFrame:
    """Merge the rows of ``summarize``: one ``item`` for each that may occur ``threshold`` times."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None

        def found() -> pa.RecordBatch:
            items = summary.frequent() + (part << 32)
            return pa.RecordBatch.from_arrays([pa.array(items, pa.int64())], ["item"])

        for batch in batches:
            parts, steps, masses = (batch.column(i).to_pylist() for i in range(3))
            for row, (new, step, more) in enumerate(zip(parts, steps, masses)):
                if new != part:
                    if summary is not None:
                        yield found()
                    part, mass, summary = new, 0, None
                if step == 0:
                    mass += more
                else:
                    summary = summary or Summary(mass, threshold)
                    items, counts = (_unpacked(batch.column(c)[row].as_buffer()) for c in ("items", "counts"))
                    summary.add(np.cumsum(items), counts)
        if summary is not None:
            yield found()

    # A partition's masses come first, so its capacity is known before the first count.
    return summaries.repartition("part").sortWithinPartitions("part", "step").mapInArrow(merge, "item long")


def _slot(items: np.ndarray, probe: int, bits: int) -> np.ndarray:
    """Which bit of a filter the given probe looks at."""
    value = mix(items.astype(np.uint64))
    with np.errstate(over="ignore"):
        return (value + np.uint64(probe) * (value >> np.uint64(32) | np.uint64(1))) & np.uint64(bits - 1)


def build_filter(items: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``item``, as 64-bit words; Spark puts it together, the driver gets the words alone."""
    wanted = max(64, FILTER_BITS_PER_ITEM * items.count())
    bits = min(MAX_FILTER_BITS, 1 << (wanted - 1).bit_length())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0).to_numpy()
            slots = np.concatenate([_slot(items, probe, bits) for probe in range(FILTER_PROBES)])
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64))], ["slot"])

    word, bit = F.shiftright("slot", 6), F.expr("shiftleft(1L, cast(slot & 63 as int))")
    words = items.mapInArrow(place, "slot long").groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(bits // 64, np.int64)
    found[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return found.view(np.uint64)


def may_be_frequent(items: np.ndarray, partitions: int, words: np.ndarray) -> np.ndarray:
    """Indices of the ``items`` (64-bit hashes) that the filter holds."""
    short = items >> np.uint64(32 - (partitions.bit_length() - 1))
    left = np.arange(len(items))
    for probe in range(FILTER_PROBES):
        slots = _slot(short[left], probe, 64 * len(words))
        left = left[(words[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)]
    return left
