"""Offset ranges of a topic: what one batch run reads.

A topic grows while a run reads it. The run therefore fixes the end of every
partition first, and uses the same ranges for the rows it takes and for the
record of how far it came. What arrives meanwhile waits for the next run.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class OffsetRange:
    """Messages of a partition from offset ``start`` up to, but without, ``end``."""

    topic: str
    partition: int
    start: int
    end: int


def within(ranges: Iterable[OffsetRange]) -> Column:
    """Messages that stand in one of ``ranges``; few, so that the scan can use them."""
    tests = [
        (F.col("topic") == r.topic) & (F.col("partition") == r.partition) & (F.col("offset") >= r.start) & (F.col("offset") < r.end)
        for r in ranges
    ]
    return reduce(Column.__or__, tests, F.lit(False))


def beyond(ends: dict[tuple[str, int], int]) -> Column:
    """Messages from the given offset of their partition on; all of a partition that has none."""
    fresh = F.lit(True)
    for (topic, partition), end in ends.items():
        other = (F.col("topic") != topic) | (F.col("partition") != partition)
        fresh = fresh & (other | (F.col("offset") >= end))
    return fresh


def fixed_ranges(messages: DataFrame) -> list[OffsetRange]:
    """The range of each partition that holds all of ``messages`` as they are now; one row for each reaches the driver."""
    bounds = messages.groupBy("topic", "partition").agg(F.min("offset").alias("start"), (F.max("offset") + 1).alias("end"))
    return sorted(OffsetRange(**r.asDict()) for r in bounds.collect())
