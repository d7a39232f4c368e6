"""Process the rows of a key together, in groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, group: str, member: str, weight: str, limit: int) -> DataFrame:
    """Deal the members of every group into blocks, so that any two of them meet in some pair of blocks.

    Adds ``block``. A group whose ``weight`` sums to at most ``limit`` is one
    block. A larger one has a block for every pair of its parts; the work on it
    is spread over many tasks and none needs the memory for all of it.
    """
    large = rows.groupBy(group).agg(F.ceil(F.sum(weight) / limit).alias("_parts")).where("_parts > 1")
    parts = F.coalesce("_parts", F.lit(1))
    part = F.pmod(F.xxhash64(member), parts)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda p: F.least(p, part) * parts + F.greatest(p, part))
    return rows.join(large, group, "left").withColumn("block", F.explode(pairs)).drop("_parts")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal ``keys`` from batches sorted by them, one table for each group."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table.column(k).to_numpy() for k in keys]
        new = np.zeros(len(table), dtype=bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in columns)
        starts = [0, *np.flatnonzero(new).tolist(), len(table)]
        if held and first != last:
            yield pa.concat_tables(held)
            held = []
        for a, b in zip(starts[:-1], starts[1:]):
            if b == len(table):
                held.append(table.slice(a, b - a))
            elif held:
                yield pa.concat_tables([*held, table.slice(a, b - a)])
                held = []
            else:
                yield table.slice(a, b - a)
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.concat_tables(held)


def map_groups(
    rows: DataFrame, keys: list[str], work: Callable[[pa.Table], list[np.ndarray]], names: list[str]
) -> DataFrame:
    """Apply ``work`` to the rows of each key; it returns one array of 64-bit integers for each of ``names``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[np.ndarray]] = []
        size = 0
        for group in sorted_groups(batches, keys):
            found.append(work(group))
            size += len(found[-1][0])
            if size > 50_000 or len(found) > 50_000:
                yield packed(found)
                found, size = [], 0
        if found:
            yield packed(found)

    def packed(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)]
        return pa.RecordBatch.from_arrays(columns, names)

    dealt = rows.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect whatever ``linked`` connects among items 0 to n - 1.

    ``linked(i, others)`` tells which of ``others`` item i links with. An item
    that was reached is never compared with again, so a group of near copies
    costs little more than one pass over it.
    """
    open_items = np.arange(n)
    a: list[int] = []
    b: list[int] = []
    while len(open_items) > 1:
        queue, open_items = [int(open_items[0])], open_items[1:]
        while queue and len(open_items):
            item = queue.pop()
            hit = linked(item, open_items)
            reached = open_items[hit].tolist()
            a += [item] * len(reached)
            b += reached
            queue += reached
            open_items = open_items[~hit]
    return a, b
