"""Spread rows over shards with a consistent-hash ring and bounded loads.

Every shard owns many virtual nodes on a ring. A row goes to the first virtual
node clockwise of its key's hash; once a shard is full, the rest of its keys
continue clockwise to the next shard with room. Shard sizes therefore differ by
one row at most, and a new shard moves few rows besides those it takes.

The driver sees only the row count of each stretch of the ring, a fixed number
of values. Rows are numbered in cells of bounded size, so no key, however
frequent, has to fit one task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import materialize

SLOTS = 1 << 16
VIRTUAL_NODES = 64
CELL_ROWS = 50_000


def ring(n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Virtual nodes as (position, shard), in ring order."""

    def position(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()) % SLOTS

    return sorted((position(s, v), s) for s in range(n_shards) for v in range(virtual_nodes))


def plan_loads(nodes: list[tuple[int, int]], loads: dict[int, int], n_shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each ring stretch go: (stretch, first rank, end rank, shard, first slot).

    ``loads`` counts the rows between each virtual node and the one before it.
    Each shard first takes the rows of its own stretches, in ring order, up to
    its capacity; what is left continues clockwise.
    """
    total = sum(loads.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    used = [0] * n_shards
    moves: list[tuple[int, int, int, int, int]] = []
    rest: list[tuple[int, int]] = []

    def take(stretch: int, rank: int, shard: int) -> int:
        n = min(loads[stretch] - rank, room[shard] - used[shard])
        if n:
            moves.append((stretch, rank, rank + n, shard, used[shard]))
            used[shard] += n
        return rank + n

    for stretch in sorted(loads):
        rank = take(stretch, 0, nodes[stretch][1])
        if rank < loads[stretch]:
            rest.append((stretch, rank))
    for stretch, rank in rest:
        node = stretch
        while rank < loads[stretch]:
            node = (node + 1) % len(nodes)
            rank = take(stretch, rank, nodes[node][1])
    return moves


def assign_shards(rows: DataFrame, key: Column, order: list[str], n_shards: int = 16) -> DataFrame:
    """``rows`` with their ``shard`` and their ``slot`` in it, numbered without gaps from 0.

    ``order`` names columns that tell rows apart; rows equal in all of them are
    interchangeable. A NULL key hashes like any other value. Input columns named
    shard or slot are replaced.
    """
    nodes = ring(n_shards)
    positions = [p for p, _ in nodes]
    stretch_of = [bisect_left(positions, slot) % len(nodes) for slot in range(SLOTS)]
    lookup = F.array(*map(F.lit, stretch_of)) if len(nodes) < 2 else F.from_json(F.lit(str(stretch_of)), "array<int>")
    slot = F.shiftrightunsigned(F.xxhash64(key), 48).cast("int")
    rows = materialize(rows.drop("shard", "slot").withColumn("_stretch", F.get(lookup, slot)), "ring")
    loads = {r["_stretch"]: r["n"] for r in rows.groupBy("_stretch").agg(F.count("*").alias("n")).collect()}

    spark = rows.sparkSession
    moves = spark.createDataFrame(plan_loads(nodes, loads, n_shards), "_s int, _from long, _to long, shard int, _base long")
    cells = -(-max(loads.values(), default=1) // CELL_ROWS)
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy("_stretch").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_stretch", "_cell").agg(F.count("*").alias("_n"))
    offsets = offsets.select("_stretch", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("_stretch", "_cell").orderBy(*order)) - 1
    ranked = rows.withColumn("_rank", rank).join(offsets, ["_stretch", "_cell"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_offset"))
    # At most one move per virtual node and one more per shard and stretch that overflow: a fixed size.
    placed = ranked.join(
        F.broadcast(moves), (F.col("_stretch") == F.col("_s")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    )
    placed = placed.withColumn("slot", F.col("_base") + F.col("_rank") - F.col("_from"))
    return placed.drop("_stretch", "_cell", "_rank", "_offset", "_s", "_from", "_to", "_base")
