"""Join helpers that broadcast a side only when its measured size allows.

A side is broadcast only after counting its rows against
``JoinPolicy.max_broadcast_rows``; when neither side is small the join shuffles
both, and adaptive execution splits skewed partitions (one crawler IP can carry
a large share of all events).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JoinPolicy:
    # Largest row count a table may have to be shipped to every executor.
    max_broadcast_rows: int = 1_000_000
    # Largest stored (compressed parquet) size of a table to ship. Decoded
    # rows take several times more memory, so this stays well below what an
    # executor can hold; only the needed columns are shipped, which shrinks
    # the real payload further.
    max_broadcast_bytes: int = 32 * 1024 * 1024


DEFAULT_POLICY = JoinPolicy()


def fits_broadcast(df: DataFrame, policy: JoinPolicy, known_rows: int | None = None) -> bool:
    """Count ``df`` (unless its row count is known) and compare with the limit."""
    rows = known_rows if known_rows is not None else df.limit(policy.max_broadcast_rows + 1).count()
    return rows <= policy.max_broadcast_rows


def small_enough(
    df: DataFrame, policy: JoinPolicy, rows: int | None = None, stored_bytes: int | None = None
) -> bool:
    """Whether ``df`` may be broadcast.

    Uses the known row count, else the measured stored size of the table it
    reads, else counts (at most ``max_broadcast_rows + 1``) rows.
    """
    if rows is not None:
        return rows <= policy.max_broadcast_rows
    if stored_bytes is not None:
        return stored_bytes <= policy.max_broadcast_bytes
    return fits_broadcast(df, policy)


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: list[str] | tuple[str, ...],
    policy: JoinPolicy = DEFAULT_POLICY,
    right_rows: int | None = None,
    right_bytes: int | None = None,
) -> DataFrame:
    """Left outer equi-join of ``left`` with a table unique on ``on``.

    Plain equality: a NULL key never matches and keeps its row. The row count
    of ``left`` is preserved because ``right`` is unique on the key.

    A table too big to ship is first reduced to the keys of ``left``, if those
    are few (a micro-batch, say): it is scanned, but never shuffled.
    """
    on = list(on)
    if small_enough(right, policy, right_rows, right_bytes):
        return left.join(F.broadcast(right), on, "left")
    keys = left.select(*on).distinct()
    if small_enough(keys, policy):
        # Unique on the key, so no longer than the keys themselves.
        right = F.broadcast(right.join(F.broadcast(keys), on, "left_semi"))
    return left.join(right, on, "left")


def anti_join(
    candidates: DataFrame,
    existing_keys: DataFrame,
    on: list[str] | tuple[str, ...],
    policy: JoinPolicy = DEFAULT_POLICY,
    existing_rows: int | None = None,
    candidate_rows: int | None = None,
    existing_bytes: int | None = None,
) -> DataFrame:
    """Rows of ``candidates`` whose key is not in ``existing_keys``.

    * a small stored table is broadcast;
    * otherwise, when the candidates are few, the stored keys are first
      semi-joined to the broadcast candidate keys, so history is scanned but
      never shuffled;
    * otherwise both sides are shuffled on the key.
    """
    on = list(on)
    keys = existing_keys.select(*on)
    if (existing_rows is not None or existing_bytes is not None) and small_enough(
        keys, policy, existing_rows, existing_bytes
    ):
        return candidates.join(F.broadcast(keys), on, "left_anti")
    if small_enough(candidates, policy, candidate_rows):
        present = keys.join(F.broadcast(candidates.select(*on).distinct()), on, "left_semi").distinct()
        return candidates.join(F.broadcast(present), on, "left_anti")
    return candidates.join(keys, on, "left_anti")
