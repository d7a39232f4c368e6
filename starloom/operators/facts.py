"""Fact rows: one per view id, first message wins, never replaced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import DEFAULT_POLICY, JoinPolicy, anti_join

# What a fact needs from an enriched event.
EVENT_COLUMNS = [
    "id",
    "ip",
    "product_id",
    "store_id",
    "browser",
    "os",
    "device_type",
    "referrer_domain",
    "date_key",
    "event_ts",
    "event_hour",
    "time_stamp",
    "current_url",
    "referrer_url",
    "collection",
    "api_version",
]


def first_per_id(
    events: DataFrame, order: Sequence[str] = ("partition", "offset"), columns: Sequence[str] = tuple(EVENT_COLUMNS)
) -> DataFrame:
    """Keep, for each non-NULL id, the event that is lowest in the columns ``order``, with ``columns``.

    Expressed as ``min(struct(partition, offset, ...))`` per id, an aggregate
    with a map-side partial step, instead of a window that would sort every
    event of an id in one task.
    """
    kept = [*order, *[c for c in columns if c != "id"]]
    firsts = events.filter("id is not null").groupBy("id").agg(F.min(F.struct(*kept)).alias("w"))
    return firsts.select("id", "w.*")


def unseen_views(
    firsts: DataFrame,
    facts: DataFrame,
    policy: JoinPolicy = DEFAULT_POLICY,
    candidate_rows: int | None = None,
    existing_bytes: int | None = None,
    id_ranges: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Drop ids already stored in the fact table, however old the stored row.

    No time bound limits the lookup, so a repeat arriving days late is still
    recognised. When the batch's ids are few, the stored ids are semi-joined
    to them (history is scanned, one column, but not shuffled). With
    ``id_ranges`` (ranges covering every id of the batch, from ``id_ranges``)
    the scan is limited to them, which row-group statistics of id-sorted fact
    files prune; this is exact, since an id outside them cannot match.
    """
    stored = facts.select(F.col("view_id").alias("id"))
    if id_ranges is not None:
        if not id_ranges:
            return firsts
        tests = [F.col("id").between(F.lit(lo), F.lit(hi)) for lo, hi in id_ranges]
        while len(tests) > 1:  # a balanced OR keeps the predicate shallow
            tests = [tests[i] | tests[i + 1] if i + 1 < len(tests) else tests[i] for i in range(0, len(tests), 2)]
        stored = stored.filter(tests[0])
    return anti_join(
        firsts, stored, ["id"], policy, candidate_rows=candidate_rows, existing_bytes=existing_bytes
    )


def id_ranges(firsts: DataFrame, max_ranges: int = 256) -> list[tuple[str, str]]:
    """Narrow ranges that together cover every id of a batch.

    Ids are grouped by their first characters and each group contributes its
    smallest and largest id, so a few odd ids (numbers sent as ids, say) do
    not widen the range of the regular, time-ordered ones. At most
    ``max_ranges`` rows reach the driver; beyond that, one overall range.
    """
    for prefix in (6, 4, 2):
        groups = (
            firsts.groupBy(F.substring("id", 1, prefix).alias("p"))
            .agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
            .limit(max_ranges + 1)
            .collect()
        )
        if len(groups) <= max_ranges:
            return sorted((r["lo"], r["hi"]) for r in groups)
    row = firsts.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    return [] if row["lo"] is None else [(row["lo"], row["hi"])]
