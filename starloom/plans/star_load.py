"""Load one batch of messages into the star schema.

The same function serves a batch DataFrame and each micro-batch of the
streaming load (``foreachBatch``). Order within a batch:

1. parse, classify and enrich every message once, and write the narrow rows
   that the rest needs to a scratch folder, removed at the end: every later
   step is planned from these files, not from the messages;
2. quarantine rejected messages not quarantined before (by position);
3. append unseen natural keys to the six dimensions;
4. keep the first message per view id, drop ids already stored, look up the
   five foreign keys in the dimensions as they now stand, append the facts.

Of a batch that one task can take, steps that only read run at the same time as
others, since most of a small step is waiting. Each table is still written in
the order above.

Every write is insert-if-absent, so re-running a batch after a failure at any
point, or replaying it later, adds only what is missing. There is no
transaction across tables; dimensions are written before facts so that a
stored fact never points to a missing dimension row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import wait
from dataclasses import dataclass, field
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import dimensions, facts, quarantine
from starloom.operators.enrich import enrich_events
from starloom.operators.joins import DEFAULT_POLICY, JoinPolicy
from starloom.operators.lookups import fact_columns, with_all_keys, with_all_keys_from
from starloom.operators.parse import bad_messages, parse_messages, valid_events
from starloom.schemas import DIMENSIONS
from starloom.session import ntz
from starloom.sources.tables import Warehouse, written_once
from starloom.sources.topic import spread

# Up to this size one task works through a batch, so that no step shuffles it: for
# a micro-batch, starting another stage takes longer than the stage's work.
SMALL_BATCH_BYTES = 8 * 1024 * 1024
POSITION = ("partition", "offset")
LOAD_COLUMNS = [*POSITION, *facts.EVENT_COLUMNS, "domain"]


@dataclass
class LoadResult:
    batch_id: int
    ingested_at: datetime
    quarantined: DataFrame
    facts: DataFrame
    dimensions: dict[str, DataFrame] = field(default_factory=dict)
    rows_before: dict[str, int] = field(default_factory=dict)
    rows_added: dict[str, int] = field(default_factory=dict)


def prepared(messages: DataFrame, on_mismatch: str = "quarantine") -> DataFrame:
    """Messages parsed, classified and enriched; only rejected ones keep their payload."""
    rows = enrich_events(parse_messages(messages, on_mismatch=on_mismatch))
    payload = F.when(F.col("error_class").isNotNull(), F.col("payload")).alias("payload")
    return rows.select("topic", *LOAD_COLUMNS, payload, "error_class")


def load_dimensions(
    wh: Warehouse, enriched: DataFrame, policy: JoinPolicy = DEFAULT_POLICY, count_before: bool = False
) -> tuple[dict[str, DataFrame], dict[str, int | None], dict[str, int]]:
    """Append unseen natural keys of enriched valid events to all six dimensions."""
    return dimensions.append_new_rows(wh, enriched, DIMENSIONS, policy, count_before)


def load_events(
    wh: Warehouse,
    events: DataFrame,
    ingested_at: datetime,
    label: str,
    policy: JoinPolicy = DEFAULT_POLICY,
    order: Sequence[str] = POSITION,
) -> tuple[DataFrame, tuple[dict[str, DataFrame], dict[str, int | None], dict[str, int]]]:
    """Append the dimension rows and facts that valid, parsed ``events`` add.

    Where several events share an id or an address, the one lowest in the
    columns ``order`` counts. Returns the facts added, and what
    ``load_dimensions`` returns.
    """
    enriched = enrich_events(events).select(*order, *facts.EVENT_COLUMNS, "domain").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return load_enriched(wh, enriched, ingested_at, label, policy, order)
    finally:
        enriched.unpersist()


def load_enriched(
    wh: Warehouse,
    enriched: DataFrame,
    ingested_at: datetime,
    label: str,
    policy: JoinPolicy = DEFAULT_POLICY,
    order: Sequence[str] = POSITION,
    small: bool = False,
    ready: Callable[[], object] = lambda: None,
) -> tuple[DataFrame, tuple[dict[str, DataFrame], dict[str, int | None], dict[str, int]]]:
    """``load_events`` for events that are enriched and stored already.

    ``small`` if one task can take them. Their new ids are then found at the
    same time as their new natural keys. ``ready`` is called before the first write.
    """
    limit = policy.max_broadcast_bytes
    size = sum(wh.bytes(n) for n in DIMENSIONS)
    stored = dimensions.stored_keys({n: wh.read(n) for n in DIMENSIONS})
    held = []
    if size <= limit:
        # Steps ship these keys whole, over and over: in one task each, however many appends hold them.
        stored = stored.repartition(1).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(stored)
    fresh = wh.start(_found_views, wh, enriched, policy, order, held) if small else None
    try:
        new = dimensions.new_rows_all(enriched, dict.fromkeys(DIMENSIONS), policy, size, order, stored)
        new, gained, found = dimensions.with_free_keys(new, stored, policy, size)
        held += found
        ready()
        appended, added = dimensions.append_found(wh, DIMENSIONS, new, gained)
        views = fresh.result() if small else _fresh_views(wh, enriched, policy, order, held)
        dim_bytes = None if small and size <= limit else {n: wh.bytes(n) for n in DIMENSIONS}
        if size <= limit and (dim_bytes is None or sum(dim_bytes.values()) <= limit):
            keyed = with_all_keys_from(views, stored, new)
        else:
            keyed = with_all_keys(views, {n: wh.read(n) for n in DIMENSIONS}, policy, dim_bytes=dim_bytes)
        # sorted by id within each file, so later batches can skip row groups
        rows = fact_columns(keyed, ntz(ingested_at))
        facts_added = wh.append("fact_product_view", rows, label=label, sort_by="view_id", few=small)
        return facts_added, (appended, dict.fromkeys(DIMENSIONS), added)
    finally:
        if small:
            wait([fresh])
        for rows in held:
            rows.unpersist()


def _fresh_views(
    wh: Warehouse, enriched: DataFrame, policy: JoinPolicy, order: Sequence[str], held: list[DataFrame]
) -> DataFrame:
    """The first event of each id that no fact has; what it persists is added to ``held``."""
    firsts = facts.first_per_id(enriched, order).persist(StorageLevel.MEMORY_AND_DISK)
    held.append(firsts)
    history_bytes = wh.bytes("fact_product_view")
    # prune history to the batch's id ranges only when it is too big to ship
    ranges = None if history_bytes <= policy.max_broadcast_bytes else facts.id_ranges(firsts)
    return facts.unseen_views(firsts, wh.read("fact_product_view"), policy, existing_bytes=history_bytes, id_ranges=ranges)


def _found_views(
    wh: Warehouse, enriched: DataFrame, policy: JoinPolicy, order: Sequence[str], held: list[DataFrame]
) -> DataFrame:
    """``_fresh_views``, found now rather than when the facts are written."""
    views = _fresh_views(wh, enriched, policy, order, held).persist(StorageLevel.MEMORY_AND_DISK)
    held.append(views)
    views.count()
    return views


def _quarantine(
    wh: Warehouse, parsed: DataFrame, batch_id: int, ingested_at: datetime, policy: JoinPolicy, small: bool
) -> DataFrame:
    """Append the rejected messages that the quarantine lacks."""
    stored_bytes = wh.bytes("bad_product_view_records")
    # read only the batch's positions of the quarantine once it is too big to ship
    ranges = quarantine.offset_ranges(bad_messages(parsed)) if stored_bytes > policy.max_broadcast_bytes else None
    rows = quarantine.new_quarantine_rows(
        bad_messages(parsed),
        wh.read("bad_product_view_records"),
        batch_id,
        ntz(ingested_at),
        policy,
        stored_bytes=stored_bytes,
        offset_ranges=ranges,
    )
    return wh.append("bad_product_view_records", rows, label=f"batch-{batch_id}", few=small)


def load_batch(
    wh: Warehouse,
    messages: DataFrame,
    batch_id: int,
    ingested_at: datetime,
    policy: JoinPolicy = DEFAULT_POLICY,
    on_mismatch: str = "quarantine",
) -> LoadResult:
    """Load ``messages`` (topic, partition, offset, value) into the warehouse.

    ``on_mismatch="keep"`` loads objects with a wrongly typed field (that
    field NULL) instead of quarantining them.
    """
    with written_once(prepared(spread(messages), on_mismatch), "star-batch") as (parsed, size):
        small = size <= SMALL_BATCH_BYTES
        parsed = parsed.coalesce(1) if small else parsed
        quarantined = wh.start(_quarantine, wh, parsed, batch_id, ingested_at, policy, small)
        try:
            added, loaded = load_enriched(
                wh, valid_events(parsed), ingested_at, f"batch-{batch_id}", policy, small=small, ready=quarantined.result
            )
        finally:
            wait([quarantined])
        return LoadResult(batch_id, ingested_at, quarantined.result(), added, *loaded)


def table_counts(wh: Warehouse, names: list[str]) -> dict[str, int]:
    """Row count of each table, in one job per table."""
    return {n: wh.read(n).count() for n in names}

