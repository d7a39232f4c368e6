"""Insert-only dimensions: distinct natural keys in, unseen ones appended.

Each dimension is fed by every valid event of a batch, including events the
fact load later drops as repeats. Stored rows never change; the first write
of a natural key wins. Keys of new rows are hashes of the dimension name and
the natural key (``functions.keys``), so any split of the messages into
batches yields the same keys; ``dim_date``'s key is the hour key itself.

All six dimensions go through one generic operator on a long table of
(dimension, natural_key, domain): one aggregation finds the distinct natural
keys of every dimension, one anti-join drops the stored ones, one aggregation
checks the new keys, and only dimensions that gained rows are written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import keys, urls
from starloom.operators.joins import DEFAULT_POLICY, JoinPolicy, anti_join, small_enough
from starloom.sources.tables import Warehouse

SEP = keys.KEY_SEPARATOR
FEW_ROWS = 100_000  # new dimension rows that one task may write


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key: str
    natural: tuple[str, ...]
    attributes: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [self.key] + [c for c in self.natural if c != self.key] + list(self.attributes)


SPECS: dict[str, DimensionSpec] = {
    "dim_device": DimensionSpec("dim_device", "device_key", ("browser", "os", "device_type")),
    "dim_date": DimensionSpec("dim_date", "date_key", ("date_key",), ("year", "month", "day", "hour")),
    "dim_product": DimensionSpec("dim_product", "product_key", ("product_id",)),
    "dim_store": DimensionSpec("dim_store", "store_key", ("store_id",)),
    "dim_referrer": DimensionSpec("dim_referrer", "referrer_key", ("referrer_domain",)),
    "dim_location": DimensionSpec("dim_location", "location_key", ("ip_address",), ("country_code", "domain")),
}

# Where each dimension's natural key comes from in an enriched event.
EVENT_NATURAL_KEY: dict[str, tuple[str, ...]] = {
    "dim_device": ("browser", "os", "device_type"),
    "dim_date": ("date_key",),
    "dim_product": ("product_id",),
    "dim_store": ("store_id",),
    "dim_referrer": ("referrer_domain",),
    "dim_location": ("ip",),
}


def key_text(cols: list[Column]) -> Column:
    """A natural key as one string: the value, or the labels joined by a unit separator."""
    if len(cols) == 1:
        return cols[0].cast("string")
    return F.concat_ws(SEP, *cols)


def observations(events: DataFrame, names: list[str], order: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Distinct non-NULL natural keys per dimension: (dimension, natural_key, domain).

    ``domain`` is set for dim_location only: the page domain of the address's
    first event by the columns ``order``. Both aggregations have a map-side
    partial step, so a hot key costs one row per task before the shuffle.
    """
    parts = []
    plain = [n for n in names if n != "dim_location"]
    if plain:
        entries = F.array(
            *[
                F.struct(F.lit(n).alias("dimension"), key_text([F.col(c) for c in EVENT_NATURAL_KEY[n]]).alias("nk"))
                for n in plain
            ]
        )
        seen = events.select(F.inline(entries)).filter(F.col("nk").isNotNull()).distinct()
        parts.append(
            seen.select("dimension", F.col("nk").alias("natural_key"), F.lit(None).cast("string").alias("domain"))
        )
    if "dim_location" in names:
        first = (
            events.filter(F.col("ip").isNotNull())
            .groupBy("ip")
            .agg(F.min(F.struct(*order, "domain")).alias("first"))
        )
        parts.append(
            first.select(
                F.lit("dim_location").alias("dimension"),
                F.col("ip").alias("natural_key"),
                F.col("first.domain").alias("domain"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_keys(existing: dict[str, DataFrame]) -> DataFrame:
    """(dimension, natural_key, key) of every stored row of the given dimensions."""
    frames = []
    for name, df in existing.items():
        spec = SPECS[name]
        frames.append(
            df.select(
                F.lit(name).alias("dimension"),
                key_text([F.col(c) for c in spec.natural]).alias("natural_key"),
                F.col(spec.key).cast("long").alias("key"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def new_key(dimension: Column, natural_key: Column) -> Column:
    """Surrogate key of a new natural key (the hour key itself for dim_date)."""
    return F.when(dimension == "dim_date", natural_key.cast("long")).otherwise(keys.hash_of(dimension, natural_key))


def new_rows_all(
    events: DataFrame,
    existing: dict[str, DataFrame],
    policy: JoinPolicy = DEFAULT_POLICY,
    existing_bytes: int | None = None,
    order: Sequence[str] = ("partition", "offset"),
    stored: DataFrame | None = None,
) -> DataFrame:
    """(dimension, natural_key, domain, key) for natural keys no dimension stores yet."""
    seen = observations(events, list(existing), order)
    stored = stored_keys(existing) if stored is None else stored
    unseen = anti_join(seen, stored, ["dimension", "natural_key"], policy, existing_bytes=existing_bytes)
    return unseen.withColumn("key", new_key(F.col("dimension"), F.col("natural_key")))


def rows_for(name: str, new_all: DataFrame) -> DataFrame:
    """The rows of ``new_all`` that belong to ``name``, in its table's columns."""
    nk = F.col("natural_key")
    mine = new_all.filter(F.col("dimension") == name)
    key = F.col("key").alias(SPECS[name].key)
    if name == "dim_device":
        labels = F.split(nk, SEP)
        return mine.select(key, labels[0].alias("browser"), labels[1].alias("os"), labels[2].alias("device_type"))
    if name == "dim_date":
        dk = nk.cast("int")
        return mine.select(
            dk.alias("date_key"),
            (dk / 1000000).cast("int").alias("year"),
            ((dk / 10000) % 100).cast("int").alias("month"),
            ((dk / 100) % 100).cast("int").alias("day"),
            (dk % 100).cast("int").alias("hour"),
        )
    if name == "dim_location":
        return mine.select(
            key, nk.alias("ip_address"), urls.domain_country(F.col("domain")).alias("country_code"), "domain"
        )
    return mine.select(key, nk.alias(SPECS[name].natural[0]))


def new_rows(
    name: str,
    events: DataFrame,
    existing: DataFrame,
    policy: JoinPolicy = DEFAULT_POLICY,
    existing_bytes: int | None = None,
) -> DataFrame:
    """Rows to append to dimension ``name``: unseen natural keys with new keys."""
    return rows_for(name, new_rows_all(events, {name: existing}, policy, existing_bytes))


def taken_keys(
    new_all: DataFrame, stored: DataFrame, policy: JoinPolicy = DEFAULT_POLICY, existing_bytes: int | None = None
) -> DataFrame:
    """(dimension, key) of new rows whose key a stored row has; the stored keys are never shuffled for a small batch."""
    on = ["dimension", "key"]
    new_keys, stored = new_all.select(*on), stored.select(*on)
    if small_enough(stored, policy, stored_bytes=existing_bytes):
        stored = F.broadcast(stored)
    elif small_enough(new_keys, policy):
        stored = F.broadcast(stored.join(F.broadcast(new_keys.distinct()), on, "left_semi").distinct())
    return new_keys.join(stored, on, "left_semi")


def key_report(new_all: DataFrame, taken: DataFrame) -> DataFrame:
    """Per dimension: rows added, their distinct keys, and new keys already stored."""
    new_keys = new_all.select("dimension", "key")
    tagged = new_keys.withColumn("_stored", F.lit(False)).unionByName(taken.withColumn("_stored", F.lit(True)))
    return tagged.groupBy("dimension").agg(
        F.count_if(~F.col("_stored")).alias("added"),
        F.count_distinct(F.when(~F.col("_stored"), F.col("key"))).alias("distinct_keys"),
        F.count_if(F.col("_stored")).alias("taken"),
    )


def rekeyed(new_all: DataFrame, taken: DataFrame, attempt: int) -> DataFrame:
    """Hash again, with a counter, every new row whose key is stored or belongs to a smaller new natural key."""
    same_key = Window.partitionBy("dimension", "key").orderBy("natural_key")
    rows = new_all.join(taken.distinct().withColumn("_taken", F.lit(True)), ["dimension", "key"], "left")
    clashes = F.col("_taken").isNotNull() | (F.row_number().over(same_key) > 1)
    other = keys.hash_of(F.col("dimension"), F.concat_ws(SEP, "natural_key", F.lit(attempt).cast("string")))
    return rows.withColumn("_clashes", clashes).select(
        "dimension", "natural_key", "domain", F.when(F.col("_clashes"), other).otherwise(F.col("key")).alias("key")
    )


def with_free_keys(
    new_all: DataFrame, stored: DataFrame, policy: JoinPolicy = DEFAULT_POLICY, existing_bytes: int | None = None
) -> tuple[DataFrame, dict[str, int], list[DataFrame]]:
    """The new rows with keys that no other row of their dimension has.

    A row whose key is taken is hashed again until all keys differ. Also returns
    how many rows each dimension gains, and what was persisted for the caller to release.
    """
    held = [new_all.persist(StorageLevel.MEMORY_AND_DISK)]
    while True:
        taken = taken_keys(held[-1], stored, policy, existing_bytes)
        report = key_report(held[-1], taken).collect()
        if all(r["distinct_keys"] == r["added"] and not r["taken"] for r in report):
            return held[-1], {r["dimension"]: r["added"] for r in report}, held
        held.append(rekeyed(held[-1], taken, len(held)).persist(StorageLevel.MEMORY_AND_DISK))


def append_new_rows(
    wh: Warehouse,
    events: DataFrame,
    names: list[str] | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
    count_before: bool = False,
    order: Sequence[str] = ("partition", "offset"),
) -> tuple[dict[str, DataFrame], dict[str, int | None], dict[str, int]]:
    """Append unseen natural keys of ``events`` to each dimension in ``names``.

    One job finds and checks the new rows of every dimension; a new row whose
    key is taken gets another one, stored keys never change. Then only
    dimensions with new rows are written, one append each. Returns (appended
    rows, rows before or None, rows added) per dimension.
    """
    names = list(names or SPECS)
    existing = {n: wh.read(n) for n in names}
    size = sum(wh.bytes(n) for n in names)
    before = {n: (existing[n].count() if count_before else None) for n in names}
    stored = stored_keys(existing)
    new_all = new_rows_all(events, existing, policy, size, order, stored)
    new_all, gained, held = with_free_keys(new_all, stored, policy, size)
    try:
        appended, added = append_found(wh, names, new_all, gained)
        return appended, before, added
    finally:
        for rows in held:
            rows.unpersist()


def append_found(
    wh: Warehouse, names: list[str], new_all: DataFrame, gained: dict[str, int]
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Append what ``with_free_keys`` found: (appended rows, rows added) per dimension."""
    added = {n: 0 for n in names} | gained
    appended = wh.append_each({n: rows_for(n, new_all) for n in names if added[n]}, "dim", sum(added.values()) <= FEW_ROWS)
    return appended | {n: wh.no_rows(n) for n in names if not added[n]}, added


def append_new(
    wh: Warehouse,
    name: str,
    events: DataFrame,
    policy: JoinPolicy = DEFAULT_POLICY,
    count_before: bool = False,
) -> tuple[DataFrame, int | None, int]:
    """``append_new_rows`` for a single dimension."""
    appended, before, added = append_new_rows(wh, events, [name], policy, count_before)
    return appended[name], before[name], added[name]
