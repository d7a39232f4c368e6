"""Foreign-key lookups and the fact projection.

All five lookups are left outer equi-joins on a dimension's unique natural
key (loads keep natural keys unique; the constraint audit reports any
repeat), so an event whose natural key is NULL or not stored keeps its row
with a NULL key and no event row is repeated. ``dim_date`` is not joined: the fact carries the computed hour key.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import KEY_SEPARATOR, natural_key_text
from starloom.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup

# Foreign key, its dimension, and the event columns holding its natural key.
FOREIGN_KEYS = [
    ("product_key", "dim_product", ("product_id",)),
    ("store_key", "dim_store", ("store_id",)),
    ("location_key", "dim_location", ("ip",)),
    ("device_key", "dim_device", ("browser", "os", "device_type")),
    ("referrer_key", "dim_referrer", ("referrer_domain",)),
]



def with_device_key(events: DataFrame, dim_device: DataFrame, policy=DEFAULT_POLICY, dim_bytes=None) -> DataFrame:
    dim = dim_device.select("browser", "os", "device_type", "device_key")
    return lookup(events, dim, ["browser", "os", "device_type"], policy, right_bytes=dim_bytes)


def with_product_key(events: DataFrame, dim_product: DataFrame, policy=DEFAULT_POLICY, dim_bytes=None) -> DataFrame:
    dim = dim_product.select("product_id", "product_key")
    return lookup(events, dim, ["product_id"], policy, right_bytes=dim_bytes)


def with_store_key(events: DataFrame, dim_store: DataFrame, policy=DEFAULT_POLICY, dim_bytes=None) -> DataFrame:
    dim = dim_store.select("store_id", "store_key")
    return lookup(events, dim, ["store_id"], policy, right_bytes=dim_bytes)


def with_referrer_key(events: DataFrame, dim_referrer: DataFrame, policy=DEFAULT_POLICY, dim_bytes=None) -> DataFrame:
    dim = dim_referrer.select("referrer_domain", "referrer_key")
    return lookup(events, dim, ["referrer_domain"], policy, right_bytes=dim_bytes)


def with_location_key(
    events: DataFrame, dim_location: DataFrame, policy=DEFAULT_POLICY, dim_bytes=None, keep_domain: bool = False
) -> DataFrame:
    """Look up by IP alone; the stored domain may differ from the event's.

    The location table grows with every new address, so it is broadcast only
    while its measured size allows; otherwise the join shuffles and adaptive
    execution splits the partition of a hot address.
    """
    cols = [F.col("ip_address").alias("ip"), "location_key"]
    if keep_domain:
        cols.append(F.col("domain").alias("location_domain"))
    return lookup(events, dim_location.select(*cols), ["ip"], policy, right_bytes=dim_bytes)


def with_all_keys(
    events: DataFrame,
    dims: dict[str, DataFrame],
    policy: JoinPolicy = DEFAULT_POLICY,
    dim_bytes: dict[str, int] | None = None,
) -> DataFrame:
    """Attach the five foreign keys to enriched events.

    ``dim_bytes`` holds the measured stored size of each dimension; a
    dimension without one is counted before deciding to broadcast it.
    """
    n = dim_bytes or {}
    out = with_product_key(events, dims["dim_product"], policy, n.get("dim_product"))
    out = with_store_key(out, dims["dim_store"], policy, n.get("dim_store"))
    out = with_location_key(out, dims["dim_location"], policy, n.get("dim_location"))
    out = with_device_key(out, dims["dim_device"], policy, n.get("dim_device"))
    return with_referrer_key(out, dims["dim_referrer"], policy, n.get("dim_referrer"))


def with_all_keys_from(events: DataFrame, *keys: DataFrame) -> DataFrame:
    """Attach the five foreign keys from small tables that together hold every dimension's keys.

    Each of ``keys`` has the columns (dimension, natural_key, key). They are
    broadcast; the caller checks their size first. Every one is filtered before
    the union, which Spark would otherwise merge with the unions that they
    consist of, and read their files again instead of what is persisted.
    """
    entry = _entry(F.col("dimension"), F.col("natural_key")).alias("_entry")
    columns = [entry, F.col("key").cast("long").alias("key")]
    table = reduce(DataFrame.unionByName, [k.filter("natural_key is not null").select(*columns) for k in keys])
    out = events.withColumns(_probes())
    for fk, _, _ in FOREIGN_KEYS:
        match = F.broadcast(table.withColumnsRenamed({"_entry": f"_{fk}_entry", "key": fk}))
        out = out.join(match, F.expr(f"_{fk}_entry = _{fk}"), "left")
    return out.drop(*[f"_{fk}{end}" for fk, _, _ in FOREIGN_KEYS for end in ("", "_entry")])


def _entry(dimension: Column, natural_key: Column) -> Column:
    return F.concat(dimension, F.lit(KEY_SEPARATOR), natural_key)


@cache
def _probes() -> dict[str, Column]:
    return {f"_{fk}": _entry(F.lit(dim), natural_key_text(*map(F.col, cols))) for fk, dim, cols in FOREIGN_KEYS}


def fact_columns(keyed: DataFrame, ingested_at, *extra: str) -> DataFrame:
    """Shape keyed, enriched events as fact rows, after the columns ``extra``."""
    return keyed.select(
        *extra,
        F.col("id").alias("view_id"),
        "date_key",
        "product_key",
        "store_key",
        "location_key",
        "device_key",
        "referrer_key",
        "event_ts",
        "event_hour",
        "time_stamp",
        "current_url",
        "referrer_url",
        F.col("ip").alias("ip_address"),
        "collection",
        "api_version",
        ingested_at.alias("ingested_at"),
    )
