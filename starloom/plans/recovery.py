"""Load events that the topic no longer offers: from the quarantine, and from landed raw messages.

Both jobs load like a batch of messages: unseen dimension rows first, then one
fact per new view id. Running one again adds nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup
from starloom.operators.parse import parse_messages, valid_events
from starloom.operators.retention import ARCHIVE, RAW
from starloom.plans.star_load import load_events
from starloom.sources.tables import Warehouse
from starloom.sources.topic import spread

QUARANTINE = "bad_product_view_records"

# What each foreign key of a fact leads to.
DESCRIPTIONS = {
    "product_key": ("dim_product", ["product_id"]),
    "store_key": ("dim_store", ["store_id"]),
    "referrer_key": ("dim_referrer", ["referrer_domain"]),
    "device_key": ("dim_device", ["browser", "os", "device_type"]),
    "location_key": ("dim_location", ["domain", "country_code"]),
}


def described(wh: Warehouse, facts: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Facts with the attributes that their keys lead to, NULL where a key is NULL."""
    for key, (table, attributes) in DESCRIPTIONS.items():
        facts = lookup(facts, wh.read(table).select(key, *attributes), [key], policy, right_bytes=wh.bytes(table))
    columns = ["view_id", "event_ts", "date_key", "time_stamp", "current_url", "ip_address"]
    attributes = [c for _, names in DESCRIPTIONS.values() for c in names]
    return facts.select(*columns, *attributes).withColumnRenamed("domain", "location_domain")


def reprocess_quarantine(wh: Warehouse, ingested_at: datetime, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Load quarantined events whose only fault is a wrongly typed field, with that field NULL; return the facts added.

    Records without a position, which are older, come before those with one.
    The quarantine itself stays unchanged.
    """
    records = wh.read(QUARANTINE).select("partition", "offset", F.col("id").alias("record_id"), F.col("kafka_value").alias("value"))
    order = ("partition", "offset", "record_id")
    events = valid_events(parse_messages(spread(records), keep=order, on_mismatch="keep"))
    return load_events(wh, events, ingested_at, "reprocessed", policy, order)[0]


def backfill_from_raw(wh: Warehouse, ingested_at: datetime, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Load the valid events of the raw table and its archive, the first landed first; return the facts added.

    Invalid ones are left where they are and not quarantined.
    """
    columns = [
        F.col("transferred_at").isNull().alias("undated"),
        "transferred_at",
        F.col("id").alias("raw_id"),
        F.col("raw_data").alias("value"),
    ]
    landed = wh.read_physical(RAW).select(*columns)
    if wh.exists(ARCHIVE):
        landed = landed.unionByName(wh.read_physical(ARCHIVE).select(*columns))
    order = ("undated", "transferred_at", "raw_id")
    events = valid_events(parse_messages(spread(landed), keep=order))
    return load_events(wh, events, ingested_at, "backfill", policy, (*order, "payload"))[0]
