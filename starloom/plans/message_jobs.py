"""Read-only jobs over the message topic and the stored dimensions.

Each ``*_job(spark, folder)`` reads the tables it needs from ``folder``
(``<folder>/<table>.parquet``) and returns a DataFrame; nothing is written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import keys, timeparts
from starloom.operators import dimensions
from starloom.operators.enrich import enrich_events
from starloom.operators.joins import DEFAULT_POLICY
from starloom.operators.lookups import (
    fact_columns,
    with_all_keys,
    with_device_key,
    with_location_key,
    with_product_key,
    with_referrer_key,
    with_store_key,
)
from starloom.operators.parse import parse_messages, valid_events
from starloom.schemas import DIMENSIONS, ERROR_CLASSES, EVENT_FIELDS, VALID
from starloom.session import configure, ntz
from starloom.sources.tables import read_table, table_bytes
from starloom.sources.topic import spread

POSITION = ["topic", "partition", "offset"]
DEFAULT_INGESTED_AT = datetime(2026, 4, 1)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return spread(read_table(spark, folder, "product_view_messages"))


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_messages(messages(spark, folder))


def valid(spark: SparkSession, folder: str) -> DataFrame:
    return valid_events(parsed(spark, folder))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_events(valid(spark, folder))


def parse_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded and read against the event schema."""
    return parsed(spark, folder).select(*POSITION, "payload", *EVENT_FIELDS, "corrupt")


def split_bad_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its error class (NULL when valid)."""
    return parsed(spark, folder).select(*POSITION, "error_class")


def flatten_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages expanded into the 16 event columns."""
    return valid(spark, folder).select(*POSITION, *EVENT_FIELDS)


def enrich_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events with device, domain, country and time attributes."""
    return enriched(spark, folder).select(
        *POSITION,
        "id",
        "browser",
        "os",
        "device_type",
        "domain",
        "referrer_domain",
        "country_code",
        "event_ts",
        "event_hour",
        "date_key",
    )


def event_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    return valid(spark, folder).select(
        *POSITION, "local_time", timeparts.event_timestamp(F.col("local_time")).alias("event_ts")
    )


def date_key_job(spark: SparkSession, folder: str) -> DataFrame:
    ts = event_timestamp_job(spark, folder)
    return ts.select(*POSITION, "event_ts", timeparts.date_key(F.col("event_ts")).alias("date_key"))


def calendar_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    ts = event_timestamp_job(spark, folder)
    parts = timeparts.calendar_parts(F.col("event_ts"))
    return ts.select(*POSITION, "event_ts", *[c.alias(n) for n, c in parts.items()])


def ua_browser_job(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder).select(*POSITION, "user_agent", "browser")


def ua_os_job(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder).select(*POSITION, "user_agent", "os")


def ua_device_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder).select(*POSITION, "user_agent", "device_type")


def url_domain_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid event and URL field with its extracted domain."""
    e = enriched(spark, folder)
    pairs = F.array(
        F.struct(F.lit("current_url").alias("field"), F.col("current_url").alias("url"), F.col("domain").alias("domain")),
        F.struct(
            F.lit("referrer_url").alias("field"),
            F.col("referrer_url").alias("url"),
            F.col("referrer_domain").alias("domain"),
        ),
    )
    return e.select(*POSITION, F.inline(pairs))


def domain_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder).select(*POSITION, "domain", "country_code")


def quarantine_class_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per error class over the whole topic, VALID included.

    One global aggregation of five conditional counts (partial counts per
    task, no shuffle by class), unpivoted to one row per class.
    """
    cls = F.coalesce(F.col("error_class"), F.lit(VALID))
    names = ERROR_CLASSES + [VALID]
    counts = parsed(spark, folder).agg(*[F.count_if(cls == n).alias(n) for n in names])
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as (error_class, messages)")


def product_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of deduplicated valid views carrying a product id.

    One message per id (the lowest partition, then offset) as the fact load
    keeps it; '' counts as a product id.
    """
    packed = keys.position_with_flag(F.col("partition"), F.col("offset"), F.col("product_id").isNotNull())
    per_id = valid(spark, folder).filter(F.col("id").isNotNull()).groupBy("id").agg(F.min(packed).alias("w"))
    totals = per_id.agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("w") % 2 == 1).alias("with_product"),
    )
    pct = F.round(F.try_divide(F.col("with_product").cast("decimal(20,0)") * 100, F.col("views")), 2)
    return totals.select(
        "views",
        "with_product",
        pct.cast("double").alias("coverage_pct"),
        F.coalesce(pct >= 40, F.lit(False)).alias("passed"),
    )


def _dims(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in DIMENSIONS}


def _dim_bytes(spark: SparkSession, folder: str) -> dict[str, int]:
    return {n: table_bytes(spark, folder, n) for n in DIMENSIONS}


def join_device_job(spark: SparkSession, folder: str) -> DataFrame:
    keyed = with_device_key(
        enriched(spark, folder), read_table(spark, folder, "dim_device"), dim_bytes=table_bytes(spark, folder, "dim_device")
    )
    return keyed.select(*POSITION, "browser", "os", "device_type", "device_key")


def join_product_job(spark: SparkSession, folder: str) -> DataFrame:
    keyed = with_product_key(
        valid(spark, folder), read_table(spark, folder, "dim_product"), dim_bytes=table_bytes(spark, folder, "dim_product")
    )
    return keyed.select(*POSITION, "product_id", "product_key")


def join_store_job(spark: SparkSession, folder: str) -> DataFrame:
    keyed = with_store_key(
        valid(spark, folder), read_table(spark, folder, "dim_store"), dim_bytes=table_bytes(spark, folder, "dim_store")
    )
    return keyed.select(*POSITION, "store_id", "store_key")


def join_referrer_job(spark: SparkSession, folder: str) -> DataFrame:
    keyed = with_referrer_key(
        enriched(spark, folder),
        read_table(spark, folder, "dim_referrer"),
        dim_bytes=table_bytes(spark, folder, "dim_referrer"),
    )
    return keyed.select(*POSITION, "referrer_domain", "referrer_key")


def join_location_job(spark: SparkSession, folder: str) -> DataFrame:
    keyed = with_location_key(
        enriched(spark, folder),
        read_table(spark, folder, "dim_location"),
        dim_bytes=table_bytes(spark, folder, "dim_location"),
        keep_domain=True,
    )
    return keyed.select(
        *POSITION, F.col("ip").alias("ip_address"), "domain", "location_key", "location_domain"
    )


def fact_projection_job(spark: SparkSession, folder: str, ingested_at: datetime = DEFAULT_INGESTED_AT) -> DataFrame:
    """Every valid event shaped as a fact row, keys from the stored dimensions."""
    keyed = with_all_keys(enriched(spark, folder), _dims(spark, folder), DEFAULT_POLICY, _dim_bytes(spark, folder))
    return fact_columns(keyed, ntz(ingested_at), "partition", "offset")


def dim_table_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """All stored rows of the largest dimension, for key lookups."""
    configure(spark)
    return read_table(spark, folder, "dim_location").select("location_key", "ip_address", "country_code", "domain")


def surrogate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every natural key of each dimension, stored or newly seen, with its key.

    Stored keys are reused; unseen natural keys get the key that a load would
    give them. Device labels are shown joined by '|'.
    """
    existing = {n: read_table(spark, folder, n) for n in DIMENSIONS}
    size = sum(table_bytes(spark, folder, n) for n in DIMENSIONS)
    fresh = dimensions.new_rows_all(enriched(spark, folder), existing, DEFAULT_POLICY, size)
    stored = dimensions.stored_keys(existing)
    fresh, _, _ = dimensions.with_free_keys(fresh, stored, DEFAULT_POLICY, size)
    both = stored.unionByName(fresh.select("dimension", "natural_key", "key"))
    shown = F.when(
        F.col("dimension") == "dim_device", F.replace(F.col("natural_key"), F.lit(dimensions.SEP), F.lit("|"))
    ).otherwise(F.col("natural_key"))
    return both.select("dimension", shown.alias("natural_key"), F.col("key").alias("surrogate_key"))


# Every stored row of dim_location.
DIM_TABLE_SCAN_SQL = "SELECT location_key, ip_address, country_code, domain FROM dim_location"
