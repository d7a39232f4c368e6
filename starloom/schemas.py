"""Schemas and fixed names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

TOPIC = "product_view"
# Every topic that is landed or quarantined. Ids of stored messages depend on the order, so only append.
TOPICS = (TOPIC,)

# The 16 fields of a product-view event, in the order producers write them.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("time_stamp", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("api_version", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("local_time", T.StringType()),
        T.StructField("show_recommendation", T.BooleanType()),
        T.StructField("current_url", T.StringType()),
        T.StructField("referrer_url", T.StringType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("option", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# The envelope a Kafka source gives for each message.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Error classes of rejected messages, in the order they are tested.
EMPTY_PAYLOAD = "EMPTY_PAYLOAD"
MALFORMED_JSON = "MALFORMED_JSON"
SCHEMA_MISMATCH = "SCHEMA_MISMATCH"
MISSING_ID = "MISSING_ID"
ERROR_CLASSES = [EMPTY_PAYLOAD, MALFORMED_JSON, SCHEMA_MISMATCH, MISSING_ID]
VALID = "VALID"

# The reason text every quarantine row carries, whatever its class.
QUARANTINE_REASON = "MALFORMED_JSON_OR_SCHEMA_MISMATCH"


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in spec])


S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()

FACT_SCHEMA = _struct(
    [
        ("view_id", S),
        ("date_key", I),
        ("product_key", L),
        ("store_key", L),
        ("location_key", L),
        ("device_key", L),
        ("referrer_key", L),
        ("event_ts", TS),
        ("event_hour", I),
        ("time_stamp", L),
        ("current_url", S),
        ("referrer_url", S),
        ("ip_address", S),
        ("collection", S),
        ("api_version", S),
        ("ingested_at", TS),
    ]
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

QUARANTINE_SCHEMA = _struct(
    [
        ("id", L),
        ("batch_id", L),
        ("kafka_value", S),
        ("error_reason", S),
        ("ingested_at", TS),
        ("topic", S),
        ("partition", I),
        ("offset", L),
        ("error_class", S),
    ]
)

RAW_SCHEMA = _struct([("id", L), ("raw_data", S), ("transferred_at", TS), ("topic", S), ("partition", I), ("offset", L)])

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_device": _struct([("device_key", L), ("browser", S), ("os", S), ("device_type", S)]),
    "dim_date": _struct([("date_key", I), ("year", I), ("month", I), ("day", I), ("hour", I)]),
    "dim_product": _struct([("product_key", L), ("product_id", S)]),
    "dim_store": _struct([("store_key", L), ("store_id", S)]),
    "dim_referrer": _struct([("referrer_key", L), ("referrer_domain", S)]),
    "dim_location": _struct([("location_key", L), ("ip_address", S), ("country_code", S), ("domain", S)]),
    "fact_product_view": FACT_SCHEMA,
    "bad_product_view_records": QUARANTINE_SCHEMA,
}
DIMENSIONS = ["dim_device", "dim_date", "dim_product", "dim_store", "dim_referrer", "dim_location"]
