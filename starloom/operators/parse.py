"""Decode, parse and classify product-view messages.

One lenient ``from_json`` reads each payload against the event schema with a
corrupt-record column. Only payloads it marks corrupt are looked at again, to
tell broken JSON from JSON of the wrong shape; that second look sits inside a
``CASE WHEN`` branch, so clean messages pay for a single parse.

Error classes, tested in order:

* ``EMPTY_PAYLOAD``   NULL, empty or blank value;
* ``MALFORMED_JSON``  not JSON under the lenient reading (a byte-order mark
  included);
* ``SCHEMA_MISMATCH`` JSON that is not an object, or an object with a field of
  the wrong type;
* ``MISSING_ID``      ``id`` NULL or absent;
* NULL                a valid event.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import (
    EMPTY_PAYLOAD,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    MALFORMED_JSON,
    MISSING_ID,
    SCHEMA_MISMATCH,
)

CORRUPT_COLUMN = "_corrupt_record"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}

TYPED_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
# Every field as text: any JSON value fits, so this parse fails only when the
# payload is not an object or not JSON at all.
TEXT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in EVENT_FIELDS] + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

BLANK_PATTERN = r"^[ \t\r\n]*$"
OBJECT_START_PATTERN = r"^[ \t\r\n]*\{"


def decode_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


ON_MISMATCH = ("quarantine", "keep")


def error_class(payload: Column, event: Column, on_mismatch: str = "quarantine") -> Column:
    """Error class of a payload and its lenient parse; NULL when valid.

    With ``on_mismatch="keep"`` an object whose only fault is a wrongly typed
    field is not rejected: it loads with that field NULL.
    """
    if on_mismatch not in ON_MISMATCH:
        raise ValueError(f"on_mismatch must be one of {ON_MISMATCH}")
    not_corrupt = event.getField(CORRUPT_COLUMN).isNull()
    shape_ok = F.from_json(payload, TEXT_SCHEMA, JSON_OPTIONS).getField(CORRUPT_COLUMN).isNull()
    missing_id = F.when(event.getField("id").isNull(), F.lit(MISSING_ID))
    mismatch = missing_id if on_mismatch == "keep" else F.lit(SCHEMA_MISMATCH)
    return (
        F.when(payload.isNull() | payload.rlike(BLANK_PATTERN) | event.isNull(), F.lit(EMPTY_PAYLOAD))
        .when(not_corrupt, missing_id)
        .when(
            payload.rlike(OBJECT_START_PATTERN),
            F.when(shape_ok, mismatch).otherwise(F.lit(MALFORMED_JSON)),
        )
        .when(F.get_json_object(payload, "$").isNotNull(), F.lit(SCHEMA_MISMATCH))
        .otherwise(F.lit(MALFORMED_JSON))
    )


@cache
def _parsed(on_mismatch: str) -> tuple[Column, Column, list[Column]]:
    """The payload, its parse and the columns taken from that, built once as ``enrich._labels`` are."""
    event, ev = F.from_json("payload", TYPED_SCHEMA, JSON_OPTIONS), F.col("_event")
    columns = [
        *[ev.getField(n).alias(n) for n in EVENT_FIELDS],
        F.coalesce(ev.getField(CORRUPT_COLUMN).isNotNull(), F.lit(False)).alias("corrupt"),
        error_class(F.col("payload"), ev, on_mismatch).alias("error_class"),
    ]
    return decode_payload(F.col("value")).alias("payload"), F.inline(F.array(F.struct(event.alias("_event")))), columns


def parse_messages(
    messages: DataFrame,
    keep: tuple[str, ...] = ("topic", "partition", "offset"),
    on_mismatch: str = "quarantine",
) -> DataFrame:
    """Parse every message; one row per message.

    Returns the ``keep`` envelope columns, ``payload``, the 16 event fields,
    ``corrupt`` and ``error_class``.
    """
    payload, event, columns = _parsed(on_mismatch)
    # The parsed struct is emitted through a generator: later filters on the
    # error class then refer to its output columns instead of being pushed
    # below it with the whole from_json inlined (which would parse each
    # payload once per use).
    parsed = messages.select(*keep, payload).select(*keep, "payload", event)
    return parsed.select(*keep, "payload", *columns)


def valid_events(parsed: DataFrame) -> DataFrame:
    """Messages that carry a usable event."""
    return parsed.filter(F.col("error_class").isNull())


def bad_messages(parsed: DataFrame) -> DataFrame:
    """Messages that belong in the quarantine."""
    return parsed.filter(F.col("error_class").isNotNull())
