"""Messages and warehouses made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from starloom.schemas import ENVELOPE_SCHEMA, TOPIC


def event(**fields) -> dict:
    """A complete product-view event (made up for the tests), fields overridable."""
    base = {
        "id": "v1",
        "time_stamp": 1772323200,
        "ip": "10.0.0.1",
        "user_agent": "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) "
        "Chrome/120.0.0.0 Safari/537.36",
        "resolution": "1920x1080",
        "device_id": "d1",
        "api_version": "1.0",
        "store_id": "7",
        "local_time": "2026-03-01 10:15:00",
        "show_recommendation": True,
        "current_url": "https://www.shop.fr/p/1",
        "referrer_url": "https://www.search.example/?q=a",
        "email_address": None,
        "collection": "product_detail_view",
        "product_id": "1",
        "option": [{"option_id": "3"}],
    }
    base.update(fields)
    return base


def payload(ev: dict) -> bytes:
    return json.dumps(ev, separators=(",", ":")).encode("utf-8")


def messages_df(spark, values, partition: int = 0, first_offset: int = 0):
    """Envelope rows for ``values`` (bytes, str or None) at consecutive offsets."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, str):
            v = v.encode("utf-8")
        rows.append((None, v, TOPIC, partition, first_offset + i, datetime(2026, 3, 1, 0, 0, i % 60), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)
