"""Derive the star schema's attributes from valid events, once per event."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import timeparts, urls, useragent

ENRICHED_COLUMNS = [
    "browser",
    "os",
    "device_type",
    "domain",
    "referrer_domain",
    "country_code",
    "event_ts",
    "event_hour",
    "date_key",
]


@cache
def _labels() -> dict[str, Column]:
    """Built once, since hundreds of calls to the JVM take longer than a micro-batch's job."""
    ua = F.col("user_agent")
    return {
        "browser": useragent.browser(ua),
        "os": useragent.os_family(ua),
        "device_type": useragent.device_type(ua),
        "domain": urls.url_domain(F.col("current_url")),
        "referrer_domain": urls.url_domain(F.col("referrer_url")),
        "event_ts": timeparts.event_timestamp(F.col("local_time")),
    }


@cache
def _derived() -> dict[str, Column]:
    return {
        "country_code": urls.domain_country(F.col("domain")),
        "event_hour": F.hour("event_ts"),
        "date_key": timeparts.date_key(F.col("event_ts")),
    }


def enrich_events(events: DataFrame) -> DataFrame:
    """Add device labels, page and referrer domains, country and event time.

    ``events`` needs ``user_agent``, ``current_url``, ``referrer_url`` and
    ``local_time``; every input column is kept.
    """
    return events.withColumns(_labels()).withColumns(_derived())
