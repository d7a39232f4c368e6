"""Credit checkouts to the outside sites that brought their devices to the shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.urls import url_domain
from starloom.operators.carry import carry_last
from starloom.operators.facts import first_per_id
from starloom.plans.message_jobs import valid
from starloom.plans.visits import timed_events

CHECKOUT = "checkout_view"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def from_outside(domain: Column, referrer: Column) -> Column:
    """Whether ``referrer`` names a site that is neither ``domain`` nor above or below it."""
    page, site = _lower(domain), _lower(referrer)
    dot = F.lit(".")
    same = (page == site) | F.endswith(page, F.concat(dot, site)) | F.endswith(site, F.concat(dot, page))
    internal = F.coalesce((page != "") & same, F.lit(False))
    return F.coalesce(site != "", F.lit(False)) & ~internal


def checkout_attribution(events: DataFrame) -> DataFrame:
    """Every checkout with the last arrival of its device from outside, up to the checkout itself.

    ``events`` has one row per id. An arrival counts however long ago it was.
    Events without a device or a valid time are left out.
    """
    site = url_domain(F.col("referrer_url"))
    events = timed_events(events.where("device_id is not null")).select(
        "id", "device_id", "ms", "partition", "offset", site.alias("site"),
        F.coalesce(F.col("collection") == CHECKOUT, F.lit(False)).alias("checkout"),
        from_outside(url_domain(F.col("current_url")), site).alias("arrives"),
    )
    arrival = F.when(F.col("arrives"), F.struct("site", "ms"))
    credited = carry_last(events.where("checkout or arrives"), "device_id", ["ms", "partition", "offset"], arrival, "arrival")
    return credited.where("checkout").select(
        F.col("id").alias("view_id"),
        "device_id",
        F.col("ms").alias("checkout_ms"),
        F.col("arrival.site").alias("referrer_domain"),
        F.col("arrival.ms").alias("arrival_ms"),
    )


def checkout_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every checkout in the topic with the outside site that last brought its device."""
    columns = ("device_id", "time_stamp", "current_url", "referrer_url", "collection")
    return checkout_attribution(first_per_id(valid(spark, folder), columns=columns))
