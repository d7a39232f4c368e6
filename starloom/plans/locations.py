"""The history of each address's shop domain, and the domain valid at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.urls import domain_country, url_domain
from starloom.operators.carry import carry_last, number_runs
from starloom.plans.visits import timed_events
from starloom.session import configure, scratch_path
from starloom.sources.tables import read_table


def location_history(facts: DataFrame) -> DataFrame:
    """One row per address and version: a longest run of its views with one domain.

    Views without a domain belong to the version before them, or to none. A
    version is valid until the next one begins; the last has no end.
    """
    domain = F.nullif(url_domain(F.col("current_url")), F.lit(""))
    views = timed_events(facts.where("ip_address is not null"))
    views = views.select("ip_address", "ms", "view_id", "current_url", domain.alias("domain"))
    runs = number_runs(views, "ip_address", ["ms", "view_id", "current_url"], "domain", "version").where("version > 0")
    per_view = runs.groupBy("ip_address", "version", "view_id").agg(F.max("domain").alias("domain"), F.min("ms").alias("ms"))
    versions = per_view.groupBy("ip_address", "version").agg(
        F.max("domain").alias("domain"), F.min("ms").alias("begins"), F.count("view_id").alias("views")
    )
    # Each version also tells the one before it when it ends.
    none = F.lit(None).cast("long")
    told = F.array(
        F.struct("version", "domain", "begins", none.alias("ends"), "views"),
        F.struct(
            (F.col("version") - 1).alias("version"), F.lit(None).cast("string").alias("domain"), none.alias("begins"),
            F.col("begins").alias("ends"), none.alias("views"),
        ),
    )
    told = versions.select("ip_address", F.inline(told)).groupBy("ip_address", "version")
    whole = told.agg(*[F.max(c).alias(c) for c in ("domain", "begins", "ends", "views")]).where("version > 0")
    return whole.select(
        "ip_address",
        "version",
        "domain",
        domain_country(F.col("domain")).alias("country_code"),
        F.col("begins").alias("valid_from_ms"),
        F.col("ends").alias("valid_to_ms"),
        "views",
    )


def located(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """``rows`` (``ip_address``, ``ms``) with the ``domain`` and ``country_code`` valid for the address at that time.

    Both are NULL before an address's first version. Of versions that begin in
    one instant the last counts. Rows and versions are put in one order, so they
    are never compared pair by pair.
    """
    place = F.struct("domain", "country_code")
    known = versions.select("ip_address", F.col("valid_from_ms").alias("ms"), "version", place.alias("known"))
    asked = rows.select("ip_address", "ms", F.struct(*rows.columns).alias("row"))
    # Rows have no version, and come after all versions of their instant.
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("turn", F.coalesce("version", F.lit(2**63 - 1)))
    found = carry_last(both, "ip_address", ["ms", "turn"], F.col("known"), "place").where("row is not null")
    return found.select("row.*", "place.domain", "place.country_code")


def location_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of each address's domain and country, and return the stored table."""
    configure(spark)
    path = scratch_path(spark, "location-history")
    location_history(read_table(spark, folder, "fact_product_view")).write.parquet(path)
    return spark.read.parquet(path)
