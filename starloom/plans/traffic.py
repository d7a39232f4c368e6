"""Traffic by day: views, visitors and product coverage, with every subtotal."""

from __future__ import annotations

from functools import reduce
from itertools import compress, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.session import configure
from starloom.sources.tables import read_table, table_bytes

GROUPS = ("country_code", "device_type", "collection")
_KEYS = ["day", "grouped_by", *GROUPS]


def _in_all_groups(rows: DataFrame, *values: str) -> DataFrame:
    """Each row once for every subset of ``GROUPS``, with the other columns NULL."""
    subsets = []
    for chosen in product((True, False), repeat=len(GROUPS)):
        names = ",".join(compress(GROUPS, chosen))
        columns = [(F.col(c) if c in names.split(",") else F.lit(None).cast("string")).alias(c) for c in GROUPS]
        subsets.append(F.struct(F.lit(names).alias("grouped_by"), *columns))
    return rows.select("day", F.inline(F.array(*subsets)), *values)


def traffic_report(facts: DataFrame) -> DataFrame:
    """Report over facts with ``day`` and the columns of ``GROUPS``.

    Facts are dealt out by day and view id, and visitors by day and address. Each
    id is then copied into its groups, and counted once in each, where it is.
    """
    per_view = facts.select("day", *GROUPS, "view_id", F.col("product_key").isNotNull().alias("has_product"))
    views = _in_all_groups(per_view.repartition("day", "view_id"), "view_id", "has_product")
    views = views.groupBy(*_KEYS, "view_id").agg(F.max("has_product").alias("has_product"))
    views = views.groupBy(*_KEYS).agg(F.count("view_id").alias("views"), F.count_if("has_product").alias("product_views"))
    # A busy address is first reduced to its few combinations of values.
    per_visitor = facts.select("day", *GROUPS, "ip_address").distinct().repartition("day", "ip_address")
    visitors = _in_all_groups(per_visitor, "ip_address").distinct()
    visitors = visitors.groupBy(*_KEYS).agg(F.count("ip_address").alias("visitors"))

    renamed = visitors.withColumnsRenamed({c: f"_{c}" for c in _KEYS})
    same = reduce(Column.__and__, [views[c].eqNullSafe(renamed[f"_{c}"]) for c in _KEYS])
    coverage = F.round(F.try_divide(F.col("product_views").cast("decimal(20,0)") * 100, F.col("views")), 2)
    return views.join(renamed, same).select(
        *_KEYS, "views", "visitors", "product_views", coverage.cast("double").alias("coverage_pct")
    )


def traffic_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Views per day by country, device type and page type, with all subtotals."""
    configure(spark)
    facts = read_table(spark, folder, "fact_product_view")
    for key, table, column in (("location_key", "dim_location", "country_code"), ("device_key", "dim_device", "device_type")):
        dimension = read_table(spark, folder, table).select(key, column)
        facts = lookup(facts, dimension, [key], right_bytes=table_bytes(spark, folder, table))
    return traffic_report(facts.withColumn("day", F.to_date("event_ts")))


# The same report by grouping sets.
TRAFFIC_REPORT_SQL = """
WITH f AS (
  SELECT CAST(event_ts AS DATE) AS day, l.country_code, d.device_type, f.collection, view_id, f.ip_address, product_key
  FROM fact_product_view f LEFT JOIN dim_location l USING (location_key) LEFT JOIN dim_device d USING (device_key)
)
SELECT day,
  concat_ws(',', CASE WHEN grouping(country_code) = 0 THEN 'country_code' END,
    CASE WHEN grouping(device_type) = 0 THEN 'device_type' END,
    CASE WHEN grouping(collection) = 0 THEN 'collection' END) AS grouped_by,
  country_code, device_type, collection,
  count(DISTINCT view_id) AS views, count(DISTINCT ip_address) AS visitors,
  count(DISTINCT CASE WHEN product_key IS NOT NULL THEN view_id END) AS product_views,
  CAST(round(CAST(count(DISTINCT CASE WHEN product_key IS NOT NULL THEN view_id END) AS DECIMAL(18,6)) * 100
    / count(DISTINCT view_id), 2) AS DOUBLE) AS coverage_pct
FROM f
GROUP BY GROUPING SETS (
  (day, country_code, device_type, collection), (day, country_code, device_type), (day, country_code, collection),
  (day, device_type, collection), (day, country_code), (day, device_type), (day, collection), (day))
"""
