"""Distinct visitors of each store for any period, from small daily summaries.

Visitors of several days can't be added up, because many come back. So each
store and day gets a sketch of its visitors (HyperLogLog), and the sketches of
a period's days unite into that period's. Uniting is also how new facts enter:
their summaries are stored beside the older ones and never change them. Facts
that are added twice count once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import configure, scratch_path
from starloom.sources.tables import Warehouse, read_table

SUMMARIES = "store_day_visitors"
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("store_key", T.LongType()), T.StructField("day", T.DateType()), T.StructField("visitors", T.BinaryType())]
)
# Sketches of 2^14 registers, 16 KB at most, with a standard error of 0.8 percent. Small sets are counted exactly.
REGISTERS_LOG2 = 14
FIRST_DAY = date(2026, 1, 15)
LAST_DAY = date(2026, 2, 28)


def daily_visitors(facts: DataFrame) -> DataFrame:
    """One summary of the addresses seen per store key and day; facts without a time or an address don't count."""
    seen = facts.where("event_ts is not null and ip_address is not null")
    # Sketches ignore empty strings, so they get hashes.
    visitor = F.xxhash64("ip_address")
    return seen.groupBy("store_key", F.to_date("event_ts").alias("day")).agg(
        F.hll_sketch_agg(visitor, F.lit(REGISTERS_LOG2)).alias("visitors")
    )


def add_visitors(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Store the summaries of new ``facts``, and return them."""
    return wh.append(SUMMARIES, daily_visitors(facts), schema=SUMMARY_SCHEMA)


def visitors_by_period(summaries: DataFrame, stores: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Visitors of each store in every period of days from ``first_day`` to ``last_day`` that had any.

    Between two days with visitors nothing changes. So sketches are united only
    for periods that begin and end on such days, and each result then stands
    for the periods that are longer by empty days. Store keys without a row in
    ``stores`` form one group with a NULL ``store_id``.
    """
    summaries = summaries.where(F.col("day").between(first_day, last_day))
    named = summaries.join(stores.select("store_key", "store_id"), "store_key", "left")
    days = named.groupBy("store_id", "day").agg(F.hll_union_agg("visitors").alias("visitors"))

    in_order = Window.partitionBy("store_id").orderBy("day")
    earliest = F.coalesce(F.date_add(F.lag("day").over(in_order), 1), F.lit(first_day))
    latest = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit(last_day))
    days = days.withColumns({"begin": F.struct("day", earliest.alias("earliest")), "latest": latest})
    days = days.withColumn("begins", F.collect_list("begin").over(in_order)).withColumn("begin", F.explode("begins"))

    since = Window.partitionBy("store_id", "begin").orderBy("day")
    united = F.hll_sketch_estimate(F.hll_union_agg("visitors").over(since)).cast("double")
    periods = days.select("store_id", "begin", "day", "latest", united.alias("visitors"))
    periods = periods.withColumn("from_day", F.explode(F.sequence("begin.earliest", "begin.day")))
    return periods.select("store_id", "from_day", F.explode(F.sequence("day", "latest")).alias("to_day"), "visitors")


def visitors_by_period_job(
    spark: SparkSession, folder: str, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Summarise all facts by store and day, then answer every period from the stored summaries."""
    wh = Warehouse(configure(spark), scratch_path(spark, "visitors"), {SUMMARIES: SUMMARY_SCHEMA})
    add_visitors(wh, read_table(spark, folder, "fact_product_view"))
    return visitors_by_period(wh.read(SUMMARIES), read_table(spark, folder, "dim_store"), first_day, last_day)
