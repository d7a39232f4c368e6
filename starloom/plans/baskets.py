"""Products viewed together: how many visits hold each pair of products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.facts import first_per_id
from starloom.plans.message_jobs import valid
from starloom.plans.visits import products_by_visit
from starloom.session import scratch_path

MIN_VISITS = 2
# Products of a visit that one task pairs with as many others.
BLOCK_PRODUCTS = 500
# Most visits whose pairs are looked up instead of listed.
MAX_LOOKED_UP = 16


def _pairs(held: DataFrame, block_products: int) -> DataFrame:
    """(product_a, product_b) once for every visit in ``held`` that has both.

    The products of a long visit are dealt into blocks, and each two blocks meet
    in a group of their own, so no group grows with the length of a visit.
    """
    sizes = held.groupBy("visit").agg(F.ceil(F.count("*") / block_products).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    dealt = held.join(sizes, "visit").withColumn("block", block)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = dealt.select("visit", "block", "product_id", other)
    met = met.groupBy("visit", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.when(F.col("block") <= F.col("other"), F.col("product_id"))).alias("left"),
        F.collect_list(F.when(F.col("block") >= F.col("other"), F.col("product_id"))).alias("right"),
    )
    one = met.select("low", "high", F.explode("left").alias("one"), "right")
    two = one.select("low", "high", "one", F.explode("right").alias("two"))
    # Inside one block each pair comes up in both orders.
    two = two.where("low < high or one < two")
    return two.select(F.least("one", "two").alias("product_a"), F.greatest("one", "two").alias("product_b"))


def products_viewed_together(
    held: DataFrame, min_visits: int = MIN_VISITS, block_products: int = BLOCK_PRODUCTS
) -> DataFrame:
    """Pairs of products that at least ``min_visits`` visits hold, with their lift.

    ``held`` has one row per visit (``visit``, any type that can be ordered) and
    product (``product_id``); it is read several times. A pair in ``min_visits``
    visits is also in one that is not among the ``min_visits - 1`` longest. So the
    longest visits, a crawler's for instance, list no pairs of their own: they
    only add to the counts of pairs that other visits list.
    """
    all_visits = held.select("visit").distinct().count()
    looked_up = min(min_visits - 1, MAX_LOOKED_UP)
    by_length = held.groupBy("visit").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "visit")
    longest = by_length.limit(looked_up).select("visit", F.lit(True).alias("long"))
    marked = held.join(F.broadcast(longest), "visit", "left")
    # At most MAX_LOOKED_UP visits are collected for a product.
    products = marked.groupBy("product_id").agg(
        F.count("*").alias("visits"), F.collect_list(F.when(F.col("long"), F.col("visit"))).alias("long_visits")
    )
    products = products.where(F.col("visits") >= min_visits)
    listed = marked.where("long is null").join(products.select("product_id"), "product_id", "left_semi")
    counts = _pairs(listed.select("visit", "product_id"), block_products)
    counts = counts.groupBy("product_a", "product_b").agg(F.count("*").alias("listed"))
    for side in ("a", "b"):
        mine = products.select(
            F.col("product_id").alias(f"product_{side}"),
            F.col("visits").alias(f"visits_{side}"),
            F.col("long_visits").alias(f"long_{side}"),
        )
        counts = counts.join(mine, f"product_{side}")
    both = F.col("listed") + F.size(F.array_intersect("long_a", "long_b"))
    counts = counts.withColumn("visits", both).where(F.col("visits") >= min_visits)
    lift = F.col("visits").cast("double") * all_visits / (F.col("visits_a").cast("double") * F.col("visits_b"))
    return counts.select("product_a", "product_b", "visits", "visits_a", "visits_b", lift.alias("lift"))


def products_viewed_together_job(spark: SparkSession, folder: str, min_visits: int = MIN_VISITS) -> DataFrame:
    """Pairs of products that several visits in the topic hold, as the basis for recommendations."""
    columns = ("device_id", "time_stamp", "product_id", "current_url")
    held = products_by_visit(first_per_id(valid(spark, folder), columns=columns)).where("product_id is not null")
    path = scratch_path(spark, "visit-products")
    held.select(F.struct("device_id", "started_ms").alias("visit"), "product_id").distinct().write.parquet(path)
    return products_viewed_together(spark.read.parquet(path), min_visits)
