"""Repair stored facts: one row per view id, and a dimension row for every foreign key."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.urls import url_domain
from starloom.operators import dimensions
from starloom.operators.audit import FOREIGN_KEYS
from starloom.operators.joins import DEFAULT_POLICY, JoinPolicy, anti_join, lookup, small_enough
from starloom.schemas import FACT_COLUMNS
from starloom.sources.tables import Warehouse

FACTS = "fact_product_view"


def repeated_ids(facts: DataFrame) -> DataFrame:
    """View ids that several facts have."""
    return facts.groupBy("view_id").count().where("count > 1").select("view_id")


def first_written(facts: DataFrame, repeated: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """One fact per view id: the earliest ingested, then the lowest in its other columns, NULL first.

    Only facts whose id is in ``repeated`` are grouped; all others pass unshuffled while those ids are few.
    """
    others = [c for c in FACT_COLUMNS if c not in ("view_id", "ingested_at")]
    rows = repeated.count()
    ids = F.broadcast(repeated) if small_enough(repeated, policy, rows) else repeated
    copies = facts.join(ids, "view_id", "left_semi").groupBy("view_id")
    first = copies.agg(F.min(F.struct("ingested_at", *others)).alias("first")).select("view_id", "first.*")
    return anti_join(facts, repeated, ["view_id"], policy, existing_rows=rows).unionByName(first)


def orphan_keys(facts: DataFrame, stored: DataFrame, stored_bytes: int, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """(dimension, key) of every foreign key value in ``facts`` that its dimension lacks."""
    used = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(k).cast("long").alias("key")) for k, d in FOREIGN_KEYS.items()])
    used = facts.select(F.inline(used)).where("key is not null").distinct()
    return anti_join(used, stored, ["dimension", "key"], policy, existing_bytes=stored_bytes)


def _with_key_again(wh: Warehouse, facts: DataFrame, orphans: DataFrame, key: str, rows: int, policy: JoinPolicy) -> DataFrame:
    """``facts`` with orphans of the column ``key`` looked up by their natural key where the fact has it, else NULL."""
    table = FOREIGN_KEYS[key]
    mine = orphans.where(F.col("dimension") == table).select(F.col("key").alias(key), F.lit(True).alias("_orphan"))
    facts = lookup(facts, mine, [key], policy, right_rows=rows)
    natural = {"location_key": F.col("ip_address"), "referrer_key": url_domain(F.col("referrer_url"))}.get(key)
    found = F.lit(None).cast("long")
    if natural is not None:
        name = dimensions.SPECS[table].natural[0]
        stored = wh.read(table).select(F.col(name).alias("_natural"), F.col(key).alias("_found"))
        facts = facts.withColumn("_natural", F.when(F.col("_orphan"), natural))
        facts = lookup(facts, stored, ["_natural"], policy, right_bytes=wh.bytes(table))
        found = F.col("_found")
    return facts.withColumn(key, F.when(F.col("_orphan"), found).otherwise(F.col(key))).select(*FACT_COLUMNS)


def repair_facts(wh: Warehouse, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Repair the fact table and return it.

    Of facts with one view id, the first written stays. A location or referrer
    key without a dimension row is looked up again by the fact's address or
    referrer; product, store and device keys without one become NULL. Missing
    hours are added to ``dim_date``. A table without faults is not written. No
    load may run at the same time.
    """
    facts = wh.read(FACTS)
    repeated = repeated_ids(facts).persist(StorageLevel.MEMORY_AND_DISK)
    stored = dimensions.stored_keys({d: wh.read(d) for d in FOREIGN_KEYS.values()})
    stored_bytes = sum(wh.bytes(d) for d in FOREIGN_KEYS.values())
    once = first_written(facts, repeated, policy)
    orphans = orphan_keys(once, stored, stored_bytes, policy).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["dimension"]: r["count"] for r in orphans.groupBy("dimension").count().collect()}
        if counts.pop("dim_date", 0):
            hours = orphans.where("dimension = 'dim_date'").select("dimension", F.col("key").cast("string").alias("natural_key"))
            wh.append("dim_date", dimensions.rows_for("dim_date", hours), label="repair")
        if counts or not repeated.isEmpty():
            broken = [k for k, d in FOREIGN_KEYS.items() if d in counts]
            repaired = reduce(
                lambda rows, key: _with_key_again(wh, rows, orphans, key, counts[FOREIGN_KEYS[key]], policy), broken, once
            )
            wh.replace(FACTS, repaired, sort_by="view_id")
        return wh.read(FACTS)
    finally:
        orphans.unpersist()
        repeated.unpersist()
