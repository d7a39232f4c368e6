"""Constraint audit of the star tables.

Parquet tables enforce no keys, so the audit reports what a relational schema
would have refused: NULL or repeated keys, fact foreign keys without a
dimension row, and strings longer than their declared limit. Each table is
scanned once: all its NULL, repeat and length counts come from one
aggregation, and all six foreign keys of the fact table from another one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import DEFAULT_POLICY, JoinPolicy, small_enough

# Declared character limits of string columns.
LENGTH_LIMITS = {
    "browser": 100,
    "os": 100,
    "product_id": 100,
    "view_id": 100,
    "collection": 100,
    "device_type": 50,
    "store_id": 50,
    "ip_address": 50,
    "referrer_domain": 255,
    "domain": 255,
    "error_reason": 255,
    "country_code": 10,
    "api_version": 20,
}

# Keys of each table: one entry per key, a tuple when the key has several columns.
TABLE_KEYS: dict[str, list[tuple[str, ...]]] = {
    "fact_product_view": [("view_id",)],
    "bad_product_view_records": [("id",)],
    "dim_device": [("device_key",), ("browser", "os", "device_type")],
    "dim_date": [("date_key",)],
    "dim_product": [("product_key",), ("product_id",)],
    "dim_store": [("store_key",), ("store_id",)],
    "dim_referrer": [("referrer_key",), ("referrer_domain",)],
    "dim_location": [("location_key",), ("ip_address",)],
}

# Fact foreign keys and the dimension each points to.
FOREIGN_KEYS = {
    "date_key": "dim_date",
    "product_key": "dim_product",
    "store_key": "dim_store",
    "location_key": "dim_location",
    "device_key": "dim_device",
    "referrer_key": "dim_referrer",
}


def _table_checks(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, rule, violations) from one aggregation."""
    metrics: list[tuple[str, str, Column]] = []
    for key in TABLE_KEYS[name]:
        label = ",".join(key)
        cols = [F.col(c) for c in key]
        any_null = cols[0].isNull()
        for c in cols[1:]:
            any_null = any_null | c.isNull()
        metrics.append((label, "null_key", F.count_if(any_null)))
        complete = F.count_if(~any_null)
        metrics.append((label, "duplicate_key", complete - F.count_distinct(*cols)))
    for col, limit in LENGTH_LIMITS.items():
        if col in df.columns:
            metrics.append((col, "too_long", F.count_if(F.char_length(F.col(col)) > limit)))
    agg = df.agg(*[m.alias(f"m{i}") for i, (_, _, m) in enumerate(metrics)])
    pairs = ", ".join(f"'{c}', '{r}', cast(m{i} as bigint)" for i, (c, r, _) in enumerate(metrics))
    return agg.selectExpr(f"'{name}' as table_name", f"stack({len(metrics)}, {pairs}) as (column_name, rule, violations)")


def _orphans(fact: DataFrame, dims: dict[str, DataFrame], sizes: dict[str, int | None], policy: JoinPolicy) -> DataFrame:
    """Facts per foreign key column whose dimension row is missing.

    Facts are counted per key value first, so a hot key is one row by the time
    keys are looked up, and NULL keys never leave the scan.
    """
    present = [fk for fk in FOREIGN_KEYS if fk in fact.columns and FOREIGN_KEYS[fk] in dims]
    entries = F.array(*[F.struct(F.lit(fk).alias("column_name"), F.col(fk).cast("long").alias("key")) for fk in present])
    used = fact.select(F.inline(entries)).filter(F.col("key").isNotNull()).groupBy("column_name", "key").agg(
        F.count(F.lit(1)).alias("facts")
    )
    stored = reduce(
        DataFrame.unionByName,
        [dims[FOREIGN_KEYS[fk]].select(F.lit(fk).alias("column_name"), F.col(dims[FOREIGN_KEYS[fk]].columns[0]).cast("long").alias("key"))
         for fk in present],
    )
    known = [sizes.get(FOREIGN_KEYS[fk]) for fk in present]
    if small_enough(stored, policy, stored_bytes=None if None in known else sum(known)):
        stored = F.broadcast(stored)
    orphans = used.join(stored, ["column_name", "key"], "left_anti").groupBy("column_name")
    return orphans.agg(F.sum("facts").alias("violations")).select(
        F.lit("fact_product_view").alias("table_name"), "column_name", F.lit("orphan").alias("rule"), "violations"
    )


def constraint_audit(
    tables: dict[str, DataFrame],
    sizes: dict[str, int | None] | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Every (table_name, column_name, rule) with at least one violation."""
    parts = [_table_checks(name, df) for name, df in tables.items() if name in TABLE_KEYS]
    if "fact_product_view" in tables and any(d in tables for d in FOREIGN_KEYS.values()):
        parts.append(_orphans(tables["fact_product_view"], tables, sizes or {}, policy))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0)
