"""Constraint audit on hand-made star tables."""

from __future__ import annotations

from starloom.operators.audit import constraint_audit
from starloom.schemas import STAR_SCHEMAS


def table(spark, name, rows):
    return spark.createDataFrame(rows, STAR_SCHEMAS[name])


def fact(view_id, product_key=None, store_key=None, collection=None):
    row = dict.fromkeys(STAR_SCHEMAS["fact_product_view"].fieldNames())
    row.update(view_id=view_id, product_key=product_key, store_key=store_key, collection=collection)
    return tuple(row.values())


def test_audit_finds_each_rule(spark):
    tables = {
        "fact_product_view": table(
            spark,
            "fact_product_view",
            [fact("a", 1), fact("a", 2), fact(None), fact("b", 9, collection="é" * 100), fact("c", None, 5)],
        ),
        "dim_product": table(spark, "dim_product", [(1, ""), (2, "x"), (3, "x"), (None, "y")]),
        "dim_store": table(spark, "dim_store", [(5, "s" * 51)]),
        "dim_device": table(spark, "dim_device", [(1, "A", "B", "C"), (2, "A", "B", "C"), (3, "A", None, "C")]),
    }
    got = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in constraint_audit(tables).collect()}
    assert got == {
        ("fact_product_view", "view_id", "null_key"): 1,
        ("fact_product_view", "view_id", "duplicate_key"): 1,
        ("fact_product_view", "product_key", "orphan"): 1,
        ("dim_product", "product_key", "null_key"): 1,
        ("dim_product", "product_id", "duplicate_key"): 1,
        ("dim_store", "store_id", "too_long"): 1,
        ("dim_device", "browser,os,device_type", "null_key"): 1,
        ("dim_device", "browser,os,device_type", "duplicate_key"): 1,
    }
