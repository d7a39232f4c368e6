"""Repair of repeated view ids and of keys without a dimension row."""

from __future__ import annotations

from datetime import datetime

import pytest
from test_star_load import new_warehouse

from starloom.operators.joins import DEFAULT_POLICY, JoinPolicy
from starloom.plans.star_repair import FACTS, repair_facts
from starloom.schemas import FACT_COLUMNS, FACT_SCHEMA

EARLY, LATE = datetime(2026, 1, 1), datetime(2026, 1, 2)
DIMENSION_ROWS = {
    "dim_product": [(1, "p")],
    "dim_store": [(1, "s")],
    "dim_device": [(1, "Chrome", "Windows", "Desktop")],
    "dim_location": [(1, "10.0.0.1", "FR", "shop.fr")],
    "dim_referrer": [(1, "search.example")],
    "dim_date": [(2026010100, 2026, 1, 1, 0)],
}


def fact(view_id, at=EARLY, **values):
    row = dict.fromkeys(FACT_COLUMNS) | {"view_id": view_id, "ingested_at": at} | values
    return tuple(row[c] for c in FACT_COLUMNS)


@pytest.mark.parametrize("policy", [DEFAULT_POLICY, JoinPolicy(max_broadcast_rows=0, max_broadcast_bytes=0)])
def test_repair(spark, policy):
    wh = new_warehouse(spark, DIMENSION_ROWS)
    lost = {"product_key": 8, "store_key": 8, "device_key": 8, "location_key": 8, "referrer_key": 8}
    rows = [
        fact("a", LATE, product_key=1, date_key=2020010100),
        fact("a", date_key=2026010100, product_key=1),
        fact("a", date_key=2026010100),
        fact("b", **lost, ip_address="10.0.0.1", referrer_url="https://www.search.example/x", date_key=2026022813),
        fact("c", **lost, ip_address="10.0.0.2"),
        fact("d", ip_address="10.0.0.1", store_key=1),
    ]
    wh.append(FACTS, spark.createDataFrame(rows, FACT_SCHEMA))
    expected = [
        fact("a", date_key=2026010100),
        fact("b", location_key=1, referrer_key=1, ip_address="10.0.0.1", referrer_url="https://www.search.example/x", date_key=2026022813),
        fact("c", ip_address="10.0.0.2"),
        fact("d", ip_address="10.0.0.1", store_key=1),
    ]
    assert [tuple(r) for r in repair_facts(wh, policy).orderBy("view_id").collect()] == expected
    hours = [(2026010100, 2026, 1, 1, 0), (2026022813, 2026, 2, 28, 13)]
    assert sorted(tuple(r) for r in wh.read("dim_date").collect()) == hours

    where = wh.path(FACTS)
    assert repair_facts(wh, policy).count() == 4 and wh.path(FACTS) == where
    wh.append(FACTS, spark.createDataFrame([fact("e")], FACT_SCHEMA))
    assert wh.read(FACTS).count() == 5
