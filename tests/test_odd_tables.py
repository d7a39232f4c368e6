"""Properties of the load over the odd tables (NULLs, repeated rows and keys)."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.operators.parse import parse_messages
from starloom.plans import message_jobs as mj
from starloom.plans.star_load import load_batch
from starloom.plans.star_schema import create_star_schema
from starloom.schemas import STAR_SCHEMAS
from starloom.session import scratch_path
from starloom.sources.tables import Warehouse, read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def copy_of_star(spark, folder) -> Warehouse:
    wh = Warehouse(spark, scratch_path(spark, "test-odd"))
    for name in STAR_SCHEMAS:
        read_table(spark, folder, name).write.parquet(f"{wh.path(name)}/seed")
    create_star_schema(wh)
    return wh


def contents(wh: Warehouse) -> dict[str, list]:
    out = {}
    for name, schema in STAR_SCHEMAS.items():
        cols = [c for c in schema.fieldNames() if c not in ("ingested_at", "batch_id")]
        rows = [tuple(r) for r in wh.read(name).select(*cols).collect()]
        out[name] = sorted(rows, key=lambda r: [(v is None, str(v)) for v in r])
    return out


def test_every_message_is_valid_or_quarantined_once(spark, odd):
    msgs = read_table(spark, odd, "product_view_messages")
    parsed = parse_messages(msgs)
    assert parsed.count() == msgs.count()
    counts = {r["error_class"]: r["messages"] for r in mj.quarantine_class_counts_job(spark, odd).collect()}
    assert sum(counts.values()) == msgs.count()


def test_lookups_keep_the_row_count(spark, odd):
    valid = mj.flatten_events_job(spark, odd).count()
    for job in (mj.join_device_job, mj.join_product_job, mj.join_store_job, mj.join_referrer_job,
                mj.join_location_job, mj.fact_projection_job):
        assert job(spark, odd).count() == valid, job.__name__


def test_two_batches_equal_one(spark, odd):
    msgs = read_table(spark, odd, "product_view_messages")
    one = copy_of_star(spark, odd)
    load_batch(one, msgs, 0, datetime(2026, 3, 31))
    two = copy_of_star(spark, odd)
    p1 = msgs.filter(F.col("partition") == 1)
    cut = p1.agg(F.expr("percentile_disc(0.5) within group (order by offset)")).first()[0]
    # the first batch ends inside partition 1: everything before (1, cut) in (partition, offset) order
    first = (F.col("partition") < 1) | ((F.col("partition") == 1) & (F.col("offset") < cut))
    load_batch(two, msgs.filter(first), 0, datetime(2026, 3, 31))
    load_batch(two, msgs.filter(~first), 1, datetime(2026, 3, 31))
    a, b = contents(one), contents(two)
    for name in STAR_SCHEMAS:
        assert a[name] == b[name], name


def test_surrogate_keys_reuse_stored_and_never_collide(spark, odd):
    keys = mj.surrogate_keys_job(spark, odd)
    rows = keys.collect()
    assert all(r["surrogate_key"] is not None for r in rows)
    per_dim: dict[str, dict[str, int]] = {}
    for r in rows:
        per_dim.setdefault(r["dimension"], {})[r["natural_key"]] = r["surrogate_key"]
    for name, mapping in per_dim.items():
        assert len(set(mapping.values())) == len(mapping), name
    stored = {r["product_id"]: r["product_key"] for r in read_table(spark, odd, "dim_product").collect()}
    assert all(per_dim["dim_product"][k] == v for k, v in stored.items())
    assert all(int(k) == v for k, v in per_dim["dim_date"].items())
