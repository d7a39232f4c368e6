"""The star load: insert-only dimensions, first-wins facts, quarantine, replays."""

from __future__ import annotations

import threading
from datetime import datetime

import pytest
from sample_messages import event, messages_df, payload
from pyspark.sql import functions as F

from starloom.functions.keys import hash_key
from starloom.operators.dimensions import stored_keys
from starloom.operators.lookups import with_all_keys_from
from starloom.plans import star_load
from starloom.plans.star_load import load_batch
from starloom.plans.star_schema import create_star_schema
from starloom.schemas import DIMENSIONS, STAR_SCHEMAS
from starloom.session import scratch_path
from starloom.sources import tables
from starloom.sources.tables import Warehouse

T0 = datetime(2026, 3, 1, 12, 0)
T1 = datetime(2026, 3, 1, 12, 30)


def new_warehouse(spark, seed: dict[str, list[tuple]] | None = None) -> Warehouse:
    wh = Warehouse(spark, scratch_path(spark, "test-warehouse"))
    for name, rows in (seed or {}).items():
        spark.createDataFrame(rows, STAR_SCHEMAS[name]).write.parquet(f"{wh.path(name)}/seed")
    create_star_schema(wh)
    return wh


def sample_values():
    """Made-up messages: repeats, a bad payload, a missing id and a shared IP."""
    return [
        payload(event(id="v1")),
        payload(event(id="v2", ip="10.0.0.2", product_id="2", store_id="8", referrer_url="shop.de/no-scheme")),
        "{bad",
        payload(event(id="v1", product_id="77", current_url="https://www.other.fr/")),
        payload(event(id=None)),
        payload(event(id="v3", current_url="https://www.shop.de/x", referrer_url=None, product_id=None)),
        payload(event(id="v4", ip=None, user_agent=None, local_time="2026-03-01T10:00:00", product_id="")),
        None,
    ]


def snapshot(wh: Warehouse) -> dict[str, list]:
    out = {}
    for name in STAR_SCHEMAS:
        cols = [c for c in STAR_SCHEMAS[name].fieldNames() if c not in ("ingested_at", "batch_id")]
        out[name] = sorted(tuple(r) for r in wh.read(name).select(*cols).collect())
    return out


@pytest.fixture(scope="module")
def loaded(spark):
    wh = new_warehouse(spark)
    result = load_batch(wh, messages_df(spark, sample_values()), 0, T0)
    return wh, result


def test_facts_first_message_wins(loaded):
    wh, result = loaded
    facts = {r["view_id"]: r for r in result.facts.collect()}
    assert sorted(facts) == ["v1", "v2", "v3", "v4"]
    assert facts["v1"]["current_url"] == "https://www.shop.fr/p/1"
    assert facts["v1"]["ingested_at"] == T0
    assert facts["v4"]["event_ts"] is None and facts["v4"]["date_key"] is None
    assert facts["v4"]["location_key"] is None and facts["v4"]["ip_address"] is None
    assert facts["v1"]["date_key"] == 2026030110 and facts["v1"]["event_hour"] == 10
    assert wh.read("fact_product_view").count() == 4


def test_keys_point_at_dimension_rows(loaded):
    wh, result = loaded
    facts = result.facts
    for name, key in [("dim_product", "product_key"), ("dim_store", "store_key"), ("dim_location", "location_key"),
                      ("dim_device", "device_key"), ("dim_referrer", "referrer_key")]:
        orphans = facts.filter(F.col(key).isNotNull()).join(wh.read(name), key, "left_anti").count()
        assert orphans == 0, name
    v4 = facts.filter("view_id = 'v4'").first()
    assert v4["product_key"] is not None  # '' is a product id
    assert v4["device_key"] is not None  # the NULL agent is labelled Unknown
    v3 = facts.filter("view_id = 'v3'").first()
    assert v3["product_key"] is None and v3["referrer_key"] is None


def test_dimensions(loaded):
    wh, _ = loaded
    products = {r["product_id"] for r in wh.read("dim_product").collect()}
    assert products == {"1", "2", "77", ""}  # repeats still feed the dimensions
    referrers = {r["referrer_domain"] for r in wh.read("dim_referrer").collect()}
    assert referrers == {"search.example", ""}
    loc = {r["ip_address"]: (r["domain"], r["country_code"]) for r in wh.read("dim_location").collect()}
    assert loc == {"10.0.0.1": ("shop.fr", "FR"), "10.0.0.2": ("shop.fr", "FR")}
    devices = {tuple(r[1:]) for r in wh.read("dim_device").collect()}
    assert devices == {("Chrome", "Windows", "Desktop"), ("Unknown", "Unknown", "Unknown")}
    assert {r["date_key"] for r in wh.read("dim_date").collect()} == {2026030110}
    for name in DIMENSIONS:
        table = wh.read(name)
        assert table.count() == table.select(STAR_SCHEMAS[name].fieldNames()[0]).distinct().count(), name


def test_quarantine(loaded):
    wh, result = loaded
    rows = {r["offset"]: r for r in result.quarantined.collect()}
    assert {o: r["error_class"] for o, r in rows.items()} == {2: "MALFORMED_JSON", 4: "MISSING_ID", 7: "EMPTY_PAYLOAD"}
    assert all(r["error_reason"] == "MALFORMED_JSON_OR_SCHEMA_MISMATCH" for r in rows.values())
    assert rows[7]["kafka_value"] is None and rows[2]["kafka_value"] == "{bad"
    assert len({r["id"] for r in rows.values()}) == 3


def test_replay_changes_nothing(spark, loaded):
    wh, _ = loaded
    before = snapshot(wh)
    again = load_batch(wh, messages_df(spark, sample_values()), 1, T1)
    assert again.facts.count() == 0 and again.quarantined.count() == 0
    assert sum(again.rows_added.values()) == 0
    assert snapshot(wh) == before


def test_any_split_equals_one_batch(spark, loaded):
    whole, _ = loaded
    values = sample_values()
    for cut in (1, 3, 6):
        wh = new_warehouse(spark)
        load_batch(wh, messages_df(spark, values[:cut]), 0, T0)
        load_batch(wh, messages_df(spark, values[cut:], first_offset=cut), 1, T0)
        assert snapshot(wh) == snapshot(whole), cut


def test_late_repeat_keeps_fact_and_grows_dimension(spark, loaded):
    wh, _ = loaded
    late = payload(event(id="v1", product_id="999", ip="10.9.9.9"))
    result = load_batch(wh, messages_df(spark, [late], first_offset=100), 2, T1)
    assert result.facts.count() == 0
    assert wh.read("fact_product_view").filter("view_id = 'v1'").first()["current_url"] == "https://www.shop.fr/p/1"
    assert wh.read("dim_product").filter("product_id = '999'").count() == 1
    assert wh.read("dim_location").filter("ip_address = '10.9.9.9'").count() == 1


def test_stored_keys_are_reused(spark):
    wh = new_warehouse(spark, {"dim_product": [(5, "1")], "dim_location": [(9, "10.0.0.1", "DE", "shop.de")]})
    result = load_batch(wh, messages_df(spark, [payload(event(id="x"))]), 0, T0)
    fact = result.facts.first()
    assert fact["product_key"] == 5 and fact["location_key"] == 9
    assert wh.read("dim_location").count() == 1  # the stored domain is kept


def test_history_ids_are_never_loaded_again(spark):
    old = tuple([("v1" if f == "view_id" else None) for f in STAR_SCHEMAS["fact_product_view"].fieldNames()])
    wh = new_warehouse(spark, {"fact_product_view": [old]})
    result = load_batch(wh, messages_df(spark, [payload(event(id="v1")), payload(event(id="v9"))]), 0, T0)
    assert [r["view_id"] for r in result.facts.collect()] == ["v9"]


def test_colliding_key_gets_another_one(spark):
    taken = spark.range(1).select(hash_key("dim_store", F.lit("7"))).first()[0]
    wh = new_warehouse(spark, {"dim_store": [(taken, "other-store")]})
    load_batch(wh, messages_df(spark, [payload(event(id="x", store_id="7"))]), 0, T0)
    stores = {r["store_id"]: r["store_key"] for r in wh.read("dim_store").collect()}
    assert stores["other-store"] == taken and len(set(stores.values())) == 2
    assert wh.read("fact_product_view").first()["store_key"] == stores["7"]


def test_lookup_paths_agree(spark):
    from starloom.operators.joins import JoinPolicy

    default = new_warehouse(spark)
    load_batch(default, messages_df(spark, sample_values()), 0, T0)
    wh = new_warehouse(spark)
    tiny = JoinPolicy(max_broadcast_rows=1, max_broadcast_bytes=1)  # forces the shuffle-join paths
    load_batch(wh, messages_df(spark, sample_values()), 0, T0, policy=tiny)
    assert snapshot(wh) == snapshot(default)


def test_large_quarantine_reads_only_the_batch_ranges(spark):
    from starloom.operators.joins import JoinPolicy

    wh = new_warehouse(spark)
    tiny = JoinPolicy(max_broadcast_rows=1, max_broadcast_bytes=1)  # every stored table counts as large
    values = ["{bad", payload(event(id="k1")), "", "[1"]
    first = load_batch(wh, messages_df(spark, values), 0, T0, policy=tiny)
    assert first.quarantined.count() == 3
    again = load_batch(wh, messages_df(spark, values), 1, T1, policy=tiny)
    assert again.quarantined.count() == 0 and again.facts.count() == 0
    more = load_batch(wh, messages_df(spark, ["{x"], first_offset=50), 2, T1, policy=tiny)
    assert [r["offset"] for r in more.quarantined.collect()] == [50]


def test_dimensions_are_written_at_the_same_time(spark, monkeypatch):
    wh = new_warehouse(spark)
    all_there = threading.Barrier(len(DIMENSIONS), timeout=60)  # breaks if one append waits for another

    def append(name, *args, _append=wh.append, **options):
        if name in DIMENSIONS:
            all_there.wait()
        return _append(name, *args, **options)

    monkeypatch.setattr(wh, "append", append)
    result = load_batch(wh, messages_df(spark, sample_values()), 0, T0)
    assert set(result.rows_added) == set(DIMENSIONS) and all(result.rows_added.values())


def test_batches_of_any_size_load_alike_and_leave_no_scratch_files(spark, monkeypatch):
    scratch, loads = [], []
    monkeypatch.setattr(tables, "scratch_path", lambda *a: scratch.append(scratch_path(*a)) or scratch[-1])
    for most in (star_load.SMALL_BATCH_BYTES, 0):
        monkeypatch.setattr(star_load, "SMALL_BATCH_BYTES", most)
        wh = new_warehouse(spark)
        load_batch(wh, messages_df(spark, sample_values()), 0, T0)
        loads.append(snapshot(wh))
    assert loads[0] == loads[1]
    assert len(scratch) == 2 and not any(tables.stored_bytes(spark, path) for path in scratch)


def test_lookups_read_the_keys_held_in_memory_not_their_files(spark, loaded):
    wh, _ = loaded
    stored = stored_keys({n: wh.read(n) for n in DIMENSIONS}).persist()
    new = spark.createDataFrame([("dim_store", "new", 5)], stored.schema).persist()
    columns = ["product_id", "store_id", "ip", "browser", "os", "device_type", "referrer_domain"]
    events = spark.createDataFrame([("2", "new", None, "a", "b", "c", "d")], ", ".join(f"{c} string" for c in columns))
    found = with_all_keys_from(events, stored, new)
    leaves = found._jdf.queryExecution().optimizedPlan().collectLeaves()
    kinds = [leaves.apply(i).nodeName() for i in range(leaves.size())]
    row = found.first()
    stored.unpersist()
    new.unpersist()
    assert "InMemoryRelation" in kinds and not [k for k in kinds if k.startswith("LogicalRelation") or "parquet" in k]
    assert row["store_key"] == 5 and row["product_key"] == spark.range(1).select(hash_key("dim_product", F.lit("2"))).first()[0]
    assert row["location_key"] is None and row["device_key"] is None


def test_nothing_else_is_written_when_the_quarantine_fails(spark, monkeypatch):
    def fails(*args, **options):
        raise ValueError("no quarantine")

    monkeypatch.setattr(star_load.quarantine, "new_quarantine_rows", fails)
    wh = new_warehouse(spark)
    with pytest.raises(ValueError, match="no quarantine"):
        load_batch(wh, messages_df(spark, sample_values()), 0, T0)
    assert not any(snapshot(wh).values())


def test_stored_keys_are_shipped_in_one_task_however_many_appends_hold_them(spark, monkeypatch):
    wh, partitions = new_warehouse(spark), []

    def keyed(views, stored, new, _keyed=star_load.with_all_keys_from):
        partitions.append(stored.rdd.getNumPartitions())
        return _keyed(views, stored, new)

    monkeypatch.setattr(star_load, "with_all_keys_from", keyed)
    for n in range(2):
        values = [payload(event(id=f"v{n}", product_id=str(n), ip=f"10.0.0.{n}"))]
        load_batch(wh, messages_df(spark, values, first_offset=n), n, datetime(2026, 3, 1 + n))
    assert partitions == [1, 1]
    assert {r["view_id"] for r in wh.read("fact_product_view").collect()} == {"v0", "v1"}
