"""Events recovered from the quarantine and from landed messages. All payloads are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from sample_messages import event, messages_df, payload
from test_star_load import T0, T1, new_warehouse

from starloom.plans.recovery import backfill_from_raw, described, reprocess_quarantine
from starloom.plans.star_load import load_batch
from starloom.schemas import QUARANTINE_SCHEMA, RAW_SCHEMA


def text(**fields) -> str:
    return payload(event(**fields)).decode()


def test_quarantined_events_load_once_older_records_first(spark):
    wh = new_warehouse(spark)
    old = [
        (9, text(id="q1", time_stamp="soon", product_id="late")),
        (3, text(id="q1", time_stamp="soon", product_id="early")),
        (4, "{broken"),
        (5, None),
        (6, text(id=None, option="")),
    ]
    rows = [(i, 0, value, "MALFORMED_JSON_OR_SCHEMA_MISMATCH", T0, None, None, None, None) for i, value in old]
    wh.append("bad_product_view_records", spark.createDataFrame(rows, QUARANTINE_SCHEMA))
    values = [
        text(id="q1", option="", product_id="loaded"),
        text(id="q2", time_stamp="x", product_id="first", ip="10.9.9.9"),
        text(id="q2", time_stamp="x", product_id="second"),
        text(id="v1", time_stamp="x"),
        text(id="v1"),
    ]
    load_batch(wh, messages_df(spark, values), 0, T0)
    quarantined = wh.read("bad_product_view_records").count()

    found = {r["view_id"]: r for r in described(wh, reprocess_quarantine(wh, T1)).collect()}
    assert {k: r["product_id"] for k, r in found.items()} == {"q1": "early", "q2": "first"}
    assert found["q2"]["time_stamp"] is None and found["q2"]["ip_address"] == "10.9.9.9"
    assert found["q2"]["location_domain"] == "shop.fr" and found["q2"]["country_code"] == "FR"
    assert reprocess_quarantine(wh, T1).count() == 0
    assert wh.read("bad_product_view_records").count() == quarantined


def test_backfill_takes_the_first_landed_row_of_raw_and_archive(spark):
    wh = new_warehouse(spark)
    load_batch(wh, messages_df(spark, [text(id="known")]), 0, T0)
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    raw = [
        (1, text(id="r1", product_id="undated"), None),
        (2, text(id="r1", product_id="late"), late),
        (7, text(id="r2", product_id="b"), late),
        (7, text(id="r2", product_id="a"), late),
        (8, text(id="known", product_id="other"), early),
        (9, text(id="bad", time_stamp="x"), early),
        (10, "[]", early),
    ]
    archive = [(5, text(id="r1", product_id="early"), early), (5, text(id="r1", product_id="early"), early)]
    for name, rows in (("raw_product_view", raw), ("raw_product_view_archive", archive)):
        rows = [(i, value, at, None, None, None) for i, value, at in rows]
        wh.append(name, spark.createDataFrame(rows, RAW_SCHEMA), schema=RAW_SCHEMA)
    found = described(wh, backfill_from_raw(wh, T1)).collect()
    assert sorted((r["view_id"], r["product_id"]) for r in found) == [("r1", "early"), ("r2", "a")]
    assert backfill_from_raw(wh, T1).count() == 0
    assert wh.read("bad_product_view_records").count() == 0
