"""Quality checks and flow monitors on small hand-built tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from starloom.operators import flow, quality
from starloom.schemas import FACT_SCHEMA, QUARANTINE_SCHEMA

AS_OF = datetime(2026, 3, 1)


def fact_row(view_id="v", ingested_at=AS_OF - timedelta(minutes=5), event_ts=datetime(2026, 2, 28), **kw):
    row = {f: None for f in FACT_SCHEMA.fieldNames()}
    row.update(
        view_id=view_id,
        ingested_at=ingested_at,
        event_ts=event_ts,
        date_key=2026022800,
        product_key=1,
        store_key=1,
        device_key=1,
        ip_address="10.0.0.1",
    )
    row.update(kw)
    return tuple(row[f] for f in FACT_SCHEMA.fieldNames())


def bad_rows(spark, times):
    rows = [(i, 0, "x", "MALFORMED_JSON_OR_SCHEMA_MISMATCH", t, None, None, None, None) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, QUARANTINE_SCHEMA)


def report(spark, facts, bad, as_of=AS_OF):
    fact_df = spark.createDataFrame(facts, FACT_SCHEMA)
    return {r["check"]: r for r in quality.quality_report(spark, fact_df, bad, as_of).collect()}


@pytest.mark.parametrize(
    "actual, expected, operator, result",
    [
        (5, 0, "gt", True),
        (0, 0, "gt", False),
        (-1, 0, "gt", False),
        (0, 0, "eq", True),
        (1, 0, "eq", False),
        (100, None, "gt", True),
        (40, 40, "gte", True),
        (99, 100, "lt", True),
        (100, 100, "lte", True),
        (1, 0, None, True),
        (1, 0, "between", False),
        (None, 0, "eq", False),
    ],
)
def test_compare(spark, actual, expected, operator, result):
    as_float = [None if v is None else float(v) for v in (actual, expected)]
    df = spark.createDataFrame([(*as_float, operator)], "a double, e double, op string")
    from pyspark.sql import functions as F

    assert df.select(quality.passes(F.col("a"), F.col("e"), F.col("op"))).first()[0] is result


def test_report_order_and_recent_bound(spark):
    bound = AS_OF - timedelta(hours=2)
    facts = [
        fact_row("a"),
        fact_row("b", ingested_at=bound),  # exactly at the bound: not recent
        fact_row(None, ingested_at=bound + timedelta(microseconds=1)),
        fact_row("c", ingested_at=None),
        fact_row("a", event_ts=None, store_key=None, device_key=None, date_key=None, ip_address=None),
    ]
    r = report(spark, facts, bad_rows(spark, []))
    assert list(r) == quality.CHECK_NAMES
    assert r["fact_table_not_empty"]["actual"] == 5
    assert r["recent_streaming_ingest_exists"]["actual"] == 3
    assert r["no_null_view_id"]["actual"] == 1 and not r["no_null_view_id"]["passed"]
    # 3 recent rows, 1 distinct non-NULL id among them
    assert r["no_duplicate_view_ids"]["actual"] == 2
    assert r["no_null_event_ts"]["actual"] == 1
    assert r["no_null_store_key"]["actual"] == 1
    assert r["no_null_ip_address"]["actual"] == 1
    assert [x["position"] for x in r.values()] == list(range(1, 13))


def test_event_time_bounds_cover_all_history(spark):
    facts = [
        fact_row("a", ingested_at=datetime(2025, 1, 1), event_ts=AS_OF + timedelta(days=1)),
        fact_row("b", ingested_at=datetime(2025, 1, 1), event_ts=AS_OF + timedelta(days=1, seconds=1)),
        fact_row("c", ingested_at=datetime(2025, 1, 1), event_ts=AS_OF - timedelta(days=90)),
        fact_row("d", ingested_at=datetime(2025, 1, 1), event_ts=AS_OF - timedelta(days=90, seconds=1)),
        fact_row("e", event_ts=None),
    ]
    assert report(spark, facts, bad_rows(spark, []))["no_invalid_event_timestamps"]["actual"] == 2


def test_coverage_exactly_forty_passes(spark):
    facts = [fact_row(str(i), product_key=(1 if i < 2 else None)) for i in range(5)]
    r = report(spark, facts, bad_rows(spark, []))["product_key_coverage_above_40pct"]
    assert r["actual"] == 40.0 and r["passed"]


def test_coverage_rounds_half_away_from_zero(spark):
    # 1 of 8 = 12.5 %, 1 of 3 = 33.333... %, 2 of 3 = 66.67 %
    facts = [fact_row(str(i), product_key=(1 if i < 2 else None)) for i in range(3)]
    assert report(spark, facts, bad_rows(spark, []))["product_key_coverage_above_40pct"]["actual"] == 66.67


def test_empty_fact_table(spark):
    r = report(spark, [], bad_rows(spark, []))
    assert r["fact_table_not_empty"]["actual"] == 0 and not r["fact_table_not_empty"]["passed"]
    cov = r["product_key_coverage_above_40pct"]
    assert cov["actual"] is None and cov["passed"] is False
    empty = spark.createDataFrame([], FACT_SCHEMA)
    lag = flow.flow_ingest_lag(empty, AS_OF).first()
    assert lag["ingest_lag_minutes"] == 999999.0 and not lag["passed"]


def test_hundred_bad_records(spark):
    bad = bad_rows(spark, [AS_OF - timedelta(minutes=1)] * 100)
    q12 = report(spark, [fact_row()], bad)["bad_json_rate_below_threshold"]
    assert q12["actual"] == 100 and not q12["passed"]
    m4 = flow.flow_bad_records(bad, AS_OF).first()
    assert m4["bad_records"] == 100 and m4["passed"]


def test_raise_on_failure(spark):
    rep = quality.quality_report(spark, spark.createDataFrame([], FACT_SCHEMA), bad_rows(spark, []), AS_OF)
    with pytest.raises(quality.QualityCheckFailed, match="fact_table_not_empty"):
        quality.raise_on_failure(rep)


def test_flow_report(spark):
    facts = spark.createDataFrame(
        [fact_row("a", ingested_at=AS_OF - timedelta(minutes=10)), fact_row("b", ingested_at=AS_OF - timedelta(minutes=3))],
        FACT_SCHEMA,
    )
    r = flow.flow_report(facts, bad_rows(spark, [AS_OF]), AS_OF).first()
    assert r["recent_rows"] == 1
    assert r["ingest_lag_minutes"] == pytest.approx(3.0)
    assert r["processing_rate_rows_per_minute"] == pytest.approx(0.1)
    assert r["bad_records"] == 1 and r["passed"]


def test_monitoring_sweep_matches_brute_force(spark):
    start, end = datetime(2026, 2, 28, 23, 0), datetime(2026, 3, 1)
    times = [
        datetime(2026, 2, 28, 12, 0),
        datetime(2026, 2, 28, 23, 0),
        datetime(2026, 2, 28, 23, 4, 59),
        datetime(2026, 2, 28, 23, 5),
        datetime(2026, 2, 28, 23, 17, 30),
        datetime(2026, 2, 28, 23, 50),
        datetime(2026, 3, 1, 0, 0),
        datetime(2026, 3, 1, 0, 0, 1),
        None,
    ]
    facts = spark.createDataFrame([fact_row(str(i), ingested_at=t) for i, t in enumerate(times)], FACT_SCHEMA)
    bad = bad_rows(spark, times[2:5])
    got = flow.monitoring_sweep(spark, facts, bad, start, end).collect()
    ticks = [start + timedelta(minutes=5 * k) for k in range(13)]
    assert [r["as_of"] for r in got] == ticks
    for r in got:
        t = r["as_of"]
        seen = [x for x in times if x is not None and x <= t]
        recent = [x for x in seen if x > t - timedelta(minutes=10)]
        bad_recent = [x for x in times[2:5] if x <= t and x > t - timedelta(minutes=10)]
        assert r["recent_rows"] == len(recent), t
        assert r["bad_records"] == len(bad_recent), t
        assert r["ingest_lag_minutes"] == pytest.approx((t - max(seen)).total_seconds() / 60), t


def test_failed_flow_metric_raises_with_its_value_and_limit(spark):
    facts = spark.createDataFrame([fact_row(ingested_at=AS_OF - timedelta(minutes=40))], FACT_SCHEMA)
    bad = bad_rows(spark, [])
    with pytest.raises(flow.FlowCheckFailed, match="throughput failed: recent_rows is 0, expected at least 1"):
        flow.raise_on_failure(flow.flow_report(facts, bad, AS_OF))
    lenient = flow.FlowThresholds(window_minutes=60)
    with pytest.raises(flow.FlowCheckFailed, match="lag failed: ingest_lag_minutes is 40.0, expected at most 15"):
        flow.raise_on_failure(flow.flow_report(facts, bad, AS_OF, lenient), lenient)
    fine = flow.FlowThresholds(window_minutes=60, max_ingest_lag_minutes=60)
    assert flow.raise_on_failure(flow.flow_report(facts, bad, AS_OF, fine), fine).first()["passed"]
