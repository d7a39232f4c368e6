"""Physical plans: one parse per message, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators import dimensions
from starloom.operators.dimensions import taken_keys
from starloom.operators.joins import JoinPolicy, lookup
from starloom.plans import message_jobs as mj
from starloom.plans import report_jobs as rj
from starloom.plans import traffic


def plan_text(df) -> str:
    """The executed plan; for an adaptive plan, only its final form."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_events_are_parsed_once(spark, data_dir):
    df = mj.enrich_events_job(spark, f"{data_dir}/sf0.001")
    df.collect()
    text = plan_text(df)
    # the typed parse (with the boolean field) occurs once; the text-only
    # re-parse sits inside the classification branch for corrupt rows
    assert text.count("StructField(show_recommendation,BooleanType") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_quality_report_reads_only_needed_columns(spark, data_dir):
    df = rj.quality_report_job(spark, f"{data_dir}/sf0.001")
    df.collect()
    text = plan_text(df)
    assert "current_url" not in text and "referrer_url" not in text


def test_recent_rows_filter_reaches_the_scan(spark, data_dir):
    df = rj.recent_rows_job(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert "GreaterThan(ingested_at" in plan_text(df)


def test_history_is_not_shuffled_in_a_load(spark):
    from sample_messages import event, messages_df, payload

    from starloom.operators import facts
    from starloom.operators.enrich import enrich_events
    from starloom.operators.joins import JoinPolicy
    from starloom.operators.parse import parse_messages, valid_events
    from starloom.schemas import FACT_SCHEMA

    history = spark.createDataFrame(
        [tuple("h%d" % i if f == "view_id" else None for f in FACT_SCHEMA.fieldNames()) for i in range(50)],
        FACT_SCHEMA,
    )
    batch = messages_df(spark, [payload(event(id=f"v{i}")) for i in range(5)] + [payload(event(id="h3"))])
    enriched = enrich_events(valid_events(parse_messages(batch)))
    firsts = facts.first_per_id(enriched)
    small = JoinPolicy()
    large = JoinPolicy(max_broadcast_bytes=1)  # history treated as too big to ship
    for policy, size in ((small, 10), (large, 10**12)):
        fresh = facts.unseen_views(firsts, history, policy, existing_bytes=size, id_ranges=facts.id_ranges(firsts))
        assert sorted(r["id"] for r in fresh.collect()) == [f"v{i}" for i in range(5)]
        text = plan_text(fresh)
        assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


@pytest.mark.parametrize(
    "job",
    [
        rj.flow_throughput_job, rj.flow_rate_job, rj.flow_bad_records_job, rj.no_null_view_id_job, rj.no_null_event_ts_job,
        rj.no_duplicate_view_ids_job, rj.recent_streaming_ingest_exists_job, rj.no_null_store_key_job, rj.no_null_device_key_job,
        rj.no_null_date_key_job, rj.no_null_ip_address_job, rj.bad_json_rate_job,
    ],
    ids=lambda job: job.__name__,
)
def test_monitor_windows_reach_the_scan(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    assert "GreaterThan(ingested_at" in df._jdf.queryExecution().executedPlan().toString()


def test_large_dimension_is_not_shuffled_for_a_small_batch(spark):
    large = JoinPolicy(max_broadcast_bytes=1)
    stored = spark.range(1000).select(F.col("id").alias("location_key"), F.concat(F.lit("10.0.0."), "id").alias("ip"))
    batch = spark.createDataFrame([("10.0.0.7",), ("other",), (None,)], "ip string")
    found = lookup(batch, stored, ["ip"], large, right_bytes=10**12)
    assert {r["ip"]: r["location_key"] for r in found.collect()} == {"10.0.0.7": 7, "other": None, None: None}
    keys = stored.select(F.lit("dim_location").alias("dimension"), F.col("location_key").alias("key"))
    taken = taken_keys(keys.limit(3), keys, large, 10**12)
    assert taken.count() == 3
    for df in (found, taken):
        text = plan_text(df)
        assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_traffic_is_dealt_out_before_it_is_copied_into_groups(spark, data_dir):
    text = traffic.traffic_report_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    # Plans are printed from the result down: below each copying step, toward the scan, stands a shuffle.
    steps = [line.strip(" :+-*()0123456789").split()[0] for line in text.splitlines() if line.strip()]
    copies = [i for i, step in enumerate(steps) if step == "Generate"]
    assert len(copies) == 2
    for i in copies:
        assert "Exchange" in steps[i + 1 : i + 4]


def test_keys_that_collide_are_told_apart_without_a_load(spark, data_dir, monkeypatch):
    same = lambda dimension, key: F.when(dimension == "dim_date", key.cast("long")).otherwise(F.lit(5).cast("long"))
    monkeypatch.setattr(dimensions, "new_key", same)
    rows = mj.surrogate_keys_job(spark, f"{data_dir}/sf0.001").collect()
    assert len({(r["dimension"], r["surrogate_key"]) for r in rows}) == len(rows) > 100
