"""Visitors of any period against exact counts of the addresses."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from starloom.plans.visitors import (
    SUMMARIES,
    SUMMARY_SCHEMA,
    add_visitors,
    daily_visitors,
    visitors_by_period,
    visitors_by_period_job,
)
from starloom.session import scratch_path
from starloom.sources.tables import Warehouse

FACTS = "store_key bigint, event_ts timestamp_ntz, ip_address string"
FIRST, LAST = date(2026, 2, 1), date(2026, 2, 9)


def exact(rows, names, first=FIRST, last=LAST):
    seen = defaultdict(set)
    for store, at, address in rows:
        if at is None or address is None:
            continue
        for start in range((last - first).days + 1):
            for end in range(start, (last - first).days + 1):
                begins, ends = first + timedelta(start), first + timedelta(end)
                if begins <= at.date() <= ends:
                    seen[names.get(store), begins, ends].add(address)
    return {period: len(addresses) for period, addresses in seen.items()}


def found(periods):
    rows = periods.collect()
    result = {(r.store_id, r.from_day, r.to_day): r.visitors for r in rows}
    assert len(result) == len(rows)
    return result


def some_facts(seed, days, n=300):
    rng = random.Random(seed)
    addresses = [None, "", *(f"10.0.0.{i}" for i in range(40))]
    at = lambda: rng.choice([None, *(datetime(2026, 2, d, rng.randrange(24)) for d in days)])
    return [(rng.choice([None, 1, 2, 9]), at(), rng.choice(addresses)) for _ in range(n)]


def test_every_period_equals_an_exact_count(spark):
    rows = some_facts(1, [2, 3, 6, 12]) + [(3, datetime(2026, 2, 9, 23, 59), "")]
    names = {1: "one", 2: "two", 3: "three"}
    stores = spark.createDataFrame(list(names.items()), "store_key bigint, store_id string")
    periods = visitors_by_period(daily_visitors(spark.createDataFrame(rows, FACTS)), stores, FIRST, LAST)
    assert found(periods) == exact(rows, names)


def test_new_facts_leave_other_summaries_alone_and_repeats_change_nothing(spark):
    wh = Warehouse(spark, scratch_path(spark, "visitors"), {SUMMARIES: SUMMARY_SCHEMA})
    stores = spark.createDataFrame([(1, "one")], "store_key bigint, store_id string")
    old, new = some_facts(2, [2, 3, 4]), some_facts(3, [4], n=60)
    add_visitors(wh, spark.createDataFrame(old, FACTS))
    added = add_visitors(wh, spark.createDataFrame(new, FACTS))
    assert {r.day for r in added.collect()} == {date(2026, 2, 4)}
    once = found(visitors_by_period(wh.read(SUMMARIES), stores, FIRST, LAST))
    assert once == exact(old + new, {1: "one"})
    add_visitors(wh, spark.createDataFrame(new, FACTS))
    assert found(visitors_by_period(wh.read(SUMMARIES), stores, FIRST, LAST)) == once


def test_no_facts_give_no_periods(spark):
    stores = spark.createDataFrame([(1, "one")], "store_key bigint, store_id string")
    assert found(visitors_by_period(daily_visitors(spark.createDataFrame([], FACTS)), stores, FIRST, LAST)) == {}


def test_large_counts_are_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    first, last = date(2026, 1, 20), date(2026, 1, 31)
    estimates = found(visitors_by_period_job(spark, folder, first, last))
    facts = spark.read.parquet(f"{folder}/fact_product_view.parquet").select("store_key", "event_ts", "ip_address")
    names = {r.store_key: r.store_id for r in spark.read.parquet(f"{folder}/dim_store.parquet").collect()}
    counts = exact(facts.where("event_ts >= '2026-01-20' and event_ts < '2026-02-01'").collect(), names, first, last)
    assert estimates.keys() == counts.keys()
    assert estimates == {period: pytest.approx(n, rel=0.05) for period, n in counts.items()}
