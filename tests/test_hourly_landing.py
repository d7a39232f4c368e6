"""Landing from a topic that grows: offsets fixed before reading, hourly runs, repeats."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from sample_messages import messages_df

from starloom.plans.hourly_landing import RUNS, land_hours
from starloom.plans.raw_landing import land_messages
from starloom.schemas import ENVELOPE_SCHEMA, RAW_SCHEMA, TOPIC
from starloom.session import scratch_path
from starloom.sources.tables import Warehouse

DAY = datetime(2026, 3, 1)


def empty_warehouse(spark) -> Warehouse:
    wh = Warehouse(spark, scratch_path(spark, "test-raw"), {"raw_product_view": RAW_SCHEMA})
    spark.createDataFrame([], "id bigint, raw_data string, transferred_at timestamp_ntz").write.parquet(wh.new_part("raw_product_view"))
    return wh


def at_hours(spark, hours: list[float], partition: int = 0, first: int = 0, step: int = 1):
    """Made-up messages sent at the given hours of a day, in offset order; every fifth is broken JSON."""
    rows = [
        (None, b"{bad" if i % 5 == 4 else b'{"n":%d}' % i, TOPIC, partition, first + step * i, DAY + timedelta(hours=h), 0)
        for i, h in enumerate(hours)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def expected_runs(rows) -> dict:
    """The runs one after the other: at each full hour, read on to the first message of that hour or later."""
    found, partitions = {}, {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        partitions.setdefault(r["partition"], []).append(r)
    for partition, queue in partitions.items():
        at = min(r["timestamp"] for r in queue).replace(minute=0, second=0, microsecond=0)
        while queue:
            at += timedelta(hours=1)
            end = next((i for i, r in enumerate(queue) if r["timestamp"] >= at), len(queue))
            if end:
                found[partition, at] = (queue[0]["offset"], queue[end - 1]["offset"], end)
            queue = queue[end:]
    return found


def as_runs(log) -> dict:
    return {(r["partition"], r["run_at"]): (r["first_offset"], r["last_offset"], r["messages"]) for r in log.collect()}


def test_runs_read_up_to_their_hour(spark):
    # The third message of partition 0 is from a later hour than those after it.
    messages = at_hours(spark, [0.1, 0.9, 2.5, 0.5, 1.2, 2.0, 5.0, 4.9], step=3).unionByName(at_hours(spark, [1.0, 1.0, 0.2], 1, 7))
    wh = empty_warehouse(spark)
    log = land_hours(wh, messages)
    assert as_runs(log) == expected_runs(messages.collect())
    raw = wh.read("raw_product_view").groupBy("partition", "transferred_at").count().collect()
    assert {(r["partition"], r["run_at"]): r["landed"] for r in log.collect() if r["landed"]} == {tuple(r)[:2]: r["count"] for r in raw}
    assert land_hours(wh, messages).count() == 0


def test_runs_over_the_whole_topic(spark, data_dir):
    messages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "product_view_messages.parquet"))
    wh = empty_warehouse(spark)
    assert as_runs(land_hours(wh, messages)) == expected_runs(messages.select("partition", "offset", "timestamp").collect())
    assert wh.read("raw_product_view").count() == land_messages(empty_warehouse(spark), messages, DAY).count()


def test_a_growing_topic_is_read_to_its_end(spark):
    wh = empty_warehouse(spark)
    everything = at_hours(spark, [0.1, 0.2, 1.5, 1.6, 2.5, 0.3, 3.1])
    for hour, arrived in ((1, 3), (2, 4), (3, 6)):
        land_hours(wh, everything.where(F.col("offset") < arrived), DAY + timedelta(hours=hour))
    assert as_runs(wh.read(RUNS)) == {
        (0, DAY + timedelta(hours=1)): (0, 1, 2), (0, DAY + timedelta(hours=2)): (2, 3, 2), (0, DAY + timedelta(hours=3)): (4, 5, 2),
    }
    land_hours(wh, everything)
    assert sorted(r["offset"] for r in wh.read("raw_product_view").collect()) == [0, 1, 2, 3, 5, 6]


@pytest.mark.parametrize("stop", ["before landing", "after landing"])
def test_a_broken_run_is_repeated_with_its_ranges(spark, monkeypatch, stop):
    wh = empty_warehouse(spark)
    messages = at_hours(spark, [0.1, 0.2, 1.5, 1.6, 1.7, 1.8])
    append = wh.append
    tables = ("raw_product_view", RUNS) if stop == "before landing" else (RUNS,)
    with monkeypatch.context() as m:
        m.setattr(wh, "append", lambda name, *a, **k: 1 / 0 if name in tables else append(name, *a, **k))
        with pytest.raises(ZeroDivisionError):
            land_hours(wh, messages)
    more = messages.unionByName(at_hours(spark, [1.9, 2.5], first=6))
    log = {r["run_at"].hour: (r["first_offset"], r["last_offset"], r["messages"], r["landed"]) for r in land_hours(wh, more).collect()}
    # The first message that came later belongs to the next run, though it was sent before the broken one.
    assert log == {1: (0, 1, 2, 2), 2: (2, 5, 4, 3), 3: (6, 7, 2, 2)}
    assert wh.read("raw_product_view").select("offset").distinct().count() == wh.read("raw_product_view").count() == 7


class GrowingTopic:
    """A source in a folder that gains a message whenever a run has read it once."""

    def __init__(self, spark, folder: str) -> None:
        self.spark, self.folder, self.n = spark, folder, 0
        self.grow(3)

    def grow(self, n: int) -> None:
        messages_df(self.spark, [f'{{"n":{self.n + i}}}' for i in range(n)], first_offset=self.n).write.mode("append").parquet(self.folder)
        self.n += n


def test_messages_that_arrive_during_a_run_are_landed_by_the_next(spark, monkeypatch):
    topic = GrowingTopic(spark, scratch_path(spark, "growing"))
    wh = empty_warehouse(spark)
    append = wh.append

    def append_and_grow(name, rows, **options):
        done = append(name, rows, **options)
        topic.grow(1)
        spark.catalog.refreshByPath(topic.folder)
        return done

    monkeypatch.setattr(wh, "append", append_and_grow)
    runs = [land_messages(wh, spark.read.parquet(topic.folder), DAY).count() for _ in range(3)]
    assert runs == [3, 2, 2]
    assert sorted(r["offset"] for r in wh.read("raw_product_view").collect()) == list(range(7))
