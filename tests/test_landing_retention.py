"""Raw landing (strict JSON, once per message, capped runs) and retention."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta

import pytest
from sample_messages import messages_df
from pyspark.sql import functions as F

from starloom.operators import retention
from starloom.plans import raw_landing
from starloom.plans.raw_landing import land_messages, land_runs, not_seen
from starloom.schemas import RAW_SCHEMA
from starloom.session import ntz, scratch_path
from starloom.sources.tables import Warehouse

# Made-up payloads and whether each one lands.
LANDING_CASES = [
    ('{"id":"a"}', True),
    (' {"id":"a"}\n', True),
    ('{"id":"a","id":"b"}', True),
    ("null", True),
    ("123", True),
    ("[]", True),
    ('"text"', True),
    ("{}", True),
    ('{"time_stamp":"x"}', True),
    ("{'id':'a'}", False),
    ('{"id":"a"} junk', False),
    ('{"id":"a"}{', False),
    ('﻿{"id":"a"}', False),
    ("", False),
    ("   ", False),
    (None, False),
    ("{bad", False),
    ("NaN", False),
    (b'{"id":"\xff"}', False),
    ("1],[2", False),
    ('1},{"v":2', False),
    ("1,2", False),
    ("9" * 5000, True),
    ("[" * 3000 + "]" * 3000, True),
    ("-Infinity", False),
    ("01", False),
    ('"a" "b"', False),
]

RAW_WITH_POSITION = RAW_SCHEMA


def raw_warehouse(spark, raw_rows=(), archive_rows=None) -> Warehouse:
    wh = Warehouse(spark, scratch_path(spark, "test-raw"), {"raw_product_view": RAW_SCHEMA})
    spark.createDataFrame(list(raw_rows), "id bigint, raw_data string, transferred_at timestamp_ntz").write.parquet(
        f"{wh.path('raw_product_view')}/seed"
    )
    if archive_rows is not None:
        spark.createDataFrame(
            list(archive_rows), "id bigint, raw_data string, transferred_at timestamp_ntz, archived_at timestamp_ntz"
        ).write.parquet(f"{wh.path('raw_product_view_archive')}/seed")
    return wh


def test_landing_runs_start_where_the_last_one_ended(spark, monkeypatch):
    wh = raw_warehouse(spark)
    first = messages_df(spark, [f'{{"n":{i}}}' for i in range(5)]).unionByName(messages_df(spark, ['"a"', "{bad"], partition=1))
    positions = lambda rows: sorted((r["partition"], r["offset"]) for r in rows.collect())
    assert positions(land_messages(wh, first, datetime(2026, 3, 1), 3)) == [(0, 0), (0, 1), (0, 2)]
    left = first.filter(not_seen(wh))
    assert positions(left) == [(0, 3), (0, 4), (1, 0), (1, 1)]
    with monkeypatch.context() as m:  # a stop after the append, before progress is recorded
        m.setattr(wh, "append", lambda name, *a, _append=wh.append, **k: _append(name, *a, **k) if name == "raw_product_view" else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            land_messages(wh, left, datetime(2026, 3, 2))
    assert land_messages(wh, first, datetime(2026, 3, 3)).count() == 0
    assert positions(wh.read("raw_product_view")) == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4), (1, 0)]
    assert first.filter(not_seen(wh)).count() == 0


def test_runs_done_in_one_pass_equal_single_runs(spark, monkeypatch):
    monkeypatch.setattr(raw_landing, "BLOCK", 3)
    values = [f'{{"n":{i}}}' for i in range(10)] + ["{bad", "[1]"]
    msgs = messages_df(spark, values).unionByName(messages_df(spark, values, partition=1, first_offset=50))
    start, hour = datetime(2026, 3, 1), timedelta(hours=1)
    landed = lambda wh: sorted(
        (r["partition"], r["offset"], r["raw_data"], r["transferred_at"]) for r in wh.read("raw_product_view", RAW_SCHEMA).collect()
    )
    single, together = raw_warehouse(spark), raw_warehouse(spark)
    for wh in (single, together):
        assert land_messages(wh, msgs, start, 4).count() == 4
    at = start
    while land_messages(single, msgs, at := at + hour, 5).count() == 5:
        pass
    assert land_runs(together, msgs, start + hour, hour, 5).count() == 18
    assert landed(together) == landed(single) and len(landed(single)) == 22
    assert land_runs(together, msgs, at + hour, hour, 5).count() == 0


def retention_wh(spark):
    cutoff = datetime(2026, 3, 2)
    raw = [
        (1, "a", cutoff - timedelta(days=40)),
        (2, "b", cutoff - timedelta(microseconds=1)),
        (3, "c", cutoff),  # exactly at the cutoff: stays
        (4, "d", None),  # never expires
        (5, "b", cutoff + timedelta(days=1)),
        (6, "x", cutoff - timedelta(days=2)),  # archived by an earlier run
    ]
    archive = [(6, "x", cutoff - timedelta(days=2), datetime(2026, 3, 31, 23, 0))]
    return raw_warehouse(spark, raw, archive)


def test_retention_run_and_rerun(spark):
    wh = retention_wh(spark)
    run = retention.RetentionRun(datetime(2026, 4, 1), 30)
    report = retention.run_retention(wh, run).first()
    assert tuple(report) == (2, 3, 0, 3, 3)
    assert sorted(r["id"] for r in wh.read_physical("raw_product_view").collect()) == [3, 4, 5]
    again = retention.run_retention(wh, run).first()
    assert tuple(again) == (0, 0, 0, 3, 3)


def test_interrupted_run_equals_one_run(spark):
    wh = retention_wh(spark)
    run = retention.RetentionRun(datetime(2026, 4, 1), 30)
    retention.run_retention(wh, run, stop_after_copy=True)
    with pytest.raises(retention.RetentionError):
        retention.verify_or_raise(wh, run)
    report = retention.run_retention(wh, run).first()
    assert report["archived"] == 0 and report["purged"] == 3
    archive = wh.read_physical("raw_product_view_archive")
    assert archive.count() == archive.select("id").distinct().count() == 3


def test_purge_refuses_unarchived_rows(spark):
    wh = retention_wh(spark)
    run = retention.RetentionRun(datetime(2026, 4, 1), 30)
    with pytest.raises(retention.RetentionError, match="not archived"):
        retention.purge(wh, run)
    assert wh.read_physical("raw_product_view").count() == 6


def test_archive_create_keeps_existing(spark):
    wh = raw_warehouse(spark, [(1, "a", datetime(2026, 1, 1))])
    first = [tuple(r) for r in retention.create_archive(wh).collect()]
    assert first == [(1, "id", "bigint"), (2, "raw_data", "string"), (3, "transferred_at", "timestamp_ntz"),
                     (4, "archived_at", "timestamp_ntz")]
    assert [tuple(r) for r in retention.create_archive(wh).collect()] == first
    assert wh.read_physical("raw_product_view_archive").count() == 0


def test_archive_copy_stamps_and_skips_archived(spark):
    wh = retention_wh(spark)
    run = retention.RetentionRun(datetime(2026, 4, 1), 30)
    copied = retention.copy_to_archive(wh, run)
    assert sorted(r["id"] for r in copied.collect()) == [1, 2]
    assert copied.filter(F.col("archived_at") != ntz(run.as_of)).count() == 0
    assert retention.copy_to_archive(wh, run).count() == 0


def test_purge_stopped_before_its_mark_loses_nothing(spark, monkeypatch):
    wh = retention_wh(spark)
    run = retention.RetentionRun(datetime(2026, 4, 1), 30)
    with monkeypatch.context() as m:
        m.setattr(wh, "delete_before", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            retention.run_retention(wh, run)
    assert wh.read_physical("raw_product_view").count() == 6
    assert tuple(retention.run_retention(wh, run).first()) == (0, 3, 0, 3, 3)


def test_rows_landed_after_a_purge_are_kept_whatever_their_time(spark):
    wh = retention_wh(spark)
    run = retention.RetentionRun(datetime(2026, 4, 1), 30)
    retention.run_retention(wh, run)
    schema = "id bigint, raw_data string, transferred_at timestamp_ntz, topic string"
    late = spark.createDataFrame([(20, "late", datetime(2026, 1, 1), "t")], schema)
    late.write.parquet(wh.new_part("raw_product_view", "landing"))
    raw = wh.read_physical("raw_product_view")
    assert {r["id"]: r["topic"] for r in raw.collect()} == {3: None, 4: None, 5: None, 20: "t"}
    assert tuple(retention.run_retention(wh, run).first()) == (1, 1, 0, 3, 4)


def test_purge_leaves_data_files_alone(spark):
    wh = retention_wh(spark)
    run = retention.RetentionRun(datetime(2026, 4, 1), 30)
    recent = spark.createDataFrame(
        [(10, "new", datetime(2026, 3, 30))], "id bigint, raw_data string, transferred_at timestamp_ntz"
    )
    kept_part = wh.new_part("raw_product_view", "landing")
    recent.write.parquet(kept_part)
    before = sorted(spark.read.parquet(kept_part).inputFiles())
    retention.run_retention(wh, run)
    assert sorted(spark.read.parquet(kept_part).inputFiles()) == before
    assert sorted(r["id"] for r in wh.read_physical("raw_product_view").collect()) == [3, 4, 5, 10]


def test_rows_committed_during_the_check_stay(spark, monkeypatch):
    wh = retention_wh(spark)
    run = retention.RetentionRun(datetime(2026, 4, 1), 30)
    retention.copy_to_archive(wh, run)
    schema = "id bigint, raw_data string, transferred_at timestamp_ntz"
    slow = wh.new_part("raw_product_view", "landing")
    spark.createDataFrame([(30, "late", datetime(2026, 1, 5))], schema).write.parquet(slow)
    done = os.path.join(slow.removeprefix("file:"), "_SUCCESS")
    os.remove(done)  # made up: the append has written its files, but is not committed yet
    assert retention.purge(wh, run) == 3
    open(done, "w").close()
    assert sorted(r["id"] for r in wh.read_physical("raw_product_view").collect()) == [3, 4, 5, 30]
    with pytest.raises(retention.RetentionError, match="not archived"):
        retention.purge(wh, run)


def test_purged_rows_stay_deleted_in_a_copy_of_the_warehouse(spark):
    wh = retention_wh(spark)
    retention.run_retention(wh, retention.RetentionRun(datetime(2026, 4, 1), 30))
    copy = scratch_path(spark, "test-copy")
    shutil.copytree(wh.root.removeprefix("file:"), copy.removeprefix("file:"), copy_function=shutil.copyfile)
    rows = Warehouse(spark, copy, wh.schemas).read_physical("raw_product_view")
    assert sorted(r["id"] for r in rows.collect()) == [3, 4, 5]


def test_wholly_purged_appends_are_not_read_again(spark):
    wh = raw_warehouse(spark, [(1, "a", datetime(2026, 3, 20))], archive_rows=[])
    schema = "id bigint, raw_data string, transferred_at timestamp_ntz"
    for day in (1, 2, 3):
        row = (10 + day, "old", datetime(2026, 1, day))
        spark.createDataFrame([row], schema).write.parquet(wh.new_part("raw_product_view", "landing"))
    run = retention.RetentionRun(datetime(2026, 4, 1), 30)
    assert tuple(retention.run_retention(wh, run).first())[:2] == (3, 3)
    assert all("/seed/" in f for f in wh.read_physical("raw_product_view").inputFiles())
    later = retention.RetentionRun(datetime(2026, 5, 1), 30)
    assert tuple(retention.run_retention(wh, later).first()) == (1, 1, 0, 0, 4)
    assert wh.read_physical("raw_product_view").columns == ["id", "raw_data", "transferred_at"]
