"""First message per id and the anti-join against stored facts."""

from __future__ import annotations

from starloom.operators import facts


def test_id_ranges_cover_every_id_and_stay_narrow(spark):
    # made-up ids: time-ordered hex ids plus odd ones sent by broken producers
    ids = [f"69a3{n:020x}" for n in range(300)] + ["119771070", "972085704", "", "ü-id", "69a4000000"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    ranges = facts.id_ranges(df)
    assert all(any(lo <= i <= hi for lo, hi in ranges) for i in ids)
    assert not any(lo <= "69a2ffffffffffffffffffff" <= hi for lo, hi in ranges)
    assert not any(lo <= "5" <= hi for lo, hi in ranges)


def test_unseen_views_equals_brute_force(spark):
    batch = ["a1", "a2", "b7", "119771070", "zz", ""]
    stored = ["a2", "b7", "b8", "119771070", None, "c0"]
    firsts = spark.createDataFrame([(i, 0, n) for n, i in enumerate(batch)], "id string, partition int, offset long")
    history = spark.createDataFrame([(i,) for i in stored], "view_id string")
    got = facts.unseen_views(firsts, history, existing_bytes=0, id_ranges=facts.id_ranges(firsts))
    assert sorted(r["id"] for r in got.collect()) == sorted(set(batch) - set(stored))
    got_wide = facts.unseen_views(firsts, history, existing_bytes=1 << 40, candidate_rows=len(batch))
    assert sorted(r["id"] for r in got_wide.collect()) == sorted(set(batch) - set(stored))


def test_first_per_id_takes_lowest_position(spark):
    cols = facts.EVENT_COLUMNS
    rows = []
    for part, off, ident, url in [(1, 5, "x", "late"), (0, 9, "x", "first"), (0, 10, "x", "later"), (2, 0, None, "n")]:
        row = {c: None for c in cols}
        row.update(id=ident, current_url=url)
        rows.append((part, off, *[row[c] for c in cols]))
    schema = "partition int, offset long, " + ", ".join(
        f"{c} {'bigint' if c == 'time_stamp' else 'int' if c in ('date_key', 'event_hour') else 'timestamp_ntz' if c == 'event_ts' else 'string'}"
        for c in cols
    )
    got = facts.first_per_id(spark.createDataFrame(rows, schema)).collect()
    assert [(r["id"], r["current_url"]) for r in got] == [("x", "first")]
