"""Versions of addresses against a plain scan over each address's views."""

from __future__ import annotations

import random

from starloom.plans.locations import located, location_history

SCHEMA = "ip_address string, time_stamp long, view_id string, current_url string"


def scanned(rows):
    versions = []
    timed = [r for r in rows if r[0] is not None and r[1] is not None and r[1] >= 0]
    for ip, seconds, view, url in sorted(timed, key=lambda r: (*r[:3], r[3] is not None, r[3] or "")):
        domain = url.split("/")[2] if url else None
        last = versions[-1] if versions and versions[-1][0] == ip else None
        if domain and (last is None or last[2] != domain):
            if last:
                last[5] = seconds * 1000
            last = [ip, last[1] + 1 if last else 1, domain, domain.split(".")[-1].upper(), seconds * 1000, None, set()]
            versions.append(last)
        if last:
            last[6].add(view)
    return sorted((*v[:6], len(v[6])) for v in versions)


def sample_views():
    rng = random.Random(8)
    urls = ["https://shop.fr/", "https://shop.de/", "https://shop.fr/b", None, "", "https:///x"]
    return [
        (rng.choice(["busy", "busy", *map(str, range(30)), None]), rng.choice([None, -5, *[rng.randrange(400) * 600] * 20]),
         f"v{rng.randrange(2000)}", rng.choice(urls))
        for _ in range(3000)
    ]


def test_versions_equal_a_plain_scan(spark):
    rows = sample_views()
    assert sorted(tuple(r) for r in location_history(spark.createDataFrame(rows, SCHEMA)).collect()) == scanned(rows)
    assert location_history(spark.createDataFrame([], SCHEMA)).collect() == []


def test_lookup_finds_the_version_valid_at_a_time(spark):
    versions = location_history(spark.createDataFrame(sample_views(), SCHEMA))
    stored = [tuple(r) for r in versions.collect()]
    asked = [(ip, ms) for ip in ("busy", "1", "2", "unknown", None) for ms in range(0, 260_000_000, 5_900_000)]
    asked += [(v[0], v[4]) for v in stored[:50]]
    rows = located(spark.createDataFrame(asked, "ip_address string, ms long"), versions).collect()
    expected = []
    for ip, ms in asked:
        valid = [v for v in stored if v[0] == ip and v[4] <= ms]
        last = max(valid, key=lambda v: v[1], default=(None,) * 4)
        expected.append((ip, ms, last[2], last[3]))
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected))
