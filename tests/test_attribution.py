"""Checkouts and their arrivals against a plain scan over each device's events."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.plans.attribution import checkout_attribution, from_outside

SCHEMA = (
    "id string, device_id string, time_stamp long, partition int, offset long, "
    "current_url string, referrer_url string, collection string"
)
PAGE = "https://www.shop.fr/p"


def credited(spark, rows):
    return sorted(tuple(r) for r in checkout_attribution(spark.createDataFrame(rows, SCHEMA)).collect())


def test_which_referrers_are_outside(spark):
    cases = [
        ("shop.fr", "search.example", True), ("shop.fr", "SHOP.fr", False), ("shop.fr", "m.shop.fr", False),
        ("m.shop.fr", "shop.fr", False), ("shop.fr", "myshop.fr", True), (None, "shop.fr", True), ("", "x.", True),
        ("shop.fr", "", False), ("shop.fr", None, False),
    ]
    df = spark.createDataFrame(cases, "domain string, referrer string, outside boolean")
    assert df.where(from_outside(F.col("domain"), F.col("referrer")) != F.col("outside")).collect() == []


def test_a_checkout_may_be_its_own_arrival_and_later_ones_never_count(spark):
    rows = [
        ("a", "d", 100, 0, 1, PAGE, "https://one.example/", "checkout_view"),
        ("b", "d", 100, 0, 0, PAGE, None, "checkout_view"),
        ("c", "d", 9_000_000, 0, 2, PAGE, PAGE, "checkout_view"),
        ("x", None, 1, 0, 3, PAGE, None, "checkout_view"),
    ]
    assert credited(spark, rows) == [
        ("a", "d", 100_000, "one.example", 100_000), ("b", "d", 100_000, None, None),
        ("c", "d", 9_000_000_000, "one.example", 100_000),
    ]


def test_credits_equal_a_plain_scan(spark):
    rng = random.Random(3)
    rows = []
    for i in range(2000):
        site = rng.choice([None, PAGE, PAGE, "https://a.example/", "https://b.example/"])
        device = rng.choice(["busy", "busy", *map(str, range(40))])
        kind = rng.choice(["checkout_view", "cart_add", None])
        rows.append((f"v{i}", device, rng.randrange(300) * 600, rng.randrange(3), i, PAGE, site, kind))
    expected, last = [], {}
    for view, device, seconds, _, _, _, site, kind in sorted(rows, key=lambda r: r[1:5]):
        if site not in (None, PAGE):
            last[device] = (site[8:-1], seconds * 1000)
        if kind == "checkout_view":
            expected.append((view, device, seconds * 1000, *last.get(device, (None, None))))
    assert credited(spark, rows) == sorted(expected)
