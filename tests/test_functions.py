"""Column functions: URL authority, country, event time, keys, agent labels."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions import keys, timeparts, urls, useragent

URL_CASES = [
    (None, None, None),
    ("", None, None),
    ("https://www.shop.co.uk/x", "shop.co.uk", "UK"),
    ("https://www.shop.com:8443/", "shop.com:8443", "COM:8443"),
    ("https://WWW.Shop.fr/", "WWW.Shop.fr", "FR"),
    ("https://awww.b.com/", "ab.com", "COM"),
    ("https://www.shop.fr/a b", "shop.fr", "FR"),
    ("//www.shop.fr/x", "shop.fr", "FR"),
    ("shop.de/x", "", None),
    ("http://localhost/", "localhost", None),
    ("http://[bad/", None, None),
    ("android-app://com.mail.app/", "com.mail.app", "APP"),
    ("  https://www.shop.fr/x", "shop.fr", "FR"),
    ("https://u:p@www.shop.fr?q=1", "u:p@shop.fr", "FR"),
    ("http://[::1]:80/", "[::1]:80", None),
    ("shop.de:8080//x", "", None),
    ("https://shop.fr#frag", "shop.fr", "FR"),
]


def test_url_domain_and_country(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URL_CASES], "url string")
    out = df.select("url", urls.url_domain(F.col("url")).alias("d")).select(
        "url", "d", urls.domain_country(F.col("d")).alias("c")
    )
    got = {r["url"]: (r["d"], r["c"]) for r in out.collect()}
    for url, domain, country in URL_CASES:
        assert got[url] == (domain, country), url


TIME_CASES = [
    ("2024-01-05 07:08:09", datetime(2024, 1, 5, 7, 8, 9), 2024010507),
    ("2026-03-15 23:59:59", datetime(2026, 3, 15, 23, 59, 59), 2026031523),
    ("2026-3-15 07:08:09", None, None),
    ("2026-03-15T07:08:09", None, None),
    ("2026-03-15 07:08:09.5", None, None),
    ("2026-02-30 10:00:00", None, None),
    ("2026-03-15 25:61:00", None, None),
    ("2026-03-15 07:08:60", None, None),
    ("not-a-time", None, None),
    ("", None, None),
    (None, None, None),
    (" 2026-03-15 07:08:09", None, None),
    ("2024-02-29 00:00:00", datetime(2024, 2, 29), 2024022900),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_event_timestamp_and_key(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(s,) for s, _, _ in TIME_CASES], "s string")
        ts = timeparts.event_timestamp(F.col("s"))
        out = df.select("s", ts.alias("ts"), timeparts.date_key(ts).alias("k"))
        assert dict(out.dtypes)["ts"] == "timestamp_ntz"
        got = {r["s"]: (r["ts"], r["k"]) for r in out.collect()}
        for s, expected_ts, expected_key in TIME_CASES:
            assert got[s] == (expected_ts, expected_key), s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_parts(spark):
    df = spark.createDataFrame([("2026-12-31 23:05:00",), (None,)], "s string")
    parts = timeparts.calendar_parts(timeparts.event_timestamp(F.col("s")))
    rows = df.select(*[c.alias(n) for n, c in parts.items()]).collect()
    assert tuple(rows[0]) == (2026, 12, 31, 23)
    assert tuple(rows[1]) == (None, None, None, None)


AGENTS = [
    (None, "Unknown", "Unknown", "Unknown"),
    ("", "Other", "Other", "Desktop"),
    (
        "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 "
        "Safari/537.36 Edg/120.0.0.0",
        "Edge",
        "Windows",
        "Desktop",
    ),
    (
        "Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) "
        "Version/17.1 Mobile/15E148 Safari/604.1",
        "Mobile Safari",
        "iOS",
        "Mobile",
    ),
    (
        "Mozilla/5.0 (iPad; CPU OS 17_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.1 "
        "Mobile/15E148 Safari/604.1",
        "Mobile Safari",
        "iOS",
        "Tablet",
    ),
    (
        "Mozilla/5.0 (Linux; Android 13; Pixel 7) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 "
        "Mobile Safari/537.36",
        "Chrome Mobile",
        "Android",
        "Mobile",
    ),
    (
        "Mozilla/5.0 (Linux; Android 12; SM-T517) AppleWebKit/537.36 (KHTML, like Gecko) "
        "SamsungBrowser/22.0 Chrome/127.0.5752.0 Safari/537.36",
        "Samsung Internet",
        "Android",
        "Tablet",
    ),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0", "Firefox", "Linux", "Desktop"),
    (
        "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.1 "
        "Safari/605.1.15",
        "Safari",
        "Mac OS X",
        "Desktop",
    ),
    ("Mozilla/5.0 (compatible; Googlebot/2.1; +http://www.google.com/bot.html)", "Googlebot", "Other", "Desktop"),
    ("Mozilla/5.0 (X11; CrOS x86_64 14541.0.0) AppleWebKit/537.36 Chrome/120.0 Safari/537.36 OPR/99",
     "Opera", "Chrome OS", "Desktop"),
    ("Mozilla/5.0 (Linux; Android 10) AppleWebKit/537.36 Version/4.0", "Android", "Android", "Tablet"),
    ("googlebot", "Other", "Other", "Desktop"),
]


def test_user_agent_labels(spark):
    df = spark.createDataFrame([(a,) for a, *_ in AGENTS], "ua string")
    ua = F.col("ua")
    out = df.select("ua", useragent.browser(ua), useragent.os_family(ua), useragent.device_type(ua)).collect()
    got = {r[0]: tuple(r[1:]) for r in out}
    for agent, *labels in AGENTS:
        assert got[agent] == tuple(labels), agent


def test_hash_keys_are_stable_and_non_negative(spark):
    df = spark.createDataFrame([("a",), ("b",), ("",)], "k string")
    k1 = [r[0] for r in df.select(keys.hash_key("dim_product", F.col("k"))).collect()]
    k2 = [r[0] for r in df.select(keys.hash_key("dim_product", F.col("k"))).collect()]
    other = [r[0] for r in df.select(keys.hash_key("dim_store", F.col("k"))).collect()]
    assert k1 == k2 and len(set(k1)) == 3 and all(k >= 0 for k in k1)
    assert set(k1).isdisjoint(other)


def test_message_id_packs_position(spark):
    df = spark.createDataFrame([(0, 5), (1, 5), (0, 6)], "p int, o long")
    ids = [r[0] for r in df.select(keys.message_id(F.lit("product_view"), F.col("p"), F.col("o"))).collect()]
    assert len(set(ids)) == 3 and min(ids) >= keys.MESSAGE_ID_BASE


def test_position_with_flag_orders_by_position_and_keeps_flag(spark):
    rows = [(1, 0, True), (0, 7, False), (0, 5, True), (2, 1, False)]
    df = spark.createDataFrame(rows, "p int, o long, f boolean")
    packed = keys.position_with_flag(F.col("p"), F.col("o"), F.col("f"))
    got = [r[0] for r in df.select(packed).collect()]
    assert sorted(range(4), key=lambda i: got[i]) == sorted(range(4), key=lambda i: rows[i][:2])
    assert [v % 2 == 1 for v in got] == [f for _, _, f in rows]
