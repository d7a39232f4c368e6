"""Browser, operating-system and device-type labels from a user-agent string.

Each label is an ordered list of case-sensitive substring rules evaluated as
one JVM ``CASE WHEN`` expression, so labelling stays inside whole-stage
codegen. The first matching rule wins; a NULL agent is ``Unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browser families: (substrings that must all occur, label), tested in order.
BROWSER_RULES: list[tuple[tuple[str, ...], str]] = [
    (("Googlebot",), "Googlebot"),
    (("Edg/",), "Edge"),
    (("OPR/",), "Opera"),
    (("SamsungBrowser/",), "Samsung Internet"),
    (("Firefox/",), "Firefox"),
    (("Chrome/", "Mobile"), "Chrome Mobile"),
    (("Chrome/",), "Chrome"),
    (("Android",), "Android"),
    (("Safari/", "iPhone"), "Mobile Safari"),
    (("Safari/", "iPad"), "Mobile Safari"),
    (("Safari/", "Version/"), "Safari"),
]
BROWSER_OTHER = "Other"

# Operating-system families: (substrings of which any may occur, label), in order.
OS_RULES: list[tuple[tuple[str, ...], str]] = [
    (("Windows NT",), "Windows"),
    (("iPhone", "iPad"), "iOS"),
    (("Mac OS X",), "Mac OS X"),
    (("Android",), "Android"),
    (("CrOS",), "Chrome OS"),
    (("Linux",), "Linux"),
]
OS_OTHER = "Other"

# Device types: (substrings that must all occur, label), Mobile before Tablet.
DEVICE_RULES: list[tuple[tuple[str, ...], str]] = [
    (("iPhone",), "Mobile"),
    (("Android", "Mobile"), "Mobile"),
    (("iPad",), "Tablet"),
    (("Android",), "Tablet"),
    (("Tablet",), "Tablet"),
]
DEVICE_OTHER = "Desktop"

UNKNOWN = "Unknown"


def _all_of(ua: Column, parts: tuple[str, ...]) -> Column:
    cond = ua.contains(parts[0])
    for p in parts[1:]:
        cond = cond & ua.contains(p)
    return cond


def _any_of(ua: Column, parts: tuple[str, ...]) -> Column:
    cond = ua.contains(parts[0])
    for p in parts[1:]:
        cond = cond | ua.contains(p)
    return cond


def _label(ua: Column, rules, other: str, combine) -> Column:
    expr = F.when(ua.isNull(), F.lit(UNKNOWN))
    for parts, label in rules:
        expr = expr.when(combine(ua, parts), F.lit(label))
    return expr.otherwise(F.lit(other))


def browser(ua: Column) -> Column:
    """Browser family of a user agent; never NULL."""
    return _label(ua, BROWSER_RULES, BROWSER_OTHER, _all_of)


def os_family(ua: Column) -> Column:
    """Operating-system family of a user agent; never NULL."""
    return _label(ua, OS_RULES, OS_OTHER, _any_of)


def device_type(ua: Column) -> Column:
    """Mobile, Tablet, Desktop, or Unknown for a NULL agent; no bot class."""
    return _label(ua, DEVICE_RULES, DEVICE_OTHER, _all_of)
