"""Event time, hour key and calendar parts, free of any session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly 'yyyy-MM-dd HH:mm:ss' with ASCII digits and zero padding.
LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def event_timestamp(local_time: Column) -> Column:
    """Read store wall-clock text as TIMESTAMP_NTZ; NULL unless well formed.

    The text must have exactly the form yyyy-MM-dd HH:mm:ss and name a real
    date and time. Fields are assembled with ``try_make_timestamp_ntz`` so no
    zone conversion happens.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(local_time, start, length).cast("int")

    sec = part(18, 2)
    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec)
    return F.when(local_time.rlike(LOCAL_TIME_PATTERN) & (sec < 60), made)


def date_key(ts: Column) -> Column:
    """Hour-grain key yyyyMMddHH as an int; NULL for NULL or beyond int range."""
    wide = (
        F.year(ts).cast("long") * 1000000
        + F.month(ts).cast("long") * 10000
        + F.dayofmonth(ts).cast("long") * 100
        + F.hour(ts).cast("long")
    )
    return wide.try_cast("int")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day and hour of a zoneless timestamp."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
    }
