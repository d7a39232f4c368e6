"""Declarative data-quality checks over the fact and quarantine tables.

A check is ``(name, metric, expected, operator)``; a metric is one of the
twelve built-in ones or the first value of a SQL query. Metrics of recent rows
are computed together behind a time filter that reaches the scan; those of the
whole history read only the two columns they need. Every check is reported,
even after a failure; raising is a separate step.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import ntz

DEFAULT_AS_OF = datetime(2026, 3, 1)
RECENT_HOURS = 2
OPERATORS = ("gt", "gte", "lt", "lte", "eq")


def passes(actual: Column, expected: Column, operator: Column) -> Column:
    """Verdict of a metric against its expected value.

    ``gt`` (also when the operator is NULL), ``gte``, ``lt``, ``lte``, ``eq``;
    a NULL expected passes, an unknown operator fails, a NULL actual fails.
    """
    op = F.coalesce(operator, F.lit("gt"))
    verdict = (
        F.when(op == "gt", actual > expected)
        .when(op == "gte", actual >= expected)
        .when(op == "lt", actual < expected)
        .when(op == "lte", actual <= expected)
        .when(op == "eq", actual == expected)
        .otherwise(F.lit(False))
    )
    return F.when(expected.isNull(), F.lit(True)).otherwise(F.coalesce(verdict, F.lit(False)))


@dataclass(frozen=True)
class Check:
    name: str
    source: str  # "history" or "recent" facts, "quarantine", or "sql"
    expected: float | None
    operator: str
    sql: str | None = None


@dataclass(frozen=True)
class CheckWindows:
    """What counts as recently ingested, and which event times are plausible."""

    recent_hours: int = RECENT_HOURS
    days_ahead: int = 1
    days_back: int = 90


# The twelve configured checks, in execution order.
CHECKS: list[Check] = [
    Check("fact_table_not_empty", "history", 0, "gt"),
    Check("no_null_view_id", "recent", 0, "eq"),
    Check("no_null_event_ts", "recent", 0, "eq"),
    Check("no_invalid_event_timestamps", "history", 0, "eq"),
    Check("no_duplicate_view_ids", "recent", 0, "eq"),
    Check("product_key_coverage_above_40pct", "history", 40, "gte"),
    Check("recent_streaming_ingest_exists", "recent", 0, "gt"),
    Check("no_null_store_key", "recent", 0, "eq"),
    Check("no_null_device_key", "recent", 0, "eq"),
    Check("no_null_date_key", "recent", 0, "eq"),
    Check("no_null_ip_address", "recent", 0, "eq"),
    Check("bad_json_rate_below_threshold", "quarantine", 100, "lt"),
]
CHECK_NAMES = [c.name for c in CHECKS]


def sql_check(name: str, sql: str, expected: float | None = None, operator: str = "gt") -> Check:
    """A check on the first value that ``sql`` returns."""
    return Check(name, "sql", expected, operator, sql)


def _metrics(as_of: datetime, windows: CheckWindows) -> dict[str, dict[str, Column]]:
    """Aggregate expressions of the built-in checks, by the rows they are computed over."""
    too_new = F.col("event_ts") > ntz(as_of + timedelta(days=windows.days_ahead))
    too_old = F.col("event_ts") < ntz(as_of - timedelta(days=windows.days_back))
    rows = F.count(F.lit(1))
    coverage = F.round(F.try_divide(F.count("product_key").cast("decimal(20,0)") * 100, rows), 2)
    missing = {f"no_null_{c}": rows - F.count(c) for c in ("view_id", "event_ts", "store_key", "device_key", "date_key", "ip_address")}
    return {
        "history": {
            "fact_table_not_empty": rows,
            "no_invalid_event_timestamps": F.count_if(too_new | too_old),
            "product_key_coverage_above_40pct": coverage,
        },
        "recent": {
            **missing,
            "no_duplicate_view_ids": rows - F.count_distinct("view_id"),
            "recent_streaming_ingest_exists": rows,
        },
        "quarantine": {"bad_json_rate_below_threshold": rows},
    }


def _unpivot(metrics: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', cast(`{n}` as double)" for n in names)
    return metrics.selectExpr(f"stack({len(names)}, {pairs}) as (check, actual)")


def _sql_metric(spark: SparkSession, check: Check) -> DataFrame:
    """First value of the first row of the check's query; 0 when it has no row."""
    row = spark.sql(check.sql).first()
    value = 0.0 if row is None else None if row[0] is None else float(row[0])
    return spark.createDataFrame([(check.name, value)], "check string, actual double")


def metric_rows(
    fact: DataFrame, bad: DataFrame, as_of: datetime, checks: list[Check] = CHECKS, windows: CheckWindows = CheckWindows()
) -> DataFrame:
    """(check, actual) for each check: one aggregation for each kind of rows."""
    recent = F.col("ingested_at") > ntz(as_of - timedelta(hours=windows.recent_hours))
    rows = {"history": fact, "recent": fact.filter(recent), "quarantine": bad.filter(recent)}
    parts = [_sql_metric(fact.sparkSession, c) for c in checks if c.sql is not None]
    for source, metrics in _metrics(as_of, windows).items():
        names = [c.name for c in checks if c.source == source]
        if names:
            parts.append(_unpivot(rows[source].agg(*[metrics[n].alias(n) for n in names]), names))
    return reduce(DataFrame.unionByName, parts)


def check_frame(spark: SparkSession, checks: list[Check] = CHECKS) -> DataFrame:
    """The check specifications as a small DataFrame (position from 1)."""
    rows = [(i + 1, c.name, None if c.expected is None else float(c.expected), c.operator) for i, c in enumerate(checks)]
    return spark.createDataFrame(rows, "position int, check string, expected double, operator string")


def quality_report(
    spark: SparkSession,
    fact: DataFrame,
    bad: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    checks: list[Check] = CHECKS,
    windows: CheckWindows = CheckWindows(),
) -> DataFrame:
    """position, check, actual, expected, operator, passed; one row per check.

    Add your own checks as ``sql_check(name, sql, expected, operator)``; their
    queries see the session's tables and views. Names must differ.
    """
    metrics = metric_rows(fact, bad, as_of, checks, windows)
    spec = check_frame(spark, checks)
    report = spec.join(F.broadcast(metrics), "check", "left")
    return report.select(
        "position",
        "check",
        "actual",
        "expected",
        "operator",
        passes(F.col("actual"), F.col("expected"), F.col("operator")).alias("passed"),
    ).orderBy("position")


def single_check(spark: SparkSession, fact: DataFrame, bad: DataFrame, name: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One check as (check, actual, expected, operator, passed)."""
    chosen = [c for c in CHECKS if c.name == name]
    return quality_report(spark, fact, bad, as_of, chosen).select("check", "actual", "expected", "operator", "passed")


class QualityCheckFailed(AssertionError):
    pass


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Raise at the first failed check (by position); return the report otherwise."""
    failed = report.filter(~F.col("passed")).orderBy("position").limit(1).collect()
    if failed:
        row = failed[0]
        raise QualityCheckFailed(f"check {row['check']} failed: actual={row['actual']} expected={row['expected']}")
    return report


# Fixed comparator cases: (name, actual, expected, operator).
COMPARATOR_CASES = [
    ("case1", 5.0, 0.0, "gt"),
    ("case2", 0.0, 0.0, "gt"),
    ("case3", -1.0, 0.0, "gt"),
    ("case4", 0.0, 0.0, "eq"),
    ("case5", 1.0, 0.0, "eq"),
    ("case6", 100.0, None, "gt"),
]


def quality_compare(spark: SparkSession, fact: DataFrame, bad: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The twelve checks plus the fixed comparator cases, each with its verdict."""
    report = quality_report(spark, fact, bad, as_of).select("check", "actual", "expected", "operator")
    cases = spark.createDataFrame(COMPARATOR_CASES, "check string, actual double, expected double, operator string")
    both = report.unionByName(cases)
    return both.select("*", passes(F.col("actual"), F.col("expected"), F.col("operator")).alias("passed"))
