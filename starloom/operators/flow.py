"""Flow monitors: throughput, ingest lag, rate and bad records.

Counts cover a trailing window of ``ingested_at``, which is a filter of the
scan, so row groups outside it are skipped. Only the ingest lag looks at the
newest row of the whole table, and reads that one column.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starloom.session import ntz

DEFAULT_AS_OF = datetime(2026, 3, 1)
NO_DATA_LAG = 999999.0
MICROS_PER_MINUTE = 60_000_000


@dataclass(frozen=True)
class FlowThresholds:
    window_minutes: int = 10
    min_recent_rows: int = 1
    max_ingest_lag_minutes: float = 15
    max_bad_records: int = 100


def recent_since(as_of: datetime, minutes: int) -> Column:
    """Strictly after ``as_of`` minus ``minutes``."""
    return F.col("ingested_at") > ntz(as_of - timedelta(minutes=minutes))


def lag_minutes(latest: Column, as_of: datetime | Column) -> Column:
    """Fractional minutes from ``latest`` to ``as_of``; 999999 when ``latest`` is NULL."""
    asof = as_of if isinstance(as_of, Column) else ntz(as_of)
    micros = F.timestamp_diff("MICROSECOND", latest, asof)
    return F.coalesce(micros.cast("double") / F.lit(float(MICROS_PER_MINUTE)), F.lit(NO_DATA_LAG))


def recent_count(table: DataFrame, as_of: datetime, window_minutes: int, name: str) -> DataFrame:
    """Rows of ``table`` ingested in the window, as column ``name``."""
    return table.filter(recent_since(as_of, window_minutes)).agg(F.count(F.lit(1)).alias(name))


def newest_lag(table: DataFrame, as_of: datetime) -> DataFrame:
    return table.agg(lag_minutes(F.max("ingested_at"), as_of).alias("ingest_lag_minutes"))


def one_row(*parts: DataFrame) -> DataFrame:
    """The columns of several one-row tables side by side."""
    kinds = {f.name: f.dataType for part in parts for f in part.schema}
    padded = [
        part.select(*[(part[c] if c in part.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()])
        for part in parts
    ]
    return reduce(DataFrame.unionByName, padded).agg(*[F.max(c).alias(c) for c in kinds])


def flow_throughput(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF, t: FlowThresholds = FlowThresholds()) -> DataFrame:
    f = recent_count(fact, as_of, t.window_minutes, "recent_rows")
    return f.select("recent_rows", (F.col("recent_rows") >= t.min_recent_rows).alias("passed"))


def flow_ingest_lag(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF, t: FlowThresholds = FlowThresholds()) -> DataFrame:
    f = newest_lag(fact, as_of)
    return f.select("ingest_lag_minutes", (F.col("ingest_lag_minutes") <= t.max_ingest_lag_minutes).alias("passed"))


def flow_rate(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF, t: FlowThresholds = FlowThresholds()) -> DataFrame:
    f = recent_count(fact, as_of, t.window_minutes, "recent_rows")
    return f.select((F.col("recent_rows") / F.lit(float(t.window_minutes))).alias("processing_rate_rows_per_minute"))


def flow_bad_records(bad: DataFrame, as_of: datetime = DEFAULT_AS_OF, t: FlowThresholds = FlowThresholds()) -> DataFrame:
    b = recent_count(bad, as_of, t.window_minutes, "bad_records")
    return b.select("bad_records", (F.col("bad_records") <= t.max_bad_records).alias("passed"))


def verdicts(t: FlowThresholds) -> list[Column]:
    """The eight report columns from recent_rows, ingest_lag_minutes, bad_records."""
    throughput = F.col("recent_rows") >= t.min_recent_rows
    lag = F.col("ingest_lag_minutes") <= t.max_ingest_lag_minutes
    bad = F.col("bad_records") <= t.max_bad_records
    return [
        F.col("recent_rows"),
        F.col("ingest_lag_minutes"),
        (F.col("recent_rows") / F.lit(float(t.window_minutes))).alias("processing_rate_rows_per_minute"),
        F.col("bad_records"),
        throughput.alias("throughput_passed"),
        lag.alias("lag_passed"),
        bad.alias("bad_records_passed"),
        (throughput & lag & bad).alias("passed"),
    ]


def flow_report(
    fact: DataFrame, bad: DataFrame, as_of: datetime = DEFAULT_AS_OF, t: FlowThresholds = FlowThresholds()
) -> DataFrame:
    """All four metrics with a verdict each; one row."""
    return one_row(
        recent_count(fact, as_of, t.window_minutes, "recent_rows"),
        newest_lag(fact, as_of),
        recent_count(bad, as_of, t.window_minutes, "bad_records"),
    ).select(*verdicts(t))


class FlowCheckFailed(AssertionError):
    pass


def raise_on_failure(report: DataFrame, t: FlowThresholds = FlowThresholds()) -> DataFrame:
    """Raise at the first failed metric of a one-row flow report; return the report otherwise."""
    row = report.first()
    limits = {
        "throughput": ("recent_rows", "at least", t.min_recent_rows),
        "lag": ("ingest_lag_minutes", "at most", t.max_ingest_lag_minutes),
        "bad_records": ("bad_records", "at most", t.max_bad_records),
    }
    for metric, (column, bound, limit) in limits.items():
        if not row[f"{metric}_passed"]:
            raise FlowCheckFailed(f"{metric} failed: {column} is {row[column]}, expected {bound} {limit}")
    return report


def output_freshness(
    tables: dict[str, DataFrame],
    as_of: datetime = DEFAULT_AS_OF,
    window_minutes: int = 30,
    min_recent_rows: int = 1,
    max_ingest_lag_minutes: float = 30,
) -> DataFrame:
    """Per output table: recent rows, ingest lag and a combined verdict."""
    frames = []
    for name, df in tables.items():
        f = one_row(recent_count(df, as_of, window_minutes, "recent_rows"), newest_lag(df, as_of))
        f = f.select(F.lit(name).alias("table_name"), "*")
        frames.append(f)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    ok = (F.col("recent_rows") >= min_recent_rows) & (F.col("ingest_lag_minutes") <= max_ingest_lag_minutes)
    return out.select("table_name", "recent_rows", "ingest_lag_minutes", ok.alias("passed"))


def monitoring_sweep(
    spark: SparkSession,
    fact: DataFrame,
    bad: DataFrame,
    start: datetime = datetime(2026, 2, 27),
    end: datetime = datetime(2026, 3, 1),
    step_minutes: int = 5,
    t: FlowThresholds = FlowThresholds(),
) -> DataFrame:
    """The flow report at every tick from ``start`` to ``end``, as seen then.

    A row counts at tick ``as_of`` when ``as_of - window < ingested_at <=
    as_of``. Each row is assigned to the (at most window/step + 1) ticks it
    falls in, then counted per tick; no row is compared with every tick. The
    newest row at or before each tick comes from a per-tick maximum carried
    forward over the ticks with a running max, seeded by the newest row
    before ``start``.
    """
    step = F.make_dt_interval(mins=F.lit(step_minutes))
    window = F.make_dt_interval(mins=F.lit(t.window_minutes))
    s, e = ntz(start), ntz(end)
    ticks = spark.range(1).select(F.explode(F.sequence(s, e, step)).alias("as_of"))

    step_us = step_minutes * MICROS_PER_MINUTE

    def first_tick_at_or_after(ts: Column) -> Column:
        # Smallest tick >= ts on the grid start + k * step (k may be 0).
        since = F.timestamp_diff("MICROSECOND", s, ts)
        k = F.greatest(F.lit(0), F.ceil(since / F.lit(float(step_us))).cast("long"))
        return F.timestamp_add("MICROSECOND", k * F.lit(step_us), s)

    def per_tick_counts(df: DataFrame, name: str) -> DataFrame:
        rows = df.select("ingested_at").filter(
            (F.col("ingested_at") > s - window) & (F.col("ingested_at") <= e)
        )
        first = first_tick_at_or_after(F.col("ingested_at"))
        last = F.least(e, F.col("ingested_at") + window - F.make_dt_interval(secs=F.lit(0.000001)))
        ticks_of_row = F.when(first <= last, F.sequence(first, last, step))
        spread = rows.select(F.explode(ticks_of_row).alias("as_of"))
        return spread.groupBy("as_of").agg(F.count(F.lit(1)).alias(name))

    recent = per_tick_counts(fact, "recent_rows")
    bad_recent = per_tick_counts(bad, "bad_records")

    facts_upto = fact.select("ingested_at").filter(F.col("ingested_at") <= e)
    bucket = F.when(F.col("ingested_at") <= s, s).otherwise(first_tick_at_or_after(F.col("ingested_at")))
    newest = facts_upto.groupBy(bucket.alias("as_of")).agg(F.max("ingested_at").alias("newest"))

    per_tick = (
        ticks.join(F.broadcast(recent), "as_of", "left")
        .join(F.broadcast(bad_recent), "as_of", "left")
        .join(F.broadcast(newest), "as_of", "left")
    )
    # A running max over the ticks (a few hundred rows derived from the
    # parameters, not from the data).
    carried = F.max("newest").over(Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0))
    filled = per_tick.select(
        "as_of",
        F.coalesce(F.col("recent_rows"), F.lit(0)).cast("long").alias("recent_rows"),
        lag_minutes(carried, F.col("as_of")).alias("ingest_lag_minutes"),
        F.coalesce(F.col("bad_records"), F.lit(0)).cast("long").alias("bad_records"),
    )
    return filled.select("as_of", *verdicts(t)).orderBy("as_of")


def incidents(report: DataFrame) -> DataFrame:
    """Longest runs of failing ticks in the report of ``monitoring_sweep``.

    The windows run over ticks, whose number follows from the parameters.
    """
    by_time = Window.orderBy("as_of")
    upto = by_time.rowsBetween(Window.unboundedPreceding, 0)
    failing = report.withColumn("run", F.count_if("passed").over(upto)).filter(~F.col("passed"))
    first = (
        F.when(~F.col("throughput_passed"), "throughput").when(~F.col("lag_passed"), "lag").otherwise("bad_records")
    )
    return failing.groupBy("run").agg(
        F.min("as_of").alias("first_tick"),
        F.max("as_of").alias("last_tick"),
        F.count(F.lit(1)).alias("ticks"),
        F.min_by(first, "as_of").alias("first_failure"),
        F.max("ingest_lag_minutes").alias("max_lag_minutes"),
        F.max("bad_records").alias("max_bad_records"),
    ).drop("run")
