"""Land a growing topic in hourly runs, and log what each run read.

The run of an hour reads every partition up to its first message from that hour
or later, which is also where Kafka's search by time
ends (see ``sources.topic.kafka_batch``). Its ranges are stored before anything lands. A run that stops is repeated with the same ranges,
so it lands nothing twice, skips nothing and counts what it had landed before.

Runs that are due together, after a pause or for a topic's whole past, are done
in one pass over the messages.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.joins import DEFAULT_POLICY, JoinPolicy
from starloom.operators.retention import RAW
from starloom.plans.raw_landing import land_rows
from starloom.schemas import RAW_SCHEMA
from starloom.session import ntz
from starloom.sources.offsets import OffsetRange, beyond, within
from starloom.sources.tables import Warehouse

RANGES = "hourly_landing_ranges"
RUNS = "hourly_landing_runs"
RANGES_SCHEMA = "topic string, partition int, run_at timestamp_ntz, start bigint, end bigint"
RUNS_SCHEMA = (
    "topic string, partition int, run_at timestamp_ntz, first_offset bigint, last_offset bigint, messages bigint, landed bigint"
)
_RUN = ["topic", "partition", "run_at"]


def due_ranges(messages: DataFrame, until: datetime | None = None, last_run: datetime | None = None) -> DataFrame:
    """The range that each hourly run reads of each partition of ``messages``: columns of ``RANGES_SCHEMA``.

    A run reads up to the first message of its hour or a later one. So only the
    first offset of every hour matters: one small row for each partition and hour. Runs
    follow ``last_run`` and go on to ``until``, or until every message is read.
    """
    hours = messages.groupBy("topic", "partition", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour")).agg(
        F.min("offset").alias("first"), (F.max("offset") + 1).alias("last")
    )
    later = Window.partitionBy("topic", "partition").orderBy(F.desc("hour"))
    # Where the run at the beginning of this hour ends, and where the run after this hour does.
    ends = hours.select(
        "topic", "partition", "hour", F.min("first").over(later).alias("start"),
        F.max("last").over(Window.partitionBy("topic", "partition")).alias("all"),
    )
    ends = ends.withColumn("end", F.coalesce(F.lag("start").over(later), F.col("all"))).where("start < end")
    one = F.expr("interval 1 hour")
    run_at = F.col("hour") + one
    if last_run is not None:
        run_at = F.greatest(run_at, ntz(last_run) + one)
    ranges = ends.groupBy("topic", "partition", run_at.alias("run_at")).agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return ranges if until is None else ranges.where(F.col("run_at") <= ntz(until))


def with_run(messages: DataFrame, ranges: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """``messages`` that stand in one of ``ranges``, with its ``run_at``.

    Offsets are cut into blocks about as long as a range, so that a message
    meets the few ranges of its block only.
    """
    n, total = ranges.agg(F.count("*"), F.sum(F.col("end") - F.col("start"))).first()
    length = max(1, (total or 0) // max(1, n))
    block = F.floor(F.col("offset") / length)
    blocks = F.sequence(F.floor(F.col("start") / length), F.floor((F.col("end") - 1) / length))
    ranges = ranges.withColumn("block", F.explode(blocks))
    if 2 * n <= policy.max_broadcast_rows:
        ranges = F.broadcast(ranges)
    found = messages.withColumn("block", block).join(ranges, ["topic", "partition", "block"])
    return found.where((F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end"))).drop("block", "start", "end")


def _finish(wh: Warehouse, messages: DataFrame) -> DataFrame:
    """Land what the stored ranges without a log entry hold, and log it; return the new entries."""
    ranges = wh.read(RANGES)
    if wh.exists(RUNS):
        ranges = ranges.join(wh.read(RUNS).select(*_RUN), _RUN, "left_anti")
    whole = ranges.groupBy("topic", "partition").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    bounds = [OffsetRange(**r.asDict()) for r in whole.collect()]
    read = with_run(messages.filter(within(bounds)), ranges)
    land_rows(wh, read, F.col("run_at"))

    counts = read.groupBy(*_RUN).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("messages")
    )
    # Counted in the table, which also holds what a broken-off run had landed.
    landed = wh.read(RAW, RAW_SCHEMA).filter(within(bounds)).withColumnRenamed("transferred_at", "run_at")
    landed = landed.groupBy(*_RUN).agg(F.count("*").alias("landed"))
    log = counts.join(landed, _RUN, "left").na.fill(0, ["landed"])
    return wh.append(RUNS, log, label="runs")


def land_hours(wh: Warehouse, messages: DataFrame, until: datetime | None = None) -> DataFrame:
    """Do every hourly run that is due by ``until`` (by default all until every message is read).

    Returns one row for each run and partition with a message to read: the columns
    of ``RUNS_SCHEMA``. Landed rows carry the hour of their run. ``messages`` may
    grow meanwhile.
    """
    wh.schemas |= {RANGES: T.StructType.fromDDL(RANGES_SCHEMA), RUNS: T.StructType.fromDDL(RUNS_SCHEMA)}
    ends: dict[tuple[str, int], int] = {}
    last_run = None
    if wh.exists(RANGES):
        known = wh.read(RANGES).groupBy("topic", "partition").agg(F.max("end").alias("end"), F.max("run_at").alias("run_at")).collect()
        ends = {(r["topic"], r["partition"]): r["end"] for r in known}
        last_run = max((r["run_at"] for r in known), default=None)
    wh.append(RANGES, due_ranges(messages.filter(beyond(ends)), until, last_run), label="ranges")
    return _finish(wh, messages)
