"""The batch landing job: copy new valid messages of the topic into the raw table.

A run fixes the offsets it will read before it lands anything (see
``sources.offsets``), and records them after the append; the next run starts
there. If a run stops between the two steps, the next one looks at the same
messages again and skips those already landed.

Runs of limited size that are due together are done in one pass over the messages.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.landing import ID_SCHEMA, POSITION, landing_rows
from starloom.operators.retention import ARCHIVE, RAW
from starloom.schemas import RAW_SCHEMA
from starloom.session import ntz
from starloom.sources.offsets import beyond, fixed_ranges, within
from starloom.sources.tables import Warehouse

# Offsets numbered together when runs of limited size are done in one pass.
BLOCK = 10_000
PROGRESS = "raw_landing_progress"
PROGRESS_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType())]
)


def not_seen(wh: Warehouse) -> Column:
    """Messages that no earlier run has looked at; one bound per topic partition reaches the driver and the scan."""
    if not wh.exists(PROGRESS):
        return F.lit(True)
    newest = wh.read(PROGRESS, PROGRESS_SCHEMA).groupBy("topic", "partition").agg(F.max("next_offset").alias("next"))
    return beyond({(r["topic"], r["partition"]): r["next"] for r in newest.collect()})


def land_rows(wh: Warehouse, messages: DataFrame, transferred_at: Column, max_messages: int | None = None) -> DataFrame:
    """Append the landable ``messages`` that are neither in the raw table nor in the archive; return exactly those rows."""
    archive = wh.read(ARCHIVE, ID_SCHEMA) if wh.exists(ARCHIVE) else None
    stored = wh.bytes(RAW) + wh.bytes(ARCHIVE)
    rows = landing_rows(
        messages, wh.read(RAW, RAW_SCHEMA), transferred_at, max_messages, archive=archive, stored_bytes=stored
    )
    return wh.append(RAW, rows, label="landing", schema=RAW_SCHEMA)


def land_messages(wh: Warehouse, messages: DataFrame, transferred_at: datetime, max_messages: int | None = None) -> DataFrame:
    """Append the landable messages that are new, at most ``max_messages``; return exactly those rows.

    ``messages`` may be a topic that grows during the run.
    """
    ranges = fixed_ranges(messages.filter(not_seen(wh)))
    landed = land_rows(wh, messages.filter(within(ranges)), ntz(transferred_at), max_messages)

    seen = {(r.topic, r.partition): r.end for r in ranges}
    if max_messages is not None and landed.count() >= max_messages:
        last = landed.agg(F.max(F.struct(*POSITION)).alias("last")).first()["last"]
        seen = {at: end for at, end in seen.items() if at < (last["topic"], last["partition"])}
        seen[last["topic"], last["partition"]] = last["offset"] + 1
    progress = wh.spark.createDataFrame([(*at, end) for at, end in seen.items()], PROGRESS_SCHEMA)
    wh.append(PROGRESS, progress, label="progress", schema=PROGRESS_SCHEMA)
    return landed


def _places(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``place`` (0, 1, ...) in the order of ``POSITION``.

    Blocks of offsets are counted first, then each is numbered on its own. Only
    the table of blocks, one short row each, is ordered as a whole.
    """
    block = ["topic", "partition", "block"]
    rows = rows.withColumn("block", F.floor(F.col("offset") / BLOCK))
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*block).agg(F.count("*").alias("n"))
    starts = counts.select(*block, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within_block = F.row_number().over(Window.partitionBy(*block).orderBy("offset"))
    numbered = rows.withColumn("nth", within_block).join(F.broadcast(starts), block)
    return numbered.withColumn("place", F.col("start") + F.col("nth") - 1).drop("start", "nth", "block")


def land_runs(wh: Warehouse, messages: DataFrame, first_at: datetime, every: timedelta, max_messages: int) -> DataFrame:
    """Do as many runs as it takes to land every new landable message, each of exactly ``max_messages`` but the last.

    The rows are those that ``land_messages`` would land if called again and again
    with times ``every`` apart, the first at ``first_at``. All are committed in one
    append; a pass that stops before that has landed nothing, and is repeated whole.
    """
    ranges = fixed_ranges(messages.filter(not_seen(wh)))
    archive = wh.read(ARCHIVE, ID_SCHEMA) if wh.exists(ARCHIVE) else None
    stored = wh.bytes(RAW) + wh.bytes(ARCHIVE)
    due = messages.filter(within(ranges))
    rows = _places(landing_rows(due, wh.read(RAW, RAW_SCHEMA), ntz(first_at), archive=archive, stored_bytes=stored))
    later = F.make_dt_interval(secs=(F.floor(F.col("place") / max_messages) * every.total_seconds()).cast("decimal(18,6)"))
    landed = wh.append(RAW, rows.withColumn("transferred_at", F.col("transferred_at") + later), label="landing", schema=RAW_SCHEMA)
    progress = wh.spark.createDataFrame([(r.topic, r.partition, r.end) for r in ranges], PROGRESS_SCHEMA)
    wh.append(PROGRESS, progress, label="progress", schema=PROGRESS_SCHEMA)
    return landed
