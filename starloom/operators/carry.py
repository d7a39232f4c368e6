"""Carry the last known value forward in time, also for keys that hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_MS = 60 * 60 * 1000


def carry_last(
    rows: DataFrame, key: str, order: list[str], value: Column, name: str, slot_ms: int = SLOT_MS
) -> DataFrame:
    """``rows`` with a column ``name``: the last non-NULL ``value`` of the same key, up to and including the row.

    Rows are put in order by ``order``, whose first column is a time in
    milliseconds. Each slot of time is ordered by itself. Only one row per slot is
    then ordered over the whole life of a key, so a busy key is spread over many
    tasks. ``rows`` is read twice. A NULL key is no key: its rows get NULL.
    """
    time = F.col(order[0])
    slotted = rows.withColumns({"_slot": time - F.pmod(time, F.lit(slot_ms)), "_value": value})
    so_far = Window.partitionBy(key, "_slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = slotted.withColumn("_within", F.last("_value", ignorenulls=True).over(so_far))

    known = F.when(F.col("_value").isNotNull(), F.struct(*order, "_value"))
    slots = slotted.groupBy(key, "_slot").agg(F.max(known).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(key, "_slot", F.last("_last._value", ignorenulls=True).over(earlier).alias("_before"))
    found = F.when(F.col(key).isNotNull(), F.coalesce("_within", "_before"))
    return within.join(slots, [key, "_slot"], "left").select(*rows.columns, found.alias(name))


def number_runs(rows: DataFrame, key: str, order: list[str], label: str, name: str, slot_ms: int = SLOT_MS) -> DataFrame:
    """``rows`` with a column ``name``: the number of the run of equal ``label`` that a row is in, from 1 for each key.

    Rows with a NULL label belong to the run before them, or to run 0 if there is
    none. Slots are ordered as in ``carry_last``; ``rows`` is read twice.
    """
    time = F.col(order[0])
    slotted = rows.withColumn("_slot", time - F.pmod(time, F.lit(slot_ms)))
    in_slot = Window.partitionBy(key, "_slot").orderBy(*order)
    before = F.last(label, ignorenulls=True).over(in_slot.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col(label).isNotNull() & ~F.col(label).eqNullSafe(F.col("_previous"))
    slotted = slotted.withColumn("_previous", before).withColumn("_begins", begins.cast("long"))
    within = slotted.withColumn("_run", F.sum("_begins").over(in_slot.rowsBetween(Window.unboundedPreceding, 0)))

    labelled = F.when(F.col(label).isNotNull(), F.struct(*order, F.col(label).alias("_label")))
    slots = slotted.groupBy(key, "_slot").agg(
        F.sum("_begins").alias("_runs"), F.min(labelled).alias("_first"), F.max(labelled).alias("_last")
    )
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    # A slot's first run may go on with the last one of an earlier slot.
    goes_on = F.col("_first._label") == F.last("_last._label", ignorenulls=True).over(earlier)
    slots = slots.withColumn("_goes_on", F.coalesce(goes_on, F.lit(False)).cast("long"))
    runs_before = F.coalesce(F.sum(F.col("_runs") - F.col("_goes_on")).over(earlier), F.lit(0))
    slots = slots.select(key, "_slot", "_goes_on", runs_before.alias("_runs_before"))
    number = F.col("_runs_before") + F.col("_run") - F.when(F.col("_run") > 0, F.col("_goes_on")).otherwise(0)
    return within.join(slots, [key, "_slot"]).select(*rows.columns, number.alias(name))
