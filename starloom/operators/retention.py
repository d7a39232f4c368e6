"""Retention: move raw rows older than N days into the archive.

One cutoff serves every step. The copy is insert-if-absent on ``id``, the
purge runs only after proving every expired row is archived, and the verify
step fails if any expired row remains, so an interrupted run can simply be
run again.

The purge writes no data and removes none: it records, in one atomic step,
which appends of the table have lost their rows before the cutoff, and every
read leaves these out. Appends without a row left, as old landings soon are, are
not opened again. Nothing can be lost by stopping it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.joins import DEFAULT_POLICY, JoinPolicy, anti_join
from starloom.session import ntz
from starloom.sources.tables import Warehouse

RAW = "raw_product_view"
ARCHIVE = "raw_product_view_archive"


@dataclass(frozen=True)
class RetentionRun:
    as_of: datetime = datetime(2026, 4, 1)
    retention_days: int = 30

    @property
    def cutoff(self) -> datetime:
        return self.as_of - timedelta(days=self.retention_days)


def expired(raw: DataFrame, cutoff: datetime) -> Column:
    """Transferred strictly before the cutoff; NULL times never expire."""
    return F.coalesce(F.col("transferred_at") < ntz(cutoff), F.lit(False))


def archive_schema(raw_schema: T.StructType) -> T.StructType:
    return T.StructType(list(raw_schema.fields) + [T.StructField("archived_at", T.TimestampNTZType())])


def create_archive(wh: Warehouse) -> DataFrame:
    """Create the archive with the raw table's columns plus archived_at if absent.

    Returns position, column_name, data_type of the archive afterwards.
    """
    if not wh.exists(ARCHIVE):
        schema = archive_schema(wh.read_physical(RAW).schema)
        part = wh.new_part(ARCHIVE, "schema")
        wh.spark.createDataFrame([], schema).write.parquet(part)
    cols = wh.read_physical(ARCHIVE).schema.fields
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(cols, start=1)]
    return wh.spark.createDataFrame(rows, "position int, column_name string, data_type string")


def rows_to_archive(
    raw: DataFrame,
    archive: DataFrame,
    run: RetentionRun,
    archive_bytes: int | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Expired raw rows whose id the archive lacks, stamped archived_at = as_of."""
    old = raw.filter(expired(raw, run.cutoff))
    fresh = anti_join(old, archive, ["id"], policy, existing_bytes=archive_bytes)
    return fresh.select(*raw.columns, ntz(run.as_of).alias("archived_at"))


def copy_to_archive(wh: Warehouse, run: RetentionRun) -> DataFrame:
    """Append the rows of ``rows_to_archive``; return exactly those rows."""
    raw = wh.read_physical(RAW)
    archive = wh.read_physical(ARCHIVE)
    rows = rows_to_archive(raw, archive, run, wh.bytes(ARCHIVE))
    target = archive.schema
    shaped = rows.select(
        *[
            (rows[f.name] if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    part = wh.new_part(ARCHIVE, "archive")
    shaped.write.parquet(part)
    return wh.spark.read.schema(target).parquet(part)


def recent_archived(as_of: datetime) -> Column:
    """Count of archive rows stamped within the hour before ``as_of``."""
    return F.count_if(F.col("archived_at") > ntz(as_of) - F.make_dt_interval(hours=F.lit(1)))


def verify(wh: Warehouse, run: RetentionRun) -> DataFrame:
    """remaining (expired rows left), unarchived (of those, not archived), passed.

    The archive is read only when an expired row is left.
    """
    raw = wh.read_physical(RAW)
    left = raw.filter(expired(raw, run.cutoff)).select("id")
    remaining, unarchived = left.count(), 0
    if remaining:
        archive = wh.read_physical(ARCHIVE)
        unarchived = anti_join(left, archive, ["id"], existing_bytes=wh.bytes(ARCHIVE), candidate_rows=remaining).count()
    return wh.spark.createDataFrame(
        [(remaining, unarchived, remaining == 0)], "remaining bigint, unarchived bigint, passed boolean"
    )


class RetentionError(RuntimeError):
    """A retention step refused to go on; ``report`` holds the row it produced."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def verify_or_raise(wh: Warehouse, run: RetentionRun) -> DataFrame:
    """The verify row; raises ``RetentionError`` carrying it when rows remain.

    Any expected count a caller holds is not needed: only the table decides.
    """
    report = verify(wh, run)
    row = report.first()
    if not row["passed"]:
        raise RetentionError(f"{row['remaining']} expired rows remain in {RAW}", report)
    return report


def purge(wh: Warehouse, run: RetentionRun) -> int:
    """Delete expired rows from the raw table once all are archived.

    Returns the number of rows deleted. Fails, deleting nothing, when an
    expired row's id is missing from the archive. Rows that are committed while
    the check runs are left for the next purge.
    """

    def all_archived(rows: DataFrame) -> None:
        missing = anti_join(rows.select("id"), wh.read_physical(ARCHIVE), ["id"], existing_bytes=wh.bytes(ARCHIVE)).count()
        if missing:
            raise RetentionError(f"{missing} expired rows are not archived; nothing deleted")

    return wh.delete_before(RAW, "transferred_at", run.cutoff, all_archived)


def run_retention(wh: Warehouse, run: RetentionRun = RetentionRun(), stop_after_copy: bool = False) -> DataFrame:
    """Create, copy, purge and verify; one row of counts.

    archived (copied by this run), purged, remaining, source_rows, archive_rows.
    Raises when expired rows remain after the purge.
    """
    create_archive(wh)
    copied = copy_to_archive(wh, run).count()
    if stop_after_copy:
        return wh.spark.createDataFrame([(copied,)], "archived bigint")
    purged = purge(wh, run)
    final = verify(wh, run).first()
    if not final["passed"]:
        raise RetentionError(f"{final['remaining']} expired rows remain after the purge")
    source_rows = wh.read_physical(RAW).count()
    archive_rows = wh.read_physical(ARCHIVE).count()
    return wh.spark.createDataFrame(
        [(copied, purged, final["remaining"], source_rows, archive_rows)],
        "archived bigint, purged bigint, remaining bigint, source_rows bigint, archive_rows bigint",
    )
