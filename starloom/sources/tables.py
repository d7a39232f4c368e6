"""Where the jobs read and write their tables.

Two kinds of location are used:

* ``read_table(spark, folder, name)`` reads a table handed to a job as
  ``<folder>/<name>.parquet`` (a file or a directory of parquet files).
* ``Warehouse`` holds the tables a job maintains: one directory per table.
  Every append is written by Spark's commit protocol into a fresh
  sub-directory, so a failed append leaves nothing visible, and the rows of
  one append can be read back without scanning the rest of the table.
  Tables are read with ``recursiveFileLookup`` and an explicit schema, so old
  files that lack a newer column read it as NULL. Rows are deleted by a mark
  beside the tables that names the appends concerned. Reads leave those rows
  out, and don't open an append without a row left; the data files stay as they are.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import STAR_SCHEMAS
from starloom.session import ntz, scratch_path


Outcome = TypeVar("Outcome")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes on storage under ``path`` (one metadata call, no Spark job)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return 0
    return int(fs.getContentSummary(jpath).getLength())


def table_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """Stored size of a table handed to a job as ``<folder>/<name>.parquet``."""
    return stored_bytes(spark, f"{folder.rstrip('/')}/{name}.parquet")


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one committed parquet file."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return False
    root = fs.makeQualified(jpath).toString().rstrip("/")
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        rel = files.next().getPath().toString()[len(root):]
        parts = [p for p in rel.split("/") if p]
        if parts and parts[-1].endswith(".parquet") and not any(p[0] in "_." for p in parts):
            return True
    return False


@contextmanager
def written_once(rows: DataFrame, label: str) -> Iterator[tuple[DataFrame, int]]:
    """``rows`` read back from a new scratch folder, removed at the end of the block, and their stored size."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path), stored_bytes(spark, path)
    finally:
        fs, folder = _hadoop_fs(spark, path)
        fs.delete(folder, True)


def _shaped(rows: DataFrame, schema: T.StructType) -> DataFrame:
    # As text, since a call to the JVM for each column takes longer than writing a small append.
    return rows.selectExpr(*[f"cast(`{f.name}` as {f.dataType.simpleString()}) as `{f.name}`" for f in schema.fields])


@dataclass(frozen=True, order=True)
class Deletion:
    """Rows whose zoneless time ``column`` lies before ``before``."""

    column: str
    before: datetime

    def covers(self) -> Column:
        return F.coalesce(F.col(self.column) < ntz(self.before), F.lit(False))


class Warehouse:
    """A folder of tables, each a directory of parquet files.

    ``root`` must be on storage every executor can reach (HDFS, S3, a shared
    mount); jobs never write to machine-local folders.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(STAR_SCHEMAS if schemas is None else schemas)
        self._writers = ThreadPoolExecutor(8, "warehouse")
        self._no_rows: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Folder of the table's files; another one after each ``replace``."""
        fs, marks = _hadoop_fs(self.spark, f"{self.root}/_current/{name}")
        if not fs.exists(marks):
            return f"{self.root}/{name}"
        latest = max(status.getPath().getName() for status in fs.listStatus(marks))
        return f"{self.root}/_versions/{name}/{latest}"

    def exists(self, name: str) -> bool:
        return has_data_files(self.spark, self.path(name))

    def bytes(self, name: str) -> int:
        """Stored size of ``name``, an upper bound on what a broadcast of it ships."""
        return stored_bytes(self.spark, self.path(name))

    def no_rows(self, name: str) -> DataFrame:
        """An empty DataFrame with the columns of ``name``, made once."""
        if name not in self._no_rows:
            self._no_rows[name] = self.spark.createDataFrame([], self.schemas[name])
        return self._no_rows[name]

    def schema(self, name: str) -> T.StructType:
        return self.schemas[name]

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read every committed row of ``name`` with its declared schema."""
        return self._read(name, self.spark.read.schema(schema or self.schemas[name]))

    def read_others(self, name: str, label: str, schema: T.StructType | None = None) -> tuple[DataFrame, int]:
        """The rows of ``name`` but for the appends whose label starts with ``label``, and their stored size.

        Appends left out are neither listed nor opened, however many they are.
        """
        fs, root = _hadoop_fs(self.spark, self.path(name))
        # One text for the whole listing, since each call to the JVM takes time.
        to_text = self.spark.sparkContext._jvm.scala.runtime.ScalaRunTime.stringOf
        listed = to_text(self.spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(root)))
        names = [path.rsplit("/", 1)[-1] for path in listed.removeprefix("Array(").removesuffix(")").split(", ")]
        parts = [part for part in names if part and part[0] not in "_." and not part.startswith(label)]
        reader = self.spark.read.schema(schema or self.schemas[name]).option("recursiveFileLookup", "true")
        rows = [part.filter(~gone) for part, gone in self._parts_left(name, reader, parts, self._deleted(name))]
        size = sum(stored_bytes(self.spark, f"{self.path(name)}/{part}") for part in parts)
        if not rows:
            return self.spark.createDataFrame([], schema or self.schemas[name]), 0
        return reduce(DataFrame.unionByName, rows), size

    def read_physical(self, name: str) -> DataFrame:
        """Read ``name`` with the union of the column sets of its files."""
        return self._read(name, self.spark.read.option("mergeSchema", "true"))

    def _read(self, name: str, reader: DataFrameReader) -> DataFrame:
        reader = reader.option("recursiveFileLookup", "true")
        deleted = self._deleted(name)
        if not deleted:
            return reader.parquet(self.path(name))
        rows = [part.filter(~gone) for part, gone in self._parts_left(name, reader, list(self._parts(name)), deleted)]
        if not rows:
            return reader.parquet(self.path(name)).limit(0)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)

    def _parts(self, name: str) -> dict[str, bool]:
        """Names of the appends that ``name`` consists of, and whether each is complete (or still being written)."""
        fs, root = _hadoop_fs(self.spark, self.path(name))
        found = {}
        for status in fs.listStatus(root):
            part = status.getPath()
            if part.getName()[0] not in "_.":
                done = _hadoop_fs(self.spark, f"{part.toString()}/_SUCCESS")[1]
                found[part.getName()] = not status.isDirectory() or fs.exists(done)
        return found

    def _parts_left(
        self, name: str, reader: DataFrameReader, parts: list[str], deleted: dict[str, Deletion | None]
    ) -> Iterator[tuple[DataFrame, Column]]:
        """The rows of ``parts``, and which of them are deleted; parts without a row left are not read."""
        groups: dict[Deletion | None, list[str]] = {}
        for part in parts:
            emptied = part in deleted and deleted[part] is None
            if not emptied:
                groups.setdefault(deleted.get(part), []).append(f"{self.path(name)}/{part}")
        for deletion, paths in groups.items():
            yield reader.parquet(*paths), F.lit(False) if deletion is None else deletion.covers()

    def delete_before(self, name: str, column: str, cutoff: datetime, check: Callable[[DataFrame], None]) -> int:
        """Delete the rows of ``name`` whose zoneless time ``column`` is before ``cutoff``; return their number.

        ``check`` gets exactly these rows first, and may raise to keep them. Only
        complete appends are looked at, and the mark names them, so rows committed
        meanwhile stay, whatever their time. Creating the mark is one atomic step.
        """
        deleted, deletion = self._deleted(name), Deletion(column, cutoff)
        parts = [part for part, complete in self._parts(name).items() if complete]
        reader = self.spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
        left = list(self._parts_left(name, reader, parts, deleted))
        folder = self.path(name).rsplit("/", 1)[-1]
        part = F.regexp_extract("_metadata.file_path", f"^.*/{re.escape(folder)}/([^/]+)", 1).alias("part")
        marked = [rows.filter(~gone).select(part, deletion.covers().alias("gone")) for rows, gone in left]
        if not marked:
            return 0
        counts = reduce(DataFrame.unionByName, marked).groupBy("part").agg(F.count_if("gone").alias("gone"), F.count("*").alias("all"))
        hit = counts.where("gone > 0").collect()  # one row for each append
        if not hit:
            return 0
        wanted = {r["part"] for r in hit}
        rows = [rows.filter(~gone & deletion.covers()) for rows, gone in self._parts_left(name, reader, sorted(wanted), deleted)]
        check(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows))
        emptied = sorted(r["part"] for r in hit if r["gone"] == r["all"])
        self._mark(name, {"column": column, "before": cutoff.isoformat(), "emptied": emptied, "thinned": sorted(wanted - set(emptied))})
        return sum(r["gone"] for r in hit)

    def _mark(self, name: str, mark: dict) -> None:
        fs, folder = _hadoop_fs(self.spark, f"{self.root}/_deleted/{name}")
        label = uuid.uuid4().hex
        _, draft = _hadoop_fs(self.spark, f"{folder.toString()}/_{label}")
        _, final = _hadoop_fs(self.spark, f"{folder.toString()}/{label}.json")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(mark).encode()))
        out.close()
        if not fs.rename(draft, final):
            raise OSError(f"cannot write {final.toString()}")

    def _deleted(self, name: str) -> dict[str, Deletion | None]:
        """By append: which of its rows are deleted, or None if all are."""
        fs, folder = _hadoop_fs(self.spark, f"{self.root}/_deleted/{name}")
        found: dict[str, Deletion | None] = {}
        if not fs.exists(folder):
            return found
        to_text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        for status in fs.listStatus(folder):
            if not status.getPath().getName().endswith(".json"):
                continue
            stream = fs.open(status.getPath())
            mark = json.loads(to_text(stream, "UTF-8"))
            stream.close()
            deletion = Deletion(mark["column"], datetime.fromisoformat(mark["before"]))
            for part in mark["thinned"]:
                known = found.get(part, deletion)
                found[part] = known and max(known, deletion)
            found |= dict.fromkeys(mark["emptied"])
        return found

    def storage_time(self) -> int:
        """The storage's own clock in milliseconds: no file present now is newer."""
        fs, probe = _hadoop_fs(self.spark, f"{self.root}/_deleted/_clock-{uuid.uuid4().hex}")
        fs.create(probe).close()
        now = int(fs.getFileStatus(probe).getModificationTime())
        fs.delete(probe, False)
        return now

    def new_part(self, name: str, label: str = "append") -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.path(name)}/{label}-{stamp}-{uuid.uuid4().hex[:12]}"

    def append(
        self,
        name: str,
        rows: DataFrame,
        label: str = "append",
        schema: T.StructType | None = None,
        sort_by: str | None = None,
        few: bool = False,
    ) -> DataFrame:
        """Append ``rows`` as a new part of ``name``; return exactly those rows.

        Rows are cast to ``schema`` (by default the table's declared schema)
        and rebalanced so that adaptive execution sizes the files: a small
        micro-batch writes one file, a large backfill many files of the
        advisory size. With ``few`` rows one task writes them, without that
        shuffle. ``sort_by`` orders rows within each file. The returned
        DataFrame reads the files just committed, so it does not re-run the
        plan that produced them.
        """
        schema = schema or self.schemas.get(name)
        if schema is not None:
            rows = _shaped(rows, schema)
        rows = rows.coalesce(1) if few else rows.hint("rebalance")
        if sort_by is not None:
            rows = rows.sortWithinPartitions(sort_by)
        part = self.new_part(name, label)
        rows.write.mode("errorifexists").parquet(part)
        return self.spark.read.schema(rows.schema).parquet(part)

    def start(self, step: Callable[..., Outcome], *args) -> Future[Outcome]:
        """Run ``step`` at the same time as what follows; ask the result for its outcome before relying on it."""
        return self._writers.submit(inheritable_thread_target(self.spark)(step), *args)

    def append_each(self, tables: dict[str, DataFrame], label: str = "append", few: bool = False) -> dict[str, DataFrame]:
        """``append`` to several tables at the same time, since most of a small append is waiting; ends when all have ended."""
        if len(tables) < 2:
            return {name: self.append(name, rows, label, few=few) for name, rows in tables.items()}
        write = partial(self.append, label=label, few=few)
        runs = {name: self.start(write, name, rows) for name, rows in tables.items()}
        wait(runs.values())
        return {name: run.result() for name, run in runs.items()}

    def replace(self, name: str, rows: DataFrame, sort_by: str) -> None:
        """Put ``rows``, which may derive from the table itself, in place of all its rows.

        They are written to a new folder first. One atomic step then turns readers
        to it, so a run that stops earlier changes nothing. The old files stay.
        No other job may write to the table meanwhile: its rows would be left behind.
        """
        version = f"{self.storage_time():015d}-{uuid.uuid4().hex[:12]}"
        rows = _shaped(rows, self.schemas[name]).sortWithinPartitions(sort_by)
        rows.write.mode("errorifexists").parquet(f"{self.root}/_versions/{name}/{version}/replaced")
        fs, mark = _hadoop_fs(self.spark, f"{self.root}/_current/{name}/{version}")
        if not fs.mkdirs(mark):
            raise OSError(f"cannot write {mark.toString()}")

