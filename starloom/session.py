"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Runtime SQL settings: UTC so that no zone leaks into zoneless times, and
# adaptive execution so that shuffle partition counts, join strategies and
# skewed partitions are re-planned from real sizes at run time. Every append is a
# folder of its own; up to 1,000 of them are listed directly, since the job that
# Spark otherwise starts from the 33rd on takes longer, at every read.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job here expects."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put their checkpoints and scratch tables under it, never in a
    machine-local folder. A checkpoint folder set on the SparkContext is used
    when the setting is absent. Raises when the session names neither.
    """
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder."""
    stamp = utc_now().strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/starloom/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def ntz(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal that means the same wall-clock time in any zone."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast(T.TimestampNTZType())


def utc_now() -> datetime:
    """Current UTC wall-clock time, without zone, to the microsecond."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
