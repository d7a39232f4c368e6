"""Intermediate tables, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.session import scratch_path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later steps start from the written files, so a lost executor costs a
    re-read, not a re-run of everything before.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
