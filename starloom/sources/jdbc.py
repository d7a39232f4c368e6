"""Append a load's new rows to a relational database table over JDBC.

Spark's JDBC writer inserts each partition in one transaction, in batches of
``batchsize`` statements, so a task that fails part-way leaves nothing of its
partition behind and its retry inserts the partition whole. Before writing,
the rows whose key the table already holds are dropped (the table's key
columns are read back over JDBC and anti-joined), so a rerun of the whole
job after a failure inserts only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import DEFAULT_POLICY, JoinPolicy, anti_join


def connection_properties(
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    batchsize: int = 10_000,
    isolation_level: str = "READ_COMMITTED",
) -> dict[str, str]:
    """JDBC properties for reads and writes; credentials come from the caller."""
    props = {"batchsize": str(batchsize), "isolationLevel": isolation_level}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    props: dict[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole table over JDBC, in parallel ranges of a numeric key when given.

    A large dimension is read as ``num_partitions`` range queries on
    ``partition_column`` (its surrogate key, say) between ``bounds``; every
    row is read, the bounds only spread the ranges. A small one is one query.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, partition_column, props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi,
        numPartitions=num_partitions,
        properties=props,
    )


def key_bounds(spark: SparkSession, url: str, table: str, column: str, props: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) key_bounds"
    row = spark.read.jdbc(url, q, properties=props).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def stored_keys(spark: SparkSession, url: str, table: str, keys: list[str], props: dict[str, str]) -> DataFrame:
    """The key columns of every row of ``table``."""
    cols = ", ".join(keys)
    return spark.read.jdbc(url, f"(SELECT {cols} FROM {table}) stored_keys", properties=props)


def append_absent(
    rows: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    props: dict[str, str],
    num_partitions: int | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> None:
    """Insert the rows of ``rows`` whose key ``table`` lacks.

    ``num_partitions`` caps the number of concurrent connections (and
    transactions) opened against the database.
    """
    fresh = anti_join(rows, stored_keys(rows.sparkSession, url, table, keys, props), keys, policy)
    if num_partitions is not None:
        fresh = fresh.coalesce(num_partitions)
    fresh.write.mode("append").jdbc(url, table, properties=props)
