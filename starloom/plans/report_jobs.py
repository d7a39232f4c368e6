"""Read-only quality, flow and audit jobs over the stored star tables.

Each ``*_job(spark, folder)`` reads ``fact_product_view``,
``bad_product_view_records`` and, for the audit, the dimensions from
``folder``. The SQL constants beside them
state the same results in plain SQL over tables registered under their own
names; the tests run them on DuckDB against the jobs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import audit, flow, quality
from starloom.schemas import FACT_COLUMNS
from starloom.session import configure, ntz
from starloom.sources.tables import read_table, table_bytes

AS_OF = datetime(2026, 3, 1)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "fact_product_view")


def _bad(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "bad_product_view_records")


def quality_report_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return quality.quality_report(spark, _fact(spark, folder), _bad(spark, folder), as_of)


def quality_compare_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return quality.quality_compare(spark, _fact(spark, folder), _bad(spark, folder), as_of)


def check_job(name: str):
    """A job running the single configured check ``name``."""

    def job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
        return quality.single_check(spark, _fact(spark, folder), _bad(spark, folder), name, as_of)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"The quality check {name} at ``as_of``."
    return job


fact_table_not_empty_job = check_job("fact_table_not_empty")
no_null_view_id_job = check_job("no_null_view_id")
no_null_event_ts_job = check_job("no_null_event_ts")
no_invalid_event_timestamps_job = check_job("no_invalid_event_timestamps")
no_duplicate_view_ids_job = check_job("no_duplicate_view_ids")
product_key_coverage_job = check_job("product_key_coverage_above_40pct")
recent_streaming_ingest_exists_job = check_job("recent_streaming_ingest_exists")
no_null_store_key_job = check_job("no_null_store_key")
no_null_device_key_job = check_job("no_null_device_key")
no_null_date_key_job = check_job("no_null_date_key")
no_null_ip_address_job = check_job("no_null_ip_address")
bad_json_rate_job = check_job("bad_json_rate_below_threshold")


def recent_rows_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF, hours: int = 2) -> DataFrame:
    """Fact rows ingested strictly after ``as_of`` minus ``hours``; no upper bound."""
    fact = _fact(spark, folder)
    cutoff = ntz(as_of) - F.make_dt_interval(hours=F.lit(hours))
    return fact.filter(F.col("ingested_at") > cutoff).select(*FACT_COLUMNS)


def flow_throughput_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return flow.flow_throughput(_fact(spark, folder), as_of)


def flow_ingest_lag_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return flow.flow_ingest_lag(_fact(spark, folder), as_of)


def flow_rate_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return flow.flow_rate(_fact(spark, folder), as_of)


def flow_bad_records_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return flow.flow_bad_records(_bad(spark, folder), as_of)


def flow_report_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return flow.flow_report(_fact(spark, folder), _bad(spark, folder), as_of)


def output_freshness_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    tables = {"fact_product_view": _fact(spark, folder), "bad_product_view_records": _bad(spark, folder)}
    return flow.output_freshness(tables, as_of)


def monitoring_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    return flow.monitoring_sweep(spark, _fact(spark, folder), _bad(spark, folder))


def flow_incidents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which the flow monitor would have failed since loading began."""
    start = datetime(2026, 1, 15)
    return flow.incidents(flow.monitoring_sweep(spark, _fact(spark, folder), _bad(spark, folder), start=start, end=AS_OF))


# Examples of a user's own checks, on views named like the tables.
USER_CHECKS = [
    quality.sql_check("max_copies", "SELECT max(n) FROM (SELECT count(*) AS n FROM fact_product_view GROUP BY view_id)", 1, "eq"),
    quality.sql_check(
        "orphan_locations",
        "SELECT count(*) FROM fact_product_view LEFT ANTI JOIN dim_location USING (location_key) WHERE location_key IS NOT NULL",
        0, "eq",
    ),
    quality.sql_check(
        "top_ip_pct",
        "SELECT 100.0D * max(n) FILTER (WHERE ip_address IS NOT NULL) / sum(n) "
        "FROM (SELECT ip_address, count(*) AS n FROM fact_product_view GROUP BY ip_address)",
        50, "lt",
    ),
    quality.sql_check(
        "large_bad_batch",
        "SELECT max(n) FROM (SELECT count(*) AS n FROM bad_product_view_records GROUP BY batch_id) HAVING max(n) > 100",
        0, "eq",
    ),
    quality.sql_check("fact_rows", "SELECT count(*) FROM fact_product_view", None, "gt"),
]


def user_defined_checks_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The configured checks over a day instead of two hours, then ``USER_CHECKS``."""
    fact, bad = _fact(spark, folder), _bad(spark, folder)
    tables = {"fact_product_view": fact, "bad_product_view_records": bad, "dim_location": read_table(spark, folder, "dim_location")}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    windows = quality.CheckWindows(recent_hours=24, days_ahead=2, days_back=30)
    return quality.quality_report(spark, fact, bad, as_of, [*quality.CHECKS, *USER_CHECKS], windows)


def constraint_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key, foreign-key and length violations across the star tables."""
    configure(spark)
    names = list(audit.TABLE_KEYS)
    tables = {n: read_table(spark, folder, n) for n in names}
    sizes = {n: table_bytes(spark, folder, n) for n in names}
    return audit.constraint_audit(tables, sizes)


_RECENT = "ingested_at > TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 2 HOUR"

# The twelve checks at 2026-03-01 00:00:00, in order, with their verdicts.
QUALITY_REPORT_SQL = f"""
WITH f AS (
  SELECT
    count(*) AS n_all,
    count(*) FILTER (WHERE {_RECENT} AND view_id IS NULL) AS null_view,
    count(*) FILTER (WHERE {_RECENT} AND event_ts IS NULL) AS null_ts,
    count(*) FILTER (WHERE event_ts > TIMESTAMP '2026-03-02 00:00:00'
                        OR event_ts < TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 90 DAY) AS bad_ts,
    count(*) FILTER (WHERE {_RECENT}) - count(DISTINCT CASE WHEN {_RECENT} THEN view_id END) AS dup_ids,
    round(100.0 * count(product_key) / nullif(count(*), 0), 2) AS coverage,
    count(*) FILTER (WHERE {_RECENT}) AS n_recent,
    count(*) FILTER (WHERE {_RECENT} AND store_key IS NULL) AS null_store,
    count(*) FILTER (WHERE {_RECENT} AND device_key IS NULL) AS null_device,
    count(*) FILTER (WHERE {_RECENT} AND date_key IS NULL) AS null_date,
    count(*) FILTER (WHERE {_RECENT} AND ip_address IS NULL) AS null_ip
  FROM fact_product_view
), q AS (
  SELECT count(*) FILTER (WHERE {_RECENT}) AS n_bad FROM bad_product_view_records
), m(position, "check", actual, expected, operator) AS (
  SELECT 1, 'fact_table_not_empty', CAST(n_all AS DOUBLE), 0.0, 'gt' FROM f UNION ALL
  SELECT 2, 'no_null_view_id', CAST(null_view AS DOUBLE), 0.0, 'eq' FROM f UNION ALL
  SELECT 3, 'no_null_event_ts', CAST(null_ts AS DOUBLE), 0.0, 'eq' FROM f UNION ALL
  SELECT 4, 'no_invalid_event_timestamps', CAST(bad_ts AS DOUBLE), 0.0, 'eq' FROM f UNION ALL
  SELECT 5, 'no_duplicate_view_ids', CAST(dup_ids AS DOUBLE), 0.0, 'eq' FROM f UNION ALL
  SELECT 6, 'product_key_coverage_above_40pct', CAST(coverage AS DOUBLE), 40.0, 'gte' FROM f UNION ALL
  SELECT 7, 'recent_streaming_ingest_exists', CAST(n_recent AS DOUBLE), 0.0, 'gt' FROM f UNION ALL
  SELECT 8, 'no_null_store_key', CAST(null_store AS DOUBLE), 0.0, 'eq' FROM f UNION ALL
  SELECT 9, 'no_null_device_key', CAST(null_device AS DOUBLE), 0.0, 'eq' FROM f UNION ALL
  SELECT 10, 'no_null_date_key', CAST(null_date AS DOUBLE), 0.0, 'eq' FROM f UNION ALL
  SELECT 11, 'no_null_ip_address', CAST(null_ip AS DOUBLE), 0.0, 'eq' FROM f UNION ALL
  SELECT 12, 'bad_json_rate_below_threshold', CAST(n_bad AS DOUBLE), 100.0, 'lt' FROM q
)
SELECT position, "check", actual, expected, operator,
  COALESCE(CASE operator
    WHEN 'gt' THEN actual > expected WHEN 'gte' THEN actual >= expected
    WHEN 'lt' THEN actual < expected WHEN 'lte' THEN actual <= expected
    WHEN 'eq' THEN actual = expected ELSE false END, false) AS passed
FROM m ORDER BY position
"""


def single_check_sql(name: str) -> str:
    """One check's row of ``QUALITY_REPORT_SQL``."""
    return (
        f'SELECT "check", actual, expected, operator, passed FROM ({QUALITY_REPORT_SQL}) r '
        f"WHERE \"check\" = '{name}'"
    )


# Fact rows ingested in the two hours before 2026-03-01 00:00:00, or later.
RECENT_ROWS_SQL = f"SELECT * FROM fact_product_view WHERE {_RECENT}"

_WINDOW10 = "ingested_at > TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 10 MINUTE"
_LAG = (
    "coalesce(date_diff('microsecond', max(ingested_at), TIMESTAMP '2026-03-01 00:00:00') / 60000000.0, 999999.0)"
)

# Throughput over the last 10 minutes at 2026-03-01 00:00:00.
FLOW_THROUGHPUT_SQL = (
    f"SELECT count(*) FILTER (WHERE {_WINDOW10}) AS recent_rows, "
    f"count(*) FILTER (WHERE {_WINDOW10}) >= 1 AS passed FROM fact_product_view"
)
# Minutes since the newest fact at 2026-03-01 00:00:00.
FLOW_INGEST_LAG_SQL = (
    f"SELECT {_LAG} AS ingest_lag_minutes, {_LAG} <= 15 AS passed FROM fact_product_view"
)
# Facts per minute over the last 10 minutes.
FLOW_RATE_SQL = (
    f"SELECT count(*) FILTER (WHERE {_WINDOW10}) / 10.0 AS processing_rate_rows_per_minute FROM fact_product_view"
)
# Quarantined messages over the last 10 minutes.
FLOW_BAD_RECORDS_SQL = (
    f"SELECT count(*) FILTER (WHERE {_WINDOW10}) AS bad_records, "
    f"count(*) FILTER (WHERE {_WINDOW10}) <= 100 AS passed FROM bad_product_view_records"
)
# The four flow metrics with their verdicts.
FLOW_REPORT_SQL = f"""
SELECT f.recent_rows, f.ingest_lag_minutes, f.recent_rows / 10.0 AS processing_rate_rows_per_minute,
       q.bad_records, f.recent_rows >= 1 AS throughput_passed, f.ingest_lag_minutes <= 15 AS lag_passed,
       q.bad_records <= 100 AS bad_records_passed,
       f.recent_rows >= 1 AND f.ingest_lag_minutes <= 15 AND q.bad_records <= 100 AS passed
FROM (SELECT count(*) FILTER (WHERE {_WINDOW10}) AS recent_rows, {_LAG} AS ingest_lag_minutes
      FROM fact_product_view) f,
     (SELECT count(*) FILTER (WHERE {_WINDOW10}) AS bad_records FROM bad_product_view_records) q
"""
_WINDOW30 = "ingested_at > TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 30 MINUTE"
# Recent rows and lag of each output table, 30-minute window and lag limit.
OUTPUT_FRESHNESS_SQL = f"""
SELECT table_name, recent_rows, ingest_lag_minutes, recent_rows >= 1 AND ingest_lag_minutes <= 30 AS passed FROM (
  SELECT 'fact_product_view' AS table_name, count(*) FILTER (WHERE {_WINDOW30}) AS recent_rows,
         {_LAG} AS ingest_lag_minutes FROM fact_product_view
  UNION ALL
  SELECT 'bad_product_view_records', count(*) FILTER (WHERE {_WINDOW30}), {_LAG} FROM bad_product_view_records)
"""
# The flow report every 5 minutes from 2026-02-27 to 2026-03-01, seeing only rows up to each tick.
MONITORING_SWEEP_SQL = """
WITH ticks AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-02-27 00:00:00', TIMESTAMP '2026-03-01 00:00:00', INTERVAL 5 MINUTE)) AS as_of
), m AS (
  SELECT t.as_of,
    (SELECT count(*) FROM fact_product_view f
      WHERE f.ingested_at <= t.as_of AND f.ingested_at > t.as_of - INTERVAL 10 MINUTE) AS recent_rows,
    coalesce(date_diff('microsecond', (SELECT max(ingested_at) FROM fact_product_view f WHERE f.ingested_at <= t.as_of),
             t.as_of) / 60000000.0, 999999.0) AS ingest_lag_minutes,
    (SELECT count(*) FROM bad_product_view_records b
      WHERE b.ingested_at <= t.as_of AND b.ingested_at > t.as_of - INTERVAL 10 MINUTE) AS bad_records
  FROM ticks t
)
SELECT as_of, recent_rows, ingest_lag_minutes, recent_rows / 10.0 AS processing_rate_rows_per_minute, bad_records,
  recent_rows >= 1 AS throughput_passed, ingest_lag_minutes <= 15 AS lag_passed, bad_records <= 100 AS bad_records_passed,
  recent_rows >= 1 AND ingest_lag_minutes <= 15 AND bad_records <= 100 AS passed
FROM m ORDER BY as_of
"""


# Runs of failing five-minute ticks from 2026-01-15 to 2026-03-01.
FLOW_INCIDENTS_SQL = f"""
WITH r AS ({MONITORING_SWEEP_SQL.replace("2026-02-27", "2026-01-15")}),
n AS (SELECT *, count(*) FILTER (WHERE passed) OVER (ORDER BY as_of) AS run FROM r)
SELECT min(as_of) AS first_tick, max(as_of) AS last_tick, count(*) AS ticks,
  arg_min(CASE WHEN NOT throughput_passed THEN 'throughput' WHEN NOT lag_passed THEN 'lag' ELSE 'bad_records' END, as_of)
    AS first_failure,
  max(ingest_lag_minutes) AS max_lag_minutes, max(bad_records) AS max_bad_records
FROM n WHERE NOT passed GROUP BY run
"""


def _audit_sql() -> str:
    parts = []
    for table, keys in audit.TABLE_KEYS.items():
        for key in keys:
            label = ",".join(key)
            any_null = " OR ".join(f"{c} IS NULL" for c in key)
            tuple_ = "(" + ", ".join(key) + ")" if len(key) > 1 else key[0]
            parts.append(
                f"SELECT '{table}' AS table_name, '{label}' AS column_name, 'null_key' AS rule, "
                f"count(*) FILTER (WHERE {any_null}) AS violations FROM {table}"
            )
            parts.append(
                f"SELECT '{table}', '{label}', 'duplicate_key', "
                f"count(*) FILTER (WHERE NOT ({any_null})) - count(DISTINCT {tuple_}) FILTER (WHERE NOT ({any_null})) "
                f"FROM {table}"
            )
    columns = {
        "fact_product_view": ["view_id", "collection", "ip_address", "api_version"],
        "bad_product_view_records": ["error_reason"],
        "dim_device": ["browser", "os", "device_type"],
        "dim_product": ["product_id"],
        "dim_store": ["store_id"],
        "dim_referrer": ["referrer_domain"],
        "dim_location": ["ip_address", "domain", "country_code"],
    }
    for table, cols in columns.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}', '{c}', 'too_long', count(*) FILTER (WHERE length({c}) > {audit.LENGTH_LIMITS[c]}) "
                f"FROM {table}"
            )
    for fk, dim in audit.FOREIGN_KEYS.items():
        key = audit.TABLE_KEYS[dim][0][0]
        parts.append(
            f"SELECT 'fact_product_view', '{fk}', 'orphan', count(*) FROM fact_product_view f "
            f"WHERE f.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{fk})"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM (\n{body}\n) WHERE violations > 0"


# Key, foreign-key and length violations across the star tables.
CONSTRAINT_AUDIT_SQL = _audit_sql()
