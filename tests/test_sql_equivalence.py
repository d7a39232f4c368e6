"""Report jobs equal their SQL statements run on DuckDB over the same tables."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from starloom.plans import message_jobs as mj
from starloom.plans import report_jobs as rj
from starloom.plans import traffic

PAIRS = {
    "quality_report": (rj.quality_report_job, rj.QUALITY_REPORT_SQL),
    "no_duplicate_view_ids": (rj.no_duplicate_view_ids_job, rj.single_check_sql("no_duplicate_view_ids")),
    "product_key_coverage_above_40pct": (
        rj.product_key_coverage_job,
        rj.single_check_sql("product_key_coverage_above_40pct"),
    ),
    "recent_rows": (rj.recent_rows_job, rj.RECENT_ROWS_SQL),
    "flow_report": (rj.flow_report_job, rj.FLOW_REPORT_SQL),
    "flow_throughput": (rj.flow_throughput_job, rj.FLOW_THROUGHPUT_SQL),
    "flow_ingest_lag": (rj.flow_ingest_lag_job, rj.FLOW_INGEST_LAG_SQL),
    "flow_rate": (rj.flow_rate_job, rj.FLOW_RATE_SQL),
    "flow_bad_records": (rj.flow_bad_records_job, rj.FLOW_BAD_RECORDS_SQL),
    "output_freshness": (rj.output_freshness_job, rj.OUTPUT_FRESHNESS_SQL),
    "monitoring_sweep": (rj.monitoring_sweep_job, rj.MONITORING_SWEEP_SQL),
    "flow_incidents": (rj.flow_incidents_job, rj.FLOW_INCIDENTS_SQL),
    "traffic_report": (traffic.traffic_report_job, traffic.TRAFFIC_REPORT_SQL),
    "dim_table_scan": (mj.dim_table_scan_job, mj.DIM_TABLE_SCAN_SQL),
    "constraint_audit": (rj.constraint_audit_job, rj.CONSTRAINT_AUDIT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    names = ["fact_product_view", "bad_product_view_records", "dim_device", "dim_date", "dim_product", "dim_store",
             "dim_referrer", "dim_location"]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_sql(spark, tables, name):
    folder, con = tables
    job, sql = PAIRS[name]
    df = job(spark, folder)
    res = con.execute(sql)
    assert [c[0] for c in res.description] == df.columns
    assert _rows(df.collect()) == _rows(res.fetchall())


def test_user_checks_follow_the_configured_ones(spark, tables):
    folder, con = tables
    rows = rj.user_defined_checks_job(spark, folder).collect()
    assert [r["position"] for r in rows] == list(range(1, 18))
    assert [r["check"] for r in rows[12:]] == ["max_copies", "orphan_locations", "top_ip_pct", "large_bad_batch", "fact_rows"]
    total, copies, top = con.execute(
        "SELECT sum(n), max(n), (SELECT 100.0 * max(c) / (SELECT count(*) FROM fact_product_view) FROM "
        "(SELECT count(*) AS c FROM fact_product_view WHERE ip_address IS NOT NULL GROUP BY ip_address)) "
        "FROM (SELECT count(*) AS n FROM fact_product_view GROUP BY view_id)"
    ).fetchone()
    assert (rows[12]["actual"], rows[16]["actual"]) == (copies, total) and rows[16]["passed"]
    assert rows[14]["actual"] == pytest.approx(top)
    recent = con.execute("SELECT count(*) FROM fact_product_view WHERE ingested_at > TIMESTAMP '2026-02-28 00:00:00'").fetchone()
    assert rows[6]["actual"] == recent[0]
