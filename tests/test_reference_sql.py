"""The distributed jobs against plain SQL statements of the same results (DuckDB)."""

import math

import duckdb
import pytest

from patronage.operators import reference_sql as ref
from patronage.plans import jobs

CASES = {
    "customer_rfm": (jobs.customer_rfm, ref.CUSTOMER_RFM),
    "rfm_scores": (jobs.rfm_scores, ref.RFM_SCORES),
    "customer_segments": (jobs.customer_segments, ref.CUSTOMER_SEGMENTS),
    "segment_revenue": (jobs.segment_revenue, ref.SEGMENT_REVENUE),
    "dataset_summary": (jobs.dataset_summary, ref.DATASET_SUMMARY),
    "country_revenue": (jobs.country_revenue, ref.COUNTRY_REVENUE),
    "monthly_trends": (jobs.monthly_trends, ref.MONTHLY_TRENDS),
    "cleaning_funnel": (jobs.cleaning_funnel, ref.CLEANING_FUNNEL),
    "rfm_summary": (jobs.rfm_summary, ref.RFM_SUMMARY),
    "score_distribution": (jobs.score_distribution, ref.SCORE_DISTRIBUTION),
    "customer_value_bands": (jobs.customer_value_bands, ref.CUSTOMER_VALUE_BANDS),
    "repeat_purchase_interval": (jobs.repeat_purchase_interval, ref.REPEAT_PURCHASE_INTERVAL),
    "cancellation_rate_by_customer": (jobs.cancellation_rate_by_customer, ref.CANCELLATION_RATE),
    "cohort_retention": (jobs.cohort_retention, ref.COHORT_RETENTION),
    "revenue_concentration": (jobs.revenue_concentration, ref.REVENUE_CONCENTRATION),
    "net_spend_segments": (jobs.net_spend_segments, ref.NET_SPEND_SEGMENTS),
    "cross_sell_items": (jobs.cross_sell_items, ref.CROSS_SELL_ITEMS),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}" if request.param != "odd" else f"{data_root}/odd"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in ("invoice_lines", "segment_scheme"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected = con.sql(sql)
    cols = expected.columns
    want = sorted((tuple(_norm(x) for x in r) for r in expected.fetchall()), key=repr)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in job(spark, folder).collect()), key=repr)
    assert got == want
