"""Each job with an equivalent DuckDB query gives the same rows as that query on the same tables."""

import math
import os

import duckdb
import pandas as pd
import pytest

from lifelens.plans import (
    baskets,
    cancellations,
    feed,
    historical,
    history,
    kpis,
    predicted,
    profiling,
    recommendations,
    refresh,
    rfm,
    sheets,
)
from lifelens.streaming import feed_streams

CASES = {
    "rfm_segments": (rfm.run_rfm_segments, rfm.RFM_SEGMENTS_SQL),
    "rfm_detailed": (rfm.run_rfm_detailed, rfm.RFM_DETAILED_SQL),
    "customers_by_score": (rfm.run_customers_by_score, rfm.CUSTOMERS_BY_SCORE_SQL),
    "segment_members": (rfm.run_segment_members, rfm.SEGMENT_MEMBERS_SQL),
    "rfm_segment_summary": (rfm.run_rfm_segment_summary, rfm.RFM_SEGMENT_SUMMARY_SQL),
    "rfm_score_cell_counts": (rfm.run_rfm_score_cell_counts, rfm.RFM_SCORE_CELL_COUNTS_SQL),
    "rfm_segment_changes": (rfm.run_rfm_segment_changes, rfm.RFM_SEGMENT_CHANGES_SQL),
    "historical_cltv": (historical.run_historical_cltv, historical.HISTORICAL_CLTV_SQL),
    "repeat_churn_rate": (historical.run_repeat_churn_rate, historical.REPEAT_CHURN_RATE_SQL),
    "cltv_tier_summary": (historical.run_cltv_tier_summary, historical.CLTV_TIER_SUMMARY_SQL),
    "top_customers_by_cltv": (historical.run_top_customers_by_cltv, historical.TOP_CUSTOMERS_BY_CLTV_SQL),
    "bottom_customers_by_cltv": (historical.run_bottom_customers_by_cltv, historical.BOTTOM_CUSTOMERS_BY_CLTV_SQL),
    "segment_tier_crosstab": (historical.run_segment_tier_crosstab, historical.SEGMENT_TIER_CROSSTAB_SQL),
    "table_shape": (profiling.run_table_shape, profiling.TABLE_SHAPE_SQL),
    "null_counts": (profiling.run_null_counts, profiling.NULL_COUNTS_SQL),
    "describe_columns": (profiling.run_describe_columns, profiling.DESCRIBE_COLUMNS_SQL),
    "distinct_products": (profiling.run_distinct_products, profiling.DISTINCT_PRODUCTS_SQL),
    "product_line_counts": (profiling.run_product_line_counts, profiling.PRODUCT_LINE_COUNTS_SQL),
    "latest_invoice_date": (profiling.run_latest_invoice_date, profiling.LATEST_INVOICE_DATE_SQL),
    "line_preview": (profiling.run_line_preview, profiling.LINE_PREVIEW_SQL),
    "product_quantity": (profiling.run_product_quantity, profiling.PRODUCT_QUANTITY_SQL),
    "top_products_by_units": (profiling.run_top_products_by_units, profiling.TOP_PRODUCTS_BY_UNITS_SQL),
    "invoice_totals": (profiling.run_invoice_totals, profiling.INVOICE_TOTALS_SQL),
    "cancelled_lines": (profiling.run_cancelled_lines, profiling.CANCELLED_LINES_SQL),
    "clean_lines_rfm": (profiling.run_clean_lines_rfm, profiling.CLEAN_LINES_RFM_SQL),
    "clean_lines_historical": (profiling.run_clean_lines_historical, profiling.CLEAN_LINES_HISTORICAL_SQL),
    "clean_lines_predictive": (profiling.run_clean_lines_predictive, profiling.CLEAN_LINES_PREDICTIVE_SQL),
    "outlier_limits": (profiling.run_outlier_limits, profiling.OUTLIER_LIMITS_SQL),
    "lifetime_summary": (predicted.run_lifetime_summary, predicted.LIFETIME_SUMMARY_SQL),
    "lifetime_summary_repeat": (predicted.run_lifetime_summary_repeat, predicted.LIFETIME_SUMMARY_REPEAT_SQL),
    "expected_purchases": (predicted.run_expected_purchases, predicted.EXPECTED_PURCHASES_SQL),
    "expected_purchases_total": (predicted.run_expected_purchases_total, predicted.EXPECTED_PURCHASES_TOTAL_SQL),
    "purchase_calibration": (predicted.run_purchase_calibration, predicted.PURCHASE_CALIBRATION_SQL),
    "expected_average_profit": (predicted.run_expected_average_profit, predicted.EXPECTED_AVERAGE_PROFIT_SQL),
    "discounted_clv": (predicted.run_discounted_clv, predicted.DISCOUNTED_CLV_SQL),
    "clv_scoring": (predicted.run_clv_scoring, predicted.CLV_SCORING_SQL),
    "sheet_union_dedup": (sheets.run_sheet_union_dedup, sheets.SHEET_UNION_DEDUP_SQL),
    "rfm_segments_all_years": (sheets.run_rfm_segments_all_years, sheets.RFM_SEGMENTS_ALL_YEARS_SQL),
    "monthly_kpis": (kpis.run_monthly_kpis, kpis.MONTHLY_KPIS_SQL),
    "monthly_cohort_retention": (kpis.run_monthly_cohort_retention, kpis.MONTHLY_COHORT_RETENTION_SQL),
    "line_feed_validate": (feed.run_line_feed_validate, feed.LINE_FEED_VALIDATE_SQL),
    "feed_rejects": (feed.run_feed_rejects, feed.FEED_REJECTS_SQL),
    "line_feed_upsert": (feed.run_line_feed_upsert, feed.LINE_FEED_UPSERT_SQL),
    "rfm_after_feed": (feed.run_rfm_after_feed, feed.RFM_AFTER_FEED_SQL),
    "feed_stream_daily_sales": (feed_streams.run_feed_stream_daily_sales, feed_streams.FEED_STREAM_DAILY_SALES_SQL),
    "rfm_segment_revenue_share": (rfm.run_rfm_segment_revenue_share, rfm.RFM_SEGMENT_REVENUE_SHARE_SQL),
    "product_pairs": (baskets.run_product_pairs, baskets.PRODUCT_PAIRS_SQL),
    "cancellation_matches": (cancellations.run_cancellation_matches, cancellations.CANCELLATION_MATCHES_SQL),
    "segment_history": (history.run_segment_history, history.SEGMENT_HISTORY_SQL),
    "latest_segment_moves": (history.run_latest_segment_moves, history.LATEST_SEGMENT_MOVES_SQL),
    "customer_metrics_refresh": (refresh.run_customer_metrics_refresh, refresh.CUSTOMER_METRICS_REFRESH_SQL),
    "customer_recommendations": (recommendations.run_customer_recommendations, recommendations.CUSTOMER_RECOMMENDATIONS_SQL),
    "segment_outcomes": (rfm.run_segment_outcomes, rfm.SEGMENT_OUTCOMES_SQL),
    "alive_probability": (predicted.run_alive_probability, predicted.ALIVE_PROBABILITY_SQL),
    "cltv_tier_changes": (historical.run_cltv_tier_changes, historical.CLTV_TIER_CHANGES_SQL),
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def _rows(pdf):
    rows = [tuple(_norm(v) for v in r) for r in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r))


def _same(a, b):
    for u, v in zip(a, b):
        if isinstance(u, float) or isinstance(v, float):
            if u is None or v is None or not math.isclose(float(u), float(v), rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    # "odd" is the small copy of the tables with nulls, repeated rows and repeated keys.
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not there")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, data_dir, name):
    job, sql = CASES[name]
    got = job(spark, data_dir).toPandas()
    con = duckdb.connect()
    for table in ("invoice_lines", "line_feed"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, table + '.parquet')}')")
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = _rows(got), _rows(want)
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not bad, bad[:3]
