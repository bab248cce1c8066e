"""Physical-plan checks: filters reach the scan, no row-at-a-time Python, no global windows."""

import os
import re

import pytest

from lifelens.plans import feed, historical, kpis, predicted, rfm, sheets


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_metadata(df, key):
    """The untruncated scan metadata entry (such as PushedFilters) of each file scan in the plan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = []
    for i in range(leaves.size()):
        meta = leaves.apply(i).metadata()
        value = meta.get(key)
        if value.isDefined():
            out.append(value.get())
    return out


JOBS = {
    "rfm_segments": rfm.run_rfm_segments,
    "historical_cltv": historical.run_historical_cltv,
    "clv_scoring": predicted.run_clv_scoring,
    "monthly_cohort_retention": kpis.run_monthly_cohort_retention,
    "monthly_kpis": kpis.run_monthly_kpis,
    "line_feed_upsert": feed.run_line_feed_upsert,
    "rfm_segments_all_years": sheets.run_rfm_segments_all_years,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_udfs_and_no_unpartitioned_windows(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_sheet_and_null_filters_reach_the_scan(spark, data_dir):
    from lifelens.operators.cleaning import clean_lines
    from lifelens.sources.tables import invoice_lines

    (pushed,) = _scan_metadata(clean_lines(invoice_lines(spark, data_dir, "Year 2009-2010"), "rfm"), "PushedFilters")
    assert "EqualTo(sheet,Year 2009-2010)" in pushed
    assert "IsNotNull(customer_id)" in pushed


def test_profiling_reads_only_needed_columns(spark, data_dir):
    from lifelens.plans import profiling

    (schema,) = _scan_metadata(profiling.run_product_quantity(spark, data_dir), "ReadSchema")
    fields = schema[len("struct<"):-1].split(",")
    assert set(c.split(":")[0] for c in fields) == {"description", "quantity", "sheet"}
