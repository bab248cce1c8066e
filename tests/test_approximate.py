"""Approximate jobs against exact brute-force answers on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from lifelens.functions.expressions import money_sum, month_start
from lifelens.operators.cleaning import clean_lines
from lifelens.plans import kpis, rfm
from lifelens.sources.tables import invoice_lines


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_customers_within_bounds(spark, data_dir):
    got = {(r["month"], r["country"]): r["customers"] for r in kpis.run_approx_distinct_customers(spark, data_dir).collect()}
    exact = (
        invoice_lines(spark, data_dir)
        .where(F.col("invoice_date").isNotNull())
        .groupBy(month_start(F.col("invoice_date")).alias("month"), "country")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    close = 0
    for r in exact:
        est, n = got[(r["month"], r["country"])], r["n"]
        if n == 0:
            assert est == 0
            close += 1
            continue
        assert abs(est - n) <= 0.15 * n
        close += abs(est - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_approx_spend_quantiles_rank_error(spark, data_dir):
    out = sorted((r["level"], r["value"]) for r in kpis.run_approx_spend_quantiles(spark, data_dir).collect())
    spend = (
        clean_lines(invoice_lines(spark, data_dir, "Year 2009-2010"), "rfm")
        .groupBy("customer_id")
        .agg(money_sum(F.col("total_price")).alias("s"))
    )
    values = sorted(r["s"] for r in spend.collect())
    n = len(values)
    previous = None
    for level, value in out:
        assert value in values
        assert sum(v <= value for v in values) >= (level - 0.01) * n
        assert sum(v >= value for v in values) >= (1 - level - 0.01) * n
        assert previous is None or value >= previous
        previous = value


def test_approx_rfm_agrees_with_exact_for_most_customers(spark, data_dir):
    approx = {r["customer_id"]: r["segment"] for r in kpis.run_approx_rfm_segments(spark, data_dir).collect()}
    exact = {r["customer_id"]: r["segment"] for r in rfm.run_rfm_segments(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    same = sum(approx[c] == exact[c] for c in exact)
    assert same >= 0.9 * len(exact)
