"""The whole forecast against an independent recomputation with NumPy and pandas."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from lifelens.operators import fitting
from lifelens.plans import predicted

lgamma = np.vectorize(math.lgamma)


def purchase_objective(theta, x, tx, T, penalizer):
    r, alpha, a, b = np.exp(theta)
    start = lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
    start += lgamma(a + b) + lgamma(b + x) - math.lgamma(b) - lgamma(a + b + x)
    alive = -(r + x) * np.log(alpha + T)
    gone = math.log(a) - np.log(b + x - 1) - (r + x) * np.log(alpha + tx)
    return -np.mean(start + np.logaddexp(alive, gone)) + penalizer * np.sum(np.exp(theta) ** 2)


def spend_objective(theta, x, m, penalizer):
    p, q, v = np.exp(theta)
    value = lgamma(p * x + q) - lgamma(p * x) - math.lgamma(q) + q * math.log(v)
    value += (p * x - 1) * np.log(m) + p * x * np.log(x) - (p * x + q) * np.log(x * m + v)
    return -np.mean(value) + penalizer * np.sum(np.exp(theta) ** 2)


def assert_minimum(objective, params):
    theta, best = np.log(params), objective(np.log(params))
    for i in range(len(theta)):
        step = np.eye(len(theta))[i]
        slope = (objective(theta + 1e-4 * step) - objective(theta - 1e-4 * step)) / 2e-4
        assert abs(slope) < 1e-5
        assert min(objective(theta + 0.05 * step), objective(theta - 0.05 * step)) > best


def expected(t, params, x, tx, T):
    """The textbook form of the expectation, with its series summed term by term."""
    r, alpha, a, b = params
    z = t / (alpha + T + t)
    term, total = np.ones_like(z), np.ones_like(z)
    for k in range(5000):
        term = term * (r + x + k) * (b + x + k) / ((a + b + x - 1 + k) * (k + 1)) * z
        total += term
    grown = 1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * total
    return (a + b + x - 1) / (a - 1) * grown / (1 + a / (b + x - 1) * ((alpha + T) / (alpha + tx)) ** (r + x))


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def forecast(spark, data_dir):
    return predicted.run_predicted_cltv(spark, data_dir).toPandas()


def test_forecast_is_the_penalised_minimum_scored_and_tiered(spark, data_dir, forecast):
    found = forecast.sort_values("customer_id", ignore_index=True)
    summary = predicted.run_lifetime_summary(spark, data_dir).toPandas().sort_values("customer_id", ignore_index=True)
    pd.testing.assert_frame_equal(found[summary.columns], summary, check_dtype=False)
    x, tx, T, m = (found[c].to_numpy(float) for c in ("frequency", "recency", "T", "monetary"))

    purchase = np.array(predicted.run_bgnbd_fit(spark, data_dir).first())
    spend = np.array(predicted.run_gamma_gamma_fit(spark, data_dir).first())
    scaled = purchase / [1, T.max(), 1, 1]
    assert_minimum(lambda theta: purchase_objective(theta, x, tx / T.max(), T / T.max(), 0.001), scaled)
    assert_minimum(lambda theta: spend_objective(theta, x, m, 0.01), spend)

    for name, weeks in (("expected_purc_1_week", 1), ("expected_purc_1_month", 4), ("expected_purc_3_month", 12)):
        assert found[name].to_numpy() == pytest.approx(expected(weeks, purchase, x, tx, T), rel=1e-6)
    p, q, v = spend
    profit = p * (v + x * m) / (p * x + q - 1)
    assert found["expected_average_profit"].to_numpy() == pytest.approx(profit, rel=1e-9)
    by_month = np.diff([np.zeros_like(x)] + [expected(4.345 * i, purchase, x, tx, T) for i in (1, 2, 3)], axis=0)
    clv = profit * sum(month / 1.01**i for i, month in enumerate(by_month, start=1))
    assert found["clv"].to_numpy() == pytest.approx(clv, rel=1e-6)
    assert list(found["segment"]) == list(pd.qcut(found["clv"], 4, labels=["D", "C", "B", "A"]))


def test_reports_follow_from_the_forecast(spark, data_dir, forecast):
    tiers = {r["segment"]: r for r in predicted.run_predicted_tier_summary(spark, data_dir).collect()}
    for segment, rows in forecast.groupby("segment"):
        assert tiers[segment]["customers"] == len(rows)
        assert tiers[segment]["clv_mean"] == pytest.approx(rows["clv"].mean())
        assert tiers[segment]["monetary_sum"] == pytest.approx(rows["monetary"].sum())

    def best(column, k):
        return list(forecast.sort_values([column, "customer_id"], ascending=[False, True])["customer_id"].head(k))

    by_value = predicted.run_top_customers_by_clv(spark, data_dir).toPandas().sort_values("rank")
    assert list(by_value["customer_id"]) == best("clv", 50)
    assert list(by_value["customer_id"][by_value["in_top_10"]]) == best("clv", 10)
    often = predicted.run_top_customers_by_expected_purchases(spark, data_dir).toPandas()
    assert sorted(often["customer_id"]) == sorted(best("expected_purc_1_week", 10))
    dear = predicted.run_top_customers_by_expected_profit(spark, data_dir).toPandas()
    assert sorted(dear["customer_id"]) == sorted(best("expected_average_profit", 10))


def test_a_fit_that_is_cut_short_is_an_error(spark, data_dir):
    with pytest.raises(fitting.ConvergenceError):
        fitting.fit_bgnbd(predicted.run_lifetime_summary(spark, data_dir), max_iter=1)
