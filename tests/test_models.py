import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifelens.functions import models as M
from lifelens.operators import fitting
from lifelens.plans.predicted import purchase_calibration


@pytest.fixture()
def one_customer(spark):
    return spark.createDataFrame([(1, 2, 30.43, 38.86, 35.0)], "customer_id long, frequency long, recency double, T double, monetary double")


def test_expected_purchases_with_fixed_parameters(one_customer):
    x, tx, T = "frequency", "recency", "T"
    row = one_customer.select(
        *[M.expected_purchases(t, M.PurchaseParams(), x, tx, T).alias(f"e{t}") for t in (1, 4, 12, 39)]
    ).first()
    assert [round(v, 6) for v in row] == [0.037448, 0.147334, 0.424116, 1.226028]


def test_expected_purchases_for_a_frequent_buyer(spark):
    df = spark.createDataFrame([(200, 52.0, 53.0)], "x long, tx double, T double")
    v = df.select(M.expected_purchases(12, M.PurchaseParams(), "x", "tx", "T")).first()[0]
    assert v == pytest.approx(34.242220, abs=1e-6)


def _numpy_count_probabilities(params, T, kmax):
    r, alpha, a, b = params.r, params.alpha, params.a, params.b

    def lb(u, w):
        return math.lgamma(u) + math.lgamma(w) - math.lgamma(u + w)

    nb = [math.exp(math.lgamma(r + j) - math.lgamma(r) - math.lgamma(j + 1)) * (alpha / (alpha + T)) ** r * (T / (alpha + T)) ** j for j in range(kmax + 1)]
    out = []
    for k in range(kmax + 1):
        p = math.exp(lb(a, b + k) - lb(a, b)) * nb[k]
        if k > 0:
            p += math.exp(lb(a + 1, b + k - 1) - lb(a, b)) * (1 - sum(nb[:k]))
        out.append(p)
    return out


def test_purchase_count_probabilities(spark):
    df = spark.createDataFrame([(39.0,)], "T double")
    probs = M.purchase_count_probabilities(M.PurchaseParams(), F.col("T"), 6)
    row = df.select(*[p.alias(f"p{k}") for k, p in enumerate(probs)]).first()
    assert [round(v, 6) for v in row[:3]] == [0.573786, 0.199395, 0.08543]
    brute = _numpy_count_probabilities(M.PurchaseParams(), 39.0, 3000)
    assert list(row) == pytest.approx(brute[:7], abs=1e-12)
    assert sum(brute) == pytest.approx(1.0, abs=1e-6)
    mean = sum(k * p for k, p in enumerate(brute))
    new_customer = df.select(M.expected_purchases(39, M.PurchaseParams(), "0", "0.0", "0.0")).first()[0]
    assert mean == pytest.approx(1.196723, abs=1e-5)
    assert new_customer == pytest.approx(mean, abs=1e-5)


def test_spend_and_clv_with_fixed_parameters(one_customer):
    x, tx, T, m = "frequency", "recency", "T", "monetary"
    row = one_customer.select(
        M.expected_average_profit(M.SpendParams(), F.col(x), F.col(m)).alias("em"),
        M.discounted_clv(M.PurchaseParams(), M.SpendParams(), x, tx, T, m).alias("clv"),
    ).first()
    assert row["em"] == pytest.approx(34.0)
    assert row["clv"] == pytest.approx(15.282287, abs=1e-6)


def test_calibration_counts(spark):
    df = spark.createDataFrame([(1, 0, 0.0, 39.0, 0.0), (2, 1, 3.0, 39.0, 5.0), (3, 1, 2.0, 20.0, 5.0)], "customer_id long, frequency long, recency double, T double, monetary double")
    out = {r["k"]: r for r in purchase_calibration(df, M.PurchaseParams(), 6).collect()}
    assert [out[k]["actual"] for k in range(7)] == [1, 2, 0, 0, 0, 0, 0]
    assert sum(out[k]["expected"] for k in range(7)) < 3.0


# -- fitting -----------------------------------------------------------------


def _simulate_bgnbd(n, r, alpha, a, b, horizon, rng):
    """Seeded BG/NBD customers: Poisson purchases with a dropout chance after each one."""
    lam = rng.gamma(r, 1.0 / alpha, n)
    p = rng.beta(a, b, n)
    rows = []
    for i in range(n):
        t, x, last = 0.0, 0, 0.0
        alive = True
        while alive:
            t += rng.exponential(1.0 / lam[i])
            if t > horizon:
                break
            x += 1
            last = t
            alive = rng.random() > p[i]
        rows.append((i, x, last, horizon))
    return rows


def _numpy_bgnbd_objective(params, x, tx, T, penalizer):
    r, alpha, a, b = params
    lg = np.vectorize(math.lgamma)
    part = lg(r + x) - math.lgamma(r) + r * math.log(alpha)
    part += lg(b + x) - lg(a + b + x) - math.lgamma(b) + math.lgamma(a + b)
    a1 = -(r + x) * np.log(alpha + T)
    with np.errstate(divide="ignore", invalid="ignore"):
        a2 = np.where(x > 0, np.log(a) - np.log(np.where(x > 0, b + x - 1, 1.0)) - (r + x) * np.log(alpha + tx), -np.inf)
    ll = part + np.logaddexp(a1, a2)
    return -ll.mean() + penalizer * float(np.sum(np.square(params)))


def test_bgnbd_fit_recovers_parameters(spark):
    rng = np.random.default_rng(11)
    rows = _simulate_bgnbd(4000, 0.8, 6.0, 0.9, 3.0, 52.0, rng)
    df = spark.createDataFrame(rows, "customer_id long, frequency long, recency double, T double")
    params, result = fitting.fit_bgnbd(df, penalizer=0.0)
    assert result.converged
    assert params.r == pytest.approx(0.8, rel=0.25)
    assert params.alpha == pytest.approx(6.0, rel=0.3)
    assert params.a == pytest.approx(0.9, rel=0.4)
    assert params.b == pytest.approx(3.0, rel=0.5)


def test_bgnbd_fit_is_a_minimum_of_the_numpy_objective(spark):
    rng = np.random.default_rng(5)
    rows = _simulate_bgnbd(1500, 0.5, 4.0, 0.7, 2.5, 40.0, rng)
    df = spark.createDataFrame(rows, "customer_id long, frequency long, recency double, T double")
    params, result = fitting.fit_bgnbd(df, penalizer=0.001)
    assert result.gradient_norm < 1e-6
    x = np.array([r[1] for r in rows], dtype=float)
    tx = np.array([r[2] for r in rows]) / 40.0
    T = np.array([r[3] for r in rows]) / 40.0
    scaled = np.array([params.r, params.alpha / 40.0, params.a, params.b])
    best = _numpy_bgnbd_objective(scaled, x, tx, T, 0.001)
    for i in range(4):
        for step in (0.98, 1.02):
            moved = scaled.copy()
            moved[i] *= step
            assert _numpy_bgnbd_objective(moved, x, tx, T, 0.001) >= best - 1e-12


def test_gamma_gamma_fit_recovers_parameters(spark):
    rng = np.random.default_rng(3)
    p, q, v, n = 4.0, 3.5, 12.0, 4000
    nu = rng.gamma(q, 1.0 / v, n)
    x = rng.integers(1, 12, n)
    rows = [(i, int(x[i]), float(np.mean(rng.gamma(p, 1.0 / nu[i], x[i])))) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id long, frequency long, monetary double")
    params, result = fitting.fit_gamma_gamma(df, penalizer=0.0)
    assert result.converged
    assert params.p == pytest.approx(p, rel=0.2)
    assert params.q == pytest.approx(q, rel=0.3)
    assert params.v == pytest.approx(v, rel=0.35)


def test_summaries_are_validated_before_fitting(spark):
    bad = spark.createDataFrame([(1, 0, 3.0, 10.0, 1.0), (2, 2, 12.0, 10.0, 1.0)], "customer_id long, frequency long, recency double, T double, monetary double")
    with pytest.raises(fitting.SummaryValidationError):
        fitting.fit_bgnbd(bad)
    with pytest.raises(fitting.SummaryValidationError):
        fitting.fit_gamma_gamma(bad)


def test_special_functions():
    from math import lgamma

    xs = np.array([0.3, 1.0, 2.5, 7.0, 40.0])
    h = 1e-5
    numeric = np.array([(lgamma(x + h) - lgamma(x - h)) / (2 * h) for x in xs])
    assert np.allclose(fitting.digamma(xs), numeric, atol=1e-6)
    numeric2 = (fitting.digamma(xs + h) - fitting.digamma(xs - h)) / (2 * h)
    assert np.allclose(fitting.trigamma(xs), numeric2, rtol=1e-5)


def test_holdout_check_on_data_where_the_model_holds(spark):
    import datetime as dt

    from lifelens.plans.predicted import holdout_purchase_check
    from lifelens.schema import LANDED_SCHEMA

    # Seeded customers who buy as the model says, over 39 calibration and 13 holdout weeks.
    rng = np.random.default_rng(21)
    start = dt.datetime(2011, 1, 1)
    rows, line = [], 0
    lam = rng.gamma(0.9, 1.0 / 5.0, 2500)
    drop = rng.beta(0.8, 3.0, 2500)
    for c in range(2500):
        t = rng.uniform(0, 30)
        alive = True
        while alive and t < 52:
            line += 1
            when = start + dt.timedelta(weeks=float(t))
            rows.append((line, f"{600000 + line}", "S", "item", 1.0, when, 5.0, c + 1, "UK", "Year 2010-2011"))
            alive = rng.random() > drop[c]
            t += rng.exponential(1.0 / lam[c])
    lines = spark.createDataFrame(rows, LANDED_SCHEMA)
    out = holdout_purchase_check(lines, start + dt.timedelta(weeks=39), start + dt.timedelta(weeks=52)).collect()
    actual = sum(r["customers"] * r["actual_mean"] for r in out)
    expected = sum(r["customers"] * r["expected_mean"] for r in out)
    assert sum(r["customers"] for r in out) > 2000
    assert expected == pytest.approx(actual, rel=0.2)


def test_holdout_spend_check_on_data_where_the_model_holds(spark):
    import datetime as dt

    from lifelens.plans.predicted import holdout_spend_check
    from lifelens.schema import LANDED_SCHEMA

    # Seeded customers whose invoice values follow the spend model, two to eight invoices each.
    rng = np.random.default_rng(8)
    start = dt.datetime(2011, 1, 1)
    rows, line = [], 0
    nu = rng.gamma(4.0, 1.0 / 30.0, 1500)
    for c in range(1500):
        for k in range(int(rng.integers(2, 9))):
            line += 1
            when = start + dt.timedelta(days=float(rng.uniform(0, 364)))
            value = float(rng.gamma(3.0, 1.0 / nu[c]))
            rows.append((line, f"{700000 + line}", "S", "item", 1.0, when, round(value, 2), c + 1, "UK", "Year 2010-2011"))
    lines = spark.createDataFrame(rows, LANDED_SCHEMA)
    out = holdout_spend_check(lines, start + dt.timedelta(weeks=39), start + dt.timedelta(weeks=52), penalizer=0.0).collect()
    n = sum(r["customers"] for r in out)
    actual = sum(r["customers"] * r["actual_mean_spend"] for r in out) / n
    expected = sum(r["customers"] * r["expected_mean_spend"] for r in out) / n
    assert n > 500
    assert expected == pytest.approx(actual, rel=0.15)


def test_stored_parameters_round_trip_into_scoring(spark, data_root, scratch_dir):
    import os

    from lifelens.plans import predicted

    data_dir = os.path.join(data_root, "sf0.01")
    purchase_path, spend_path = os.path.join(scratch_dir, "purchase"), os.path.join(scratch_dir, "spend")
    fitted = predicted.run_bgnbd_fit(spark, data_dir, params_path=purchase_path).first()
    predicted.run_gamma_gamma_fit(spark, data_dir, params_path=spend_path)
    loaded = predicted.load_purchase_params(spark, purchase_path)
    assert (loaded.r, loaded.alpha, loaded.a, loaded.b) == (fitted["r"], fitted["alpha"], fitted["a"], fitted["b"])
    spend = predicted.load_spend_params(spark, spend_path)
    from_paths = predicted.run_clv_scoring(
        spark, data_dir, purchase_params_path=purchase_path, spend_params_path=spend_path
    ).orderBy("customer_id")
    direct = predicted.run_clv_scoring(spark, data_dir, purchase=loaded, spend=spend).orderBy("customer_id")
    assert [tuple(r) for r in from_paths.collect()] == [tuple(r) for r in direct.collect()]
