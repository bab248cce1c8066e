import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifelens.functions import models as M
from lifelens.operators.fitting import fit_bgnbd, fit_gamma_gamma, newton_steps
from lifelens.operators.many_fits import fit_many, forecast_many
from lifelens.plans import predicted
from lifelens.plans.markets import MEASURES, forecast_ranges, run_market_forecasts
from lifelens.session import materialize


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def summary(spark, data_dir):
    return materialize(predicted.run_lifetime_summary(spark, data_dir))


def test_each_market_equals_a_separate_run_on_its_customers(spark, data_dir, summary, scratch_dir):
    lines = predicted.predictive_lines(predicted.invoice_lines(spark, data_dir, "Year 2010-2011"))
    latest = lines.groupBy("customer_id").agg(F.max_by("country", F.struct("invoice_date", "line_id")).alias("country"))
    counts = {r["country"]: r["count"] for r in summary.join(latest, "customer_id").groupBy("country").count().collect()}
    got = {r.country: r for r in run_market_forecasts(spark, data_dir, least_customers=10, params_path=f"{scratch_dir}/p").collect()}
    assert set(got) == {c for c, n in counts.items() if n >= 10} | {None}
    assert sum(r.customers for r in got.values()) == sum(counts.values())
    stored = {r.country: r for r in spark.read.parquet(f"{scratch_dir}/p").collect()}
    for country in (max(counts, key=counts.get), None):
        named = [c for c in got if c is not None]
        mine = F.col("country") == country if country else ~F.col("country").isin(named)
        own = materialize(summary.join(latest.where(mine), "customer_id").drop("country"))
        purchase, spend = fit_bgnbd(own, penalizer=0.001)[0], fit_gamma_gamma(own, penalizer=0.01)[0]
        want = predicted.score(own, purchase, spend).agg(F.count("*"), F.sum("expected_purc_3_month"), F.sum("clv")).first()
        assert tuple(got[country])[1:] == pytest.approx(tuple(want), rel=1e-6)
        row = stored[country]
        assert [row.r, row.alpha, row.a, row.b] == pytest.approx([purchase.r, purchase.alpha, purchase.a, purchase.b], rel=1e-4)
        assert [row.p, row.q, row.v] == pytest.approx([spend.p, spend.q, spend.v], rel=1e-4)


def test_ranges_lie_where_those_of_exact_redraws_do(spark, summary):
    got = {r.measure: r for r in forecast_ranges(summary, redraws=1000).collect()}
    # Exact redraws: n draws with replacement, customers numbered from 0.
    rows = summary.orderBy("customer_id").collect()
    n = len(rows)
    table = [(i, float(r.frequency), r.recency, r.T, r.monetary) for i, r in enumerate(rows)]
    customers = spark.createDataFrame(table, "part long, x double, tx double, T double, m double").coalesce(1).cache()
    drawn = np.random.default_rng(11).multinomial(n, np.full(n, 1 / n), 600).astype(float)

    def exactly(c, keys):
        for start in range(0, len(keys), 50):
            problems = np.arange(start, min(start + 50, len(keys)))
            yield slice(None), problems, drawn[keys[problems]][:, c["part"]]

    near = M.PurchaseParams(2.9, 10.0, 0.5, 4.0), M.SpendParams(3.6, 0.3, 3.6)
    fits = fit_many(customers, exactly, range(600), start=near, gtol=1e-6)
    sums = forecast_many(customers, exactly, range(600), fits)
    assert sums[:, 0].tolist() == [n] * 600
    for i, measure in enumerate(MEASURES, 1):
        r = got[measure]
        below = [(sums[:, i] <= bound).mean() for bound in (r.lower, r.upper)]
        assert 0.02 < below[0] < 0.08 and 0.92 < below[1] < 0.98, (measure, below)
        assert r.lower < r.estimate < r.upper


def test_near_the_minimum_one_point_is_tried_at_a_time():
    def bowl(theta):
        return float(((theta - 0.5) ** 2).sum()), 2 * (theta - 0.5), 2 * np.eye(2)

    steps, asked = newton_steps(np.array([0.4, 0.6]), near=True), []
    try:
        points = next(steps)
        while True:
            asked.append(len(points))
            points = steps.send([bowl(p) for p in points])
    except StopIteration as end:
        assert end.value.converged and np.allclose(end.value.params, 0.5)
    assert set(asked) == {1}
