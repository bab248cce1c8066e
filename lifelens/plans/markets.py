"""Forecasts per market, and how certain the company-wide forecast is.

Both fit the purchase and spend models many times: once for each market, or
once for each redraw of the customers.  All fits run in the same Spark jobs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.operators.cleaning import predictive_lines
from lifelens.operators.fitting import fit_bgnbd, fit_gamma_gamma
from lifelens.operators.many_fits import by_group, by_redraw, fit_many, forecast_many
from lifelens.operators.summary import lifetime_summary
from lifelens.plans.predicted import PREDICTION_AS_OF, score
from lifelens.schema import SHEET_2010
from lifelens.session import materialize, run_concurrently
from lifelens.sources.sinks import write_table
from lifelens.sources.tables import invoice_lines

# A country with fewer customers than this is too small for models of its own.
LEAST_CUSTOMERS = 30
REDRAWS = 1000
MEASURES = ["expected_purc_1_week", "expected_purc_1_month", "expected_purc_3_month", "clv"]


def _customers(summary: DataFrame, part: F.Column) -> DataFrame:
    """The columns that the fits read, kept for their many passes."""
    return materialize(
        summary.select(
            part.cast("long").alias("part"),
            F.col("frequency").cast("double").alias("x"),
            F.col("recency").alias("tx"),
            "T",
            F.col("monetary").alias("m"),
        ),
        reliable=False,
    )


def market_forecasts(
    lines: DataFrame, as_of: str = PREDICTION_AS_OF, *, least_customers: int = LEAST_CUSTOMERS, months: int = 3, params_path: str | None = None
) -> DataFrame:
    """Customers, expected purchases in three months and their value per market, from models of its own.

    A market is a country with at least `least_customers` repeat customers;
    those of all other countries form one more, without a name.  A customer
    belongs to the country of the latest line.  The fitted parameters are kept
    at `params_path`, one row per market.
    """
    capped = materialize(predictive_lines(lines).select("line_id", "customer_id", "invoice", "invoice_date", "country", "total_price"))
    countries = capped.groupBy("customer_id").agg(F.max_by("country", F.struct("invoice_date", "line_id")).alias("country"))
    summary = materialize(lifetime_summary(capped, as_of).join(countries, "customer_id"))
    spark = lines.sparkSession
    # One row for each country.
    sizes = summary.groupBy("country").count().where(F.col("count") >= least_customers).collect()
    markets = sorted(row["country"] for row in sizes)
    numbers = spark.createDataFrame(list(enumerate(markets)), "part long, country string")
    numbered = summary.join(F.broadcast(numbers), "country", "left")
    customers = _customers(numbered, F.coalesce("part", F.lit(len(markets))))
    keys = sorted(row["part"] for row in customers.select("part").distinct().collect())
    if not keys:
        return spark.createDataFrame([], "country string, customers long, expected_purc_3_month double, clv double")
    fits = fit_many(customers, by_group, keys)
    named = [[*markets, None][key] for key in keys]
    if params_path is not None:
        rows = [(name, *p, *s) for name, p, s in zip(named, fits.purchase.tolist(), fits.spend.tolist(), strict=True)]
        schema = "country string, r double, alpha double, a double, b double, p double, q double, v double"
        write_table(spark.createDataFrame(rows, schema).coalesce(1), params_path)
    sums = forecast_many(customers, by_group, keys, fits, months=months)
    rows = [(name, int(n), purchases, value) for name, (n, _, _, purchases, value) in zip(named, sums.tolist(), strict=True)]
    return spark.createDataFrame(rows, "country string, customers long, expected_purc_3_month double, clv double")


def forecast_ranges(summary: DataFrame, *, redraws: int = REDRAWS, seed: int = 1, months: int = 3) -> DataFrame:
    """Company-wide expected purchases and value with the range that holds nine in ten redraws of the customers.

    A redraw takes as many customers with replacement as there are, fits both
    models anew and adds up their forecast.  How often it takes a customer is
    drawn independently for each, and the sums are scaled to the number of
    customers, which differs from exact redraws by less than one part in it.
    """
    summary = materialize(summary)
    (purchase, _), (spend, _) = run_concurrently(
        lambda: fit_bgnbd(summary, penalizer=0.001), lambda: fit_gamma_gamma(summary, penalizer=0.01)
    )
    estimate = score(summary, purchase, spend, months=months).agg(F.count("*").alias("n"), *(F.sum(m).alias(m) for m in MEASURES)).first()
    customers = _customers(summary, F.xxhash64("customer_id", F.lit(seed)))
    keys = range(redraws)
    fits = fit_many(customers, by_redraw, keys, start=(purchase, spend), gtol=1e-6)
    sums = forecast_many(customers, by_redraw, keys, fits, months=months)
    lower, upper = np.percentile(sums[:, 1:] * (estimate["n"] / sums[:, :1]), [5, 95], axis=0)
    rows = [(m, float(estimate[m]), float(low), float(high)) for m, low, high in zip(MEASURES, lower, upper, strict=True)]
    return summary.sparkSession.createDataFrame(rows, "measure string, estimate double, lower double, upper double")


# -- jobs --------------------------------------------------------------------


def run_market_forecasts(
    spark: SparkSession,
    data_dir: str,
    sheet: str = SHEET_2010,
    as_of: str = PREDICTION_AS_OF,
    least_customers: int = LEAST_CUSTOMERS,
    params_path: str | None = None,
) -> DataFrame:
    """Expected purchases and value of each market, from models fitted to its own customers."""
    return market_forecasts(
        invoice_lines(spark, data_dir, sheet), as_of, least_customers=least_customers, params_path=params_path
    )


def run_forecast_ranges(
    spark: SparkSession,
    data_dir: str,
    sheet: str = SHEET_2010,
    as_of: str = PREDICTION_AS_OF,
    redraws: int = REDRAWS,
    seed: int = 1,
) -> DataFrame:
    """A 90 % range around the company-wide expected purchases and customer value."""
    summary = lifetime_summary(predictive_lines(invoice_lines(spark, data_dir, sheet)), as_of)
    return forecast_ranges(summary, redraws=redraws, seed=seed)
