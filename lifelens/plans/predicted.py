"""Predicted customer lifetime value from BG/NBD and Gamma-Gamma models.

Plan: one scan of the sheet with pushed-down cleaning filters, one more
for the capping limits, one shuffle by customer into a
checkpointed summary, the two fits side by side (one short Spark job per
optimiser iteration; the summary stays on the executors), then one
projection that scores every customer (each expected-purchase series is
evaluated once per horizon), and the quartile edges of clv from the
distributed order-statistic job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lifelens.functions import models as M
from lifelens.operators.cleaning import predictive_lines
from lifelens.operators.fitting import fit_bgnbd, fit_gamma_gamma
from lifelens.operators.profiling import top_k
from lifelens.operators.summary import lifetime_summary, repeat_purchase_summary
from lifelens.plans.historical import tier_column, tier_summary
from lifelens.schema import SHEET_2010
from lifelens.session import materialize, run_concurrently
from lifelens.sources.sinks import write_csv, write_table
from lifelens.sources.tables import invoice_lines

PREDICTION_AS_OF = "2011-12-11 00:00:00"

PREDICTED_COLUMNS = [
    "customer_id",
    "recency",
    "T",
    "frequency",
    "monetary",
    "expected_purc_1_week",
    "expected_purc_1_month",
    "expected_purc_3_month",
    "expected_average_profit",
    "clv",
    "segment",
]
PREDICTED_MEASURES = PREDICTED_COLUMNS[1:-1]


def purchase_params_frame(spark: SparkSession, params: M.PurchaseParams) -> DataFrame:
    return spark.createDataFrame([(params.r, params.alpha, params.a, params.b)], "r double, alpha double, a double, b double")


def spend_params_frame(spark: SparkSession, params: M.SpendParams) -> DataFrame:
    return spark.createDataFrame([(params.p, params.q, params.v)], "p double, q double, v double")


def save_params(df: DataFrame, path: str) -> None:
    """Store fitted parameters as a one-row table for later scoring."""
    write_table(df.coalesce(1), path)


def load_purchase_params(spark: SparkSession, path: str) -> M.PurchaseParams:
    row = spark.read.parquet(path).first()
    return M.PurchaseParams(row["r"], row["alpha"], row["a"], row["b"])


def load_spend_params(spark: SparkSession, path: str) -> M.SpendParams:
    row = spark.read.parquet(path).first()
    return M.SpendParams(row["p"], row["q"], row["v"])


def score(
    summary: DataFrame,
    purchase: M.PurchaseParams,
    spend: M.SpendParams,
    *,
    months: int = 3,
    discount_rate: float = 0.01,
) -> DataFrame:
    """Expected purchases in 1, 4 and 12 weeks, expected spend per purchase, discounted CLV and tier."""
    x, tx, T, m = "frequency", "recency", "T", "monetary"
    # Each series is evaluated once per horizon in a first projection; the
    # discounted value then reuses the monthly columns.
    monthly = [f"_month_{i}" for i in range(1, months + 1)]
    series = summary.select(
        "customer_id",
        "recency",
        "T",
        "frequency",
        "monetary",
        M.expected_purchases(1, purchase, x, tx, T).alias("expected_purc_1_week"),
        M.expected_purchases(4, purchase, x, tx, T).alias("expected_purc_1_month"),
        M.expected_purchases(12, purchase, x, tx, T).alias("expected_purc_3_month"),
        M.expected_average_profit(spend, F.col(x), F.col(m)).alias("expected_average_profit"),
        *[M.expected_purchases(t, purchase, x, tx, T).alias(c) for t, c in zip(M.month_horizons(months), monthly)],
    )
    scored = materialize(series, reliable=False)
    scored = scored.withColumn(
        "clv", M.discount_monthly(F.col("expected_average_profit"), [F.col(c) for c in monthly], discount_rate)
    ).drop(*monthly)
    return scored.withColumn("segment", tier_column(scored, "clv")).select(*PREDICTED_COLUMNS)


def predicted_cltv(
    lines: DataFrame,
    as_of: str | dt.datetime = PREDICTION_AS_OF,
    *,
    months: int = 3,
    discount_rate: float = 0.01,
    purchase_penalizer: float = 0.001,
    spend_penalizer: float = 0.01,
    csv_path: str | None = None,
    params_path: str | None = None,
) -> DataFrame:
    """Fit both models on the repeat-customer summary and score every summary customer."""
    out = forecast(
        materialize(lifetime_summary(predictive_lines(lines), as_of)),
        months=months,
        discount_rate=discount_rate,
        purchase_penalizer=purchase_penalizer,
        spend_penalizer=spend_penalizer,
        params_path=params_path,
    )
    if csv_path is not None:
        write_csv(out, csv_path)
    return out


def forecast(
    summary: DataFrame,
    *,
    months: int = 3,
    discount_rate: float = 0.01,
    purchase_penalizer: float = 0.001,
    spend_penalizer: float = 0.01,
    params_path: str | None = None,
) -> DataFrame:
    """Fit both models on a materialised customer summary and score its customers."""
    (purchase, _), (spend, _) = run_concurrently(
        lambda: fit_bgnbd(summary, penalizer=purchase_penalizer),
        lambda: fit_gamma_gamma(summary, penalizer=spend_penalizer),
    )
    if params_path is not None:
        spark = summary.sparkSession
        save_params(purchase_params_frame(spark, purchase), f"{params_path}/purchase")
        save_params(spend_params_frame(spark, spend), f"{params_path}/spend")
    return score(summary, purchase, spend, months=months, discount_rate=discount_rate)


def purchase_calibration(summary: DataFrame, params: M.PurchaseParams, max_count: int = 6) -> DataFrame:
    """Actual against model-expected customers per purchase count k = 0..max_count."""
    probs = M.purchase_count_probabilities(params, F.col("T"), max_count)
    aggs = []
    for k in range(max_count + 1):
        aggs += [F.count_if(F.col("frequency") == k).alias(f"a{k}"), F.sum(probs[k]).alias(f"e{k}")]
    row = summary.agg(*aggs)
    stack = ", ".join(f"{k}, a{k}, e{k}" for k in range(max_count + 1))
    return row.selectExpr(f"stack({max_count + 1}, {stack}) AS (k, actual, expected)").select(
        F.col("k").cast("int"), F.col("actual").cast("long"), F.coalesce(F.col("expected"), F.lit(0.0)).alias("expected")
    )


# -- jobs --------------------------------------------------------------------


def run_lifetime_summary(spark: SparkSession, data_dir: str, sheet: str = SHEET_2010, as_of: str = PREDICTION_AS_OF) -> DataFrame:
    """Repeat-customer summary (recency, T, frequency, monetary) from the capped lines."""
    return lifetime_summary(predictive_lines(invoice_lines(spark, data_dir, sheet)), as_of)


def run_lifetime_summary_repeat(
    spark: SparkSession, data_dir: str, sheet: str = SHEET_2010, as_of: str = PREDICTION_AS_OF
) -> DataFrame:
    """Summary with repeat purchases only and one-time buyers kept."""
    return repeat_purchase_summary(predictive_lines(invoice_lines(spark, data_dir, sheet)), as_of)


def run_bgnbd_fit(
    spark: SparkSession, data_dir: str, penalizer: float = 0.001, params_path: str | None = None
) -> DataFrame:
    """Fitted BG/NBD parameters r, alpha, a, b; stored at `params_path` for later scoring when given."""
    params, _ = fit_bgnbd(materialize(run_lifetime_summary(spark, data_dir)), penalizer=penalizer)
    out = purchase_params_frame(spark, params)
    if params_path is not None:
        save_params(out, params_path)
    return out


def run_gamma_gamma_fit(
    spark: SparkSession, data_dir: str, penalizer: float = 0.01, params_path: str | None = None
) -> DataFrame:
    """Fitted Gamma-Gamma parameters p, q, v; stored at `params_path` for later scoring when given."""
    params, _ = fit_gamma_gamma(materialize(run_lifetime_summary(spark, data_dir)), penalizer=penalizer)
    out = spend_params_frame(spark, params)
    if params_path is not None:
        save_params(out, params_path)
    return out


def run_expected_purchases(spark: SparkSession, data_dir: str, params: M.PurchaseParams = M.PurchaseParams()) -> DataFrame:
    """Expected purchases of each summary customer in 1, 4 and 12 weeks."""
    s = run_lifetime_summary(spark, data_dir)
    x, tx, T = "frequency", "recency", "T"
    return s.select(
        "customer_id",
        M.expected_purchases(1, params, x, tx, T).alias("expected_purc_1_week"),
        M.expected_purchases(4, params, x, tx, T).alias("expected_purc_1_month"),
        M.expected_purchases(12, params, x, tx, T).alias("expected_purc_3_month"),
    )


def run_alive_probability(
    spark: SparkSession,
    data_dir: str,
    params: M.PurchaseParams = M.PurchaseParams(),
    purchase_params_path: str | None = None,
) -> DataFrame:
    """Probability that each summary customer is still active, under given or stored parameters."""
    if purchase_params_path is not None:
        params = load_purchase_params(spark, purchase_params_path)
    return run_lifetime_summary(spark, data_dir).select(
        "customer_id", M.alive_probability(params, "frequency", "recency", "T").alias("alive_probability")
    )


def run_expected_purchases_total(
    spark: SparkSession, data_dir: str, params: M.PurchaseParams = M.PurchaseParams()
) -> DataFrame:
    """Company-wide expected purchases in 1, 4 and 12 weeks."""
    e = run_expected_purchases(spark, data_dir, params)
    return e.agg(
        F.sum("expected_purc_1_week").alias("total_1_week"),
        F.sum("expected_purc_1_month").alias("total_1_month"),
        F.sum("expected_purc_3_month").alias("total_3_month"),
    )


def run_purchase_calibration(
    spark: SparkSession, data_dir: str, params: M.PurchaseParams = M.PurchaseParams(), max_count: int = 6
) -> DataFrame:
    """Actual and expected customers per purchase count."""
    return purchase_calibration(run_lifetime_summary(spark, data_dir), params, max_count)


def run_expected_average_profit(spark: SparkSession, data_dir: str, params: M.SpendParams = M.SpendParams()) -> DataFrame:
    """Expected spend per purchase of each summary customer."""
    s = run_lifetime_summary(spark, data_dir)
    return s.select("customer_id", M.expected_average_profit(params, F.col("frequency"), F.col("monetary")).alias("expected_average_profit"))


def run_discounted_clv(
    spark: SparkSession,
    data_dir: str,
    purchase: M.PurchaseParams = M.PurchaseParams(),
    spend: M.SpendParams = M.SpendParams(),
    months: int = 3,
    discount_rate: float = 0.01,
) -> DataFrame:
    """Discounted expected spend of each summary customer over the next months."""
    s = run_lifetime_summary(spark, data_dir)
    x, tx, T, m = "frequency", "recency", "T", "monetary"
    return s.select(
        "customer_id",
        M.discounted_clv(purchase, spend, x, tx, T, m, months=months, discount_rate=discount_rate).alias("clv"),
    )


def run_clv_scoring(
    spark: SparkSession,
    data_dir: str,
    purchase: M.PurchaseParams = M.PurchaseParams(),
    spend: M.SpendParams = M.SpendParams(),
    months: int = 3,
    discount_rate: float = 0.01,
    purchase_params_path: str | None = None,
    spend_params_path: str | None = None,
) -> DataFrame:
    """Score summary customers with given parameters, or with parameters stored by the fit jobs."""
    if purchase_params_path is not None:
        purchase = load_purchase_params(spark, purchase_params_path)
    if spend_params_path is not None:
        spend = load_spend_params(spark, spend_params_path)
    return score(run_lifetime_summary(spark, data_dir), purchase, spend, months=months, discount_rate=discount_rate)


def run_predicted_cltv(
    spark: SparkSession,
    data_dir: str,
    sheet: str = SHEET_2010,
    as_of: str = PREDICTION_AS_OF,
    months: int = 3,
    purchase_penalizer: float = 0.001,
    spend_penalizer: float = 0.01,
    csv_path: str | None = None,
) -> DataFrame:
    """Fitted forecasts, discounted three-month value and tier per repeat customer."""
    return predicted_cltv(
        invoice_lines(spark, data_dir, sheet),
        as_of,
        months=months,
        purchase_penalizer=purchase_penalizer,
        spend_penalizer=spend_penalizer,
        csv_path=csv_path,
    )


def run_predicted_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sum of each predicted measure per value tier."""
    return tier_summary(run_predicted_cltv(spark, data_dir), PREDICTED_MEASURES)


def run_top_customers_by_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 and the 50 customers with the highest predicted value, marked by list."""
    pred = run_predicted_cltv(spark, data_dir)
    top50 = top_k(pred, "clv", "customer_id", 50)
    # The window runs over the 50 rows left after the top-k, never over all customers.
    ranked = top50.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("clv"), "customer_id")))
    return ranked.withColumn("in_top_10", F.col("rank") <= 10)


def run_top_customers_by_expected_purchases(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The customers expected to buy most often in the next week under the fitted model."""
    return top_k(run_predicted_cltv(spark, data_dir), "expected_purc_1_week", "customer_id", k)


def run_top_customers_by_expected_profit(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The customers with the highest expected spend per purchase under the fitted model."""
    return top_k(run_predicted_cltv(spark, data_dir), "expected_average_profit", "customer_id", k)


# -- the same results as DuckDB SQL over the view invoice_lines, for tests --


def _summary_sql() -> str:
    from lifelens.plans.profiling import CLEAN_LINES_PREDICTIVE_SQL

    return f"""
SELECT customer_id,
       floor((epoch_us(max(invoice_date)) - epoch_us(min(invoice_date))) / 86400000000.0) / 7.0 AS recency,
       floor((epoch_us(TIMESTAMP '2011-12-11 00:00:00') - epoch_us(min(invoice_date))) / 86400000000.0) / 7.0 AS T,
       count(DISTINCT invoice) AS frequency,
       CAST(sum(CAST(total_price AS DECIMAL(28,8))) AS DOUBLE) / count(DISTINCT invoice) AS monetary
FROM ({CLEAN_LINES_PREDICTIVE_SQL}) GROUP BY customer_id HAVING count(DISTINCT invoice) > 1
"""


LIFETIME_SUMMARY_SQL = _summary_sql()


def _repeat_summary_sql() -> str:
    from lifelens.plans.profiling import CLEAN_LINES_PREDICTIVE_SQL

    return f"""
WITH inv AS (
  SELECT customer_id, invoice, min(invoice_date) AS inv_first, max(invoice_date) AS inv_last,
         sum(CAST(total_price AS DECIMAL(28,8))) AS inv_total
  FROM ({CLEAN_LINES_PREDICTIVE_SQL}) GROUP BY customer_id, invoice
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY inv_first, invoice) AS pos FROM inv
),
per AS (
  SELECT customer_id, min(inv_first) AS first, max(inv_last) AS last, count(*) - 1 AS frequency,
         sum(CASE WHEN pos > 1 THEN inv_total ELSE 0 END) AS later
  FROM ordered GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN frequency > 0 THEN floor((epoch_us(last) - epoch_us(first)) / 86400000000.0) / 7.0 ELSE 0.0 END AS recency,
       floor((epoch_us(TIMESTAMP '2011-12-11 00:00:00') - epoch_us(first)) / 86400000000.0) / 7.0 AS T,
       frequency,
       CASE WHEN frequency > 0 THEN CAST(later AS DOUBLE) / frequency ELSE 0.0 END AS monetary
FROM per
"""


LIFETIME_SUMMARY_REPEAT_SQL = _repeat_summary_sql()

_R, _ALPHA, _A, _B = 0.243, 4.414, 0.793, 2.426
_P, _Q, _V = 6.0, 4.0, 15.0

# E(t) per summary customer at the horizons used by the scoring jobs: 1, 4 and 12
# weeks, and one to three months of 4.345 weeks.  The Gauss series runs 400 terms.
_EXPECTED_SQL = f"""
WITH RECURSIVE s AS ({LIFETIME_SUMMARY_SQL}),
h AS (
  SELECT hz FROM (VALUES (1.0), (4.0), (12.0), (CAST(4.345 AS DOUBLE)), (CAST(4.345 AS DOUBLE) * 2),
                        (CAST(4.345 AS DOUBLE) * 3)) v(hz)
),
base AS (
  SELECT customer_id, frequency AS x, recency AS tx, s.T AS age, h.hz, h.hz / ({_ALPHA} + s.T + h.hz) AS z,
         {_A} + {_B} - 1.0 + frequency AS c
  FROM s, h
),
ser(customer_id, hz, k, term, total) AS (
  SELECT customer_id, hz, 0, CAST(1.0 AS DOUBLE), CAST(1.0 AS DOUBLE) FROM base
  UNION ALL
  SELECT ser.customer_id, ser.hz, ser.k + 1,
         ser.term * ({_A} + {_B} - 1.0 - {_R} + ser.k) * ({_A} - 1.0 + ser.k) / ((base.c + ser.k) * (ser.k + 1)) * base.z,
         ser.total + ser.term * ({_A} + {_B} - 1.0 - {_R} + ser.k) * ({_A} - 1.0 + ser.k) / ((base.c + ser.k) * (ser.k + 1)) * base.z
  FROM ser JOIN base ON ser.customer_id = base.customer_id AND ser.hz = base.hz
  WHERE ser.k < 400
),
e AS (
  SELECT base.customer_id, base.hz,
         base.c / ({_A} - 1.0) * (1.0 - pow(1.0 - base.z, {_A} - 1.0) * ser.total)
         / (1.0 + CASE WHEN base.x > 0 THEN {_A} / ({_B} + base.x - 1.0)
                       * pow(({_ALPHA} + base.age) / ({_ALPHA} + base.tx), {_R} + base.x) ELSE 0.0 END) AS e
  FROM base JOIN ser ON ser.customer_id = base.customer_id AND ser.hz = base.hz AND ser.k = 400
)
SELECT s.customer_id, s.recency, s.T, s.frequency, s.monetary,
       max(CASE WHEN e.hz = 1.0 THEN e.e END) AS e1,
       max(CASE WHEN e.hz = 4.0 THEN e.e END) AS e4,
       max(CASE WHEN e.hz = 12.0 THEN e.e END) AS e12,
       max(CASE WHEN e.hz = CAST(4.345 AS DOUBLE) THEN e.e END) AS m1,
       max(CASE WHEN e.hz = CAST(4.345 AS DOUBLE) * 2 THEN e.e END) AS m2,
       max(CASE WHEN e.hz = CAST(4.345 AS DOUBLE) * 3 THEN e.e END) AS m3
FROM s JOIN e USING (customer_id)
GROUP BY s.customer_id, s.recency, s.T, s.frequency, s.monetary
"""

EXPECTED_PURCHASES_SQL = f"""
SELECT customer_id, e1 AS expected_purc_1_week, e4 AS expected_purc_1_month, e12 AS expected_purc_3_month
FROM ({_EXPECTED_SQL})
"""

EXPECTED_PURCHASES_TOTAL_SQL = f"""
SELECT sum(e1) AS total_1_week, sum(e4) AS total_1_month, sum(e12) AS total_3_month FROM ({_EXPECTED_SQL})
"""

EXPECTED_AVERAGE_PROFIT_SQL = f"""
SELECT customer_id, {_P} * ({_V} + frequency * monetary) / ({_P} * frequency + {_Q} - 1.0) AS expected_average_profit
FROM ({LIFETIME_SUMMARY_SQL})
"""

_CLV_SQL = f"""
SELECT *, {_P} * ({_V} + frequency * monetary) / ({_P} * frequency + {_Q} - 1.0) AS expected_average_profit,
       {_P} * ({_V} + frequency * monetary) / ({_P} * frequency + {_Q} - 1.0)
       * ((m1 - 0.0) / 1.01 + (m2 - m1) / pow(1.01, 2) + (m3 - m2) / pow(1.01, 3)) AS clv
FROM ({_EXPECTED_SQL})
"""

DISCOUNTED_CLV_SQL = f"SELECT customer_id, clv FROM ({_CLV_SQL})"

CLV_SCORING_SQL = f"""
WITH v AS ({_CLV_SQL}),
r AS (SELECT *, rank() OVER (ORDER BY clv) AS rk, count(*) OVER () AS cnt FROM v)
SELECT customer_id, recency, T, frequency, monetary, e1 AS expected_purc_1_week, e4 AS expected_purc_1_month,
       e12 AS expected_purc_3_month, expected_average_profit, clv,
       ['D', 'C', 'B', 'A'][greatest(1, (4 * (rk - 1) + cnt - 2) // (cnt - 1))] AS segment
FROM r
"""

PURCHASE_CALIBRATION_SQL = f"""
WITH s AS ({LIFETIME_SUMMARY_SQL}),
k AS (SELECT CAST(range AS INTEGER) AS k FROM range(0, 7)),
nb AS (
  SELECT s.customer_id, k.k,
         exp(lgamma({_R} + k.k) - lgamma({_R}) - lgamma(k.k + 1.0))
         * pow({_ALPHA} / ({_ALPHA} + s.T), {_R}) * pow(s.T / ({_ALPHA} + s.T), k.k) AS nb
  FROM s, k
),
cum AS (
  SELECT *, coalesce(sum(nb) OVER (PARTITION BY customer_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS before
  FROM nb
),
p AS (
  SELECT k,
         exp(lgamma({_A}) + lgamma({_B} + k) - lgamma({_A} + {_B} + k) - (lgamma({_A}) + lgamma({_B}) - lgamma({_A} + {_B}))) * nb
         + CASE WHEN k > 0 THEN exp(lgamma({_A} + 1.0) + lgamma({_B} + k - 1.0) - lgamma({_A} + {_B} + k)
                                    - (lgamma({_A}) + lgamma({_B}) - lgamma({_A} + {_B}))) * (1.0 - before)
                ELSE 0.0 END AS prob
  FROM cum
)
SELECT k.k, (SELECT count(*) FROM s WHERE s.frequency = k.k) AS actual,
       coalesce((SELECT sum(prob) FROM p WHERE p.k = k.k), 0.0) AS expected
FROM k
"""


# -- held-out check of the purchase model ---------------------------------------

HOLDOUT_END = "2011-12-10 00:00:00"
HOLDOUT_WEEKS = 13


def holdout_purchase_check(
    lines: DataFrame,
    calibration_end: str | dt.datetime,
    holdout_end: str | dt.datetime,
    *,
    penalizer: float = 0.001,
) -> DataFrame:
    """Fit BG/NBD on the lines before `calibration_end` and compare its forecast with what happened.

    The calibration summary is the papers' one (repeat purchases, one-time
    buyers kept).  For each calibration repeat count x: customers, their mean
    actual number of invoices in [calibration_end, holdout_end) and the mean
    of the model's expected purchases over that span.
    """
    from lifelens.functions.expressions import as_timestamp_ntz, elapsed_days
    from lifelens.operators.cleaning import clean_lines

    cal_end, hold_end = as_timestamp_ntz(calibration_end), as_timestamp_ntz(holdout_end)
    clean = clean_lines(lines, "predictive").select("customer_id", "invoice", "invoice_date", "total_price")
    calibration = materialize(repeat_purchase_summary(clean.where(F.col("invoice_date") < cal_end), calibration_end))
    params, _ = fit_bgnbd(calibration, penalizer=penalizer)
    span_days = lines.sparkSession.range(1).select(elapsed_days(cal_end, hold_end).alias("d")).first()["d"]
    span = span_days / 7.0
    actual = (
        clean.where((F.col("invoice_date") >= cal_end) & (F.col("invoice_date") < hold_end))
        .groupBy("customer_id")
        .agg(F.count_distinct("invoice").alias("actual"))
    )
    scored = calibration.select(
        "customer_id", "frequency", M.expected_purchases(span, params, "frequency", "recency", "T").alias("expected")
    )
    joined = scored.join(actual, "customer_id", "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
    return joined.groupBy("frequency").agg(
        F.count("*").alias("customers"),
        F.avg("actual").alias("actual_mean"),
        F.avg("expected").alias("expected_mean"),
    )


def run_holdout_purchase_check(
    spark: SparkSession,
    data_dir: str,
    sheet: str = SHEET_2010,
    holdout_end: str = HOLDOUT_END,
    holdout_weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Purchase forecast against the last `holdout_weeks` weeks of the later sheet."""
    end = dt.datetime.strptime(holdout_end, "%Y-%m-%d %H:%M:%S")
    start = end - dt.timedelta(weeks=holdout_weeks)
    return holdout_purchase_check(invoice_lines(spark, data_dir, sheet), start, end)


def holdout_spend_check(
    lines: DataFrame,
    calibration_end: str | dt.datetime,
    holdout_end: str | dt.datetime,
    *,
    penalizer: float = 0.01,
) -> DataFrame:
    """Fit Gamma-Gamma on the lines before `calibration_end` and compare it with spend afterwards.

    The calibration summary holds customers with at least one repeat purchase
    (papers' summary).  For each calibration repeat count x, over the
    customers who bought again in [calibration_end, holdout_end): customers,
    their mean actual value per holdout invoice and the mean expected spend
    per purchase of the fitted model.
    """
    from lifelens.functions.expressions import as_timestamp_ntz, to_money
    from lifelens.operators.cleaning import clean_lines

    cal_end, hold_end = as_timestamp_ntz(calibration_end), as_timestamp_ntz(holdout_end)
    clean = clean_lines(lines, "predictive").select("customer_id", "invoice", "invoice_date", "total_price")
    calibration = repeat_purchase_summary(clean.where(F.col("invoice_date") < cal_end), calibration_end)
    repeaters = materialize(calibration.where((F.col("frequency") > 0) & (F.col("monetary") > 0)))
    params, _ = fit_gamma_gamma(repeaters, penalizer=penalizer)
    actual = (
        clean.where((F.col("invoice_date") >= cal_end) & (F.col("invoice_date") < hold_end))
        .groupBy("customer_id")
        .agg(
            (F.sum(to_money(F.col("total_price"))).cast("double") / F.count_distinct("invoice")).alias("actual")
        )
    )
    expected = repeaters.select(
        "customer_id",
        "frequency",
        M.expected_average_profit(params, F.col("frequency"), F.col("monetary")).alias("expected"),
    )
    return expected.join(actual, "customer_id").groupBy("frequency").agg(
        F.count("*").alias("customers"),
        F.avg("actual").alias("actual_mean_spend"),
        F.avg("expected").alias("expected_mean_spend"),
    )


def run_holdout_spend_check(
    spark: SparkSession,
    data_dir: str,
    sheet: str = SHEET_2010,
    holdout_end: str = HOLDOUT_END,
    holdout_weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Spend forecast against the last `holdout_weeks` weeks of the later sheet."""
    end = dt.datetime.strptime(holdout_end, "%Y-%m-%d %H:%M:%S")
    start = end - dt.timedelta(weeks=holdout_weeks)
    return holdout_spend_check(invoice_lines(spark, data_dir, sheet), start, end)

ALIVE_PROBABILITY_SQL = f"""
SELECT customer_id,
       1 / (1 + CASE WHEN frequency > 0
                     THEN 0.793 / (2.426 + frequency - 1) * pow((4.414 + T) / (4.414 + recency), 0.243 + frequency)
                     ELSE 0 END) AS alive_probability
FROM ({LIFETIME_SUMMARY_SQL})
"""
