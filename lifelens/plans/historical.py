"""Historical customer lifetime value and four value tiers.

CLTV = (customer value / churn rate) × profit margin, with
customer value = average order value × purchase frequency,
average order value = spend / invoices, purchase frequency = invoices / customers,
churn rate = 1 − share of customers with more than one invoice, and
profit margin = spend × profit.

Plan: one scan, one shuffle by customer, a materialised customer table, one
tiny aggregate for the customer count and churn (two numbers on the driver),
and the quartile edges of cltv from the distributed order-statistic job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.functions.expressions import money_sum
from lifelens.operators.cleaning import clean_lines
from lifelens.operators.profiling import top_k
from lifelens.operators.quantiles import quantile_bins
from lifelens.plans import rfm as rfm_plan
from lifelens.schema import SHEET_2009
from lifelens.session import materialize, run_concurrently
from lifelens.sources.sinks import write_csv
from lifelens.sources.tables import invoice_lines

TIER_LABELS = ["D", "C", "B", "A"]

CLTV_COLUMNS = [
    "customer_id",
    "total_transaction",
    "total_unit",
    "total_price",
    "average_order_value",
    "purchase_frequency",
    "profit_margin",
    "customer_value",
    "cltv",
    "segment",
]
CLTV_MEASURES = CLTV_COLUMNS[1:-1]


class ZeroChurnError(ValueError):
    """Every customer bought more than once, so the churn rate is zero and CLTV is undefined."""


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per customer: distinct invoices, units and spend."""
    return clean.groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("total_transaction"),
        F.sum("quantity").alias("total_unit"),
        money_sum(F.col("total_price")).alias("total_price"),
    )


def churn_stats(customers: DataFrame) -> tuple[int, int]:
    """(customers, customers with more than one invoice), from one small aggregate."""
    row = customers.agg(
        F.count("*").alias("n"), F.count_if(F.col("total_transaction") > 1).alias("repeat")
    ).first()
    return int(row["n"]), int(row["repeat"])


def repeat_churn_rate(customers: DataFrame) -> DataFrame:
    """One row: customers, repeat customers, repeat rate and churn rate."""
    return customers.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("total_transaction") > 1).alias("repeat_customers"),
    ).select(
        "customers",
        "repeat_customers",
        (F.col("repeat_customers") / F.col("customers")).alias("repeat_rate"),
        (F.lit(1.0) - F.col("repeat_customers") / F.col("customers")).alias("churn_rate"),
    )


def tier_column(df: DataFrame, value: str, labels: list[str] | None = None) -> F.Column:
    """Quartile tier of `value`, labelled D (lowest) to A (highest)."""
    labels = labels or TIER_LABELS
    bins = quantile_bins(df, {value: None}, len(labels))[value]
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(bins == i, F.lit(label)) if expr is None else expr.when(bins == i, F.lit(label))
    return expr


def historical_cltv(lines: DataFrame, *, profit: float = 0.10, csv_path: str | None = None) -> DataFrame:
    """Invoice lines of one period to each customer's historical lifetime value and tier, exported to `csv_path` if given."""
    result = value_customers(materialize(customer_totals(clean_lines(lines, "historical"))), profit=profit)
    if csv_path is not None:
        write_csv(result, csv_path)
    return result


def value_customers(customers: DataFrame, *, profit: float = 0.10) -> DataFrame:
    """Lifetime value and tier of each customer of a materialised table of totals."""
    n, repeat = churn_stats(customers)
    if n == 0:
        raise ValueError("no customers left after cleaning")
    churn = 1.0 - repeat / n
    if churn == 0.0:
        raise ZeroChurnError("churn rate is 0: every customer has more than one invoice")
    valued = customers.select(
        "customer_id",
        "total_transaction",
        "total_unit",
        "total_price",
        (F.col("total_price") / F.col("total_transaction")).alias("average_order_value"),
        (F.col("total_transaction") / F.lit(float(n))).alias("purchase_frequency"),
        (F.col("total_price") * F.lit(float(profit))).alias("profit_margin"),
    )
    valued = valued.withColumn("customer_value", F.col("average_order_value") * F.col("purchase_frequency"))
    valued = valued.withColumn("cltv", F.col("customer_value") / F.lit(churn) * F.col("profit_margin"))
    return valued.withColumn("segment", tier_column(valued, "cltv")).select(*CLTV_COLUMNS)


def tier_summary(valued: DataFrame, measures: list[str]) -> DataFrame:
    """Customers, and mean and sum of each measure, per tier."""
    aggs = [F.count("*").alias("customers")]
    for m in measures:
        aggs += [F.avg(m).cast("double").alias(f"{m}_mean"), F.sum(m).cast("double").alias(f"{m}_sum")]
    return valued.groupBy("segment").agg(*aggs)


# -- jobs --------------------------------------------------------------------


def run_historical_cltv(
    spark: SparkSession, data_dir: str, sheet: str = SHEET_2009, profit: float = 0.10, csv_path: str | None = None
) -> DataFrame:
    """Historical lifetime value and tier per customer of one sheet."""
    return historical_cltv(invoice_lines(spark, data_dir, sheet), profit=profit, csv_path=csv_path)


def run_repeat_churn_rate(spark: SparkSession, data_dir: str, sheet: str = SHEET_2009) -> DataFrame:
    """Repeat rate and churn rate of the historical-value customers."""
    return repeat_churn_rate(customer_totals(clean_lines(invoice_lines(spark, data_dir, sheet), "historical")))


def run_cltv_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sum of each historical measure per value tier."""
    return tier_summary(run_historical_cltv(spark, data_dir), CLTV_MEASURES)


def run_top_customers_by_cltv(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k customers with the highest historical lifetime value."""
    return top_k(run_historical_cltv(spark, data_dir), "cltv", "customer_id", k)


def run_bottom_customers_by_cltv(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k customers with the lowest historical lifetime value."""
    return top_k(run_historical_cltv(spark, data_dir), "cltv", "customer_id", k, ascending=True)


def run_segment_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (RFM segment, historical value tier) pair."""
    segments, valued = run_concurrently(
        lambda: rfm_plan.run_rfm_segments(spark, data_dir), lambda: run_historical_cltv(spark, data_dir)
    )
    tiers = valued.select("customer_id", F.col("segment").alias("tier"))
    return segments.join(tiers, "customer_id").groupBy("segment", "tier").agg(F.count("*").alias("customers"))


# -- the same results as DuckDB SQL over the view invoice_lines, for tests --

_CUSTOMER_TOTALS_SQL = """
SELECT customer_id, count(DISTINCT invoice) AS total_transaction, sum(quantity) AS total_unit,
       CAST(sum(CAST(quantity * price AS DECIMAL(28,8))) AS DOUBLE) AS total_price
FROM invoice_lines
WHERE sheet = 'Year 2009-2010'
  AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C') AND quantity > 0
GROUP BY customer_id
"""

REPEAT_CHURN_RATE_SQL = f"""
SELECT count(*) AS customers, count_if(total_transaction > 1) AS repeat_customers,
       count_if(total_transaction > 1) / count(*) AS repeat_rate,
       1.0 - count_if(total_transaction > 1) / count(*) AS churn_rate
FROM ({_CUSTOMER_TOTALS_SQL})
"""

HISTORICAL_CLTV_SQL = f"""
WITH c AS ({_CUSTOMER_TOTALS_SQL}),
s AS (SELECT CAST(count(*) AS DOUBLE) AS n, 1.0 - count_if(total_transaction > 1) / count(*) AS churn FROM c),
v AS (
  SELECT customer_id, total_transaction, total_unit, total_price,
         total_price / total_transaction AS average_order_value,
         total_transaction / n AS purchase_frequency,
         total_price * CAST(0.1 AS DOUBLE) AS profit_margin, churn
  FROM c, s
),
w AS (
  SELECT *, average_order_value * purchase_frequency AS customer_value FROM v
),
x AS (SELECT *, customer_value / churn * profit_margin AS cltv FROM w),
r AS (SELECT *, rank() OVER (ORDER BY cltv) AS rk, count(*) OVER () AS cnt FROM x)
SELECT customer_id, total_transaction, total_unit, total_price, average_order_value, purchase_frequency,
       profit_margin, customer_value, cltv,
       ['D', 'C', 'B', 'A'][greatest(1, (4 * (rk - 1) + cnt - 2) // (cnt - 1))] AS segment
FROM r
"""

CLTV_TIER_SUMMARY_SQL = f"""
SELECT segment, count(*) AS customers,
       avg(total_transaction) AS total_transaction_mean, CAST(sum(total_transaction) AS DOUBLE) AS total_transaction_sum,
       avg(total_unit) AS total_unit_mean, sum(total_unit) AS total_unit_sum,
       avg(total_price) AS total_price_mean, sum(total_price) AS total_price_sum,
       avg(average_order_value) AS average_order_value_mean, sum(average_order_value) AS average_order_value_sum,
       avg(purchase_frequency) AS purchase_frequency_mean, sum(purchase_frequency) AS purchase_frequency_sum,
       avg(profit_margin) AS profit_margin_mean, sum(profit_margin) AS profit_margin_sum,
       avg(customer_value) AS customer_value_mean, sum(customer_value) AS customer_value_sum,
       avg(cltv) AS cltv_mean, sum(cltv) AS cltv_sum
FROM ({HISTORICAL_CLTV_SQL}) GROUP BY segment
"""

TOP_CUSTOMERS_BY_CLTV_SQL = f"SELECT * FROM ({HISTORICAL_CLTV_SQL}) ORDER BY cltv DESC, customer_id LIMIT 5"

BOTTOM_CUSTOMERS_BY_CLTV_SQL = f"SELECT * FROM ({HISTORICAL_CLTV_SQL}) ORDER BY cltv ASC, customer_id LIMIT 5"

SEGMENT_TIER_CROSSTAB_SQL = f"""
SELECT s.segment, h.segment AS tier, count(*) AS customers
FROM ({rfm_plan.RFM_SEGMENTS_SQL}) s JOIN ({HISTORICAL_CLTV_SQL}) h USING (customer_id)
GROUP BY s.segment, h.segment
"""


def run_cltv_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements of customers between historical value tiers from the earlier yearly sheet to the later one."""
    from lifelens.schema import SHEET_2010

    first, second = run_concurrently(
        lambda: run_historical_cltv(spark, data_dir, SHEET_2009), lambda: run_historical_cltv(spark, data_dir, SHEET_2010)
    )
    before = first.select("customer_id", F.col("segment").alias("tier_before"))
    after = second.select("customer_id", F.col("segment").alias("tier_after"))
    joined = before.join(after, "customer_id", "full")
    return joined.groupBy("tier_before", "tier_after").agg(F.count("*").alias("customers"))


CLTV_TIER_CHANGES_SQL = f"""
SELECT b.segment AS tier_before, a.segment AS tier_after, count(*) AS customers
FROM ({HISTORICAL_CLTV_SQL}) b
FULL JOIN ({HISTORICAL_CLTV_SQL.replace("sheet = 'Year 2009-2010'", "sheet = 'Year 2010-2011'")}) a USING (customer_id)
GROUP BY 1, 2
"""
