"""Monthly sales indicators, cohort retention and approximate aggregates.

The approximate jobs trade an exact answer for a single pass with bounded
memory: HyperLogLog++ sketches for distinct counts and Greenwald-Khanna
summaries for percentiles, both merged map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lifelens.functions.expressions import has_upper_c, is_present, money_sum, month_start
from lifelens.functions.segments import rfm_code, segment_of
from lifelens.operators.cleaning import clean_lines
from lifelens.plans import rfm as rfm_plan
from lifelens.schema import SHEET_2009, SHEET_2010
from lifelens.session import materialize
from lifelens.sources.tables import invoice_lines

SPEND_LEVELS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def _is_sale() -> F.Column:
    return (
        ~has_upper_c(F.col("invoice"))
        & is_present("quantity", "double")
        & (F.col("quantity") > 0)
        & is_present("price", "double")
        & (F.col("price") > 0)
    )


def monthly_kpis(lines: DataFrame) -> DataFrame:
    """Revenue, invoices, active customers, average order value and cancelled lines per month."""
    sale = _is_sale()
    dated = lines.where(F.col("invoice_date").isNotNull()).withColumn("month", month_start(F.col("invoice_date")))
    out = dated.groupBy("month").agg(
        F.coalesce(money_sum(F.when(sale, F.col("quantity") * F.col("price"))), F.lit(0.0)).alias("revenue"),
        F.count_distinct(F.when(sale, F.col("invoice"))).alias("invoices"),
        F.count_distinct(F.when(sale, F.col("customer_id"))).alias("customers"),
        F.count_if(has_upper_c(F.col("invoice"))).alias("cancelled_lines"),
    )
    return out.select(
        "month",
        "revenue",
        "invoices",
        "customers",
        F.when(F.col("invoices") > 0, F.col("revenue") / F.col("invoices")).alias("average_order_value"),
        "cancelled_lines",
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers active in each later month.

    Each customer's active months are collected into a set (at most one entry
    per calendar month, so bounded by the calendar span, also for the largest
    account), which takes one shuffle by customer with map-side merging.
    """
    purchases = lines.where(
        F.col("customer_id").isNotNull()
        & F.col("invoice_date").isNotNull()
        & ~has_upper_c(F.col("invoice"))
        & (F.col("quantity") > 0)
    ).select("customer_id", month_start(F.col("invoice_date")).alias("month"))
    per_customer = purchases.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    active = per_customer.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    ).select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
    counts = active.groupBy("cohort_month", "months_since").agg(F.count("*").alias("customers"))
    # The window runs over the small (cohort, offset) table, at most months² rows.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", F.col("customers") / F.col("cohort_size")
    ).select("cohort_month", "months_since", "customers", "cohort_size", "retention")


def approx_distinct_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per (month, country), null country as its own group."""
    return (
        lines.where(F.col("invoice_date").isNotNull())
        .groupBy(month_start(F.col("invoice_date")).alias("month"), "country")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_spend_quantiles(customers: DataFrame, levels: list[float] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of customer spend; each value is one of the spend values."""
    levels = levels or SPEND_LEVELS
    q = customers.agg(F.percentile_approx("spend", levels, accuracy).alias("values"))
    lv = F.array(*[F.lit(float(x)) for x in levels])
    return q.select(F.arrays_zip(lv.alias("level"), F.col("values").alias("value")).alias("z")).select(
        F.explode("z").alias("z")
    ).select(F.col("z.level").alias("level"), F.col("z.value").alias("value"))


def approx_rfm(lines: DataFrame, as_of: str, *, accuracy: int = 10_000) -> DataFrame:
    """RFM segments from approximate quintile edges.

    Recency bins compare with approximate recency quintiles.  Frequency bins
    compare with approximate frequency quintiles; customers at an edge are
    split by customer_id, at the approximate percentile that fills the bin.
    """
    customers = rfm_plan.rfm_metrics(clean_lines(lines, "rfm"), as_of).where(F.col("monetary") > 0)
    levels = [0.2, 0.4, 0.6, 0.8]
    customers = materialize(customers)
    # Each aggregate gives one row, which becomes literals.
    edges = customers.agg(
        F.percentile_approx("recency", levels, accuracy).alias("r_edges"),
        F.percentile_approx("frequency", levels, accuracy).alias("f_edges"),
        F.count("*").alias("n"),
    ).first()
    if not edges["n"]:
        raise ValueError("no paying customers to segment")
    frequency = F.col("frequency")
    sizes = customers.agg(
        *[F.count_if(frequency < e).alias(f"below{k}") for k, e in enumerate(edges["f_edges"])],
        *[F.count_if(frequency == e).alias(f"at{k}") for k, e in enumerate(edges["f_edges"])],
    ).first()
    shares = [
        min(1.0, max(0.0, (level * edges["n"] - sizes[f"below{k}"]) / sizes[f"at{k}"])) for k, level in enumerate(levels)
    ]
    last_ids = customers.agg(
        *[
            F.percentile_approx(F.when(frequency == e, F.col("customer_id")), share, accuracy).alias(f"id{k}")
            for k, (e, share) in enumerate(zip(edges["f_edges"], shares))
        ]
    ).first()
    r_bin = F.lit(1)
    f_bin = F.lit(1)
    for r_edge, f_edge, last_id in zip(edges["r_edges"], edges["f_edges"], last_ids):
        r_bin = r_bin + F.when(F.col("recency") > F.lit(r_edge), 1).otherwise(0)
        f_bin = f_bin + F.when(
            (frequency > f_edge) | ((frequency == f_edge) & (F.col("customer_id") > last_id)), 1
        ).otherwise(0)
    scored = customers.withColumn("RFM_SCORE", rfm_code(F.lit(6) - r_bin, f_bin))
    return scored.select("customer_id", "recency", "frequency", "monetary", segment_of(F.col("RFM_SCORE")).alias("segment"))


# -- jobs --------------------------------------------------------------------


def run_monthly_kpis(spark: SparkSession, data_dir: str, sheet: str = SHEET_2010) -> DataFrame:
    """Monthly sales indicators of one sheet."""
    return monthly_kpis(invoice_lines(spark, data_dir, sheet))


def run_monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort retention over both sheets."""
    return cohort_retention(invoice_lines(spark, data_dir))


def run_approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per month and country."""
    return approx_distinct_customers(invoice_lines(spark, data_dir))


def run_approx_spend_quantiles(spark: SparkSession, data_dir: str, sheet: str = SHEET_2009) -> DataFrame:
    """Approximate percentiles of customer spend on the RFM-cleaned lines."""
    clean = clean_lines(invoice_lines(spark, data_dir, sheet), "rfm")
    spend = clean.groupBy("customer_id").agg(money_sum(F.col("total_price")).alias("spend"))
    return approx_spend_quantiles(spend)


def run_approx_rfm_segments(spark: SparkSession, data_dir: str, sheet: str = SHEET_2009) -> DataFrame:
    """RFM segments from approximate quintile edges."""
    return approx_rfm(invoice_lines(spark, data_dir, sheet), rfm_plan.RFM_AS_OF)


# -- the same results as DuckDB SQL over the view invoice_lines, for tests --

MONTHLY_KPIS_SQL = """
WITH d AS (
  SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
         NOT coalesce(contains(invoice, 'C'), false) AND quantity > 0 AND NOT isnan(quantity)
             AND price > 0 AND NOT isnan(price) AS sale
  FROM invoice_lines WHERE sheet = 'Year 2010-2011' AND invoice_date IS NOT NULL
)
SELECT month,
       coalesce(CAST(sum(CASE WHEN sale THEN CAST(quantity * price AS DECIMAL(28,8)) END) AS DOUBLE), 0.0) AS revenue,
       count(DISTINCT CASE WHEN sale THEN invoice END) AS invoices,
       count(DISTINCT CASE WHEN sale THEN customer_id END) AS customers,
       CASE WHEN count(DISTINCT CASE WHEN sale THEN invoice END) > 0
            THEN coalesce(CAST(sum(CASE WHEN sale THEN CAST(quantity * price AS DECIMAL(28,8)) END) AS DOUBLE), 0.0)
                 / count(DISTINCT CASE WHEN sale THEN invoice END) END AS average_order_value,
       count_if(coalesce(contains(invoice, 'C'), false)) AS cancelled_lines
FROM d GROUP BY month
"""

MONTHLY_COHORT_RETENTION_SQL = """
WITH p AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND NOT coalesce(contains(invoice, 'C'), false) AND quantity > 0
),
c AS (SELECT customer_id, min(month) AS cohort_month FROM p GROUP BY customer_id),
a AS (
  SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, p.month) AS INTEGER) AS months_since, p.customer_id
  FROM p JOIN c USING (customer_id)
),
g AS (SELECT cohort_month, months_since, count(*) AS customers FROM a GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT g.cohort_month, g.months_since, g.customers, s.cohort_size, g.customers / s.cohort_size AS retention
FROM g JOIN s USING (cohort_month)
"""
