"""RFM segmentation: recency, frequency and monetary value per customer, five-level scores
and ten named segments.

Plan: one scan with the cleaning predicates pushed to Parquet, one shuffle by
customer (distinct invoices run as a two-level aggregation, so a hot customer
is pre-aggregated map-side), a materialised customer table, a few small
order-statistic jobs for the quintile edges, and a final projection whose
scores are literal comparisons inside generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lifelens.functions.expressions import as_timestamp_ntz, elapsed_days, money_sum, to_money
from lifelens.functions.segments import rfm_code, segment_of
from lifelens.operators.cleaning import clean_lines
from lifelens.operators.quantiles import quantile_bins
from lifelens.schema import SHEET_2009, SHEET_2010
from lifelens.session import materialize, run_concurrently
from lifelens.sources.sinks import write_csv, write_dated
from lifelens.sources.tables import invoice_lines

RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "segment"]
RFM_DETAILED_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "RFM_SCORE",
    "segment",
]


def rfm_metrics(clean: DataFrame, as_of: str | dt.datetime, *, weight: str | None = None) -> DataFrame:
    """Per customer: whole days since the last purchase, distinct invoices, total spend.

    With `weight`, each line counts that many times in the spend (a line
    table stored as distinct contents with copy counts).
    """
    as_of_col = as_timestamp_ntz(as_of)
    spend = money_sum(F.col("total_price")) if weight is None else F.sum(
        to_money(F.col("total_price")) * F.col(weight)
    ).cast("double")
    return clean.groupBy("customer_id").agg(
        elapsed_days(F.max("invoice_date"), as_of_col).alias("recency"),
        F.count_distinct("invoice").alias("frequency"),
        spend.alias("monetary"),
    )


def score_customers(
    customers: DataFrame, *, patterns: dict[str, str] | None = None, with_monetary: bool = True
) -> DataFrame:
    """Add the quintile scores, the two-digit code and the segment.

    recency_score runs 5 (most recent) to 1; frequency_score ranks customers
    by (frequency, customer_id), so equal frequencies get consecutive
    positions; monetary_score runs 1 (lowest spend) to 5.  The segment doesn't
    depend on spend, so without `with_monetary` that score is left out, and
    customers who all spend the same still get their segments.
    """
    ranked = {"recency": None, "frequency": "customer_id"} | ({"monetary": None} if with_monetary else {})
    bins = quantile_bins(customers, ranked, 5)
    scores = {f"{name}_score": column for name, column in bins.items()}
    scores["recency_score"] = (F.lit(6) - bins["recency"]).cast("int")
    scored = customers.withColumns(scores)
    scored = scored.withColumn("RFM_SCORE", rfm_code(F.col("recency_score"), F.col("frequency_score")))
    return scored.withColumn("segment", segment_of(F.col("RFM_SCORE"), patterns))


def rfm(
    lines: DataFrame,
    as_of: str | dt.datetime,
    *,
    detailed: bool = False,
    patterns: dict[str, str] | None = None,
    csv_path: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Invoice lines to one row per paying customer with its RFM metrics and segment.

    `lines` holds the eight line columns (any extra column is ignored).  With
    `detailed` the scores and the code are kept.  With `csv_path` the result
    is also written there as CSV with a header row.  With `weight`, each line
    stands for that many identical lines.
    """
    metrics = rfm_metrics(clean_lines(lines, "rfm"), as_of, weight=weight)
    out = segment_customers(metrics, detailed=detailed, patterns=patterns)
    if csv_path is not None:
        write_csv(out, csv_path)
    return out


def segment_customers(
    metrics: DataFrame, *, detailed: bool = False, patterns: dict[str, str] | None = None
) -> DataFrame:
    """Scores and segments of the paying customers among those with RFM metrics."""
    customers = materialize(metrics.where(F.col("monetary") > 0))
    scored = score_customers(customers, patterns=patterns, with_monetary=detailed)
    return scored.select(*(RFM_DETAILED_COLUMNS if detailed else RFM_COLUMNS))


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Size and mean recency, frequency and monetary value per segment."""
    return segments.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.avg("recency").alias("recency_mean"),
        F.avg("frequency").alias("frequency_mean"),
        F.avg("monetary").alias("monetary_mean"),
    )


def customers_by_score(detailed: DataFrame, code: str = "55") -> DataFrame:
    """Customers whose two-digit RFM_SCORE equals `code`."""
    return detailed.where(F.col("RFM_SCORE") == F.lit(code))


def segment_members(
    segments: DataFrame, segment: str = "new_customers", *, csv_path: str | None = None
) -> DataFrame:
    """Integer ids of the customers in one segment, for export as `new_customer_id`."""
    out = segments.where(F.col("segment") == F.lit(segment)).select(
        F.col("customer_id").cast("long").alias("new_customer_id")
    )
    if csv_path is not None:
        write_csv(out, csv_path)
    return out


def score_cell_counts(detailed: DataFrame) -> DataFrame:
    """Customers and mean spend per cell of the recency-by-frequency score grid."""
    return detailed.groupBy("RFM_SCORE").agg(
        F.first("segment").alias("segment"),
        F.count("*").alias("customers"),
        F.avg("monetary").alias("monetary_mean"),
    )


def segment_changes(before: DataFrame, after: DataFrame, *, table_path: str | None = None) -> DataFrame:
    """How customers moved between segments from one run to the next (full match by customer)."""
    joined = before.select("customer_id", F.col("segment").alias("segment_before")).join(
        after.select("customer_id", F.col("segment").alias("segment_after")), "customer_id", "full"
    )
    out = joined.groupBy("segment_before", "segment_after").agg(F.count("*").alias("customers"))
    if table_path is not None:
        write_dated(out.withColumn("report_date", F.current_date()), table_path)
    return out


# -- jobs --------------------------------------------------------------------

RFM_AS_OF = "2010-12-11 00:00:00"
RFM_AS_OF_LATER = "2011-12-11 00:00:00"


def run_rfm_segments(
    spark: SparkSession,
    data_dir: str,
    sheet: str = SHEET_2009,
    as_of: str = RFM_AS_OF,
    csv_path: str | None = None,
) -> DataFrame:
    """RFM metrics and segment per paying customer of one sheet."""
    return rfm(invoice_lines(spark, data_dir, sheet), as_of, csv_path=csv_path)


def run_rfm_detailed(
    spark: SparkSession,
    data_dir: str,
    sheet: str = SHEET_2009,
    as_of: str = RFM_AS_OF,
    csv_path: str | None = None,
) -> DataFrame:
    """The RFM table with its three scores and the score code."""
    return rfm(invoice_lines(spark, data_dir, sheet), as_of, detailed=True, csv_path=csv_path)


def run_customers_by_score(spark: SparkSession, data_dir: str, code: str = "55") -> DataFrame:
    """Customers in one cell of the score grid."""
    return customers_by_score(run_rfm_detailed(spark, data_dir), code)


def run_segment_members(
    spark: SparkSession, data_dir: str, segment: str = "new_customers", csv_path: str | None = None
) -> DataFrame:
    """Ids of the customers of one segment."""
    return segment_members(run_rfm_segments(spark, data_dir), segment, csv_path=csv_path)


def run_rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean metrics per segment."""
    return rfm_segment_summary(run_rfm_segments(spark, data_dir))


def run_rfm_score_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per cell of the score grid."""
    return score_cell_counts(run_rfm_detailed(spark, data_dir))


def run_rfm_segment_changes(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Movements between segments from the earlier yearly run to the later one."""
    before, after = run_concurrently(
        lambda: run_rfm_segments(spark, data_dir, SHEET_2009, RFM_AS_OF),
        lambda: run_rfm_segments(spark, data_dir, SHEET_2010, RFM_AS_OF_LATER),
    )
    return segment_changes(before, after, table_path=table_path)


# -- the same results as DuckDB SQL over the view invoice_lines, for tests --

CLEAN_RFM_LINES_SQL = """
SELECT line_id, invoice, stock_code, description, quantity, invoice_date, price,
       customer_id, country, quantity * price AS total_price
FROM invoice_lines
WHERE sheet = '{sheet}'
  AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL
  AND country IS NOT NULL AND NOT contains(invoice, 'C')
"""

_RFM_SCORED_SQL = """
WITH clean AS ({clean}),
cust AS (
  SELECT customer_id,
         CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(invoice_date))) / 86400000000.0) AS BIGINT) AS recency,
         count(DISTINCT invoice) AS frequency,
         CAST(sum(CAST(total_price AS DECIMAL(28,8))) AS DOUBLE) AS monetary
  FROM clean GROUP BY customer_id
),
paid AS (SELECT * FROM cust WHERE monetary > 0),
ranked AS (
  SELECT *, count(*) OVER () AS n,
         rank() OVER (ORDER BY recency) AS r_rank,
         row_number() OVER (ORDER BY frequency, customer_id) AS f_pos,
         rank() OVER (ORDER BY monetary) AS m_rank
  FROM paid
),
scored AS (
  SELECT customer_id, recency, frequency, monetary,
         CAST(6 - greatest(1, (5 * (r_rank - 1) + n - 2) // (n - 1)) AS INTEGER) AS recency_score,
         CAST(greatest(1, (5 * (f_pos - 1) + n - 2) // (n - 1)) AS INTEGER) AS frequency_score,
         CAST(greatest(1, (5 * (m_rank - 1) + n - 2) // (n - 1)) AS INTEGER) AS monetary_score
  FROM ranked
),
coded AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS RFM_SCORE FROM scored
)
SELECT customer_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score, RFM_SCORE,
       CASE
         WHEN regexp_full_match(RFM_SCORE, '[1-2][1-2]') THEN 'hibernating'
         WHEN regexp_full_match(RFM_SCORE, '[1-2][3-4]') THEN 'at_risk'
         WHEN regexp_full_match(RFM_SCORE, '[1-2]5') THEN 'cant_loose'
         WHEN regexp_full_match(RFM_SCORE, '3[1-2]') THEN 'about_to_sleep'
         WHEN regexp_full_match(RFM_SCORE, '33') THEN 'need_attention'
         WHEN regexp_full_match(RFM_SCORE, '[3-4][4-5]') THEN 'loyal_customers'
         WHEN regexp_full_match(RFM_SCORE, '41') THEN 'promising'
         WHEN regexp_full_match(RFM_SCORE, '51') THEN 'new_customers'
         WHEN regexp_full_match(RFM_SCORE, '[4-5][2-3]') THEN 'potential_loyalist'
         WHEN regexp_full_match(RFM_SCORE, '5[4-5]') THEN 'champions'
         ELSE RFM_SCORE
       END AS segment
FROM coded
"""


def rfm_scored_sql(clean_sql: str, as_of: str) -> str:
    """DuckDB SQL of the detailed RFM table over a cleaned-lines subquery."""
    return _RFM_SCORED_SQL.format(clean=clean_sql, as_of=as_of)


RFM_DETAILED_SQL = rfm_scored_sql(CLEAN_RFM_LINES_SQL.format(sheet="Year 2009-2010"), "2010-12-11 00:00:00")

RFM_SEGMENTS_SQL = f"SELECT customer_id, recency, frequency, monetary, segment FROM ({RFM_DETAILED_SQL})"

RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT segment, count(*) AS customers, avg(recency) AS recency_mean,
       avg(frequency) AS frequency_mean, avg(monetary) AS monetary_mean
FROM ({RFM_SEGMENTS_SQL}) GROUP BY segment
"""

CUSTOMERS_BY_SCORE_SQL = f"SELECT * FROM ({RFM_DETAILED_SQL}) WHERE RFM_SCORE = '55'"

SEGMENT_MEMBERS_SQL = (
    f"SELECT CAST(customer_id AS BIGINT) AS new_customer_id FROM ({RFM_SEGMENTS_SQL}) WHERE segment = 'new_customers'"
)

RFM_SCORE_CELL_COUNTS_SQL = f"""
SELECT RFM_SCORE, min(segment) AS segment, count(*) AS customers, avg(monetary) AS monetary_mean
FROM ({RFM_DETAILED_SQL}) GROUP BY RFM_SCORE
"""

RFM_SEGMENT_CHANGES_SQL = f"""
SELECT b.segment AS segment_before, a.segment AS segment_after, count(*) AS customers
FROM ({RFM_SEGMENTS_SQL}) b
FULL JOIN (
  SELECT customer_id, segment FROM ({rfm_scored_sql(CLEAN_RFM_LINES_SQL.format(sheet="Year 2010-2011"), "2011-12-11 00:00:00")})
) a USING (customer_id)
GROUP BY b.segment, a.segment
"""


def segment_revenue_share(segments: DataFrame) -> DataFrame:
    """Customers and spend per segment with their shares of all paying customers and of all spend."""
    per = segments.groupBy("segment").agg(
        F.count("*").alias("customers"), F.sum(F.col("monetary").cast("decimal(28,8)")).alias("revenue")
    )
    # The shares divide by totals over all segments: a window over the at most
    # ten segment rows, never over customers.
    everything = Window.partitionBy()
    return per.select(
        "segment",
        "customers",
        F.col("revenue").cast("double").alias("revenue"),
        (F.col("customers") / F.sum("customers").over(everything)).alias("customer_share"),
        (F.col("revenue").cast("double") / F.sum("revenue").over(everything).cast("double")).alias("revenue_share"),
    )


def run_rfm_segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers and of spend per RFM segment."""
    return segment_revenue_share(run_rfm_segments(spark, data_dir))


RFM_SEGMENT_REVENUE_SHARE_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}),
p AS (SELECT segment, count(*) AS customers, sum(CAST(monetary AS DECIMAL(28,8))) AS revenue FROM s GROUP BY segment)
SELECT segment, customers, CAST(revenue AS DOUBLE) AS revenue,
       customers / (SELECT sum(customers) FROM p) AS customer_share,
       CAST(revenue AS DOUBLE) / CAST((SELECT sum(revenue) FROM p) AS DOUBLE) AS revenue_share
FROM p
"""


def segment_outcomes(segments: DataFrame, later: DataFrame) -> DataFrame:
    """How many customers of each segment bought in a later period, their invoices and their spend.

    `later` holds the cleaned lines of that period.  The means are over all
    customers of the segment, whether they bought or not.
    """
    bought = later.groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("invoices"), money_sum(F.col("total_price")).alias("spend")
    )
    return segments.select("customer_id", "segment").join(bought, "customer_id", "left").groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.count("invoices").alias("buyers"),
        (F.count("invoices") / F.count("*")).alias("buyer_share"),
        F.avg(F.coalesce("invoices", F.lit(0))).alias("invoices_mean"),
        F.avg(F.coalesce("spend", F.lit(0.0))).alias("spend_mean"),
    )


def run_segment_outcomes(
    spark: SparkSession, data_dir: str, as_of: str = RFM_AS_OF, until: str = "2011-03-11 00:00:00"
) -> DataFrame:
    """Whether the segments of the earlier sheet foretell purchases in the three months after the run."""
    dates = (F.col("invoice_date") >= as_timestamp_ntz(as_of)) & (F.col("invoice_date") < as_timestamp_ntz(until))
    later = clean_lines(invoice_lines(spark, data_dir, SHEET_2010).where(dates), "rfm")
    return segment_outcomes(run_rfm_segments(spark, data_dir, as_of=as_of), later)


SEGMENT_OUTCOMES_SQL = f"""
WITH later AS (
  SELECT customer_id, count(DISTINCT invoice) AS invoices, CAST(sum(CAST(total_price AS DECIMAL(28,8))) AS DOUBLE) AS spend
  FROM ({CLEAN_RFM_LINES_SQL.format(sheet="Year 2010-2011")})
  WHERE invoice_date >= TIMESTAMP '2010-12-11 00:00:00' AND invoice_date < TIMESTAMP '2011-03-11 00:00:00'
  GROUP BY customer_id
)
SELECT segment, count(*) AS customers, count(invoices) AS buyers, count(invoices) / count(*) AS buyer_share,
       avg(coalesce(invoices, 0)) AS invoices_mean, avg(coalesce(spend, 0)) AS spend_mean
FROM ({RFM_SEGMENTS_SQL}) LEFT JOIN later USING (customer_id) GROUP BY segment
"""
