"""One record per customer from all three analyses, for a CRM system.

The analyses clean the lines differently, but all need sums per customer.
One scan adds up, per customer and invoice, what each of them counts; the
customer tables of all three come from that result.  Only the capping limits
of the forecast need a scan of their own beforehand.  The three analyses then
run side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.functions.expressions import as_timestamp_ntz, elapsed_days, to_money
from lifelens.operators.cleaning import cap_column, clean_lines, outlier_limits
from lifelens.plans import historical, predicted, rfm
from lifelens.schema import SHEET_2010
from lifelens.session import materialize, run_concurrently
from lifelens.sources.sinks import write_csv
from lifelens.sources.tables import invoice_lines

SCORECARD_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "rfm_segment",
    "cltv",
    "cltv_tier",
    "expected_purc_3_month",
    "clv",
    "clv_tier",
]


def customer_measures(lines: DataFrame) -> DataFrame:
    """Per customer: invoices, dates and sums under the cleaning rules of each analysis (all_, sold_, priced_).

    all_ covers complete lines without cancellations, sold_ those with a
    positive quantity, and priced_ those that also have a positive price,
    with quantity and price capped.
    """
    found = outlier_limits(clean_lines(lines, "predictive"), ["quantity", "price"]).collect()
    limits = {r["column"]: (r["lower"], r["upper"]) for r in found}
    sold = F.col("quantity") > 0
    priced = sold & (F.col("price") > 0)
    capped = cap_column(F.col("quantity"), *limits["quantity"]) * cap_column(F.col("price"), *limits["price"])
    invoices = clean_lines(lines, "rfm").groupBy("customer_id", "invoice").agg(
        F.max("invoice_date").alias("all_last"),
        F.sum(to_money(F.col("total_price"))).alias("all_spend"),
        F.max(sold).alias("sold"),
        F.sum(F.when(sold, F.col("quantity"))).alias("sold_units"),
        F.sum(F.when(sold, to_money(F.col("total_price")))).alias("sold_spend"),
        F.max(priced).alias("priced"),
        F.min(F.when(priced, F.col("invoice_date"))).alias("priced_first"),
        F.max(F.when(priced, F.col("invoice_date"))).alias("priced_last"),
        F.sum(F.when(priced, to_money(capped))).alias("priced_spend"),
    )
    return invoices.groupBy("customer_id").agg(
        F.max("all_last").alias("all_last"),
        F.count("*").alias("all_invoices"),
        F.sum("all_spend").cast("double").alias("all_spend"),
        F.count_if("sold").alias("sold_invoices"),
        F.sum("sold_units").alias("sold_units"),
        F.sum("sold_spend").cast("double").alias("sold_spend"),
        F.count_if("priced").alias("priced_invoices"),
        F.min("priced_first").alias("priced_first"),
        F.max("priced_last").alias("priced_last"),
        F.sum("priced_spend").cast("double").alias("priced_spend"),
    )


def customer_scorecard(
    lines: DataFrame,
    as_of: str | dt.datetime,
    *,
    profit: float = 0.10,
    months: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """RFM segment, historical value and forecast of every customer that at least one of them covers.

    An analysis that leaves a customer out gives nulls, and one that fails
    fails the job.  With `output_dir`, the records are written as CSV to its
    folder `scorecard`, and the full historical values to `historical_cltv`.
    """
    measures = materialize(customer_measures(lines))
    until = as_timestamp_ntz(as_of)

    def segments() -> DataFrame:
        return rfm.segment_customers(
            measures.select(
                "customer_id",
                elapsed_days(F.col("all_last"), until).alias("recency"),
                F.col("all_invoices").alias("frequency"),
                F.col("all_spend").alias("monetary"),
            )
        )

    def values() -> DataFrame:
        totals = measures.where("sold_invoices > 0").select(
            "customer_id",
            F.col("sold_invoices").alias("total_transaction"),
            F.col("sold_units").alias("total_unit"),
            F.col("sold_spend").alias("total_price"),
        )
        return historical.value_customers(totals, profit=profit)

    def forecasts() -> DataFrame:
        summary = measures.where("priced_invoices > 1").select(
            "customer_id",
            (elapsed_days(F.col("priced_first"), F.col("priced_last")) / F.lit(7.0)).alias("recency"),
            (elapsed_days(F.col("priced_first"), until) / F.lit(7.0)).alias("T"),
            F.col("priced_invoices").alias("frequency"),
            (F.col("priced_spend") / F.col("priced_invoices")).alias("monetary"),
        )
        return predicted.forecast(summary, months=months)

    segmented, valued, expected = run_concurrently(segments, values, forecasts)
    out = (
        segmented.withColumnRenamed("segment", "rfm_segment")
        .join(valued.select("customer_id", "cltv", F.col("segment").alias("cltv_tier")), "customer_id", "full")
        .join(
            expected.select("customer_id", "expected_purc_3_month", "clv", F.col("segment").alias("clv_tier")),
            "customer_id",
            "full",
        )
        .select(*SCORECARD_COLUMNS)
    )
    if output_dir is not None:
        write_csv(out, f"{output_dir}/scorecard")
        write_csv(valued, f"{output_dir}/historical_cltv")
    return out


# -- jobs --------------------------------------------------------------------


def run_customer_scorecard(
    spark: SparkSession,
    data_dir: str,
    sheet: str = SHEET_2010,
    as_of: str = predicted.PREDICTION_AS_OF,
    profit: float = 0.10,
    months: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Segment, historical value and forecast of each customer of one sheet in one record."""
    return customer_scorecard(
        invoice_lines(spark, data_dir, sheet), as_of, profit=profit, months=months, output_dir=output_dir
    )
