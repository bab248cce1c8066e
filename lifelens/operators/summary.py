"""Customer summaries that feed the purchase and spend models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifelens.functions.expressions import as_timestamp_ntz, elapsed_days, to_money


def lifetime_summary(lines: DataFrame, as_of: str | dt.datetime, *, min_frequency: int = 2) -> DataFrame:
    """Per customer with at least `min_frequency` invoices: recency and age in weeks,
    distinct invoices (all of them) and spend per invoice.

    recency = whole days from the first to the last purchase / 7;
    T = whole days from the first purchase to `as_of` / 7.
    """
    as_of_col = as_timestamp_ntz(as_of)
    agg = lines.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first"),
        F.max("invoice_date").alias("last"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum(to_money(F.col("total_price"))).alias("spend"),
    )
    return agg.where(F.col("frequency") >= min_frequency).select(
        "customer_id",
        (elapsed_days(F.col("first"), F.col("last")).cast("double") / 7.0).alias("recency"),
        (elapsed_days(F.col("first"), as_of_col).cast("double") / 7.0).alias("T"),
        F.col("frequency").cast("long").alias("frequency"),
        (F.col("spend").cast("double") / F.col("frequency")).alias("monetary"),
    )


def repeat_purchase_summary(lines: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The summary the models' papers define: repeat purchases only, one-time buyers kept.

    A customer's invoices are ordered by (earliest time on the invoice,
    invoice text); the first one is the initial purchase.  frequency counts
    the later invoices, monetary is their mean value (0 without any) and
    recency is 0 for one-time buyers.
    """
    as_of_col = as_timestamp_ntz(as_of)
    invoices = lines.groupBy("customer_id", "invoice").agg(
        F.min("invoice_date").alias("inv_first"),
        F.max("invoice_date").alias("inv_last"),
        F.sum(to_money(F.col("total_price"))).alias("inv_total"),
    )
    order = F.struct("inv_first", "invoice")
    per = invoices.groupBy("customer_id").agg(
        F.min("inv_first").alias("first"),
        F.max("inv_last").alias("last"),
        F.count("*").alias("invoices"),
        F.sum("inv_total").alias("spend"),
        F.min_by("inv_total", order).alias("initial"),
    )
    freq = F.col("invoices") - 1
    return per.select(
        "customer_id",
        F.when(freq > 0, elapsed_days(F.col("first"), F.col("last")).cast("double") / 7.0)
        .otherwise(F.lit(0.0))
        .alias("recency"),
        (elapsed_days(F.col("first"), as_of_col).cast("double") / 7.0).alias("T"),
        freq.cast("long").alias("frequency"),
        F.when(freq > 0, (F.col("spend") - F.col("initial")).cast("double") / freq)
        .otherwise(F.lit(0.0))
        .alias("monetary"),
    )

