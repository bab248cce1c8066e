"""Cleaning profiles, line totals and outlier capping.

The three jobs clean invoice lines differently:

* RFM drops incomplete lines and cancellations; signs and zero prices stay.
* Historical value also requires a positive quantity.
* Prediction also requires a positive price, then caps quantity and price at
  limits derived from the 1st and 99th percentiles.

In every profile repeated lines stay: two equal lines are two sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifelens.functions.expressions import complete_line, has_upper_c
from lifelens.schema import LINE_COLUMNS

PROFILES = ("rfm", "historical", "predictive")


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop lines with a missing value (null, or NaN in a double column) in any of `columns`."""
    return df.where(complete_line(dict(df.dtypes), columns))


def cancelled_lines(df: DataFrame) -> DataFrame:
    """Lines of cancellation invoices: the invoice holds an upper-case C anywhere."""
    return df.where(has_upper_c(F.col("invoice")))


def exclude_cancelled(df: DataFrame) -> DataFrame:
    """Complement of `cancelled_lines`; a null invoice passes."""
    return df.where(~has_upper_c(F.col("invoice")))


def with_line_total(df: DataFrame, name: str = "total_price") -> DataFrame:
    return df.withColumn(name, F.col("quantity") * F.col("price"))


def clean_lines(df: DataFrame, profile: str) -> DataFrame:
    """Apply one of the cleaning profiles (without capping) and add `total_price`."""
    if profile not in PROFILES:
        raise ValueError(f"unknown cleaning profile {profile!r}; expected one of {PROFILES}")
    cond = complete_line(dict(df.dtypes)) & ~has_upper_c(F.col("invoice"))
    if profile in ("historical", "predictive"):
        cond = cond & (F.col("quantity") > 0)
    if profile == "predictive":
        cond = cond & (F.col("price") > 0)
    return with_line_total(df.where(cond))


# -- outlier limits ---------------------------------------------------------


def outlier_limits(df: DataFrame, columns: list[str], low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Capping limits per column: with d = p_high − p_low, lower = p_low − 1.5d, upper = p_high + 1.5d.

    The percentiles interpolate linearly between order statistics.  They come
    from the exact distributed selection in `operators.quantiles`, so no task
    has to hold all values of a column.
    """
    from lifelens.operators.quantiles import exact_percentiles

    spark = df.sparkSession
    rows = []
    found = exact_percentiles(df, columns, [low, high])
    for name in columns:
        p_low, p_high = found[name]
        spread = p_high - p_low
        rows.append((name, float(p_low), float(p_high), p_low - 1.5 * spread, p_high + 1.5 * spread))
    return spark.createDataFrame(rows, "column string, p01 double, p99 double, lower double, upper double")


def cap_column(value: F.Column, lower: float, upper: float) -> F.Column:
    """Clamp to [lower, upper]; a null stays null."""
    return F.when(value < F.lit(lower), F.lit(lower)).when(value > F.lit(upper), F.lit(upper)).otherwise(value)


def cap_outliers(df: DataFrame, limits: dict[str, tuple[float, float]]) -> DataFrame:
    """Clamp each named column to its (lower, upper) limits; no row is removed."""
    return df.withColumns({name: cap_column(F.col(name), lo, hi) for name, (lo, hi) in limits.items()})


def predictive_lines(df: DataFrame, capped: tuple[str, ...] = ("quantity", "price")) -> DataFrame:
    """Lines cleaned by the predictive profile, with quantity and price capped, and line totals."""
    kept = clean_lines(df, "predictive").drop("total_price")
    limits_df = outlier_limits(kept, list(capped))
    limits = {r["column"]: (r["lower"], r["upper"]) for r in limits_df.collect()}
    return with_line_total(cap_outliers(kept, limits))


def select_line_output(df: DataFrame) -> DataFrame:
    return df.select("line_id", *LINE_COLUMNS, "total_price")
