"""Profiling of the landed line table: shape, missing values, summary statistics,
product and invoice aggregates.  Each is a single scan with map-side partial
aggregation; nothing but the small result reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifelens.functions.expressions import is_present, money_sum
from lifelens.operators.quantiles import exact_percentiles


def table_shape(lines: DataFrame, by: str = "sheet") -> DataFrame:
    """Rows per value of `by` and the column count of the table."""
    return lines.groupBy(by).agg(F.count("*").alias("rows")).withColumn("columns", F.lit(len(lines.columns)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing in floating columns), one row per column."""
    dtypes = dict(df.dtypes)
    counts = df.agg(
        *[F.count_if(~is_present(name, dtypes[name])).alias(name) for name in df.columns]
    )
    stack = ", ".join(f"'{name}', `{name}`" for name in df.columns)
    return counts.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column, nulls)")


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max of numeric columns.

    Each column is taken as double over its non-null, non-NaN values.  One
    aggregate gives the moments of all columns; one more scan gives
    the quartiles.
    """
    spark = df.sparkSession
    dtypes = dict(df.dtypes)
    aggs = []
    for name in columns:
        v = F.when(is_present(name, dtypes[name]), F.col(name).cast("double"))
        aggs += [
            F.count(v).alias(f"{name}__count"),
            F.avg(v).alias(f"{name}__mean"),
            F.stddev_samp(v).alias(f"{name}__std"),
            F.min(v).alias(f"{name}__min"),
            F.max(v).alias(f"{name}__max"),
        ]
    stats = df.agg(*aggs).first()
    present = [name for name in columns if stats[f"{name}__count"] > 0]
    quartiles = exact_percentiles(df, present, [0.25, 0.5, 0.75]) if present else {}
    rows = []
    for name in columns:
        count = stats[f"{name}__count"]
        if count == 0:
            rows.append((name, 0, None, None, None, None, None, None, None))
            continue
        p25, p50, p75 = quartiles[name]
        std = stats[f"{name}__std"] if count > 1 else None
        rows.append(
            (name, count, stats[f"{name}__mean"], std, stats[f"{name}__min"], p25, p50, p75, stats[f"{name}__max"])
        )
    return spark.createDataFrame(
        rows,
        "column string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double",
    )


def distinct_values(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Number of distinct non-null values of a column, compared by exact characters."""
    return df.agg(F.count_distinct(column).alias(alias))


def line_counts(df: DataFrame, column: str) -> DataFrame:
    """Lines per non-null value of `column`."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("lines"))


def top_k(df: DataFrame, by: str, key: str | list[str], k: int, *, ascending: bool = False) -> DataFrame:
    """The k rows with the largest (or smallest) `by`; ties go to the smaller key."""
    keys = [key] if isinstance(key, str) else list(key)
    order = F.col(by).asc() if ascending else F.col(by).desc()
    return df.orderBy(order, *[F.col(c).asc() for c in keys]).limit(k)


def product_quantity(lines: DataFrame) -> DataFrame:
    """Net units per non-null description; missing quantities add nothing."""
    q = F.when(is_present("quantity", "double"), F.col("quantity"))
    return (
        lines.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(F.coalesce(F.sum(q), F.lit(0.0)).alias("units"))
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Value of each non-null invoice, cancellations included; missing factors add nothing."""
    total = F.when(
        is_present("quantity", "double") & is_present("price", "double"), F.col("quantity") * F.col("price")
    )
    return (
        lines.where(F.col("invoice").isNotNull())
        .groupBy("invoice")
        .agg(F.coalesce(money_sum(total), F.lit(0.0)).alias("total_price"))
    )


def latest_per(lines: DataFrame, by: str, column: str, alias: str) -> DataFrame:
    return lines.groupBy(by).agg(F.max(column).alias(alias))
