"""Which sale each cancelled line reverses: what comes back, how soon and from whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.functions.expressions import has_upper_c, is_present
from lifelens.operators.returns import match_returns
from lifelens.sources.tables import invoice_lines

DAY_MICROSECONDS = 86_400_000_000


def cancellation_matches(lines: DataFrame, *, ranges: int | None = None) -> DataFrame:
    """Each cancelled line with its units, its refund, and the sale it reverses.

    That is the customer's latest earlier sale of the product with at least
    as many units.  Without one, sale_line_id and days_to_return are null;
    without a price, refund is null.
    """
    types = dict(lines.dtypes)
    keyed = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull()
    keyed = keyed & F.col("invoice").isNotNull() & is_present("quantity", types["quantity"])
    cancelled = has_upper_c(F.col("invoice"))
    columns = ["line_id", "customer_id", "stock_code"]
    # Times have no zone, so their distance from a fixed time is the same in every session.
    at = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST(invoice_date AS TIMESTAMP_NTZ))")
    sales = lines.where(keyed & ~cancelled & (F.col("quantity") > 0)).select(
        *columns, at.alias("at"), F.col("quantity").cast("double").alias("units")
    )
    price = F.when(is_present("price", types["price"]), F.col("price").cast("double"))
    returns = lines.where(keyed & cancelled & (F.col("quantity") < 0)).select(
        *columns, at.alias("at"), (-F.col("quantity")).cast("double").alias("units"), price.alias("price")
    )
    return match_returns(sales, returns, ranges=ranges).select(
        *columns,
        "units",
        (F.col("units") * F.col("price")).alias("refund"),
        "sale_line_id",
        F.floor((F.col("at") - F.col("sale_at")) / F.lit(DAY_MICROSECONDS)).alias("days_to_return"),
    )


# -- jobs --------------------------------------------------------------------


def run_cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale that each cancelled line of both sheets reverses."""
    return cancellation_matches(invoice_lines(spark, data_dir))


# -- the same result as DuckDB SQL over the view invoice_lines, for tests --

CANCELLATION_MATCHES_SQL = """
WITH keyed AS (
  SELECT * FROM invoice_lines
  WHERE invoice IS NOT NULL AND customer_id IS NOT NULL AND stock_code IS NOT NULL
    AND invoice_date IS NOT NULL AND NOT isnan(quantity)
),
returned AS (SELECT * FROM keyed WHERE contains(invoice, 'C') AND quantity < 0),
sold AS (SELECT * FROM keyed WHERE NOT contains(invoice, 'C') AND quantity > 0),
ranked AS (
  SELECT r.line_id, s.line_id AS sale_line_id, s.invoice_date AS sale_date,
         row_number() OVER (PARTITION BY r.line_id ORDER BY s.invoice_date DESC, s.line_id DESC) AS pos
  FROM returned r JOIN sold s
    ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code
   AND s.invoice_date <= r.invoice_date AND s.quantity >= -r.quantity
)
SELECT r.line_id, r.customer_id, r.stock_code, -r.quantity AS units,
       -r.quantity * CASE WHEN NOT isnan(r.price) THEN r.price END AS refund,
       m.sale_line_id,
       CAST(floor((epoch_us(r.invoice_date) - epoch_us(m.sale_date)) / 86400000000.0) AS BIGINT) AS days_to_return
FROM returned r LEFT JOIN ranked m ON r.line_id = m.line_id AND m.pos = 1
"""
