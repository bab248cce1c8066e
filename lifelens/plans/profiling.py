"""Profiling and cleaning jobs over the landed line table.

Each `run_*` function takes a Spark session and the folder that holds the
landed tables and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifelens.operators import cleaning, profiling
from lifelens.schema import LINE_COLUMNS, SHEET_2009, SHEET_2010
from lifelens.sources.tables import invoice_lines

LANDED_COLUMNS = ["line_id", *LINE_COLUMNS, "sheet"]


def run_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sheet and the column count of the landed line table."""
    return profiling.table_shape(invoice_lines(spark, data_dir))


def run_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the landed line table."""
    return profiling.null_counts(invoice_lines(spark, data_dir).select(*LANDED_COLUMNS))


def run_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of quantity, price and customer_id over both sheets."""
    return profiling.describe_columns(invoice_lines(spark, data_dir), ["quantity", "price", "customer_id"])


def run_distinct_products(spark: SparkSession, data_dir: str, sheet: str = SHEET_2009) -> DataFrame:
    """Distinct product descriptions of a sheet."""
    return profiling.distinct_values(invoice_lines(spark, data_dir, sheet), "description", "products")


def run_product_line_counts(spark: SparkSession, data_dir: str, sheet: str = SHEET_2009, k: int = 5) -> DataFrame:
    """The k descriptions on the most lines of a sheet."""
    counts = profiling.line_counts(invoice_lines(spark, data_dir, sheet), "description")
    return profiling.top_k(counts, "lines", "description", k)


def run_latest_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest invoice time per sheet, used to choose the analysis date."""
    return profiling.latest_per(invoice_lines(spark, data_dir), "sheet", "invoice_date", "latest")


def run_line_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n landed lines in key order."""
    return invoice_lines(spark, data_dir).select(*LANDED_COLUMNS).orderBy("line_id").limit(n)


def run_product_quantity(spark: SparkSession, data_dir: str, sheet: str = SHEET_2009) -> DataFrame:
    """Net units per description, returns and cancellations included."""
    return profiling.product_quantity(invoice_lines(spark, data_dir, sheet))


def run_top_products_by_units(spark: SparkSession, data_dir: str, sheet: str = SHEET_2009, k: int = 5) -> DataFrame:
    """The k descriptions with the largest net units."""
    return profiling.top_k(run_product_quantity(spark, data_dir, sheet), "units", "description", k)


def run_invoice_totals(spark: SparkSession, data_dir: str, sheet: str = SHEET_2009) -> DataFrame:
    """Value of each invoice, cancellations included."""
    return profiling.invoice_totals(invoice_lines(spark, data_dir, sheet))


def run_cancelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of cancellation invoices over both sheets."""
    return cleaning.cancelled_lines(invoice_lines(spark, data_dir).select(*LANDED_COLUMNS))


def run_clean_lines_rfm(spark: SparkSession, data_dir: str, sheet: str = SHEET_2009) -> DataFrame:
    """Lines cleaned as the RFM job cleans them, with line totals."""
    return cleaning.select_line_output(cleaning.clean_lines(invoice_lines(spark, data_dir, sheet), "rfm"))


def run_clean_lines_historical(spark: SparkSession, data_dir: str, sheet: str = SHEET_2009) -> DataFrame:
    """Lines cleaned as the historical lifetime-value job cleans them, with line totals."""
    return cleaning.select_line_output(cleaning.clean_lines(invoice_lines(spark, data_dir, sheet), "historical"))


def run_clean_lines_predictive(spark: SparkSession, data_dir: str, sheet: str = SHEET_2010) -> DataFrame:
    """Lines cleaned and outlier-capped as the predictive job prepares them, with line totals."""
    return cleaning.select_line_output(cleaning.predictive_lines(invoice_lines(spark, data_dir, sheet)))


def run_outlier_limits(spark: SparkSession, data_dir: str, sheet: str = SHEET_2010) -> DataFrame:
    """Capping limits for quantity and price before lifetime-value prediction."""
    kept = cleaning.clean_lines(invoice_lines(spark, data_dir, sheet), "predictive")
    return cleaning.outlier_limits(kept, ["quantity", "price"])


# -- the same results as DuckDB SQL over the view invoice_lines, for tests --

_COMPLETE = """invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL"""

TABLE_SHAPE_SQL = "SELECT sheet, count(*) AS rows, CAST(10 AS INTEGER) AS columns FROM invoice_lines GROUP BY sheet"

NULL_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'line_id' AS "column", count_if(line_id IS NULL) AS nulls FROM invoice_lines UNION ALL
  SELECT 'invoice', count_if(invoice IS NULL) FROM invoice_lines UNION ALL
  SELECT 'stock_code', count_if(stock_code IS NULL) FROM invoice_lines UNION ALL
  SELECT 'description', count_if(description IS NULL) FROM invoice_lines UNION ALL
  SELECT 'quantity', count_if(quantity IS NULL OR isnan(quantity)) FROM invoice_lines UNION ALL
  SELECT 'invoice_date', count_if(invoice_date IS NULL) FROM invoice_lines UNION ALL
  SELECT 'price', count_if(price IS NULL OR isnan(price)) FROM invoice_lines UNION ALL
  SELECT 'customer_id', count_if(customer_id IS NULL) FROM invoice_lines UNION ALL
  SELECT 'country', count_if(country IS NULL) FROM invoice_lines UNION ALL
  SELECT 'sheet', count_if(sheet IS NULL) FROM invoice_lines
)
"""

DESCRIBE_COLUMNS_SQL = """
WITH v AS (
  SELECT 'quantity' AS "column", quantity AS x FROM invoice_lines WHERE quantity IS NOT NULL AND NOT isnan(quantity)
  UNION ALL SELECT 'price', price FROM invoice_lines WHERE price IS NOT NULL AND NOT isnan(price)
  UNION ALL SELECT 'customer_id', CAST(customer_id AS DOUBLE) FROM invoice_lines WHERE customer_id IS NOT NULL
)
SELECT "column", count(*) AS count, avg(x) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY "column"
"""

DISTINCT_PRODUCTS_SQL = (
    "SELECT count(DISTINCT description) AS products FROM invoice_lines WHERE sheet = 'Year 2009-2010'"
)

PRODUCT_LINE_COUNTS_SQL = """
SELECT description, count(*) AS lines FROM invoice_lines
WHERE sheet = 'Year 2009-2010' AND description IS NOT NULL
GROUP BY description ORDER BY lines DESC, description ASC LIMIT 5
"""

LATEST_INVOICE_DATE_SQL = "SELECT sheet, max(invoice_date) AS latest FROM invoice_lines GROUP BY sheet"

LINE_PREVIEW_SQL = "SELECT * FROM invoice_lines ORDER BY line_id LIMIT 5"

PRODUCT_QUANTITY_SQL = """
SELECT description, coalesce(sum(CASE WHEN NOT isnan(quantity) THEN quantity END), 0.0) AS units
FROM invoice_lines WHERE sheet = 'Year 2009-2010' AND description IS NOT NULL GROUP BY description
"""

TOP_PRODUCTS_BY_UNITS_SQL = f"SELECT * FROM ({PRODUCT_QUANTITY_SQL}) ORDER BY units DESC, description ASC LIMIT 5"

INVOICE_TOTALS_SQL = """
SELECT invoice,
       coalesce(CAST(sum(CASE WHEN NOT isnan(quantity) AND NOT isnan(price)
                             THEN CAST(quantity * price AS DECIMAL(28,8)) END) AS DOUBLE), 0.0) AS total_price
FROM invoice_lines WHERE sheet = 'Year 2009-2010' AND invoice IS NOT NULL GROUP BY invoice
"""

CANCELLED_LINES_SQL = "SELECT * FROM invoice_lines WHERE contains(invoice, 'C')"

CLEAN_LINES_RFM_SQL = f"""
SELECT line_id, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       quantity * price AS total_price
FROM invoice_lines WHERE sheet = 'Year 2009-2010' AND {_COMPLETE} AND NOT contains(invoice, 'C')
"""

CLEAN_LINES_HISTORICAL_SQL = f"""
SELECT line_id, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       quantity * price AS total_price
FROM invoice_lines WHERE sheet = 'Year 2009-2010' AND {_COMPLETE} AND NOT contains(invoice, 'C') AND quantity > 0
"""

_PREDICTIVE_KEPT_SQL = f"""
SELECT * FROM invoice_lines
WHERE sheet = 'Year 2010-2011' AND {_COMPLETE} AND NOT contains(invoice, 'C') AND quantity > 0 AND price > 0
"""

OUTLIER_LIMITS_SQL = f"""
WITH kept AS ({_PREDICTIVE_KEPT_SQL}),
q AS (
  SELECT 'quantity' AS "column", quantile_cont(quantity, 0.01) AS p01, quantile_cont(quantity, 0.99) AS p99 FROM kept
  UNION ALL
  SELECT 'price', quantile_cont(price, 0.01), quantile_cont(price, 0.99) FROM kept
)
SELECT "column", p01, p99, p01 - 1.5 * (p99 - p01) AS lower, p99 + 1.5 * (p99 - p01) AS upper FROM q
"""

CLEAN_LINES_PREDICTIVE_SQL = f"""
WITH kept AS ({_PREDICTIVE_KEPT_SQL}),
lim AS (
  SELECT max(CASE WHEN "column" = 'quantity' THEN lower END) AS q_lo, max(CASE WHEN "column" = 'quantity' THEN upper END) AS q_hi,
         max(CASE WHEN "column" = 'price' THEN lower END) AS p_lo, max(CASE WHEN "column" = 'price' THEN upper END) AS p_hi
  FROM ({OUTLIER_LIMITS_SQL})
),
capped AS (
  SELECT line_id, invoice, stock_code, description,
         CASE WHEN quantity < q_lo THEN q_lo WHEN quantity > q_hi THEN q_hi ELSE quantity END AS quantity,
         invoice_date,
         CASE WHEN price < p_lo THEN p_lo WHEN price > p_hi THEN p_hi ELSE price END AS price,
         customer_id, country
  FROM kept, lim
)
SELECT *, quantity * price AS total_price FROM capped
"""
