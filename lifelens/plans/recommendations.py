"""Products to suggest to each customer, from what others buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelens.plans.baskets import PRODUCT_PAIRS_SQL, product_pairs, sold_lines
from lifelens.session import dealt, materialize, maybe_broadcast
from lifelens.sources.tables import invoice_lines

SUGGESTIONS = 5
# Codes of goods begin with five digits; postage and fees have other codes.
GOODS = "^[0-9]{5}"
# Lines whose customers get their suggestions in one task.
TASK_LINES = 500_000


def customer_recommendations(lines: DataFrame, min_support: float = 0.01, *, suggestions: int = SUGGESTIONS) -> DataFrame:
    """Up to `suggestions` products per customer that they haven't bought, best first.

    A suggestion's score is the greatest confidence of a pair that leads to it
    from a product they have; based_on is that product.
    """
    pairs = product_pairs(lines, min_support).where(F.col("product_a").rlike(GOODS) & F.col("product_b").rlike(GOODS))
    both_ways = F.array(
        F.struct(F.col("product_a").alias("based_on"), F.col("product_b").alias("stock_code"), F.col("confidence_ab").alias("score")),
        F.struct(F.col("product_b").alias("based_on"), F.col("product_a").alias("stock_code"), F.col("confidence_ba").alias("score")),
    )
    # The links to a product are numbered from the best; of equal ones, that from the first code leads.
    best_first = Window.partitionBy("stock_code").orderBy(F.desc("score"), "based_on")
    links = pairs.select(F.explode(both_ways).alias("link")).select("link.*").withColumn("place", F.row_number().over(best_first))
    small, is_small = maybe_broadcast(materialize(links, reliable=False))
    # Every linked product also leads to itself, at place 0: that marks what a customer has.
    steps = small.select("based_on", "stock_code", "place").unionByName(
        small.select("based_on", F.col("based_on").alias("stock_code"), F.lit(0).alias("place")).distinct()
    )
    bought = sold_lines(lines).where("customer_id IS NOT NULL").select("customer_id", F.col("stock_code").alias("based_on"))
    # Dealt by customer once, purchases and all that follows from them stay where they are.
    candidates = (
        dealt(bought, TASK_LINES, "customer_id")
        .distinct()
        .join(F.broadcast(steps) if is_small else steps, "based_on")
        .groupBy("customer_id", "stock_code")
        .agg(F.min("place").alias("place"))
        .where("place > 0")
        .join(small, ["stock_code", "place"])
    )
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    return (
        candidates.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= suggestions)
        .select("customer_id", "position", "stock_code", "score", "based_on")
    )


# -- jobs --------------------------------------------------------------------


def run_customer_recommendations(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Up to five products to suggest to each customer of either sheet."""
    return customer_recommendations(invoice_lines(spark, data_dir), min_support)


# -- the same result as DuckDB SQL over the view invoice_lines, for tests --

CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH p AS MATERIALIZED ({PRODUCT_PAIRS_SQL}),
goods AS (
  SELECT * FROM p WHERE regexp_matches(product_a, '^[0-9]{{5}}') AND regexp_matches(product_b, '^[0-9]{{5}}')
),
links AS (
  SELECT product_a AS based_on, product_b AS stock_code, confidence_ab AS score FROM goods
  UNION ALL SELECT product_b, product_a, confidence_ba FROM goods
),
bought AS (
  SELECT DISTINCT customer_id, stock_code FROM invoice_lines
  WHERE invoice IS NOT NULL AND NOT contains(invoice, 'C') AND stock_code IS NOT NULL
    AND quantity > 0 AND NOT isnan(quantity) AND customer_id IS NOT NULL
),
candidates AS (
  SELECT b.customer_id, l.stock_code, l.score, l.based_on,
         row_number() OVER (PARTITION BY b.customer_id, l.stock_code ORDER BY l.score DESC, l.based_on) AS link
  FROM bought b JOIN links l ON b.stock_code = l.based_on
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.stock_code = l.stock_code)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS position
  FROM candidates WHERE link = 1
)
SELECT customer_id, CAST(position AS INTEGER) AS position, stock_code, score, based_on FROM ranked WHERE position <= 5
"""
