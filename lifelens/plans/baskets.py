"""Products that are often bought together, for cross-selling.

Plan: the distinct (invoice, product) items are written once.  Products that
are in too few baskets can't be part of a frequent pair and are dropped
before any pair is formed.  With a mean of m products a basket, at most
m / min_support products stay, however many baskets there are.  Pairs are
counted with map-side partial sums; a very large basket is cut into parts,
and pairs of parts are dealt to different tasks.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.functions.expressions import has_upper_c, is_present
from lifelens.session import materialize, maybe_broadcast
from lifelens.sources.tables import invoice_lines

# Products in one part of a basket: two parts form at most 40,000 pairs in a task at a time.
PART_PRODUCTS = 200


def sold_lines(lines: DataFrame) -> DataFrame:
    """Lines with an invoice, a product code and a positive quantity, cancellations left out."""
    types = dict(lines.dtypes)
    sold = F.col("invoice").isNotNull() & ~has_upper_c(F.col("invoice")) & F.col("stock_code").isNotNull()
    sold = sold & is_present("quantity", types["quantity"]) & (F.col("quantity") > 0)
    return lines.where(sold)


def basket_items(lines: DataFrame) -> DataFrame:
    """Each product of each basket once."""
    return sold_lines(lines).select("invoice", "stock_code").distinct()


def pair_counts(items: DataFrame, *, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Baskets holding both product_a and product_b, for every pair that shares one; product_a sorts first."""
    baskets = items.groupBy("invoice").agg(F.sort_array(F.collect_set("stock_code")).alias("products"))
    whole = baskets.where(F.size("products") <= part_products).select(
        F.col("products").alias("left"), F.col("products").alias("right")
    )
    # Parts keep the order of the codes, so a pair is formed once: in the one meeting of its two parts.
    parts = baskets.where(F.size("products") > part_products).select(
        "invoice",
        F.expr(
            f"transform(sequence(0, (size(products) - 1) div {part_products}), "
            f"i -> slice(products, i * {part_products} + 1, {part_products}))"
        ).alias("parts"),
    )
    meetings = (
        parts.select("invoice", "parts", F.posexplode("parts").alias("i", "left"))
        .select("invoice", "i", "left", F.posexplode(F.expr("slice(parts, i + 1, size(parts))")).alias("j", "right"))
        .repartition("invoice", "i", "j")
        .select("left", "right")
    )
    return (
        whole.unionByName(meetings)
        .select(F.explode("left").alias("product_a"), "right")
        .select("product_a", F.explode("right").alias("product_b"))
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets"))
    )


def product_pairs(lines: DataFrame, min_support: float = 0.01, *, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Pairs of products in at least `min_support` of all baskets, with support, confidence both ways and lift."""
    items = materialize(basket_items(lines))
    n = items.select("invoice").distinct().count()
    # The limit in whole baskets, from the decimal number as written: 0.01 of 700 baskets is 7, not a little more.
    least = max(1, math.ceil(Decimal(str(min_support)) * n))
    frequent = materialize(
        items.groupBy("stock_code").agg(F.count("*").alias("holding")).where(F.col("holding") >= least), reliable=False
    )
    small, _ = maybe_broadcast(frequent)
    kept = items.join(small.select("stock_code"), "stock_code")
    pairs = pair_counts(kept, part_products=part_products).where(F.col("baskets") >= least)
    a = small.select(F.col("stock_code").alias("product_a"), F.col("holding").alias("holding_a"))
    b = small.select(F.col("stock_code").alias("product_b"), F.col("holding").alias("holding_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a",
        "product_b",
        "baskets",
        (F.col("baskets") / F.lit(n)).alias("support"),
        (F.col("baskets") / F.col("holding_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("holding_b")).alias("confidence_ba"),
        (F.col("baskets") / F.col("holding_a") / (F.col("holding_b") / F.lit(n))).alias("lift"),
    )


# -- jobs --------------------------------------------------------------------


def run_product_pairs(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Products often bought together over both sheets."""
    return product_pairs(invoice_lines(spark, data_dir), min_support)


# -- the same result as DuckDB SQL over the view invoice_lines, for tests --

PRODUCT_PAIRS_SQL = """
WITH items AS (
  SELECT DISTINCT invoice, stock_code FROM invoice_lines
  WHERE invoice IS NOT NULL AND NOT contains(invoice, 'C') AND stock_code IS NOT NULL
    AND quantity > 0 AND NOT isnan(quantity)
),
total AS (SELECT count(DISTINCT invoice) AS n FROM items),
held AS (SELECT stock_code, count(*) AS holding FROM items GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
  GROUP BY a.stock_code, b.stock_code
)
SELECT product_a, product_b, baskets, baskets / n AS support, baskets / ha.holding AS confidence_ab,
       baskets / hb.holding AS confidence_ba, baskets / ha.holding / (hb.holding / n) AS lift
FROM pairs JOIN held ha ON product_a = ha.stock_code JOIN held hb ON product_b = hb.stock_code CROSS JOIN total
WHERE 100 * baskets >= n
"""
