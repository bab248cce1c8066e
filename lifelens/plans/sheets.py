"""Combining the two yearly sheets.

Lines of the overlap days (2010-12-01 to 2010-12-09) sit in both sheets.  A
content present in both sheets counts max(copies in one, copies in the
other) times, so the overlap is not doubled while genuine repeated lines in
one sheet are kept.  The combined table is stored as distinct contents with a
copy count, which downstream aggregates use as a weight instead of
re-expanding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.functions.expressions import as_timestamp_ntz
from lifelens.plans import rfm as rfm_plan
from lifelens.schema import LINE_COLUMNS, SHEET_2009, SHEET_2010
from lifelens.session import dealt
from lifelens.sources.tables import invoice_lines

# Lines grouped by content in one task.
TASK_LINES = 250_000


def sheet_union_dedup(lines: DataFrame, sheets: tuple[str, str] = (SHEET_2009, SHEET_2010)) -> DataFrame:
    """One row per distinct line content with its copy count over the two sheets.

    Nearly all contents are distinct, so grouping before the shuffle would
    only fill the memory of the tasks that read the lines.
    """
    first, second = sheets
    by_text = [c for c in LINE_COLUMNS if c not in ("quantity", "price")]
    return dealt(lines, TASK_LINES, *by_text).groupBy(*LINE_COLUMNS).agg(
        F.greatest(
            F.count_if(F.col("sheet") == F.lit(first)), F.count_if(F.col("sheet") == F.lit(second))
        ).alias("copies")
    )


def overlap_window(lines: DataFrame, sheets: tuple[str, str] = (SHEET_2009, SHEET_2010)):
    """(start, end) of the invoice dates covered by both sheets, or None when they do not overlap."""
    span = (
        lines.where(F.col("sheet").isin(*sheets))
        .groupBy("sheet")
        .agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"))
        .collect()
    )
    if len(span) < 2:
        return None
    lo = max(r["lo"] for r in span)
    hi = min(r["hi"] for r in span)
    return (lo, hi) if lo is not None and hi is not None and lo <= hi else None


def weighted_union(lines: DataFrame, sheets: tuple[str, str] = (SHEET_2009, SHEET_2010)) -> DataFrame:
    """The two sheets as lines with a `copies` weight, equal in every aggregate to `sheet_union_dedup`.

    A content can sit in both sheets only if its invoice_date lies in the
    window both sheets cover, so only lines in that window are grouped by
    content; every other line keeps weight 1 and is never shuffled by content.
    """
    window = overlap_window(lines, sheets)
    both = lines.where(F.col("sheet").isin(*sheets))
    if window is None:
        return both.select(*LINE_COLUMNS, F.lit(1).cast("long").alias("copies"))
    lo, hi = window
    inside = F.col("invoice_date").between(as_timestamp_ntz(lo), as_timestamp_ntz(hi))
    outside = both.where(~inside | F.col("invoice_date").isNull()).select(
        *LINE_COLUMNS, F.lit(1).cast("long").alias("copies")
    )
    return outside.unionByName(sheet_union_dedup(both.where(inside), sheets))


def run_sheet_union_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sheets combined, overlap counted once."""
    return sheet_union_dedup(invoice_lines(spark, data_dir))


def run_rfm_segments_all_years(spark: SparkSession, data_dir: str, as_of: str = rfm_plan.RFM_AS_OF_LATER) -> DataFrame:
    """RFM segments over both sheets combined."""
    combined = weighted_union(invoice_lines(spark, data_dir))
    return rfm_plan.rfm(combined, as_of, weight="copies")


# -- the same results as DuckDB SQL over the view invoice_lines, for tests --

SHEET_UNION_DEDUP_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       greatest(count_if(sheet = 'Year 2009-2010'), count_if(sheet = 'Year 2010-2011')) AS copies
FROM invoice_lines
GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
"""

_ALL_YEARS_CLEAN_SQL = f"""
SELECT u.*, u.quantity * u.price AS total_price
FROM ({SHEET_UNION_DEDUP_SQL}) u, range(CAST(u.copies AS BIGINT)) r
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C')
"""

RFM_SEGMENTS_ALL_YEARS_SQL = f"""
SELECT customer_id, recency, frequency, monetary, segment
FROM ({rfm_plan.rfm_scored_sql(_ALL_YEARS_CLEAN_SQL, "2011-12-11 00:00:00")})
"""
