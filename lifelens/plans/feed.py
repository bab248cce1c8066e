"""Change-feed jobs: validation, quarantine, merge into the line table, refreshed RFM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.operators import feed as feed_ops
from lifelens.plans import rfm as rfm_plan
from lifelens.schema import LINE_COLUMNS, SHEET_2010
from lifelens.sources.sinks import write_table
from lifelens.sources.store import SnapshotTable
from lifelens.sources.tables import invoice_lines, line_feed

FEED_COLUMNS = ["feed_seq", "received_at", "action", "line_id", *LINE_COLUMNS]
LANDED_COLUMNS = ["line_id", *LINE_COLUMNS, "sheet"]


def run_line_feed_validate(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed valid feed records, one per distinct feed_seq; invalid ones optionally quarantined."""
    raw = line_feed(spark, data_dir)
    if quarantine_path is not None:
        write_table(feed_ops.rejected_records(raw), quarantine_path)
    return feed_ops.valid_records(raw).select(*FEED_COLUMNS)


def run_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct malformed record with its first failing check."""
    return feed_ops.rejected_records(line_feed(spark, data_dir))


def run_line_feed_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The landed lines with the validated feed merged in.

    With `table_path` the merge goes through a snapshot table there: the
    first run lands the lines, every run commits a new snapshot atomically,
    and replaying records already applied leaves the lines unchanged.
    """
    lines = invoice_lines(spark, data_dir).select(*LANDED_COLUMNS)
    valid = feed_ops.valid_deliveries(line_feed(spark, data_dir))
    if table_path is not None:
        table = SnapshotTable(spark, table_path)
        table.initialize(lines)
        table.apply(valid)
        return table.read().select(*LANDED_COLUMNS)
    return feed_ops.current_lines(feed_ops.merge_changes(lines, valid)).select(*LANDED_COLUMNS)


def rfm_after_feed(merged: DataFrame, as_of: str = rfm_plan.RFM_AS_OF_LATER, sheet: str = SHEET_2010) -> DataFrame:
    """RFM segments over the later sheet's lines and the lines known only from the feed."""
    kept = merged.where((F.col("sheet") == F.lit(sheet)) | F.col("sheet").isNull())
    return rfm_plan.rfm(kept, as_of)


def _without_texts(lines: DataFrame) -> DataFrame:
    """Empty the texts of which segments only need to know that they are there, so that the merge need not move them."""
    return lines.withColumns({c: F.when(F.col(c).isNotNull(), "") for c in ("stock_code", "description", "country")})


def run_rfm_after_feed(
    spark: SparkSession, data_dir: str, table_path: str | None = None, lines_table_path: str | None = None
) -> DataFrame:
    """Refreshed RFM segments after the feed merge, optionally written as a table.

    With `lines_table_path` the feed is merged into that snapshot table first
    (see `run_line_feed_upsert`), so each run refreshes the segments right
    after its merge.
    """
    if lines_table_path is None:
        lines = _without_texts(invoice_lines(spark, data_dir).select(*LANDED_COLUMNS))
        valid = _without_texts(feed_ops.valid_deliveries(line_feed(spark, data_dir)))
        merged = feed_ops.current_lines(feed_ops.merge_changes(lines, valid))
    else:
        merged = run_line_feed_upsert(spark, data_dir, lines_table_path)
    out = rfm_after_feed(merged)
    if table_path is not None:
        write_table(out, table_path)
    return out


# -- the same results as DuckDB SQL over the views invoice_lines and line_feed, for tests --

_CHECKED_SQL = r"""
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_seq ORDER BY feed_seq) AS copy FROM line_feed) WHERE copy = 1
),
c AS (
  SELECT *, lower(trim(action)) AS act, trim(invoice_date) AS ts, trim(customer_id) AS cu FROM d
),
t AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(ts, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
        THEN try_strptime(ts, '%d/%m/%Y %H:%M')
    END AS parsed
  FROM c
),
r AS (
  SELECT *,
    CASE
      WHEN act IS NULL OR act NOT IN ('upsert', 'delete') THEN 'action'
      WHEN act = 'delete' THEN NULL
      WHEN invoice IS NULL OR trim(invoice) = '' THEN 'invoice'
      WHEN stock_code IS NULL OR trim(stock_code) = '' THEN 'stock_code'
      WHEN quantity IS NULL OR NOT regexp_full_match(trim(quantity), '-?[0-9]+(\.[0-9]+)?') THEN 'quantity'
      WHEN price IS NULL OR NOT regexp_full_match(trim(price), '-?[0-9]+(\.[0-9]+)?') THEN 'price'
      WHEN parsed IS NULL THEN 'invoice_date'
      WHEN NOT (cu IS NULL OR cu = '' OR regexp_full_match(cu, '[0-9]+(\.0)?')) THEN 'customer_id'
    END AS reason
  FROM t
)
"""

LINE_FEED_VALIDATE_SQL = (
    _CHECKED_SQL
    + r"""
SELECT feed_seq, received_at, act AS action, line_id,
       CASE WHEN act = 'upsert' THEN invoice END AS invoice,
       CASE WHEN act = 'upsert' THEN stock_code END AS stock_code,
       CASE WHEN act = 'upsert' THEN description END AS description,
       CASE WHEN act = 'upsert' THEN CAST(trim(quantity) AS DOUBLE) END AS quantity,
       CASE WHEN act = 'upsert' THEN CAST(parsed AS TIMESTAMP) END AS invoice_date,
       CASE WHEN act = 'upsert' THEN CAST(trim(price) AS DOUBLE) END AS price,
       CASE WHEN act = 'upsert' AND cu IS NOT NULL AND cu <> ''
            THEN CAST(regexp_extract(cu, '^([0-9]+)', 1) AS BIGINT) END AS customer_id,
       CASE WHEN act = 'upsert' THEN country END AS country
FROM r WHERE reason IS NULL
"""
)

FEED_REJECTS_SQL = _CHECKED_SQL + "SELECT feed_seq, reason FROM r WHERE reason IS NOT NULL"

LINE_FEED_UPSERT_SQL = f"""
WITH v AS ({LINE_FEED_VALIDATE_SQL}),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC, feed_seq DESC) AS pos FROM v
  ) WHERE pos = 1
),
landed AS (
  SELECT l.line_id,
         CASE WHEN c.action = 'upsert' THEN c.invoice ELSE l.invoice END AS invoice,
         CASE WHEN c.action = 'upsert' THEN c.stock_code ELSE l.stock_code END AS stock_code,
         CASE WHEN c.action = 'upsert' THEN c.description ELSE l.description END AS description,
         CASE WHEN c.action = 'upsert' THEN c.quantity ELSE l.quantity END AS quantity,
         CASE WHEN c.action = 'upsert' THEN c.invoice_date ELSE l.invoice_date END AS invoice_date,
         CASE WHEN c.action = 'upsert' THEN c.price ELSE l.price END AS price,
         CASE WHEN c.action = 'upsert' THEN c.customer_id ELSE l.customer_id END AS customer_id,
         CASE WHEN c.action = 'upsert' THEN c.country ELSE l.country END AS country,
         l.sheet
  FROM invoice_lines l LEFT JOIN latest c ON l.line_id = c.line_id
  WHERE c.action IS NULL OR c.action <> 'delete'
)
SELECT * FROM landed
UNION ALL
SELECT line_id, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       CAST(NULL AS VARCHAR) AS sheet
FROM latest
WHERE action = 'upsert' AND line_id NOT IN (SELECT line_id FROM invoice_lines)
"""

_AFTER_FEED_CLEAN_SQL = f"""
SELECT *, quantity * price AS total_price FROM ({LINE_FEED_UPSERT_SQL})
WHERE (sheet = 'Year 2010-2011' OR sheet IS NULL)
  AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C')
"""

RFM_AFTER_FEED_SQL = f"""
SELECT customer_id, recency, frequency, monetary, segment
FROM ({rfm_plan.rfm_scored_sql(_AFTER_FEED_CLEAN_SQL, "2011-12-11 00:00:00")})
"""
