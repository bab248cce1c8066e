"""Monthly RFM runs and the history of each customer's segment.

The history is a table with one partition per run.  A run's partition holds
the periods that the run ended and those open after it, so a run reads only
the partition before it, writes only its own, and leaves all others alone.
The whole history is every ended period and the open ones of the last run.

Runs a month apart share eleven of their twelve months of lines.  When
several runs are due, the lines are added up once per customer, invoice and
stretch of time between run dates, and each run adds up its stretches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.functions.expressions import as_timestamp_ntz, elapsed_days, to_money
from lifelens.operators.cleaning import clean_lines
from lifelens.plans import rfm
from lifelens.plans.sheets import weighted_union
from lifelens.session import default_work_dir, materialize, run_concurrently
from lifelens.sources.runs import DatedTable
from lifelens.sources.tables import invoice_lines

HISTORY_SCHEMA = "customer_id long, segment string, valid_from date, valid_to date"
HISTORY_COLUMNS = ["customer_id", "segment", "valid_from", "valid_to"]
WINDOW_MONTHS = 12


def months_before(date: dt.date, months: int) -> dt.date:
    """The same day some calendar months earlier, or the last day of that month where it is shorter."""
    year, month = divmod(date.year * 12 + date.month - 1 - months, 12)
    next_month = dt.date(year + (month + 1) // 12, (month + 1) % 12 + 1, 1)
    return dt.date(year, month + 1, min(date.day, (next_month - dt.timedelta(days=1)).day))


def segments_per_run(lines: DataFrame, dates: Sequence[dt.date], *, months: int = WINDOW_MONTHS) -> list[DataFrame]:
    """RFM segments as of 00:00 on each date, over the lines of the months before it.

    `lines` has a column `copies`: a line stands for that many equal ones.
    """
    windows = [(months_before(date, months), date) for date in dates]
    cuts = sorted({cut for window in windows for cut in window})
    # Stretch k lies between cut k − 1 and cut k; every window is a series of whole stretches.
    stretch = sum((F.when(F.col("invoice_date") >= as_timestamp_ntz(cut), 1).otherwise(0) for cut in cuts), F.lit(0))
    purchases = materialize(
        clean_lines(lines, "rfm")
        .withColumn("stretch", stretch)
        .where(F.col("stretch").between(1, len(cuts) - 1))
        .groupBy("customer_id", "invoice", "stretch")
        .agg(
            F.max("invoice_date").alias("last"),
            F.sum(to_money(F.col("total_price")) * F.col("copies").cast("decimal(9,0)")).alias("spend"),
        )
    )

    def run(start: dt.date, as_of: dt.date) -> DataFrame:
        inside = purchases.where(F.col("stretch").between(cuts.index(start) + 1, cuts.index(as_of)))
        metrics = inside.groupBy("customer_id").agg(
            elapsed_days(F.max("last"), as_timestamp_ntz(as_of)).alias("recency"),
            F.count_distinct("invoice").alias("frequency"),
            F.sum("spend").cast("double").alias("monetary"),
        )
        return rfm.segment_customers(metrics)

    return run_concurrently(*(lambda window=window: run(*window) for window in windows))


class SegmentHistory:
    """The stored history: each customer's segments with the dates from and to which they held."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatedTable(spark, path, HISTORY_SCHEMA, "run_date")

    def extend(self, date: dt.date, segments: DataFrame) -> None:
        """Add a run's segments (customer_id, segment).  A run that is already there changes nothing.

        A period goes on while consecutive runs give the same segment.  Runs
        are added in the order of their dates.
        """
        known = self.table.dates()
        if date in known:
            return
        if known and date < known[-1]:
            raise ValueError(f"the history already reaches {known[-1]}; it can't take a run of {date}")
        before = self.table.read().where(
            (F.col("run_date") == F.lit(known[-1] if known else None).cast("date")) & F.col("valid_to").isNull()
        )
        run_date = F.lit(date)
        both = before.select("customer_id", F.col("segment").alias("old"), "valid_from").join(
            segments.select("customer_id", F.col("segment").alias("new")), "customer_id", "full"
        )
        stays = F.col("old").eqNullSafe(F.col("new"))
        ended = F.when(
            F.col("old").isNotNull(),
            F.struct(
                F.col("old").alias("segment"), "valid_from", F.when(~stays, run_date).alias("valid_to")
            ),
        )
        begun = F.when(
            F.col("new").isNotNull() & ~stays,
            F.struct(
                F.col("new").alias("segment"), run_date.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
            ),
        )
        periods = both.select("customer_id", F.explode(F.array_compact(F.array(ended, begun))).alias("period"))
        self.table.write(periods.select("customer_id", "period.*", run_date.alias("run_date")))

    def read(self) -> DataFrame:
        """Every period; valid_to is null while it is open."""
        known = self.table.dates()
        rows = self.table.read()
        return rows.where(
            F.col("valid_to").isNotNull() | (F.col("run_date") == F.lit(known[-1] if known else None).cast("date"))
        ).select(*HISTORY_COLUMNS)

    def latest_changes(self) -> DataFrame:
        """Customers whom the latest run moved from one segment to another."""
        known = self.table.dates()
        run_date = F.lit(known[-1] if known else None).cast("date")
        rows = self.table.read().where(F.col("run_date") == run_date)
        left = rows.where(F.col("valid_to") == run_date).select("customer_id", F.col("segment").alias("segment_before"))
        entered = rows.where(F.col("valid_from") == run_date).select(
            "customer_id", F.col("segment").alias("segment_after"), F.col("valid_from").alias("changed_on")
        )
        return left.join(entered, "customer_id")


def extend_history(
    history: SegmentHistory, lines: Callable[[], DataFrame], dates: Sequence[dt.date], *, months: int = WINDOW_MONTHS
) -> None:
    """Run the segmentation for those of the dates that the history lacks, and add them in order."""
    known = set(history.table.dates())
    due = sorted(set(dates) - known)
    if not due:
        return
    for date, segments in zip(due, segments_per_run(lines(), due, months=months), strict=True):
        history.extend(date, segments)


# -- jobs --------------------------------------------------------------------

FIRST_RUN = "2010-12-11"
LAST_RUN = "2011-12-11"


def monthly_dates(first: str, last: str) -> list[dt.date]:
    """The dates from `first` to `last` that fall on the same day of each month as the last one."""
    date, dates, back = dt.date.fromisoformat(last), [], 0
    while date >= dt.date.fromisoformat(first):
        dates.append(date)
        back += 1
        date = months_before(dt.date.fromisoformat(last), back)
    return dates[::-1]


def _updated(spark: SparkSession, data_dir: str, first: str, last: str, table_path: str | None) -> SegmentHistory:
    history = SegmentHistory(spark, table_path or default_work_dir(spark, "segment_history"))
    extend_history(history, lambda: weighted_union(invoice_lines(spark, data_dir)), monthly_dates(first, last))
    return history


def run_segment_history(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_RUN,
    last: str = LAST_RUN,
    table_path: str | None = None,
) -> DataFrame:
    """Each customer's segments over monthly runs, with validity dates.

    With `table_path` the history is kept there: a later call adds only the runs it lacks.
    """
    return _updated(spark, data_dir, first, last, table_path).read()


def run_latest_segment_moves(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_RUN,
    last: str = LAST_RUN,
    table_path: str | None = None,
) -> DataFrame:
    """Customers whose segment changed in the latest monthly run, to act on the change."""
    return _updated(spark, data_dir, first, last, table_path).latest_changes()


# -- the same results as DuckDB SQL over the view invoice_lines, for tests --


def _history_sql() -> str:
    from lifelens.plans.sheets import SHEET_UNION_DEDUP_SQL

    runs = monthly_dates(FIRST_RUN, LAST_RUN)
    per_run = " UNION ALL ".join(
        f"SELECT {i} AS run, DATE '{date}' AS run_date, customer_id, segment FROM ("
        + rfm.rfm_scored_sql(
            f"""SELECT * FROM clean WHERE invoice_date >= TIMESTAMP '{months_before(date, WINDOW_MONTHS)} 00:00:00'
                AND invoice_date < TIMESTAMP '{date} 00:00:00'""",
            f"{date} 00:00:00",
        ).replace("WITH clean AS", "WITH own AS").replace("FROM clean GROUP", "FROM own GROUP")
        + ")"
        for i, date in enumerate(runs)
    )
    return f"""
WITH clean AS MATERIALIZED (
  SELECT u.*, u.quantity * u.price AS total_price
  FROM ({SHEET_UNION_DEDUP_SQL}) u, range(CAST(u.copies AS BIGINT)) r
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
    AND NOT contains(invoice, 'C')
),
runs AS MATERIALIZED ({per_run}),
series AS (
  SELECT *, run - row_number() OVER (PARTITION BY customer_id, segment ORDER BY run) AS series FROM runs
),
periods AS (
  SELECT customer_id, segment, min(run_date) AS valid_from, max(run) + 1 AS next_run
  FROM series GROUP BY customer_id, segment, series
)
SELECT p.customer_id, p.segment, p.valid_from, n.run_date AS valid_to
FROM periods p LEFT JOIN (SELECT DISTINCT run, run_date FROM runs) n ON n.run = p.next_run
"""


SEGMENT_HISTORY_SQL = _history_sql()

LATEST_SEGMENT_MOVES_SQL = f"""
WITH h AS ({SEGMENT_HISTORY_SQL})
SELECT a.customer_id, b.segment AS segment_before, a.segment AS segment_after, a.valid_from AS changed_on
FROM h a JOIN h b ON a.customer_id = b.customer_id AND b.valid_to = a.valid_from
WHERE a.valid_from = DATE '{LAST_RUN}'
"""
