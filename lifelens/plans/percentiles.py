"""Invoice values of any period, from one small stored summary a day.

A day's summary holds the number of its invoices and their values at evenly
spaced ranks.  Each value stands for an equal share of the day, so summaries
of many days add up to one for the period.  A day's share of invoices up to
any value is off by at most half a step, and so is the period's: the error
doesn't grow with the number of days.  Spark finds the values at the ranks
with partial sketches on the map side, so a very busy day is no hot group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelens.functions.expressions import has_upper_c, is_present, to_money
from lifelens.schema import SHEET_2010
from lifelens.session import default_work_dir
from lifelens.sources.runs import DatedTable
from lifelens.sources.tables import invoice_lines

PERIODS = ("month", "quarter", "year")
LEVELS = (0.25, 0.5, 0.75, 0.9, 0.99)
# Values kept for a day: a rank error of at most 1/400, plus 1/10,000 from the sketch.
POINTS, SKETCH_ACCURACY = 200, 10_000


def invoice_values(lines: DataFrame) -> DataFrame:
    """Value and day (of the earliest line) of each invoice: sold and priced lines, cancellations left out."""
    types = dict(lines.dtypes)
    kept = F.col("invoice").isNotNull() & ~has_upper_c(F.col("invoice")) & F.col("invoice_date").isNotNull()
    for name in ("quantity", "price"):
        kept = kept & is_present(name, types[name]) & (F.col(name) > 0)
    return lines.where(kept).groupBy("invoice").agg(
        F.to_date(F.min("invoice_date")).alias("day"),
        F.sum(to_money(F.col("quantity") * F.col("price"))).cast("double").alias("value"),
    )


class DailySummaries:
    """A stored table with one summary per day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatedTable(spark, path, "invoices long, points array<double>", "day")

    def add(self, invoices: DataFrame, days: Sequence[dt.date] | None = None) -> None:
        """Summarise the invoices (day, value) of the given days, or of all days that have no summary yet."""
        known = self.table.dates()
        due = ~F.col("day").isin(known) if known else F.lit(True)
        ranks = [(i + 0.5) / POINTS for i in range(POINTS)]
        self.table.write(
            invoices.where(due if days is None else F.col("day").isin(list(days)))
            .groupBy("day")
            .agg(F.count("*").alias("invoices"), F.percentile_approx("value", ranks, SKETCH_ACCURACY).alias("points"))
        )

    def percentiles(self, periods: Sequence[str] = PERIODS, levels: Sequence[float] = LEVELS) -> DataFrame:
        """Per calendar period with invoices and level: the number of invoices and the value at that level."""
        days = self.table.read()
        per_period = [
            days.select(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start"), "invoices", "points")
            for p in periods
        ]
        summaries = per_period[0]
        for more in per_period[1:]:
            summaries = summaries.unionByName(more)
        # At most POINTS rows for each day, however many invoices it has.
        key = ["period", "period_start"]
        values = (
            summaries.select(*key, F.explode("points").alias("value"), "invoices")
            .groupBy(*key, "value")
            .agg(F.sum("invoices").alias("weight"))
        )
        upto = values.withColumns(
            {
                "upto": F.sum("weight").over(Window.partitionBy(*key).orderBy("value")),
                "all": F.sum("weight").over(Window.partitionBy(*key)),
            }
        )
        found = upto.groupBy(*key).agg(
            (F.first("all") / F.lit(POINTS)).cast("long").alias("invoices"),
            F.array(
                *(
                    F.struct(
                        F.lit(float(level)).alias("level"),
                        F.min(F.when(F.col("upto") >= F.lit(float(level)) * F.col("all"), F.col("value"))).alias("value"),
                    )
                    for level in levels
                )
            ).alias("found"),
        )
        return found.select(*key, "invoices", F.inline("found")).select(*key, "level", "invoices", "value")


# -- jobs --------------------------------------------------------------------


def run_invoice_value_percentiles(
    spark: SparkSession, data_dir: str, sheet: str = SHEET_2010, table_path: str | None = None
) -> DataFrame:
    """Typical and large invoice values of every month, quarter and year.

    With `table_path` the daily summaries are kept there, and a later call
    adds only the days that have none.
    """
    summaries = DailySummaries(spark, table_path or default_work_dir(spark, "invoice_summaries"))
    summaries.add(invoice_values(invoice_lines(spark, data_dir, sheet)))
    return summaries.percentiles()
