"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lifelens.schema import LINE_COLUMNS

# Money is summed as a fixed-point decimal so that a total does not depend on
# the order in which partitions are added up; ties between equal spenders then
# stay ties, which the rank-based bins rely on.  A line may be worth up to 10^20.
MONEY_TYPE = "decimal(28,8)"


def as_timestamp_ntz(value: str | dt.datetime | dt.date) -> Column:
    """A `timestamp_ntz` literal from text or a Python datetime."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.to_timestamp_ntz(F.lit(text))


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from `start` to `end`, floored (negative spans round down).

    Both are times without a zone, so the session's zone and its clock changes don't matter.
    """
    seconds = (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("interval second").cast("decimal(20,6)")
    return F.floor(seconds / F.lit(86_400)).cast("long")


def elapsed_weeks(start: Column, end: Column) -> Column:
    """Whole elapsed days divided by seven."""
    return elapsed_days(start, end).cast("double") / F.lit(7.0)


def has_upper_c(invoice: Column) -> Column:
    """True when the invoice text holds an upper-case C anywhere; null invoices give False."""
    return F.coalesce(invoice.contains("C"), F.lit(False))


def is_present(name: str, dtype: str) -> Column:
    """Not null, and for floating columns also not NaN."""
    c = F.col(name)
    if dtype in ("double", "float"):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def complete_line(df_dtypes: dict[str, str], columns: list[str] | None = None) -> Column:
    """True when none of the line columns is missing (null, or NaN in a double column)."""
    cond = F.lit(True)
    for name in columns or LINE_COLUMNS:
        cond = cond & is_present(name, df_dtypes[name])
    return cond


def to_money(value: Column) -> Column:
    return value.cast(MONEY_TYPE)


def money_sum(value: Column) -> Column:
    """Order-independent sum of an amount, returned as double."""
    return F.sum(to_money(value)).cast("double")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")
