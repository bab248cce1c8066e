import datetime as dt
import os
import random

import numpy as np
import pytest

from lifelens.plans.percentiles import LEVELS, DailySummaries, invoice_values, run_invoice_value_percentiles
from lifelens.sources.tables import invoice_lines


def _check(rows, invoices):
    """Every value's rank lies within a hundredth of its level."""
    periods = {}
    for day, value in invoices:
        quarter = dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
        for key in (("month", day.replace(day=1)), ("quarter", quarter), ("year", day.replace(month=1, day=1))):
            periods.setdefault(key, []).append(value)
    assert len(rows) == len(periods) * len(LEVELS)
    last = {}
    for r in sorted(rows, key=lambda r: r.level):
        key = (r.period, r.period_start)
        values = np.array(periods[key])
        assert r.invoices == len(values)
        assert (values <= r.value).sum() >= (r.level - 0.01) * len(values)
        assert (values >= r.value).sum() >= (1 - r.level - 0.01) * len(values)
        assert r.value >= last.get(key, r.value)
        last[key] = r.value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranks_are_within_the_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    invoices = invoice_values(invoice_lines(spark, data_dir, "Year 2010-2011")).collect()
    _check(run_invoice_value_percentiles(spark, data_dir).collect(), [(r.day, r.value) for r in invoices])


def test_days_of_very_different_size_and_level(spark, scratch_dir):
    # Made-up invoices: quiet cheap days, one very busy day, and a day with one huge value.
    draw = random.Random(2)
    rows = [(dt.date(2011, 1, d), draw.uniform(1, 5)) for d in range(1, 20) for _ in range(draw.randrange(1, 7))]
    rows += [(dt.date(2011, 2, 1), float(int(draw.expovariate(0.01)))) for _ in range(20_000)] + [(dt.date(2011, 5, 3), 1e6)]
    table = spark.createDataFrame(rows, "day date, value double")
    summaries = DailySummaries(spark, f"{scratch_dir}/days")
    summaries.add(table.where("day < '2011-02-01'"))
    before = {r.day: r.points for r in summaries.table.read().collect()}
    summaries.add(table)
    assert {r.day: r.points for r in summaries.table.read().where("day < '2011-02-01'").collect()} == before
    _check(summaries.percentiles().collect(), rows)


def test_no_invoices(spark, scratch_dir):
    summaries = DailySummaries(spark, f"{scratch_dir}/days")
    summaries.add(spark.createDataFrame([], "day date, value double"))
    assert summaries.percentiles().count() == 0
