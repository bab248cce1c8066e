import datetime as dt
import random

import pytest

from lifelens.plans.cancellations import cancellation_matches
from lifelens.schema import LANDED_SCHEMA

START = dt.datetime(2011, 1, 1)


def _plain(rows):
    """For each return, look at every sale."""
    out = {}
    for line, invoice, code, _, quantity, at, price, customer, *_ in rows:
        if None in (invoice, code, quantity, at, customer) or "C" not in invoice or not quantity < 0:
            continue
        fits = [
            (s[5], s[0]) for s in rows
            if None not in s[:3] and s[4] is not None and s[5] is not None and "C" not in s[1] and s[4] > 0
            and s[2] == code and s[7] == customer and s[5] <= at and s[4] >= -quantity
        ]
        sale = max(fits, default=None)
        out[line] = (-quantity, None if price is None else -quantity * price, *((sale[1], (at - sale[0]).days) if sale else (None, None)))
    return out


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_busy_customers_match_as_if_every_sale_was_looked_at(spark, ranges):
    # Made-up lines: nearly all of one customer and product, so that they span every range.
    draw = random.Random(7)
    rows = []
    for i in range(1500):
        back = draw.random() < 0.3
        units = float(draw.choice([1, 1, 2, 3, 5, 8, 40, 300]))
        customer, code = (1, "hot") if draw.random() < 0.8 else (draw.choice([1, 2, None]), draw.choice(["a", "hot", None]))
        at = None if draw.random() < 0.02 else START + dt.timedelta(minutes=draw.randrange(30) * 1000)
        price = None if draw.random() < 0.1 else 2.5
        rows.append((i, f"C{i}" if back else str(i), code, "made up", -units if back else units, at, price, customer, "UK", "s"))
    lines = spark.createDataFrame(rows, LANDED_SCHEMA)
    got = cancellation_matches(lines, ranges=ranges).collect()
    want = _plain(rows)
    assert len(got) == len(want)
    assert {r.line_id: (r.units, r.refund, r.sale_line_id, r.days_to_return) for r in got} == want


def test_without_returns_there_is_nothing_to_match(spark):
    lines = spark.createDataFrame([(1, "1", "a", "x", 1.0, START, 1.0, 1, "UK", "s")], LANDED_SCHEMA)
    assert cancellation_matches(lines).count() == 0
