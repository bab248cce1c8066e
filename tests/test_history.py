import datetime as dt

import pytest

from lifelens.plans.history import SegmentHistory, extend_history, monthly_dates, months_before

JAN, FEB, MAR, APR = (dt.date(2011, m, 11) for m in range(1, 5))


def _segments(spark, **members):
    return spark.createDataFrame([(int(k[1:]), v) for k, v in members.items()], "customer_id long, segment string")


def test_periods_follow_the_runs_and_a_repeated_run_changes_nothing(spark, scratch_dir):
    history = SegmentHistory(spark, f"{scratch_dir}/history")
    assert history.read().count() == 0 and history.latest_changes().count() == 0
    runs = [
        (JAN, _segments(spark, c1="champions", c2="at_risk", c3="promising")),
        (FEB, _segments(spark, c1="champions", c2="hibernating")),
        (MAR, _segments(spark, c1="at_risk", c2="hibernating", c3="promising")),
    ]
    for date, segments in runs:
        history.extend(date, segments)
    want = {
        (1, "champions", JAN, MAR), (1, "at_risk", MAR, None), (2, "at_risk", JAN, FEB), (2, "hibernating", FEB, None),
        # A run without the customer ends the period; the return starts a new one in the same segment.
        (3, "promising", JAN, FEB), (3, "promising", MAR, None),
    }
    assert {tuple(r) for r in history.read().collect()} == want and history.read().count() == len(want)
    assert [tuple(r) for r in history.latest_changes().collect()] == [(1, "champions", "at_risk", MAR)]
    for date, _ in runs:
        history.extend(date, _segments(spark, c9="champions"))
    assert {tuple(r) for r in history.read().collect()} == want
    with pytest.raises(ValueError):
        history.extend(dt.date(2011, 2, 20), runs[0][1])


def test_only_missing_runs_read_the_lines(spark, scratch_dir):
    history = SegmentHistory(spark, f"{scratch_dir}/history")
    history.extend(JAN, _segments(spark, c1="champions"))

    def lines():
        raise AssertionError("no run is due")

    extend_history(history, lines, [JAN])


def test_run_dates():
    assert monthly_dates("2010-12-31", "2011-03-31") == [dt.date(2010, 12, 31), dt.date(2011, 1, 31), dt.date(2011, 2, 28), dt.date(2011, 3, 31)]
    assert months_before(dt.date(2012, 2, 29), 12) == dt.date(2011, 2, 28)
    assert months_before(APR, 4) == dt.date(2010, 12, 11)
