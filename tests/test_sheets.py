import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lifelens.plans import sheets
from lifelens.schema import LANDED_SCHEMA, LINE_COLUMNS
from lifelens.sources.tables import invoice_lines


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_windowed_union_equals_full_content_grouping(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not there")
    lines = invoice_lines(spark, path)
    windowed = sheets.weighted_union(lines).groupBy(*LINE_COLUMNS).agg(F.sum("copies").alias("copies"))
    full = sheets.sheet_union_dedup(lines)
    assert sorted(map(_key, windowed.collect())) == sorted(map(_key, full.collect()))


def test_overlap_counts_once_and_repeats_stay(spark):
    t = dt.datetime(2010, 12, 2, 10, 0)
    rows = [
        (1, "1", "A", "x", 1.0, t, 1.0, 7, "UK", "Year 2009-2010"),
        (2, "1", "A", "x", 1.0, t, 1.0, 7, "UK", "Year 2010-2011"),
        (3, "2", "B", "y", 1.0, dt.datetime(2010, 1, 5), 2.0, 7, "UK", "Year 2009-2010"),
        (4, "2", "B", "y", 1.0, dt.datetime(2010, 1, 5), 2.0, 7, "UK", "Year 2009-2010"),
        (5, "3", "C", "z", 1.0, dt.datetime(2011, 5, 5), 3.0, 8, "UK", "Year 2010-2011"),
    ]
    lines = spark.createDataFrame(rows, LANDED_SCHEMA)
    got = {r["invoice"]: r["copies"] for r in sheets.sheet_union_dedup(lines).collect()}
    assert got == {"1": 1, "2": 2, "3": 1}
    weighted = {r["invoice"]: r["c"] for r in sheets.weighted_union(lines).groupBy("invoice").agg(F.sum("copies").alias("c")).collect()}
    assert weighted == got


def test_no_overlap_means_no_grouping(spark):
    rows = [
        (1, "1", "A", "x", 1.0, dt.datetime(2010, 1, 1), 1.0, 7, "UK", "Year 2009-2010"),
        (2, "2", "A", "x", 1.0, dt.datetime(2011, 1, 1), 1.0, 7, "UK", "Year 2010-2011"),
    ]
    lines = spark.createDataFrame(rows, LANDED_SCHEMA)
    assert sheets.overlap_window(lines) is None
    assert sheets.weighted_union(lines).count() == 2


def test_more_lines_are_grouped_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sheets, "TASK_LINES", 10)
    # Made-up lines: 30 contents, each twice in one sheet.
    lines = spark.range(60).selectExpr(
        "id AS line_id", "string(id % 30) AS invoice", "'a' AS stock_code", "'b' AS description", "1.0D AS quantity",
        "timestamp_ntz'2011-01-01' AS invoice_date", "2.0D AS price", "id % 30 AS customer_id", "'c' AS country", "'Year 2010-2011' AS sheet",
    )
    united = sheets.sheet_union_dedup(spark.createDataFrame(lines.collect(), lines.schema))
    assert united.rdd.getNumPartitions() == 6
    assert [r.copies for r in united.collect()] == [2] * 30
