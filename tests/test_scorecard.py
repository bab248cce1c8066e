import os

import pandas as pd
import pytest

from lifelens import cli
from lifelens.functions import models as M
from lifelens.plans import historical, predicted, rfm


def test_scorecard_holds_the_results_of_the_three_analyses(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    options = ["sheet=Year 2009-2010", "as-of=2010-12-11", "profit=0.2", "months=2", f"output-dir={scratch_dir}/crm"]
    cli.main(["customer_scorecard", data_dir, f"{scratch_dir}/out", *(x for o in options for x in ("--set", o))])
    got = spark.read.parquet(f"{scratch_dir}/out").toPandas().set_index("customer_id").sort_index()
    sheet, as_of = "Year 2009-2010", "2010-12-11"
    values = historical.run_historical_cltv(spark, data_dir, sheet, 0.2)
    parts = [
        rfm.run_rfm_segments(spark, data_dir, sheet, as_of).withColumnRenamed("segment", "rfm_segment"),
        values.selectExpr("customer_id", "cltv", "segment AS cltv_tier"),
        predicted.run_predicted_cltv(spark, data_dir, sheet, as_of, 2).selectExpr(
            "customer_id", "expected_purc_3_month", "clv", "segment AS clv_tier"
        ),
    ]
    want = pd.concat([part.toPandas().set_index("customer_id") for part in parts], axis=1).sort_index()
    assert want["clv"].isna().any()
    for frame in (got, want):
        names = ["rfm_segment", "cltv_tier", "clv_tier"]
        frame[names] = frame[names].fillna("")
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9)
    card = spark.read.option("header", True).csv(f"{scratch_dir}/crm/scorecard")
    assert card.columns == ["customer_id", *want.columns] and card.count() == len(want)
    exported = spark.read.option("header", True).csv(f"{scratch_dir}/crm/historical_cltv")
    assert exported.columns == values.columns and exported.count() == values.count()


def test_alive_probability_of_a_worked_example(spark):
    row = spark.sql("SELECT 2 AS x, 30.43 AS tx, 38.86 AS T UNION ALL SELECT 2, 38.86, 38.86 UNION ALL SELECT 0, 0, 38.86")
    got = [r[0] for r in row.select(M.alive_probability(M.PurchaseParams(), "x", "tx", "T")).collect()]
    assert got[0] == pytest.approx(0.726579, abs=1e-6)
    assert got[0] < got[1] < got[2] == 1.0
