import os

import pytest

from lifelens import cli


def test_every_job_takes_session_and_folder():
    import inspect

    for name, fn in cli.JOBS.items():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"], name


def test_cli_writes_a_job_result(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "kpis")
    assert cli.main(["monthly_kpis", os.path.join(data_root, "sf0.001"), out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["month", "revenue", "invoices", "customers", "average_order_value", "cancelled_lines"]
    assert back.count() > 0


def test_job_options_take_the_types_of_the_job(spark, data_root, scratch_dir):
    assert cli.job_options("predicted_cltv", ["months=6", "as-of=2011-12-11", "spend-penalizer=0.1"]) == {
        "months": 6, "as_of": "2011-12-11", "spend_penalizer": 0.1,
    }
    with pytest.raises(SystemExit):
        cli.job_options("monthly_kpis", ["months=6"])
    data_dir = os.path.join(data_root, "sf0.001")
    plain, dearer = os.path.join(scratch_dir, "plain"), os.path.join(scratch_dir, "dearer")
    cli.main(["historical_cltv", data_dir, plain])
    cli.main(["historical_cltv", data_dir, dearer, "--set", "profit=0.2", "--set", f"csv-path={scratch_dir}/csv"])
    sums = [spark.read.parquet(path).agg({"cltv": "sum"}).first()[0] for path in (plain, dearer)]
    assert sums[1] == pytest.approx(2 * sums[0])
    assert spark.read.option("header", True).csv(f"{scratch_dir}/csv").count() == spark.read.parquet(plain).count()
