import datetime as dt

import pytest
from pyspark.sql import functions as F

from lifelens.operators import cleaning
from lifelens.operators.quantiles import DuplicateEdgesError, exact_percentiles, quantile_bins
from lifelens.operators.summary import lifetime_summary
from lifelens.plans import historical, rfm
from lifelens.schema import LANDED_SCHEMA

AS_OF = "2010-12-11 00:00:00"


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


# Made-up lines covering each cleaning rule: duplicates, cancellations in both
# cases, an inner C, a missing customer, a null description, a negative
# quantity without C and a zero price.
EDGE_LINES = [
    (1, "100001", "S1", "mug", 2.0, _ts("2010-11-01 10:00"), 5.0, 1, "UK"),
    (2, "100001", "S1", "mug", 2.0, _ts("2010-11-01 10:00"), 5.0, 1, "UK"),
    (3, "100002", "S2", "lamp", 1.0, _ts("2010-12-09 20:01"), 30.0, 1, "UK"),
    (4, "C100003", "S2", "lamp", -1.0, _ts("2010-12-10 09:00"), 30.0, 1, "UK"),
    (5, "100004", "S1", "mug", 4.0, _ts("2010-12-01 00:00"), 5.0, None, "UK"),
    (6, "100005", "S3", None, 1.0, _ts("2010-12-01 00:00"), 9.0, 2, "UK"),
    (7, "100006", "S4", "bag", 3.0, _ts("2010-10-01 12:00"), 10.0, 2, "UK"),
    (8, "100007", "S4", "bag", -1.0, _ts("2010-10-05 12:00"), 10.0, 2, "UK"),
    (9, "100008", "S5", "card", 5.0, _ts("2010-09-01 08:00"), 0.0, 3, "UK"),
    (10, "c100009", "S6", "pen", 1.0, _ts("2010-12-10 23:59"), 2.0, 4, "UK"),
    (11, "10C010", "S6", "pen", 1.0, _ts("2010-12-01 00:00"), 2.0, 4, "UK"),
]


@pytest.fixture()
def edge_lines(spark):
    rows = [r + ("Year 2009-2010",) for r in EDGE_LINES]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def _kept(df):
    return sorted(r["line_id"] for r in df.select("line_id").collect())


def test_profiles_keep_the_right_lines(edge_lines):
    assert _kept(cleaning.clean_lines(edge_lines, "rfm")) == [1, 2, 3, 7, 8, 9, 10]
    assert _kept(cleaning.clean_lines(edge_lines, "historical")) == [1, 2, 3, 7, 9, 10]
    assert _kept(cleaning.clean_lines(edge_lines, "predictive")) == [1, 2, 3, 7, 10]
    assert _kept(cleaning.cancelled_lines(edge_lines)) == [4, 11]


def test_rfm_metrics_of_edge_lines(edge_lines):
    clean = cleaning.clean_lines(edge_lines, "rfm")
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in rfm.rfm_metrics(clean, AS_OF).collect()}
    assert got[1] == (1, 2, 50.0)
    assert got[2] == (66, 2, 20.0)
    assert got[4] == (0, 1, 2.0)
    assert got[3][2] == 0.0
    out = rfm.rfm(edge_lines, AS_OF).collect()
    assert sorted(r["customer_id"] for r in out) == [1, 2, 4]


def test_historical_cltv_of_edge_lines(edge_lines):
    out = {r["customer_id"]: r for r in historical.historical_cltv(edge_lines).collect()}
    assert out[1]["cltv"] == pytest.approx(83.3333333)
    assert out[2]["cltv"] == pytest.approx(30.0)
    assert out[3]["cltv"] == pytest.approx(0.0)
    assert out[4]["cltv"] == pytest.approx(0.1333333)
    assert {k: r["segment"] for k, r in out.items()} == {1: "A", 2: "B", 3: "D", 4: "C"}
    churn = historical.repeat_churn_rate(historical.customer_totals(cleaning.clean_lines(edge_lines, "historical")))
    assert churn.first()["churn_rate"] == pytest.approx(0.75)


def test_predictive_summary_of_edge_lines(edge_lines):
    lines = cleaning.predictive_lines(edge_lines)
    assert _kept(lines) == [1, 2, 3, 7, 10]
    summary = lifetime_summary(lines, AS_OF).collect()
    assert len(summary) == 1
    row = summary[0]
    assert row["customer_id"] == 1
    assert row["recency"] == pytest.approx(38 / 7)
    assert row["T"] == pytest.approx(39 / 7)
    assert (row["frequency"], row["monetary"]) == (2, 25.0)


def test_worked_example_gives_1800(spark):
    # One customer with invoices of 300, 400 and 500 among 100 customers, 20 of them repeat buyers.
    rows = []
    line = 0

    def add(customer, invoice, amount):
        nonlocal line
        line += 1
        rows.append((line, f"{invoice}", "S", "item", 1.0, dt.datetime(2010, 1, 1), float(amount), customer, "UK", "Year 2009-2010"))

    add(1, 500001, 300)
    add(1, 500002, 400)
    add(1, 500003, 500)
    invoice = 600000
    for c in range(2, 21):
        for k in range(2):
            invoice += 1
            add(c, invoice, 10 + c + k * 0.5)
    for c in range(21, 101):
        invoice += 1
        add(c, invoice, 100 + c)
    lines = spark.createDataFrame(rows, LANDED_SCHEMA)
    out = {r["customer_id"]: r for r in historical.historical_cltv(lines).collect()}
    c1 = out[1]
    assert c1["average_order_value"] == pytest.approx(400)
    assert c1["purchase_frequency"] == pytest.approx(0.03)
    assert c1["profit_margin"] == pytest.approx(120)
    assert c1["customer_value"] == pytest.approx(12)
    assert c1["cltv"] == pytest.approx(1800)


def test_zero_churn_is_an_error(spark):
    rows = [
        (i, f"{700000 + i}", "S", "x", 1.0, dt.datetime(2010, 1, 1), 1.0 + i, 1 + i % 2, "UK", "Year 2009-2010")
        for i in range(4)
    ]
    with pytest.raises(historical.ZeroChurnError):
        historical.historical_cltv(spark.createDataFrame(rows, LANDED_SCHEMA))


def _bins(spark, values, q):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "customer_id long, v double")
    col = quantile_bins(df, {"v": None}, q)["v"]
    return [r["b"] for r in df.select("customer_id", col.alias("b")).orderBy("customer_id").collect()]


def test_quantile_bins_follow_rank_semantics(spark):
    assert _bins(spark, range(1, 8), 5) == [1, 1, 2, 3, 4, 5, 5]
    assert _bins(spark, range(1, 6), 4) == [1, 1, 2, 3, 4]
    assert _bins(spark, [1, 2, 2, 3, 4, 5, 6, 7], 4) == [1, 1, 1, 2, 3, 3, 4, 4]
    with pytest.raises(DuplicateEdgesError):
        _bins(spark, [1, 1, 1, 1, 2], 4)


def test_equal_frequencies_get_consecutive_scores(spark):
    df = spark.createDataFrame([(i, 3) for i in range(1, 6)], "customer_id long, frequency long")
    col = quantile_bins(df, {"frequency": "customer_id"}, 5)["frequency"]
    got = [r["b"] for r in df.select("customer_id", col.alias("b")).orderBy("customer_id").collect()]
    assert got == [1, 2, 3, 4, 5]


def test_bins_do_not_depend_on_partitioning(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.choice([1.5, 20.0, 52.5]) if i % 10 == 0 else rnd.random() * 100 for i in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "customer_id long, v double")
    expected = None
    for parts in (1, 3, 8):
        part_df = df.repartition(parts)
        col = quantile_bins(part_df, {"v": None}, 5)["v"]
        got = sorted((r["customer_id"], r["b"]) for r in part_df.select("customer_id", col.alias("b")).collect())
        expected = expected or got
        assert got == expected
    # The same bins from pandas-style rank arithmetic.
    import math

    n = len(values)
    ranks = [1 + sum(1 for w in values if w < v) for v in values]
    by_rank = [max(1, math.ceil(5 * (r - 1) / (n - 1))) for r in ranks]
    assert [b for _, b in expected] == by_rank


def test_outlier_capping(spark):
    df = spark.createDataFrame([(float(v),) for v in list(range(1, 101)) + [10_000]], "x double")
    lo, hi = exact_percentiles(df, ["x"], [0.01, 0.99])["x"]
    assert (lo, hi) == (2.0, 100.0)
    limits = cleaning.outlier_limits(df, ["x"]).first()
    assert (limits["lower"], limits["upper"]) == (-145.0, 247.0)
    capped = cleaning.cap_outliers(df, {"x": (limits["lower"], limits["upper"])})
    assert capped.agg(F.max("x")).first()[0] == 247.0
    assert capped.count() == 101


def test_percentiles_of_several_columns_come_from_one_scan_of_many_ranges(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    a = [float(v) for v in rng.integers(0, 50, 3000)] + [7.0] * 1500
    b = [float(v) for v in rng.random(4500)]
    df = spark.createDataFrame(list(zip(a, b)) + [(None, float("nan"))], "a double, b double")
    levels = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for parts in ("1", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            got = exact_percentiles(df, ["a", "b"], levels)
            assert got["a"] == pytest.approx(list(np.quantile(a, levels)))
            assert got["b"] == pytest.approx(list(np.quantile(b, levels)))
            scored = df.where("a IS NOT NULL").select(quantile_bins(df, {"b": None}, 5)["b"].alias("bin"))
            assert sorted(r["count"] for r in scored.groupBy("bin").count().collect()) == [900] * 5
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_mistyped_price_stays_in_the_total(spark):
    lines = [
        (i, f"{700000 + i}", "S", "x", q, dt.datetime(2010, 1, 1), p, 1 + i // 2, "UK", "Year 2009-2010")
        for i, (q, p) in enumerate([(1000.0, 4e12), (1.0, 2.5), (1.0, 1.0)])
    ]
    total = historical.customer_totals(cleaning.clean_lines(spark.createDataFrame(lines, LANDED_SCHEMA), "historical"))
    assert {r["customer_id"]: r["total_price"] for r in total.collect()} == {1: 4e15 + 2.5, 2: 1.0}


def test_equal_spenders_get_segments_but_no_spend_quintiles(spark):
    # Thirty made-up customers who each spent the same, on different days.
    rows = [
        (i, f"{200000 + i}", "S1", "mug", 1.0, _ts(f"2010-11-{i + 1:02d} 10:00"), 5.0, i, "UK", "Year 2009-2010")
        for i in range(30)
    ]
    lines = spark.createDataFrame(rows, LANDED_SCHEMA)
    assert rfm.rfm(lines, AS_OF).where("segment IS NOT NULL").count() == 30
    with pytest.raises(DuplicateEdgesError):
        rfm.rfm(lines, AS_OF, detailed=True)
    same_day = lines.withColumn("invoice_date", F.lit(_ts("2010-11-01 10:00")).cast("timestamp_ntz"))
    with pytest.raises(DuplicateEdgesError):
        rfm.rfm(same_day, AS_OF)
