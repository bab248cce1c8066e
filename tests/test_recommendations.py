from lifelens.plans import recommendations
from lifelens.schema import LANDED_SCHEMA


def test_best_link_leads_and_customers_share_tasks_or_not(spark, monkeypatch):
    # Made-up baskets: 10001 and 10002 each lead to 10003 with the same confidence, POST is no product.
    baskets = {"1": ("10001", "10002", "10003", "POST"), "2": ("10001", "10002", "POST"), "3": ("10004",)}
    customers = {"1": 1, "2": 2, "3": 3}
    lines = [(None, i, code, "d", 1.0, None, 1.0, customers[i], "c", "s") for i, codes in baskets.items() for code in codes]
    lines = [(n, *line[1:]) for n, line in enumerate(lines)]
    for most in (2, 1_000_000):
        monkeypatch.setattr(recommendations, "TASK_LINES", most)
        got = recommendations.customer_recommendations(spark.createDataFrame(lines, LANDED_SCHEMA), 0.1)
        assert [tuple(r) for r in got.collect()] == [(2, 1, "10003", 0.5, "10001")]
