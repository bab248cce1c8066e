from itertools import combinations

import pytest

from lifelens.plans.baskets import product_pairs
from lifelens.schema import LANDED_SCHEMA


def _lines(spark, baskets):
    rows = [(i, invoice, code, "made up", q, None, 1.0, None, None, "s") for i, (invoice, code, q) in enumerate(baskets)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_the_exact_limit_counts(spark):
    # 700 made-up baskets: 7 hold both a and b, which is exactly one in a hundred; 6 hold a and c.
    baskets = [(str(i), "a", 1.0) for i in range(700)]
    baskets += [(str(i), "b", 1.0) for i in range(7)] + [(str(i), "c", 1.0) for i in range(10, 16)]
    rows = product_pairs(_lines(spark, baskets)).collect()
    assert [(r.product_a, r.product_b, r.baskets) for r in rows] == [("a", "b", 7)]
    assert rows[0].support == 0.01 and rows[0].confidence_ba == 1.0 and rows[0].lift == 1.0


@pytest.mark.parametrize("part_products", [2, 3, 200])
def test_parts_of_large_baskets_give_every_pair_once(spark, part_products):
    # Made-up baskets with repeated, cancelled, unsold and missing products.
    baskets = {"1": "abcdefg", "2": "bdfB", "3": "ag", "4": "a", "5": "gfedcba"}
    lines = [(invoice, code, 2.0) for invoice, codes in baskets.items() for code in codes + codes[:1]]
    lines += [("C6", "a", 1.0), ("C6", "b", 1.0), ("7", None, 1.0), ("1", "x", -1.0), ("1", "y", float("nan")), (None, "a", 1.0)]
    want = {}
    for codes in baskets.values():
        for pair in combinations(sorted(set(codes)), 2):
            want[pair] = want.get(pair, 0) + 1
    got = product_pairs(_lines(spark, lines), 0.001, part_products=part_products).collect()
    assert {(r.product_a, r.product_b): r.baskets for r in got} == want and len(got) == len(want)


def test_no_baskets_no_pairs(spark):
    assert product_pairs(_lines(spark, [])).count() == 0
