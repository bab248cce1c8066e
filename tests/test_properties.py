import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lifelens.operators.quantiles import DuplicateEdgesError, quantile_bins


@settings(max_examples=12, deadline=None)
@given(
    values=st.lists(st.integers(min_value=0, max_value=40), min_size=2, max_size=60),
    q=st.sampled_from([4, 5]),
)
def test_bins_agree_with_pandas_quantile_cut(spark, values, q):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "customer_id long, v double")
    try:
        expected = (pd.qcut(pd.Series(values, dtype=float), q, labels=False) + 1).tolist()
    except ValueError:
        with pytest.raises(DuplicateEdgesError):
            quantile_bins(df, {"v": None}, q)["v"]
        return
    col = quantile_bins(df, {"v": None}, q)["v"]
    got = [r["b"] for r in df.select("customer_id", col.alias("b")).orderBy("customer_id").collect()]
    assert got == expected
