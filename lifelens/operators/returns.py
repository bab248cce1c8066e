"""Matching each returned line to the latest earlier sale that can cover it.

A join of sales and returns by customer and product grows with the square of
a busy customer's lines, and a plain "last value" window ignores whether the
sale was large enough.  Instead, sales and returns are put in one order by
customer, product and time, split into ranges of even size, and read once:

* While reading a customer's sales of a product, a sale matters only as long
  as no later sale has as many units.  Those that matter have falling units,
  so the latest one with enough units is found by bisection.
* Customers and products with very many lines span several ranges.  Each
  range passes on the few sales that still matter at its end, and returns
  that found none are looked up there.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifelens.session import materialize

# The task function runs in Python workers; ship it by value so that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = ["customer_id", "stock_code", "at", "is_return", "line_id"]
EVENT_COLUMNS = [*ORDER, "units", "price", "part"]
SCANNED_SCHEMA = (
    "customer_id long, stock_code string, at long, is_return boolean, line_id long, units double, price double, "
    "part int, sale_line_id long, sale_at long, open boolean"
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read events in order; emit every return with its sale, and the sales of the last group that still matter.

    A return without a sale is `open` when its group is the first of the
    range, because earlier ranges may hold the sale.
    """
    names = [field.split()[0] for field in SCANNED_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.float64(), pa.float64(), pa.int32()]
    kinds += [pa.int64(), pa.int64(), pa.bool_()]
    here = TaskContext.get().partitionId()

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    group, groups = None, 0
    # Units (negative, so ascending) and places of the sales that matter, oldest first.
    units_left: list[float] = []
    sales: list[tuple[int, int]] = []
    for events in batches:
        out = []
        for customer, product, at, is_return, line, units, price, _ in zip(
            *(c.to_pylist() for c in events.columns), strict=True
        ):
            if (customer, product) != group:
                group, groups = (customer, product), groups + 1
                units_left, sales = [], []
            if is_return:
                found = bisect_right(units_left, -units) - 1
                sale = sales[found] if found >= 0 else (None, None)
                out.append((customer, product, at, True, line, units, price, here, *sale, found < 0 and groups == 1))
            else:
                while units_left and units_left[-1] >= -units:
                    units_left.pop()
                    sales.pop()
                units_left.append(-units)
                sales.append((line, at))
        yield batch(out)
    if group is not None:
        yield batch(
            [(*group, at, False, line, -left, None, here, None, None, False) for left, (line, at) in zip(units_left, sales, strict=True)]
        )


def match_returns(sales: DataFrame, returns: DataFrame, *, ranges: int | None = None) -> DataFrame:
    """Per returned line: the latest sale to the same customer, of the same product, not later and large enough.

    Both tables have line_id, customer_id, stock_code, at (microseconds) and
    units, none of them null; `returns` also has price.  Of several sales at
    one time, the one with the greatest line_id is taken.  Adds sale_line_id
    and sale_at, null when no sale fits.  `ranges` is the number of ranges,
    by default the session's number of shuffle partitions.
    """
    # Only sales of what a customer has returned can match.
    returned = returns.select("customer_id", "stock_code").distinct()
    events = (
        sales.join(returned, ["customer_id", "stock_code"], "left_semi")
        .withColumns({"is_return": F.lit(False), "price": F.lit(None).cast("double")})
        .unionByName(returns.withColumn("is_return", F.lit(True)), allowMissingColumns=True)
        .withColumn("part", F.lit(0))
    )
    spread = events.repartitionByRange(*ORDER) if ranges is None else events.repartitionByRange(ranges, *ORDER)
    # Written once: which range holds an event must not change between the uses below.
    scanned = materialize(spread.select(*EVENT_COLUMNS).sortWithinPartitions(*ORDER).mapInArrow(_scan, SCANNED_SCHEMA))
    found = scanned.where("is_return")

    # Equal units that stayed open in one range have the same answer, so each is looked up once.
    asked = found.where("open").groupBy("customer_id", "stock_code", "part", "units").agg(
        F.min("at").alias("at"), F.min("line_id").alias("line_id")
    )
    passed_on = scanned.where("NOT is_return").select("customer_id", "stock_code", "part", "units", "at", "line_id")
    again = (
        passed_on.withColumn("is_return", F.lit(False))
        .unionByName(asked.withColumn("is_return", F.lit(True)))
        .withColumn("price", F.col("part").cast("double"))
        .repartition("customer_id", "stock_code")
        # What a range passes on counts for later ranges only.
        .sortWithinPartitions("customer_id", "stock_code", "part", F.desc("is_return"), "at", "line_id")
        .select(*EVENT_COLUMNS)
        .mapInArrow(_scan, SCANNED_SCHEMA)
        .where("is_return")
        .select(
            "customer_id",
            "stock_code",
            F.col("price").cast("int").alias("part"),
            "units",
            F.col("sale_line_id").alias("earlier_line_id"),
            F.col("sale_at").alias("earlier_at"),
        )
    )
    kept = ["line_id", "customer_id", "stock_code", "at", "units", "price"]
    settled = found.where("NOT open").select(*kept, "sale_line_id", "sale_at")
    looked_up = found.where("open").join(again, ["customer_id", "stock_code", "part", "units"], "left").select(
        *kept, F.col("earlier_line_id").alias("sale_line_id"), F.col("earlier_at").alias("sale_at")
    )
    return settled.unionByName(looked_up)
