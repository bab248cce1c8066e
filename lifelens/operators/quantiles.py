"""Exact order statistics, percentiles and rank-based quantile bins.

A global sort or an unpartitioned window runs in a single task, and Spark's
exact `percentile` buffers every distinct value in one task.  Bins and
percentiles need only the values at a few positions of the ascending order,
which are found the same way at every table size:

1. One scan turns the wanted columns into (label, value, tie) rows and counts
   them with map-side partial sums, so a hot value becomes one row.
2. The counted rows are partitioned by range; the sums of each partition,
   a few numbers on the driver, say which partitions hold the wanted positions.
3. Running counts over those partitions alone give the values.

Bins follow rank semantics: with n values and r = 1 + the number of smaller
values, ``bin(r) = max(1, ceil(q·(r−1)/(n−1)))``.  That equals
``1 + #{k : x > v[floor(k(n−1)/q)]}`` with v the ascending values, so a bin is
a plain column comparison against q − 1 literals, kept in generated code.
Coinciding quantile edges raise `DuplicateEdgesError`, as the quantile cut does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DuplicateEdgesError(ValueError):
    """Raised when quantile edges coincide, so the bins would not be distinct."""


def order_statistics(
    df: DataFrame, columns: Mapping[str, str | None], positions: Callable[[str, int], Iterable[int]]
) -> dict[str, tuple[int, dict[int, tuple]]]:
    """Per column: its number of values n, and the (value, tie) pairs at 0-based positions of their ascending order.

    `columns` maps each numeric column to a whole-number column that orders
    its equal values, or to None.  `positions(column, n)` names the wanted
    positions.  Nulls and NaN are no values.
    """
    entries = [
        F.struct(
            F.lit(name).alias("label"),
            F.col(name).cast("double").alias("value"),
            (F.lit(None) if tie is None else F.col(tie)).cast("long").alias("tie"),
        )
        for name, tie in columns.items()
    ]
    counted = (
        df.select(F.explode(F.array(*entries)).alias("entry"))
        .select("entry.*")
        .where("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("label", "value", "tie")
        .agg(F.count("*").alias("n"))
    )
    ranges = (
        counted.repartitionByRange("label", "value", "tie")
        .withColumn("part", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        # A few rows for each partition: sorting them here saves Spark a range partitioning of its own.
        sums = ranges.groupBy("label", "part").agg(F.sum("n").alias("n")).collect()
        sums.sort(key=lambda row: (row["label"], row["part"]))
        totals = dict.fromkeys(columns, 0)
        for row in sums:
            totals[row["label"]] += row["n"]
        found: dict[str, tuple[int, dict[int, tuple]]] = {}
        wanted = []
        for name, n in totals.items():
            found[name] = (n, {})
            places, before = sorted(set(positions(name, n))), 0
            for row in (r for r in sums if r["label"] == name):
                wanted += [(name, row["part"], before, p) for p in places if before <= p < before + row["n"]]
                before += row["n"]
        if not wanted:
            return found
        held = reduce(or_, [(F.col("label") == name) & (F.col("part") == part) for name, part in {w[:2] for w in wanted}])
        in_order = Window.partitionBy("label", "part").orderBy("value", "tie")
        upto = ranges.where(held).withColumn("upto", F.sum("n").over(in_order))
        hit = reduce(
            or_,
            [
                (F.col("label") == name) & (F.col("part") == part)
                & (F.col("upto") > p - before) & (F.col("upto") - F.col("n") <= p - before)
                for name, part, before, p in wanted
            ],
        )
        rows = upto.where(hit).collect()
        for name, part, before, p in wanted:
            found[name][1][p] = next(
                (r["value"], r["tie"])
                for r in rows
                if r["label"] == name and r["part"] == part and r["upto"] - r["n"] <= p - before < r["upto"]
            )
        return found
    finally:
        ranges.unpersist()


def interpolate(lo: float, hi: float, frac: float) -> float:
    """Linear interpolation between neighbouring order statistics."""
    if frac == 0.0:
        return float(lo)
    diff = hi - lo
    return float(hi - diff * (1.0 - frac)) if frac >= 0.5 else float(lo + diff * frac)


def exact_percentiles(df: DataFrame, columns: Sequence[str], levels: Sequence[float]) -> dict[str, list[float]]:
    """Linearly interpolated percentiles of each column: the value at position q·(n−1) of its n ascending values."""

    def around(level: float, n: int) -> tuple[int, int, float]:
        place = level * (n - 1)
        return int(place // 1), min(int(-(-place // 1)), n - 1), place - place // 1

    def positions(name: str, n: int) -> list[int]:
        if n == 0:
            raise ValueError(f"no values in {name} to take percentiles of")
        return [p for level in levels for p in around(level, n)[:2]]

    out = {}
    for name, (n, found) in order_statistics(df, dict.fromkeys(columns), positions).items():
        out[name] = [
            interpolate(found[low][0], found[high][0], part) for low, high, part in (around(level, n) for level in levels)
        ]
    return out


def quantile_bins(df: DataFrame, columns: Mapping[str, str | None], q: int) -> dict[str, Column]:
    """Quantile bin (1..q) of each row by each column's rank among all rows of `df`, from one scan.

    Equal values share a bin, and edges that coincide raise
    `DuplicateEdgesError`.  A column mapped to a tie-breaking column, which
    must make its rows unique, is binned by position instead, as a first-come
    rank is.
    """

    def firsts(n: int) -> list[int]:
        # Where each bin after the first begins.
        return [k * (n - 1) // q + 1 for k in range(1, q) if k * (n - 1) // q + 1 < n]

    def positions(name: str, n: int) -> list[int]:
        if n < 2:
            raise DuplicateEdgesError(f"quantile edges of {name} coincide: only {n} value(s)")
        if columns[name] is not None:
            return firsts(n)
        # Edge k sits at position k(n−1)/q; its neighbours decide the threshold and whether two edges coincide.
        return [p for k in range(q + 1) for p in (k * (n - 1) // q, -(-k * (n - 1) // q))]

    bins = {}
    for name, (n, found) in order_statistics(df, columns, positions).items():
        tie = columns[name]
        if tie is not None:
            above = [
                (F.col(name) > value) | ((F.col(name) == value) & (F.col(tie) >= least))
                for value, least in map(found.get, firsts(n))
            ]
        else:
            for k in range(q):
                if found[k * (n - 1) // q] == found[-(-(k + 1) * (n - 1) // q)]:
                    raise DuplicateEdgesError(f"quantile edges of {name} coincide; cannot cut into {q} bins")
            above = [F.col(name) > found[k * (n - 1) // q][0] for k in range(1, q)]
        bins[name] = sum((F.when(c, 1).otherwise(0) for c in above), F.lit(1)).cast("int")
    return bins
