"""Connected components of a large edge table, without collecting edges anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifelens.llm.storage import written


# So many edges fit one task: 16 MB of them, and their nodes.
TASK_EDGES = 1_000_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over all edges of the task; the smaller root stays."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    nodes = list(parent)
    arrays = [pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())]
    yield pa.RecordBatch.from_arrays(arrays, ["node", "component"])


def connected_components(edges: DataFrame, *, task_edges: int = TASK_EDGES) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); the component is its smallest node.

    Up to `task_edges` edges are joined by one task.  More take rounds over
    the whole cluster, with the same result: large-star and small-star steps
    halve the depth of every tree until no edge changes.  Minima are
    pre-aggregated on the map side, so a node with very many neighbours is no
    hot group.
    """
    if edges.count() <= task_edges:
        return written(edges.coalesce(1).mapInArrow(_joined, "node long, component long"), "components")
    edges = edges.where("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    edges = written(edges, "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.expr("CAST(pmod(xxhash64(a, b), 1000000007) AS BIGINT)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b")
        # Every edge now hangs a node under a smaller one; give the smaller ends of each node one parent.
        large = large.where("a != b")
        parent = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(parent, "b").select(F.col("low").alias("a"), F.col("a").alias("b"))
        edges = written(small.union(parent.select(F.col("low").alias("a"), "b")).where("a != b").distinct(), "edges")
    return edges.groupBy("b").agg(F.min("a").alias("component")).withColumnRenamed("b", "node").union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
