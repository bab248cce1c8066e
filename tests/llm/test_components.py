import random

import pytest

from lifelens.llm.components import connected_components


@pytest.mark.parametrize("task_edges", [0, 1_000_000])
def test_smallest_reachable_node(spark, task_edges):
    rng = random.Random(6)
    edges = [(i, i + 1) for i in range(-40, 0)] + [(500, n) for n in range(501, 540)] + [(7, 7)] * (task_edges > 0)
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(90)]
    rng.shuffle(edges)
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), task_edges=task_edges).collect()
    assert len(got) == len(label) and {r.node: r.component for r in got} == label
