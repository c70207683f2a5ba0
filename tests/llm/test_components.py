"""Connected components against a search from every node."""

import random

import pytest

from sketchrank.llm.components import connected_components


def search(edges):
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


GRAPHS = {
    "none": [],
    "loops": [(3, 3), (4, 4)],
    "stars": [(5, 1), (1, 6), (1, 5), (9, 8)],
    "chain": [(i, i + 1) for i in range(40)],
    "shared leaf": [(1, 9), (2, 9)],
    "random": [(random.Random(i).randrange(90), random.Random(-i - 500).randrange(90)) for i in range(60)],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_components_match_a_search(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == search(edges)
