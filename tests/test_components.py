"""Connected components of graphs of different shapes."""

import random

import pytest

from nearcopy.operators.components import connected_components


def components(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def shapes():
    pick = random.Random(8)
    chain = [(i, i + 1) for i in range(300)]
    star = [(7, i) for i in range(300)]
    clique = [(a, b) for a in range(30) for b in range(30) if a != b]
    mixed = [(pick.randrange(400), pick.randrange(400)) for _ in range(220)] + [(1000 + i, 1000 + i // 2) for i in range(1, 60)]
    return {"chain": chain, "star": star, "clique": clique, "mixed": mixed, "none": []}


@pytest.mark.parametrize("shape", shapes())
def test_components(spark, shape):
    edges = shapes()[shape]
    rows = spark.createDataFrame([*edges, (1, None)], "a long, b long")
    got = connected_components(rows, "a", "b").collect()
    assert {r.node: r.component for r in got} == components([e for e in edges if e[0] != e[1]]) and len(got) == len({r.node for r in got})
