"""Components equal those of a simple search."""

import random

from petrostar.llm import components
from petrostar.llm.components import connected_components


def simple_components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in list(root)}


def test_random_graphs_paths_and_stars(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_NODE", 20)
    r = random.Random(4)
    links = [(r.randrange(400), r.randrange(400)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(5000 - i, 2000) for i in range(100)]
    links += [(7, 7), (None, 3), links[0], links[1][::-1]]
    got = connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == simple_components(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a BIGINT, b BIGINT")).count() == 0
