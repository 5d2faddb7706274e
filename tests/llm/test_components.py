"""Connected components against a search over every link."""

import random

from vendlens.llm.components import connected_components


def expected(links):
    component = {x: x for link in links for x in link}
    for a, b in links:
        low, high = sorted((component[a], component[b]))
        component = {x: low if c == high else c for x, c in component.items()}
    return sorted(component.items())


def found(spark, links):
    return sorted(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))


def test_nodes_with_only_smaller_neighbours(spark):
    assert found(spark, [(1, 3), (2, 3)]) == [(1, 1), (2, 1), (3, 1)]
    star = [(i, 9) for i in range(9)]
    assert found(spark, star) == [(i, 0) for i in range(10)]


def test_random_sparse_graphs(spark):
    rng = random.Random(3)
    for nodes, count in ((40, 25), (300, 280)):
        links = [(rng.randrange(-nodes, nodes), rng.randrange(-nodes, nodes)) for _ in range(count)]
        assert found(spark, links) == expected(links)
    path = list(range(60))
    rng.shuffle(path)
    links = list(zip(path, path[1:]))
    assert found(spark, links) == expected(links)
    assert found(spark, [(4, 4)]) == [(4, 4)]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
