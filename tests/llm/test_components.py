import random

from ratewright.llm.components import connected_components
from ratewright.session import temporary_tables
from tests.llm.samples import find_connected_components


def test_chains_stars_and_random_edges_match_brute_force(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(60)]
    edges += [(150, leaf) for leaf in range(100, 200)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    neighbours = [
        [a + b - node for a, b in edges if node in (a, b)] for node in range(300)
    ]
    with temporary_tables(spark, "test") as store:
        degenerate_edges = [(400, 400), (None, 3), (5, 4)]
        actual = connected_components(
            spark.createDataFrame(edges + degenerate_edges, "a long, b long"), store
        ).collect()
    components = {
        frozenset(row.node for row in actual if row.component == component_id)
        for _, component_id in actual
    }
    assert components == {
        frozenset(nodes)
        for nodes in find_connected_components(neighbours)
        if len(nodes) > 1
    }
    assert len(actual) == sum(map(len, components))
