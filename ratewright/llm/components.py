"""Connected components by randomised contraction, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewright.operators.frames import aggregate, expand, project
from ratewright.operators.joins import SaltingPlan, find_hot_keys, salted_join
from ratewright.session import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another by ``edges`` (columns ``a`` and ``b``).

    A component is identified by one of its nodes. In each iteration, every node selects as its leader the first-ranked
    node among itself and its neighbours, and nodes with the same leader are contracted into one. The ranking is
    re-randomised every other iteration, so a star takes at most two iterations and a chain a logarithmic number.
    High-degree nodes are pre-aggregated and salted to handle skew. Edges with a null endpoint are ignored.
    """
    edges = store(_normalize_edges(edges))
    leader_dfs: list[DataFrame] = []
    while not edges.isEmpty():
        adjacency = expand(
            edges, [], [{"node": "a", "other": "b"}, {"node": "b", "other": "a"}]
        )
        leader_dfs.append(store(_select_leaders(adjacency, draw=len(leader_dfs) // 2)))
        edges = store(
            _contract_edges(edges, leader_dfs[-1], find_hot_keys(adjacency, ["node"]))
        )
    if not leader_dfs:
        return project(edges, node="a", component="a")
    labels = leader_dfs.pop()
    for leaders in reversed(leader_dfs):
        joined = salted_join(
            leaders, labels.toDF("leader", "last"), ["leader"], "node", "left"
        )
        labels = store(project(joined, "node", leader="coalesce(last, leader)"))
    return labels.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return project(
        edges.filter("a <> b"), a="least(a, b)", b="greatest(a, b)"
    ).distinct()


def _select_leaders(adjacency: DataFrame, draw: int) -> DataFrame:
    # The first draw ranks by node id, since callers usually link nodes to the smallest id in their group.
    sort_keys = (
        f"struct({f'xxhash64({draw}, {node})' if draw else 0} AS place, {node} AS node)"
        for node in ("node", "other")
    )
    return aggregate(
        adjacency, "node", leader=f"min(least({', '.join(sort_keys)})).node"
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, salting_plan: SaltingPlan
) -> DataFrame:
    for endpoint, other in ("ab", "ba"):
        joined = salted_join(
            edges,
            leaders.toDF(endpoint, "leader"),
            [endpoint],
            other,
            salting=salting_plan,
        )
        edges = project(joined, other, **{endpoint: "leader"})
    return _normalize_edges(edges)
