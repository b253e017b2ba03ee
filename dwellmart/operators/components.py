"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node picks its lowest-ranked neighbour as its parent, parent paths are compressed, and edges
within merged groups are dropped. A pseudo-random ranking shrinks any graph, including long chains, by a constant
factor per iteration, so the number of iterations is logarithmic and each is cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from dwellmart.operators.joins import lookup_join
from dwellmart.sources.workspace import scratch_scope, materialize

# Each pointer jump doubles the path length followed. Jumps join only nodes and save full passes over the edges.
JUMPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` connected to another node, given edges in columns `a` and `b`.

    A component's ID is the ID of one of its nodes.
    """
    with scratch_scope() as persist_result:
        parent_maps = []
        edges = materialize(_normalize_edges(edges, "a", "b"))
        while not parent_maps or not edges.isEmpty():
            parents = materialize(_choose_parents(edges, seed=len(parent_maps)))
            for _ in range(JUMPS):
                parents = materialize(_compress_paths(parents, parents))
            parent_maps.append(parents)
            edges = materialize(
                _normalize_edges(with_parents(edges, parents), "parent_a", "parent_b")
            )
        components = parent_maps.pop()
        for parent_map in reversed(parent_maps):
            components = materialize(_compress_paths(parent_map, components))
        return persist_result(components.selectExpr("node", "parent AS component"))


def with_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Add `parent_a` and `parent_b`. The original endpoints are kept so both joins can salt high-degree nodes."""
    for side in ("a", "b"):
        edges = lookup_join(
            edges,
            parents.selectExpr(f"node AS {side}", f"parent AS parent_{side}"),
            [side],
        )
    return edges


def _normalize_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.filter(f"{a} != {b}")
        .selectExpr(f"least({a}, {b}) AS a", f"greatest({a}, {b}) AS b")
        .distinct()
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's parent. Seed 0 picks the lowest ID, collapsing a star centred on its lowest ID in one step."""
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    parent = (
        min_by("choice", xxhash64(lit(seed), "choice")) if seed else F.min("choice")
    )
    return candidates.groupBy("node").agg(parent.alias("parent"))


def _compress_paths(parents: DataFrame, next_parents: DataFrame) -> DataFrame:
    """Replace each parent with its own parent in `next_parents`, if it has one."""
    grandparents = next_parents.selectExpr("node AS parent", "parent AS replacement")
    joined = lookup_join(parents, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(replacement, parent) AS parent")
