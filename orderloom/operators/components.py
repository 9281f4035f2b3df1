"""Connected components of a graph using randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration maps every node to the lowest-hash node in its neighbourhood and contracts the graph to these
representatives. The graph shrinks by a constant factor each time, so even a long chain converges quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that is linked to another by an edge (``a``, ``b``).

    Each component is identified by an arbitrary one of its nodes.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(
            _choose_representatives(edges, seed=len(mappings)), "leaders"
        )
        mappings.append(mapping)
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", mapping), "b", mapping, origin=edges
            )
        )

    components = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "leader", components)
    return components.selectExpr("node", "leader AS component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) a", "greatest(a, b) b")
        .distinct(),
        "edges",
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    rank_exprs = [
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS id)"
        for endpoint in "ab"
    ]
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(rank_exprs)}) AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).id AS leader"))


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    joined_df = lookup_join(
        df,
        mapping.selectExpr(f"node AS {column}", "leader AS _next"),
        column,
        "left",
        origin,
    )
    return joined_df.withColumn(column, F.coalesce("_next", column)).drop("_next")
