"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node picks the node with the lowest hash among itself and its neighbours as its
representative, and the graph is contracted to those representatives. Each iteration removes a
constant fraction of the nodes, so the iteration count is logarithmic in the size of the largest
component, even for long chains, and the total cost is a few passes over the edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.operators.joins import lookup_join
from claimsift.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to a different node.

    ``edges`` is a two-column edge list. Each component is identified by one of its nodes.
    """
    graph = _deduplicate_edges(edges)
    contractions = []
    while not graph.isEmpty():
        node_groups = materialize(_assign_node_groups(graph, seed=len(contractions)))
        contractions.append(node_groups)
        graph = _deduplicate_edges(_contract_graph(graph, node_groups))

    components = contractions.pop() if contractions else graph.toDF("node", "component")
    for node_groups in reversed(contractions):
        component_mapping = components.toDF("component", "merged_into")
        components = lookup_join(
            node_groups, component_mapping, ["component"], "left"
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Materialise the distinct undirected edges, excluding self-loops."""
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    canonical_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _assign_node_groups(graph: DataFrame, seed: int) -> DataFrame:
    def hash_node(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("holder"),
        )

    candidates = graph.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_node("a"), hash_node("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["holder"].alias("component"))


def _contract_graph(graph: DataFrame, node_groups: DataFrame) -> DataFrame:
    contracted = graph
    for endpoint in ("a", "b"):
        endpoint_groups = node_groups.toDF(endpoint, f"group_{endpoint}")
        contracted = lookup_join(
            contracted, endpoint_groups, [endpoint], skewed_like=graph
        )
    return contracted.select("group_a", "group_b")
