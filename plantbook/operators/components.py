"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame

from plantbook.operators.relational import lookup, skew_join, summarize
from plantbook.sources.scratch import materialize_as_parquet


def connected_components(
    edge_list: DataFrame, estimated_edges: int | None = None
) -> DataFrame:
    """Label each `node` of a two-column edge list with a representative node of its `component`, ignoring self-loops.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. This removes a
    constant fraction of the nodes regardless of topology, so even long chains converge in a logarithmic number of
    iterations, each on less data than the last. Adjacency lists are never collected. Pass `estimated_edges` to
    avoid writing many small files.
    """
    symmetric_edges = edge_list.toDF("node", "other").selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    edges = materialize_as_parquet(
        symmetric_edges.filter("node != other"), "components", estimated_edges
    )
    labels = edges.limit(0).toDF("node", "component")

    leader_mappings = []
    while edge_count := edges.count():
        leader_mappings.append(_select_leaders(edges, seed=len(leader_mappings)))
        edges = materialize_as_parquet(
            _contract_edges(edges, leader_mappings[-1]), "components", edge_count
        )

    for leaders in reversed(leader_mappings):
        joined = lookup(leaders, labels.withColumnRenamed("node", "leader"), "leader")
        labels = joined.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_expr(node_col: str) -> str:
        return f"named_struct('rank', xxhash64({seed}, {node_col}), 'node', {node_col})"

    return summarize(
        edges,
        ["node"],
        leader=f"least({rank_expr('node')}, min({rank_expr('other')})).node",
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Map both endpoints of each edge to their leaders, then drop self-loops and duplicates."""
    for _ in range(2):
        edges = skew_join(edges, leaders, "node").selectExpr(
            "other AS node", "leader AS other"
        )
    return edges.filter("node != other").distinct()
