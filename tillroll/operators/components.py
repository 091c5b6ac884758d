"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node of a two-column undirected edge list.

    A component is identified by one of its nodes. Each iteration merges every node into the node with the lowest hash
    among itself and its neighbours. This shrinks the graph by a constant factor regardless of its shape, so even a long
    chain takes a logarithmic number of progressively cheaper iterations, and high-degree nodes are only aggregated.
    """
    edges = materialize(edges.toDF("a", "b"))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        labels = mapping.join(
            labels.toDF("leader", "final"), "leader", "left"
        ).selectExpr("node", "coalesce(final, leader) AS leader")
    return labels.toDF("node", "component")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"least(struct(xxhash64(a, {seed}) AS rank, a AS id), struct(xxhash64(b, {seed}) AS rank, b AS id))"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS candidate"
    )
    return candidates.groupBy("node").agg(F.min("candidate")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter("leader_a <> leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
