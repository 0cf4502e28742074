"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours. This merges a
constant fraction of the nodes regardless of the graph's diameter, and repeats until no edges remain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.operators.skew import SaltedRows, salted_join
from pitchlog.sources.scratch import materialize


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its ``component`` for this iteration and its degree (``count``)."""

    def hash_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"),
            F.col(node_col).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_node("a"), hash_node("b")).alias("least"),
    )
    return materialize(
        endpoints.groupBy("node").agg(
            F.min("least")["node"].alias("component"), F.count("*").alias("count")
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their components, dropping self-loops and duplicates."""
    salted_by_node = SaltedRows(
        edges.toDF("node", "other"), ["node"], spread_by=["other"], counts=mapping
    )
    half_contracted = (
        salted_by_node.join(mapping)
        .select("other", "component")
        .toDF("node", "other")
        .distinct()
    )
    contracted = (
        salted_by_node.over(half_contracted)
        .join(mapping)
        .filter(F.col("other") != F.col("component"))
    )
    canonical_edges = contracted.select(
        F.least("other", "component").alias("a"),
        F.greatest("other", "component").alias("b"),
    )
    return materialize(canonical_edges.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges between ``a`` and ``b``."""
    edges = materialize(edges.select("a", "b"))
    mappings = [_assign_components(edges, 0)]
    while not (edges := _contract_edges(edges, mappings[-1])).isEmpty():
        mappings.append(_assign_components(edges, len(mappings)))
    labels = mappings.pop().drop("count")
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping,
            labels.toDF("component", "final"),
            ["component"],
            "left",
            spread_by=["node"],
        )
        labels = materialize(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels
