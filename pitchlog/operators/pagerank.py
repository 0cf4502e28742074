"""Weighted PageRank over many graphs at once, using salted joins for large graphs and high-degree nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.operators.skew import SaltedRows
from pitchlog.sources.scratch import materialize


def _compute_node_stats(edges_df: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return each node's out-degree (``count``), outgoing weight (``sent``) and incoming weight (``weight_in``)."""
    endpoints = F.expr(
        "inline(array(named_struct('node', source, 'out', 1), named_struct('node', target, 'out', 0)))"
    )
    is_outgoing = F.col("out")
    weight = F.col("weight")
    metrics = {
        "count": is_outgoing,
        "sent": is_outgoing * weight,
        "weight_in": (1 - is_outgoing) * weight,
    }
    by_node = edges_df.select(*graph_keys, "weight", endpoints).groupBy(
        *graph_keys, "node"
    )
    return by_node.agg(*(F.sum(value).alias(name) for name, value in metrics.items()))


def pagerank(
    edges_df: DataFrame,
    graph_keys: Sequence[str],
    *,
    damping: float = 0.85,
    iterations: int = 20
) -> DataFrame:
    """Compute PageRank for each graph, given one row per ``source`` and ``target`` with a positive ``weight``.

    Returns the ``graph_keys`` columns, ``node``, ``weight_in`` and ``score``. Scores start uniform and sum to
    1 in each graph; a dangling node (no outgoing edges) distributes its score across all nodes. Each iteration
    is materialized to the shared scratch directory.
    """
    node_keys = [*graph_keys, "node"]
    score = F.col("score")
    edges_df = materialize(
        edges_df.select(*graph_keys, "source", "target", F.col("weight").cast("double"))
    )
    nodes_df = materialize(_compute_node_stats(edges_df, graph_keys))
    salted_edges = SaltedRows(
        edges_df.withColumnRenamed("source", "node"),
        node_keys,
        spread_by=["target"],
        counts=nodes_df,
    )
    salted_nodes = SaltedRows(nodes_df.drop("count"), graph_keys, spread_by=["node"])

    contribution = (damping * score * F.col("weight") / F.col("sent")).alias("score")
    dangling_mass = F.sum(F.when(F.col("sent") == 0, score).otherwise(0))
    base_score = ((1 - damping + damping * dangling_mass) / F.count("*")).alias("score")
    sums = [F.sum(name).alias(name) for name in ("sent", "weight_in", "score")]

    with salted_edges.repeated_join() as join_edges, salted_nodes.repeated_join() as join_nodes:
        scores_df = materialize(
            join_nodes(
                nodes_df.groupBy(*graph_keys).agg((1 / F.count("*")).alias("score"))
            )
        )
        for _ in range(iterations):
            contribs_df = join_edges(scores_df).select(
                *graph_keys, F.col("target").alias("node"), contribution
            )
            base_df = join_nodes(scores_df.groupBy(*graph_keys).agg(base_score))
            scores_df = materialize(
                base_df.unionByName(contribs_df, allowMissingColumns=True)
                .groupBy(*node_keys)
                .agg(*sums)
            )
    return scores_df.drop("sent")
