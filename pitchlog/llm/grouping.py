"""Cluster candidate buckets, using tiles to bound the comparisons per task and a distributed union-find."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.llm.joins import lookup
from pitchlog.sources.scratch import materialize
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

EDGE_SCHEMA = "node bigint, parent bigint"
TILE_COLUMNS = ("low_slice", "high_slice")


def plan_bucket_slices(members: DataFrame, bucket_columns: Sequence[str]) -> DataFrame:
    """Compute slice counts for each bucket whose total ``load`` exceeds one slice.

    Members with the same ``group`` are already known to be connected; null means ungrouped. The bucket's ``largest``
    group gets ``inner`` dedicated slices, and all other members share ``outer`` slices.
    """
    load = F.col("load")
    grouped_load = F.when(F.isnotnull("group"), F.col("load"))
    group_loads = members.groupBy(*bucket_columns, "group").agg(
        F.sum(load).alias("load")
    )
    slice_plans = group_loads.groupBy(*bucket_columns).agg(
        F.max_by("group", grouped_load).alias("largest"),
        F.ceil(F.zeroifnull(F.max(grouped_load))).alias("inner"),
        F.ceil(F.sum(load) - F.zeroifnull(F.max(grouped_load))).alias("outer"),
        F.sum(load).alias("load"),
    )
    return materialize(slice_plans.filter(load > 1).drop("load"))


def deal_into_tiles(members: DataFrame, salt: Column) -> DataFrame:
    """Assign each member a ``slice`` from its slice plan and ``salt``, and replicate it to every tile of that slice.

    Inner slices are only paired with outer slices, so the work stays linear in the size of the largest group.
    Members without a slice plan form a single slice.
    """
    in_largest = F.col("group") == F.col("largest")
    inner = F.col("inner")
    outer = F.col("outer")
    slice_id = F.when(in_largest, outer + F.pmod(salt, inner)).otherwise(
        F.pmod(salt, outer)
    )
    partner_slices = F.sequence(
        F.lit(0), F.when(in_largest, outer).otherwise(outer + inner) - 1
    )
    return (
        members.fillna({"inner": 0, "outer": 1})
        .filter(outer > 0)
        .select(
            "*", slice_id.alias("slice"), F.explode(partner_slices).alias("partner")
        )
        .withColumns(
            dict(
                zip(
                    TILE_COLUMNS,
                    (F.least("slice", "partner"), F.greatest("slice", "partner")),
                    strict=True,
                )
            )
        )
        .drop("partner", "largest", "inner", "outer", "load")
    )


def get_tile_row_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two slices. They are identical when a slice is paired with itself."""
    low, high = (
        np.flatnonzero(tile["slice"].to_numpy() == tile[column].to_numpy())
        for column in TILE_COLUMNS
    )
    return low, high


def union_find(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def build_spanning_edges(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce edges between positions in ``ids`` to at most one edge per id, pointing to its component's minimum id."""
    nodes, node_indices = np.unique(ids, return_inverse=True)
    roots = nodes[union_find(node_indices[src], node_indices[dst], len(nodes))]
    return {"node": nodes[roots != nodes], "parent": roots[roots != nodes]}


def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        ids = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
        yield pa.record_batch(
            build_spanning_edges(ids, *np.split(np.arange(len(ids)), 2))
        )


def _find_local_roots(edges: DataFrame) -> DataFrame:
    """Run union-find on each batch of edges and collect each node's sorted ``roots``, at most one per batch."""
    # Sort so that a retried task forms the same batches and stays consistent with output already read downstream.
    sorted_edges = edges.select("node", "parent").sortWithinPartitions("node", "parent")
    spanning_edges = sorted_edges.mapInArrow(_union_find_batches, EDGE_SCHEMA)
    roots = spanning_edges.groupBy("node").agg(
        F.sort_array(F.collect_set("parent")).alias("roots")
    )
    return materialize(roots.withColumn("parent", F.get("roots", 0)))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node of its connected component as ``parent``.

    Each task runs union-find on its local edges. Between rounds, roots that share a node are merged and every node
    is repointed to its grandparent (pointer jumping), which halves tree depth. This repeats until all trees are stars.
    """
    forest = _find_local_roots(edges)
    while True:
        grandparents = forest.select("node", "parent").toDF("parent", "grandparent")
        joined = lookup(forest, grandparents, ["parent"], "left", spread_by=["node"])
        if joined.filter((F.size("roots") > 1) | F.isnotnull("grandparent")).isEmpty():
            return forest.select("node", "parent")
        nodes_to_merge = F.explode(F.array_append("roots", F.col("node"))).alias("node")
        forest = _find_local_roots(
            joined.select(
                nodes_to_merge, F.coalesce("grandparent", "parent").alias("parent")
            )
        )


def with_component_id(
    df: DataFrame, id_column: str, components: DataFrame
) -> DataFrame:
    """Add ``component_id`` from the output of ``find_connected_components``. An isolated id is its own component."""
    labelled = df.join(components.toDF(id_column, "component_id"), id_column, "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", id_column))
