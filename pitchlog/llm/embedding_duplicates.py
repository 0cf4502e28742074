"""Cluster near-duplicate embeddings by cosine similarity using random-hyperplane LSH (Charikar, STOC 2002).

Each hash table buckets vectors by the signs of their random projections. Tasks compute exact cosine similarities
within buckets, splitting large buckets into tiles. A pair is counted only in the first table where it collides, so
tasks can emit link counts and a spanning forest without materializing the pairs.

By the triangle inequality, vectors within half the threshold angle of the same *pivot* are all linked. They are
counted without pairwise comparison, which avoids quadratic cost for large clusters of near-duplicates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.llm.batches import list_array_to_matrix, matrix_to_list_array
from pitchlog.llm.examples import sample_by_hash
from pitchlog.llm.grouping import (
    TILE_COLUMNS,
    deal_into_tiles,
    find_connected_components,
    plan_bucket_slices,
    get_tile_row_indices,
    union_find,
    with_component_id,
)
from pitchlog.llm.joins import lookup
from pitchlog.sources.scratch import materialize
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

FALSE_NEGATIVE_RATE = 1e-4
# The number of hyperplanes per table is chosen to give roughly this many vectors per bucket.
TARGET_BUCKET_SIZE = 512
SLICE_VECTORS = 1024
# Number of pivot vectors, sampled by hash. Pivots are only a performance optimization.
PIVOTS = 1024

_BUCKET_COLUMNS = ("table", "signs", "dimensions")


def choose_lsh_params(
    num_vectors: int, threshold: float, false_negative_rate: float
) -> tuple[int, int]:
    """Return the number of tables and hyperplanes per table that keep buckets small and recall constant at any scale."""
    num_planes = min(max((num_vectors // TARGET_BUCKET_SIZE).bit_length(), 4), 31)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_planes
    return (
        math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    ), num_planes


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two so products cannot overflow."""
    matrix = list_array_to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    return (
        rows
        @ other_rows.T
        / np.outer(np.linalg.norm(rows, axis=1), np.linalg.norm(other_rows, axis=1))
    )


def _assign_pivots(matrix: np.ndarray, pivots: pa.Table, threshold: float) -> pa.Array:
    """Return each vector's first pivot ID within half the threshold angle (less a rounding margin), or null."""
    pivots = pivots.filter(pc.equal(pivots["dimensions"], matrix.shape[1]))
    if not pivots.num_rows:
        return pa.nulls(len(matrix), pa.int64())
    is_near = (
        _cosine_similarities(matrix, _to_scaled_matrix(pivots["vector"]))
        > math.sqrt((1 + threshold) / 2) + 1e-9
    )
    return pa.array(
        pivots["node"].to_numpy()[is_near.argmax(axis=1)], mask=~is_near.any(axis=1)
    )


def _compute_hyperplane_hashes(
    matrix: np.ndarray, num_tables: int, num_planes: int, seed: int
) -> pa.ListArray:
    normals = np.random.default_rng(seed).standard_normal(
        (num_tables, matrix.shape[1], num_planes)
    )
    hashes = [
        (matrix @ table_normals > 0) @ (1 << np.arange(num_planes))
        for table_normals in normals
    ]
    return matrix_to_list_array(np.column_stack(hashes).astype(np.int32))


def _index(
    vectors: DataFrame, threshold: float, false_negative_rate: float, seed: int
) -> DataFrame:
    """Add each vector's pivot ID as ``group`` and its LSH hash for every table as ``all_signs``."""
    lsh_params = choose_lsh_params(
        num_vectors := vectors.count(), threshold, false_negative_rate
    )
    vectors = vectors.select(
        "node", "copies", "vector", F.size("vector").alias("dimensions")
    )
    pivots = sample_by_hash(vectors, num_vectors, PIVOTS, "node").toArrow()

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, SLICE_VECTORS)
            for batch in batches
            for offset in range(0, len(batch), SLICE_VECTORS)
        )
        for chunk in chunks:
            for dimensions in chunk["dimensions"].unique():
                rows = chunk.filter(pc.equal(chunk["dimensions"], dimensions))
                matrix = _to_scaled_matrix(rows["vector"])
                rows = rows.append_column(
                    "group", _assign_pivots(matrix, pivots, threshold)
                )
                yield rows.append_column(
                    "all_signs", _compute_hyperplane_hashes(matrix, *lsh_params, seed)
                )

    return materialize(
        vectors.mapInArrow(
            index_batches,
            f"{vectors.schema.toDDL()}, group bigint, all_signs array<int>",
        )
    )


def _build_group_edges(indexed: DataFrame) -> DataFrame:
    members = indexed.filter(F.isnotnull("group"))
    group_sizes = F.broadcast(
        members.groupBy("group").agg(F.sum("copies").alias("size"))
    )
    return members.join(group_sizes, "group").selectExpr(
        "node", "group AS parent", "size - copies AS links"
    )


def _find_tile_edges(threshold: float, tile: pa.Table) -> pa.Table:
    """Return each vector with new links in this tile, its new link count and a ``parent`` in the same component."""
    left, right = get_tile_row_indices(tile)
    matrix = _to_scaled_matrix(tile["vector"])
    ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    adjacency = _cosine_similarities(matrix[left], matrix[right]) >= threshold
    rows, columns = np.nonzero(
        np.triu(adjacency, 1) if np.array_equal(left, right) else adjacency
    )
    src, dst = left[rows], right[columns]
    for bucket_ids in (
        pc.coalesce(tile["group"], tile["node"]).to_numpy(),
        *list_array_to_matrix(tile["earlier_signs"]).T,
    ):
        is_new = bucket_ids[src] != bucket_ids[dst]
        src, dst = src[is_new], dst[is_new]
    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    parents = ids[union_find(src, dst, len(ids))]
    return pa.table(
        {"node": ids, "parent": parents, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _find_bucket_edges(indexed: DataFrame, threshold: float) -> DataFrame:
    entries = indexed.select("*", F.posexplode("all_signs").alias("table", "signs"))
    bucket_slices = plan_bucket_slices(
        entries.withColumn("load", F.lit(1 / SLICE_VECTORS)), _BUCKET_COLUMNS
    )
    entries = entries.withColumn(
        "earlier_signs", F.slice("all_signs", 1, F.col("table"))
    ).drop("all_signs")
    members = lookup(
        entries, bucket_slices, _BUCKET_COLUMNS, "left", spread_by=["node"]
    )
    tiles = deal_into_tiles(members, F.xxhash64("node")).groupBy(
        *_BUCKET_COLUMNS, *TILE_COLUMNS
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(threshold, tile),
        "node bigint, parent bigint, links bigint",
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    seed: int = 1,
) -> DataFrame:
    """Link vectors with a double-precision cosine similarity of at least ``threshold`` and find connected components.

    There are no false positives. A pair exactly at the threshold is missed with probability below
    ``false_negative_rate``, and more similar pairs far less often. Identical vectors are deduplicated before comparison.

    Returns one row per integer ``vec_id`` in ``embeddings`` (``vec_id``, ``embedding``) with ``n_links`` (the number
    of other vectors linked to it), ``component_id`` (the minimum ID in its cluster) and ``kept`` (whether it has that
    ID). Vectors that are null, empty or all zeros, or contain null or non-finite values, are never linked. Vectors of
    different dimensions are not linked to each other. For duplicate IDs, the maximum valid vector is used. Rows with a
    null ID collapse into one unlinked row. Empty input returns no rows; other columns are ignored.
    """
    valid_vector = F.when(
        F.isnotnull("vec_id") & _is_finite_nonzero(F.col("embedding")),
        F.col("embedding"),
    )
    vectors = embeddings.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max(valid_vector).alias("vector")
    )
    digest = F.when(
        F.isnotnull("vector"),
        F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")),
    )
    vectors = materialize(vectors.withColumn("digest", digest))
    distinct_vectors = materialize(
        vectors.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    indexed = _index(distinct_vectors, threshold, false_negative_rate, seed)
    edges = materialize(
        _build_group_edges(indexed).union(_find_bucket_edges(indexed, threshold))
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    assignments = materialize(
        with_component_id(
            distinct_vectors.join(link_counts, "node", "left"),
            "node",
            find_connected_components(edges),
        ).select(
            "digest",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            "component_id",
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup(
        vectors, assignments, ["digest"], "left", spread_by=["vec_id"]
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
