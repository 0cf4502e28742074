"""Approximate nearest neighbours by cosine similarity, using an inverted file (IVF) index with adaptive probing.

Vectors are clustered into cells. Each query first probes its nearest cells to get an upper bound on the distance to
its neighbours. It then probes every other cell whose boundary is close enough relative to that distance.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlog.sources.scratch import materialize
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A neighbour lies across a cell boundary only if its offset from the query points towards it. In d dimensions, an
# offset's projection onto one direction has a standard deviation of 1 / sqrt(d) times its length. Cells with a boundary
# within this many standard deviations are probed.
SEARCH_RADIUS_FACTOR = 2.0
# A task compares about this many cell members with this many queries, regardless of cell size.
TILE_SIZE = 4096
_INITIAL_PROBE_CELLS = 2
_MATMUL_BATCH_ROWS = 512

Batches = Iterator[pa.RecordBatch]
# Returns a boolean mask of selected cells, given a batch's cosine similarities to all centroids and the batch itself.
CellSelector = Callable[[np.ndarray, pa.RecordBatch], np.ndarray]


def _to_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(rows.num_rows, -1)


def _iter_slices(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[pa.RecordBatch | pa.Table]:
    return (
        rows.slice(start, _MATMUL_BATCH_ROWS)
        for start in range(0, rows.num_rows, _MATMUL_BATCH_ROWS)
    )


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest scores in each row, in no particular order."""
    count = min(count, scores.shape[1])
    return np.argpartition(scores, -count, axis=1)[:, -count:]


def _top_k_pairs(
    seekers: pa.Table, members: pa.RecordBatch | pa.Table, count: int
) -> Batches:
    """Yield the ``count`` most similar members for each query in ``seekers``, excluding self-matches."""
    member_ids = members["id"].to_numpy()
    member_vectors = _to_matrix(members)
    for chunk in _iter_slices(seekers):
        query_ids = chunk["id"].to_numpy()
        similarity = _to_matrix(chunk) @ member_vectors.T
        similarity[query_ids[:, None] == member_ids] = -np.inf
        top_indices = _top_k_indices(similarity, count)
        top_scores = np.take_along_axis(similarity, top_indices, axis=1).ravel()
        pairs = {
            "id": np.repeat(query_ids, top_indices.shape[1]),
            "neighbour": member_ids[top_indices.ravel()],
            "similarity": top_scores,
        }
        yield pa.record_batch(pairs).filter(np.isfinite(top_scores))


def _nearest_cells(count: int, closeness: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
    mask = np.zeros(closeness.shape, bool)
    np.put_along_axis(mask, _top_k_indices(closeness, count), True, axis=1)
    return mask


def _cells_within_radius(
    centres: np.ndarray, reach: float, closeness: np.ndarray, seekers: pa.RecordBatch
) -> np.ndarray:
    """Select the cells not yet ``searched`` whose boundary with a query's own cell is within its scaled ``radius``.

    ``radius`` is the distance to the query's farthest neighbour found so far.
    """
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centres[closeness.argmax(axis=1)] @ centres.T, 0)
    )
    search_radius = seekers["radius"].to_numpy()[:, None] * min(
        reach / math.sqrt(centres.shape[1]), 1
    )
    mask = (
        closeness.max(axis=1, keepdims=True) - closeness
        < search_radius * centroid_distances
    )
    mask[pc.list_parent_indices(seekers["searched"]), seekers["searched"].flatten()] = (
        False
    )
    return mask


def _assign_cells(
    centres: np.ndarray, choose: CellSelector, batches: Batches
) -> Batches:
    for chunk in (chunk for batch in batches for chunk in _iter_slices(batch)):
        mask = choose(_to_matrix(chunk) @ centres.T, chunk)
        offsets = np.append(0, np.cumsum(mask.sum(axis=1))).astype(np.int32)
        yield chunk.append_column(
            "cells",
            pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32)),
        )


def _search_tile(count: int, visitors: pa.Table, members: pa.Table) -> pa.Table:
    if not visitors.num_rows or not members.num_rows:
        return pa.table({})
    return pa.Table.from_batches(list(_top_k_pairs(visitors, members, count)))


def _pair_schema(vectors: DataFrame) -> str:
    id_type = dict(vectors.dtypes)["id"]
    return f"id {id_type}, neighbour {id_type}, similarity double"


def _keep_top_k(pairs: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    )
    return pairs.withColumn("place", rank).filter(F.col("place") <= count)


def _with_cells(
    vectors: DataFrame, centres: np.ndarray, choose: CellSelector
) -> DataFrame:
    schema = f"{vectors.schema.toDDL()}, cells array<int>"
    return materialize(
        vectors.mapInArrow(partial(_assign_cells, centres, choose), schema)
    )


def _fit_centroids(members: DataFrame, num_members: int) -> np.ndarray:
    """Fit about sqrt(``num_members``) k-means centroids on all members and normalise them to unit length."""
    # Unlike the block solver, the row solver works when duplicates leave fewer than k initial centroids.
    kmeans = KMeans(
        k=max(math.isqrt(num_members), 2),
        initMode="random",
        solver="row",
        maxIter=4,
        seed=1,
    )
    centres = np.array(
        kmeans.fit(
            members.select(array_to_vector("vector").alias("features"))
        ).clusterCenters()
    )
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def _tile(prefix: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(f"{prefix}_tiles")).alias(f"{prefix}_tile")


def _explode_tiles(prefix: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(f"{prefix}_tiles") - 1)).alias(
        f"{prefix}_tile"
    )


def _search_cells(
    seekers: DataFrame, members: DataFrame, count: int, tile_size: int
) -> DataFrame:
    """Return each query's ``count`` most similar members from every tile of its ``cells``."""
    probes = seekers.select("id", "vector", F.explode("cells").alias("cell"))

    def count_tiles(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_size).alias(f"{prefix}_tiles")
        )

    # Small enough to broadcast: one row per cell, about the square root of the number of members.
    tile_counts = F.broadcast(
        count_tiles(members, "member").join(count_tiles(probes, "visitor"), "cell")
    )
    tile_key = ["cell", "member_tile", "visitor_tile"]
    tiled_queries = probes.join(tile_counts, "cell").select(
        "id", "vector", "cell", _explode_tiles("member"), _tile("visitor")
    )
    tiled_members = members.join(tile_counts, "cell").select(
        "id", "vector", "cell", _tile("member"), _explode_tiles("visitor")
    )
    cogrouped = tiled_queries.groupBy(*tile_key).cogroup(
        tiled_members.groupBy(*tile_key)
    )
    return cogrouped.applyInArrow(partial(_search_tile, count), _pair_schema(members))


def nearest_neighbours(
    vectors: DataFrame,
    count: int,
    *,
    reach: float = SEARCH_RADIUS_FACTOR,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find ``count`` neighbours for each numeric ``id`` with a non-zero ``vector``, or all others if there are fewer.

    Returns ``id``, ``neighbour``, their exact cosine ``similarity`` and its 1-based rank (``place``). A larger
    ``reach`` improves recall; the search is exact once ``reach`` is at least the square root of the dimension.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = F.transform("vector", lambda x: x / F.col("length")).alias("vector")
    vectors = materialize(vectors.withColumn("length", norm).select("id", unit_vector))
    # Duplicate vectors are interchangeable as neighbours, so indexing count + 1 of them is enough for any query.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    members = materialize(
        vectors.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= count + 1)
        .drop("copy")
    )
    num_members = members.count()
    if num_members < 2:
        return _keep_top_k(
            vectors.sparkSession.createDataFrame([], _pair_schema(vectors)), count
        )

    centres = _fit_centroids(members, num_members)
    cell_assignments = _with_cells(members, centres, partial(_nearest_cells, 1))
    members = cell_assignments.select("id", "vector", F.get("cells", 0).alias("cell"))
    cell_sizes = np.zeros(len(centres), dtype=int)
    for cell, num_rows in members.groupBy("cell").count().collect():
        cell_sizes[cell] = num_rows
    # Probe enough cells that even the smallest ones together hold count + 1 members.
    min_probes = int(np.searchsorted(np.cumsum(np.sort(cell_sizes)), count + 1)) + 1
    queries = _with_cells(
        vectors, centres, partial(_nearest_cells, max(min_probes, _INITIAL_PROBE_CELLS))
    )
    candidates = materialize(
        _keep_top_k(_search_cells(queries, members, count, tile_size), count).drop(
            "place"
        )
    )

    radii = candidates.groupBy("id").agg(
        F.sqrt(F.greatest(2 - 2 * F.min("similarity"), F.lit(0.0))).alias("radius")
    )
    queries = queries.withColumnRenamed("cells", "searched").join(radii, "id")
    queries = _with_cells(
        queries, centres, partial(_cells_within_radius, centres, reach)
    )
    return _keep_top_k(
        candidates.union(_search_cells(queries, members, count, tile_size)), count
    )
