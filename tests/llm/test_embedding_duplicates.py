"""Test embedding clustering against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from pitchlog.llm import embedding_duplicates, queries
from pitchlog.llm.embedding_duplicates import cluster_embeddings, choose_lsh_params
from tests.llm.support import get_component_min_nodes, with_clashing_columns
from tests.support.compare import read_table_rows


def collect_embedding_groups(spark, rows) -> list[tuple]:
    embeddings = with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    )
    return sorted(
        map(tuple, cluster_embeddings(embeddings).collect()),
        key=lambda row: row[0] or 0,
    )


def compute_expected_groups(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    min_nodes = get_component_min_nodes(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, min_node, vec_id == min_node)
        for vec_id, min_node in min_nodes.items()
    ]


def test_pairs_near_threshold_in_skewed_cluster_with_duplicates(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(embedding_duplicates, "SLICE_VECTORS", 40)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((450, 24))
    vectors[:150] = vectors[0] + 0.33 * rng.standard_normal((150, 24))
    vectors[150:250] = vectors[250:350] + 0.45 * rng.standard_normal((100, 24))
    vectors[400:] = vectors[rng.integers(0, 5, 50)]
    vectors = rng.permutation(vectors)
    assert collect_embedding_groups(
        spark, enumerate(vectors.tolist())
    ) == compute_expected_groups(vectors)


@pytest.mark.parametrize("pivots", [0, 4, 300])
def test_pivots_do_not_change_counts_in_adjacent_dense_clusters(
    spark, monkeypatch, pivots
):
    monkeypatch.setattr(embedding_duplicates, "SLICE_VECTORS", 40)
    monkeypatch.setattr(embedding_duplicates, "PIVOTS", pivots)
    vectors = np.random.default_rng(4).standard_normal((300, 3))
    vectors[:100] = vectors[0] + 0.001 * vectors[100:200]
    assert collect_embedding_groups(
        spark, enumerate(vectors.tolist())
    ) == compute_expected_groups(vectors)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (10, None),
        (11, [1e300, 1e300]),
        (12, [1e-300, 1e-300]),
    ]
    actual = collect_embedding_groups(
        spark,
        [
            *enumerate(invalid_vectors, 1),
            *rows,
            (13, [1.0, 1.0, 0.0]),
            (None, [1.0, 1.0]),
        ],
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (None, *range(1, 8))]
    assert actual == [
        *singletons,
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        (13, 0, 13, True),
    ]


def test_empty_table(spark):
    assert collect_embedding_groups(spark, []) == []


def test_sample_embeddings(spark, data_dir):
    vectors = np.array(
        [row["embedding"] for row in read_table_rows(data_dir, "embeddings")]
    )
    assert sorted(
        queries.embedding_duplicates(spark, data_dir).collect()
    ) == compute_expected_groups(vectors)


@pytest.mark.parametrize("vectors", [0, 10**4, 10**7, 10**10])
def test_recall_at_threshold_does_not_degrade_with_corpus_size(vectors):
    num_tables, num_planes = choose_lsh_params(vectors, 0.9, 1e-4)
    assert (1 - (1 - math.acos(0.9) / math.pi) ** num_planes) ** num_tables <= 1e-4
    assert vectors / 2**num_planes <= embedding_duplicates.TARGET_BUCKET_SIZE
