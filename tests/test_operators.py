"""Tests for skew-resistant operators against brute-force results, on synthetic data with a third of rows on one key."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pitchlog.operators.neighbours import nearest_neighbours
from pitchlog.operators.periods import build_period_filters
from pitchlog.operators.skew import SaltedRows, salted_join
from tests.support.brute_force import group_rows
from tests.support.compare import collect_rows

SCHEMA = "id bigint, key bigint, value bigint"


@pytest.fixture
def skewed() -> list[dict]:
    rng = random.Random(3)
    return [
        {
            "id": row_id,
            "key": rng.choice([0, 0, 0, *range(1, 7)]),
            "value": rng.choice([None, *range(-20, 21)]),
        }
        for row_id in sorted(rng.sample(range(-100, 300), 240))
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    df = session.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    joined = SaltedRows(df, ["key"], ["id"], rows_per_piece=50).join(
        session.range(9000).toDF("key")
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 9000
    assert max(partition_sizes.values()) < 1000


def test_period_filters_cover_each_row_once_in_order(spark):
    df = spark.range(90).withColumn("time", F.greatest(F.col("id"), F.lit(40)))
    periods = [
        sorted(row.id for row in df.filter(period).collect())
        for period in build_period_filters(df, "time", 3)
    ]
    assert sum(periods, []) == list(range(90))
    assert all(periods)


def collect_neighbours(spark, vectors: np.ndarray, **options) -> dict:
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    return group_rows(
        sorted(
            collect_rows(nearest_neighbours(df, 5, **options)),
            key=lambda row: row["place"],
        ),
        "id",
    )


def test_neighbours_maintain_recall_with_tiling_and_duplicates(spark):
    vectors = np.random.default_rng(1).random((900, 8))
    vectors[:300] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    neighbours_by_id = collect_neighbours(spark, vectors, tile_size=40)
    hits = 0
    assert len(neighbours_by_id) == 900
    for query_id, rows in neighbours_by_id.items():
        similarities = [row["similarity"] for row in rows]
        assert len({row["neighbour"] for row in rows} - {query_id}) == 5
        assert similarities == pytest.approx(
            sorted((cosines[query_id, row["neighbour"]] for row in rows), reverse=True)
        )
        hits += sum(similarities >= np.sort(cosines[query_id])[-5] - 1e-9)
    assert hits >= 0.95 * 900 * 5


@pytest.mark.parametrize(
    "vectors",
    [np.eye(1), np.eye(3), np.ones((4, 2)), np.repeat(np.eye(2) + 1, 9, axis=0)],
)
def test_small_or_duplicate_inputs_return_available_neighbours_up_to_k(spark, vectors):
    neighbours_by_id = collect_neighbours(spark, vectors)
    assert sum(map(len, neighbours_by_id.values())) == len(vectors) * min(
        len(vectors) - 1, 5
    )
