"""Test the distributed union-find against an in-memory set-merging implementation."""

import random
from itertools import pairwise

import pytest

from pitchlog.llm.grouping import EDGE_SCHEMA, find_connected_components
from tests.llm.support import get_component_min_nodes


@pytest.mark.parametrize("salted", [False, True])
def test_finds_components_with_long_path_hub_and_self_loops(spark, request, salted):
    if salted:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(-40, 40), 80)),
        *((999, leaf) for leaf in range(100, 160)),
        (7, 7),
        (500, 500),
    ]
    rng.shuffle(edges)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    expected = get_component_min_nodes({node for edge in edges for node in edge}, edges)
    actual = find_connected_components(
        session.createDataFrame(edges * 2, EDGE_SCHEMA)
    ).collect()
    assert sorted(actual) == sorted(
        (node, min_node) for node, min_node in expected.items() if node != min_node
    )
