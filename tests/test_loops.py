"""Tests for data movement and side effects in iterative operators, using synthetic rows."""

import numpy as np
import pytest

from pitchlog.operators.least_squares import fit_ridge
from pitchlog.operators.pagerank import pagerank


def test_ridge_does_not_broadcast(spark, step_plans):
    rng = np.random.default_rng(2)
    features = rng.normal(size=(12, 3))
    margins = rng.normal(size=12)
    cells = [
        (example, float(feature), float(value))
        for (example, feature), value in np.ndenumerate(features)
    ]
    entries = spark.createDataFrame(
        [*cells, (0, None, 1.0)], "example bigint, feature double, value double"
    )
    targets = spark.createDataFrame(
        list(enumerate(margins.tolist())), "example bigint, target double"
    )
    coefficients, intercept = fit_ridge(entries, targets, penalty=2.0, tolerance=1e-8)
    design = np.column_stack([features, np.ones(12)])
    exact = np.linalg.solve(
        design.T @ design + np.diag([2.0, 2.0, 2.0, 0.0]), design.T @ margins
    )
    assert [
        *(row.coefficient for row in sorted(coefficients.collect())),
        intercept,
    ] == pytest.approx(exact, abs=1e-8)
    assert len(step_plans) > 3
    assert not any("Broadcast" in plan for plan in step_plans)


def test_pagerank_does_not_broadcast(spark, step_plans):
    edges = spark.createDataFrame(
        [(1, 1.0, 2.0, 4)], "graph int, source double, target double, weight bigint"
    )
    ranks = (
        pagerank(edges, ["graph"], damping=0.5, iterations=2).orderBy("node").collect()
    )
    assert [tuple(row) for row in ranks] == [(1, 1.0, 0, 13 / 32), (1, 2.0, 4, 19 / 32)]
    assert len(step_plans) > 2
    assert not any("Broadcast" in plan for plan in step_plans)
