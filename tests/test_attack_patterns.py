"""Tests for pattern mining on synthetic events: shuffle behaviour and suffix pruning."""

import random
import re

from pitchlog.analytics.sequences import MIN_CHAINS, mine_attack_patterns
from pitchlog.operators import subsequences
from tests.support.made_up_tables import create_events_df


def test_aggregates_chains_without_shuffling_by_chain_number(spark, step_plans):
    rows = [
        {"team_id": 1, "event_type": event_type, "start_x": 50.0}
        for event_type in ("Tackle", "Pass", "Goal") * MIN_CHAINS
    ]
    assert mine_attack_patterns(create_events_df(spark, rows)).collect() == [
        ("Tackle@2>Pass@2", 2, *[MIN_CHAINS] * 3)
    ]
    (plan,) = (plan for plan in step_plans if "Window" in plan)
    assert "collect_list" in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*chain_no", plan)


def test_materializes_only_suffixes_that_can_extend_a_frequent_pattern(
    spark, monkeypatch
):
    materialized_rows = []
    original_materialize = subsequences.materialize

    def record_and_materialize(df):
        materialized_rows.extend(df.select("pattern", "items", "support").collect())
        return original_materialize(df)

    monkeypatch.setattr(subsequences, "materialize", record_and_materialize)
    sequences_df = spark.createDataFrame(
        [([1, 2], 2), ([3, 1, 2], 1), ([], 5)], "items array<int>, support bigint"
    )
    patterns_df = subsequences.find_frequent_subsequences(sequences_df, "support", 3)
    assert sorted(patterns_df.collect()) == [([1], 3), ([1, 2], 3), ([2], 3)]
    assert materialized_rows == [([1], [2], 3)]
