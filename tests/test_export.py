"""Tests for exporting synthetic events by team: single-pass reads and splitting of skewed partitions."""

from collections import Counter

from pitchlog.plans.export import export_by_team, read_export
from pitchlog.session import clone_session
from tests.support.made_up_tables import create_events_df, create_input_df


def test_reads_events_once_and_exports_all_edge_case_rows(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    team_names = ["Old", "New", "new", "a/b", "", None]
    source_df = create_events_df(
        spark,
        [
            {"id": event_id, "team_name": name}
            for event_id, name in enumerate(team_names)
        ]
        * 2,
    )
    events_df = spark.createDataFrame(source_df.rdd.map(count_read), source_df.schema)
    aliases_df = create_input_df(
        spark, "team_aliases", [{"site_name": "Old", "canonical_name": "New"}]
    )
    export_by_team(events_df, aliases_df, str(tmp_path), rows_per_file=3)
    rows_per_team = Counter(
        row.team for row in read_export(spark, str(tmp_path)).collect()
    )
    assert rows_per_team == {"New": 4, "new": 2, "a/b": 2, "unknown": 4}
    assert rows_read.value == 12
    assert (
        max(
            len(part_file.read_bytes().splitlines())
            for part_file in tmp_path.rglob("*.json")
        )
        == 3
    )


def test_skewed_team_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = clone_session(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    )
    events_df = (
        create_events_df(session, [{"team_name": "Large"}] * 2000)
        .repartition(4)
        .localCheckpoint()
    )
    export_by_team(
        events_df, create_input_df(session, "team_aliases", []), str(tmp_path)
    )
    assert len(list(tmp_path.rglob("*.json"))) == 4
    assert read_export(session, str(tmp_path)).count() == 2000
