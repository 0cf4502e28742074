"""Tests for the wide archive's cell summary, using synthetic events."""

from pyspark.sql import functions as F

from pitchlog.schemas import WIDE_FIXED_COLUMNS
from pitchlog.session import clone_session
from pitchlog.sources.wide_archive import WideArchive


def test_cell_summary_aggregates_across_batches_without_sorting_input_partitions(
    spark, tmp_path, capsys
):
    session = clone_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    # The second value is the maximum in UTF-16 order; the third is the maximum in code point order.
    zones = ["z", "\uffee", "\U0001f600", "\u00e9", "", "Z"] * 3
    rows = [(1, {"Zone": zone}) for zone in zones]
    rows += [
        (1, {}),
        (1, {"zone": ""}),
        (2, {"Zone": "9"}),
        (2, {"Zone": "10"}),
        (3, {}),
        (None, {"Zone": "a"}),
    ]
    events_df = session.createDataFrame(
        rows, "match_id bigint, qualifiers map<string,string>"
    )
    archive = WideArchive(session, str(tmp_path / "archive"))
    archive.append_events(
        events_df.withColumns(
            {name: F.lit(None) for name in WIDE_FIXED_COLUMNS if name != "match_id"}
        )
    )

    summary_df = archive.cell_summary()
    summary_df.explain()
    downstream_plan, generate_node, _ = capsys.readouterr().out.partition("Generate")
    assert summary_df.columns == [
        "match_id",
        "qualifier_key",
        "filled",
        "max_value",
        "match_rows",
    ]
    assert sorted(map(tuple, summary_df.collect())) == [
        (1, "Zone", 18, "\U0001f600", 20),
        (1, "zone", 1, "", 20),
        (2, "Zone", 2, "9", 2),
    ]
    assert generate_node
    assert "Sort" not in downstream_plan.rpartition("Exchange")[2]
    assert "Broadcast" not in downstream_plan
