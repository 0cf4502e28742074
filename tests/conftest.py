import os
from pathlib import Path

import pytest

from pitchlog.session import build_session
from pitchlog.sources import scratch
from pitchlog.sources.event_store import EventStore
from pitchlog.sources.versioned import VersionedTable
from tests.support.made_up_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC and with daylight saving to expose any time zone dependence.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def step_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every intermediate table written during the test."""
    plans, write_table = [], scratch.write_table

    def explain_and_write(df, location):
        df.explain()
        plans.append(capsys.readouterr().out)
        return write_table(df, location)

    monkeypatch.setattr(scratch, "write_table", explain_and_write)
    return plans


@pytest.fixture
def store(spark, tmp_path) -> EventStore:
    return EventStore.create(spark, str(tmp_path / "event_store"))


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "table"))
