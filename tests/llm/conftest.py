import pytest

from pitchlog.llm import joins
from pitchlog.operators import skew
from tests.llm.support import LONG_TEXT, PROSE, documents


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force the salted joins used for tables too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 5)


@pytest.fixture
def odd_rows() -> list[tuple]:
    """Return edge cases: null, empty, blank and very long texts; duplicate rows, IDs and texts; and null IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, LONG_TEXT),
        (5, PROSE),
        (5, PROSE),
        (6, "Öl 𝄞 ok"),
        (6, "another text"),
        (7, PROSE),
        (None, PROSE),
        (None, None),
    ]


@pytest.fixture
def odd_documents(spark, odd_rows):
    return documents(spark, odd_rows)


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
