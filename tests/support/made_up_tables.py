"""Small synthetic input tables covering nulls, duplicates, ties and skewed keys."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchlog.schemas import INPUT_TABLES, to_ddl
from tests.support import made_up_pages as pages

# Shortly before a 30-minute daylight saving gap in the test time zone.
START_TIME = datetime(2025, 10, 5, 1, 30)

_TYPES = (
    ["Pass"] * 12
    + ["Shot", "Goal"] * 2
    + "OwnGoal TakeOn Tackle Interception Clearance Save".split()
)
_TYPES += [
    "BallRecovery",
    "Aerial",
    "Foul",
    "Card",
    "SubstitutionOn",
    "SubstitutionOff",
    "pass",
    "Goal ",
    None,
]
_TEAM_NAMES = [
    "Brumavia",
    "Brumavia",
    "brumavia",
    "Brumavia ",
    "A/B=C%20",
    "Émile",
    "",
    "unknown",
    "7",
    None,
]
_COORDINATES = [
    0.0,
    10.0,
    20.0,
    21.0,
    39.9,
    40.0,
    60.0,
    79.0,
    83.0,
    95.5,
    100.0,
    100.0,
    100.1,
    -0.1,
    None,
]
_DATES = [
    date(2023, 6, 30),
    date(2023, 7, 1),
    date(2024, 1, 5),
    date(2024, 6, 30),
    date(2026, 7, 1),
    None,
]
_QUALIFIER_VALUES = {
    "Zone": ["Back", "", "Yes"],
    "zone": ["lower"],
    "Length": ["12.5", "-3", "7", "1e3", "12.", " 4", "4\n", "٤", 4],
    "Angle": ["0.5", "NaN"],
    "PassLength": ["Short", "Short", "short"],
    "PassType": ["Cross", "Simple"],
    "Accurate": ["Yes", None],
    "Corner": ["Yes", False],
    "FreeKick": ["Yes", None],
    "ThrowIn": [""],
    "Penalty": ["Yes"],
    "BodyPart": ["Head", "RightFoot"],
    "ShotOnTarget": ["Yes", "No"],
    "CardType": ["Red", "Yellow"],
    "Opponent": ["3"],
    "Opponent_1": ["4"],
    "Off Ball": ["🥅"],
    "Off.Ball": ["dot"],
    "Note": ['"Corner": "Yes"'],
}
_UNUSUAL_QUALIFIERS = [
    None,
    "",
    "{}",
    "null",
    '["Corner"]',
    '{"Corner": "Yes"',
    '{"Corner": "Yes"} x',
]
_UNUSUAL_QUALIFIERS += [
    "{'Corner': 'Yes'}",
    '[{"Corner": "Yes"}]',
    ' {"C\\u006frner": "Yes"} ',
]


def _generate_event_columns(rng: random.Random) -> dict:
    return {
        "player_id": rng.choice(
            [11.0, 11.0, 12.0, 13.0, 14.0, 15.5, 16.0, 17.0, 18.0, None]
        ),
        "player_name": rng.choice(["Åsa Test", "Bo Sample", None] * 40 + ["x" * 101]),
        "event_type": rng.choice(_TYPES),
        "event_value": rng.choice([101, None]),
        "outcome": rng.choice(
            ["Successful"] * 5 + ["Unsuccessful", "successful", None]
        ),
        "minuto": rng.choice([0, 0, 0, 1, 1, 3, 90, None]),
        "secondo": rng.choice(
            [0.0, 5.0, 7.0, 15.0, 19.5, 20.0, 25.0, 40.0, 45.0, 59.5, None]
        ),
        "team_id": rng.choice([1, 1, 1, 1, 2, 2, 2, 3, None]),
        "team_name": rng.choice(_TEAM_NAMES),
        **{
            name: rng.choice(_COORDINATES)
            for name in ("start_x", "start_y", "end_x", "end_y")
        },
    }


def _generate_match_events(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1200):
        match_id = 1 if rng.random() < 1 / 3 else rng.randrange(2, 30)
        qualifier_keys = rng.sample(list(_QUALIFIER_VALUES), rng.randrange(9))
        json_text = json.dumps(
            {key: rng.choice(_QUALIFIER_VALUES[key]) for key in qualifier_keys},
            ensure_ascii=False,
        )
        rows.append(
            {
                "match_id": match_id,
                "match_date": (
                    _DATES[match_id % len(_DATES)]
                    if rng.random() < 0.995
                    else rng.choice(_DATES)
                ),
                **_generate_event_columns(rng),
                "qualifiers": (
                    json_text if rng.random() < 0.9 else rng.choice(_UNUSUAL_QUALIFIERS)
                ),
            }
        )
    rows += [
        {**row, "match_date": date(2024, 2, 2)} for row in rows if row["match_id"] == 2
    ] + [rows[0]] * 30
    rows += [
        {"match_id": 30},
        {"match_id": 30},
        {"match_id": 31, "team_id": 7, "player_id": 1.0},
    ]
    rows += [
        {"match_id": 31, "team_id": 8, "team_name": "Old"},
        {"match_id": 31, "team_id": 9, "team_name": "New"},
    ]
    page_event = {
        "event_type": "Pass",
        "outcome": "Successful",
        "minuto": 3,
        "team_id": 1,
        "player_id": 11.0,
    }
    rows += [{"match_id": 32, **page_event}] * 2
    rows += [{"match_id": 33, "qualifiers": '{"Rare": "1"}', "match_date": _DATES[0]}]
    return [
        {**row, "id": 2 * index + rng.randrange(2)} for index, row in enumerate(rows)
    ]


def _generate_wide_events(rng: random.Random) -> list[dict]:
    qualifier_columns = ("q_zone", "q_opponent", "q_opponent_1", "q_tapemark")
    rows = [
        {
            "match_id": rng.choice([1, 40, 40, 41, 42, 43, 601, None]),
            "match_date": rng.choice(
                [datetime(2021, 10, 3, 2, 15), datetime(2021, 12, 31, 23, 59), None]
            ),
            **_generate_event_columns(rng),
            **{name: rng.choice(["Yes", "", None, None]) for name in qualifier_columns},
        }
        for _ in range(80)
    ]
    return (
        rows + rows[:10] + [{"match_id": 41, "outcome": "x" * 51}, {"match_id": 44}, {}]
    )


def _generate_match_headers(rng: random.Random) -> list[dict]:
    def make_player(key, name):
        return {"player_key": key, "player_name": name}

    squads = [
        None,
        [],
        [
            make_player("11", "First"),
            None,
            make_player(None, "Nobody"),
            make_player("11", "Last"),
            make_player("0", "Zero"),
        ],
    ]
    squads.append(
        [make_player("15", "Half"), make_player("12", "Named"), make_player("12", None)]
    )
    return [
        {
            "header_id": header_id,
            "match_id": rng.randrange(1, 32),
            "competition_id": rng.choice([501, 501, 501, 502, None]),
            "start_date": rng.choice(
                ["2025-01-02T12:00", "2025-02-30", "2025-1-2", "", None]
            ),
            "home_team_id": rng.choice([1, 1, 1, 2, 3, 4, None]),
            "home_name": rng.choice(_TEAM_NAMES),
            "away_team_id": rng.choice([1, 2, 2, 2, 3, 5]),
            "away_name": rng.choice(_TEAM_NAMES),
            "players": rng.choice(squads),
        }
        for header_id in range(90)
    ]


def _generate_raw_events(rng: random.Random) -> list[dict]:
    names = [
        "A",
        "A",
        "A_1",
        "A_2",
        "a",
        None,
        "Minuto",
        "Team ID",
        "Start X",
        "Outcome",
        "Player ID",
    ]
    values = [
        None,
        "",
        "7",
        "7.0",
        "7.5",
        "-0",
        "+7",
        "99999999999",
        "9223372036854775808",
    ]
    rows = []
    for delivery_id in rng.sample(range(1000), 400):
        occurred_at = START_TIME + timedelta(seconds=rng.randrange(0, 14400, 150))
        delay = timedelta(seconds=rng.choice([0, 5, 5, 5, 600, 600.000001, 90000]))
        count = rng.randrange(7)
        qualifiers = [
            {"display_name": rng.choice(names), "raw_value": rng.choice(values)}
            for _ in range(count)
        ]
        fields = _generate_event_columns(rng)
        rows.append(
            {
                "delivery_id": delivery_id,
                "match_id": rng.choice([1, 1, 2, 3, 4, 5, 6, 5000, -7]),
                "event_seq": rng.randrange(12),
                "occurred_at": rng.choice(
                    [occurred_at] * 20 + [None, occurred_at + timedelta(days=400)]
                ),
                "received_at": occurred_at + delay,
                "player_id": rng.choice([fields["player_id"], -0.5]),
                "event_kind": rng.choice(
                    [{"code": 101, "display_name": fields["event_type"]}] * 9 + [None]
                ),
                "outcome_kind": rng.choice(
                    [{"code": 1, "display_name": fields["outcome"]}, None]
                ),
                "event_minute": fields["minuto"],
                "team_id": fields["team_id"],
                "x": rng.choice([69.9, 70.0, None]),
                "qualifiers": rng.choice(
                    [qualifiers, qualifiers, [None, *qualifiers], None]
                ),
            }
        )
    return rows + rows[:40] + [rows[0]] * 40


def _generate_match_files() -> list[dict]:
    event = pages.event
    files = {
        f"cases/{name}.html": content for name, (content, _) in pages.PAGE_CASES.items()
    }
    files |= {
        "b/600 - copy.html": pages.page(600, [event(kind="Shot")]),
        "a [1]/100%20 é/600 - copy.html": pages.page(
            600, [event(kind="Goal"), event()]
        ),
        "a [1]/_deep/er/still/_601: second*name?.html": pages.page(601),
        "601.html": pages.page(
            601, [event(), event(playerId=12)], startDate="2025-04-01"
        ),
        ".hidden/602.html": pages.page(602),
        "b/.603.html": pages.page(603),
        "b/604.HTML": pages.page(604),
        "b/904 - waits.html": b"",
        "b/0906 - other.html": b"",
        "known/2 old.html": pages.page(2),
        "known/2 revised.html": pages.page(2, [event(kind="Goal")] * 3),
        "known/2 broken.html": pages.page(2, []),
        "known/32 same.html": pages.page(32, [event(second=None)] * 2),
        "known/32 more.html": pages.page(32, [event(second=None)] * 3 + [event()]),
        "_inbox/3 - stored but broken.html": pages.page(3, []),
        "_inbox/701 - Left over.html": pages.page(701),
        "_inbox/junk.html": b"junk",
        "_inbox/sub/702 - Below.html": pages.page(702),
    }
    return [
        {
            "file_path": path,
            "modified_at": START_TIME + timedelta(microseconds=7 * index % 5),
            "content": content,
        }
        for index, (path, content) in enumerate(files.items())
    ]


def _generate_calendar_pages() -> list[dict]:
    weeks = [(100 + index, 0, html) for index, html in enumerate(pages.CALENDAR_CASES)]
    weeks += [
        (1, 0, pages.calendar(799)),
        (1, 0, pages.calendar(*range(700, 709), 3)),
        (1, 1, pages.FUTURE_WEEK),
    ]
    weeks += [
        (2, 0, pages.calendar(709)),
        (2, 1, pages.FUTURE_WEEK + pages.link(700)),
        (2, 2, pages.FUTURE_WEEK),
    ]
    weeks += [(3, 0, pages.calendar(710)), (3, 1, None)]
    return [
        {
            "calendar_id": 1000 * index,
            "run_id": run_id,
            "competition_id": 501 + index % 2,
            "week_start": date(2025, 9, 1) + timedelta(weeks=week_offset),
            "captured_at": START_TIME + timedelta(hours=run_id % 7),
            "html": html,
        }
        for index, (run_id, week_offset, html) in enumerate(weeks)
    ]


def _generate_page_captures() -> list[dict]:
    text = pages.page_text
    captures = [
        (1, 700, -1, "Early", "<html>loading"),
        (1, 700, 0, 'a/b: "c"', text(700)),
        (1, 700, 600, "Later", text(700)),
        (2, 700, 601, 'a/b: "c"', text(700, [])),
        (1, 701, 5, " Left \x1f over　", text(701)),
        (1, 702, 5, None, text(702, [])),
        (1, 703, 5, "🥅" * 179 + " cut", text(700, home={"name": None})),
        (1, 704, 5, "Broken first", text(704)[:150]),
        (1, 704, 9, "Sound second", text(704)),
        (1, 705, 5, "", None),
        (1, 707, 5, "No name", text(707, away={"teamId": 2})),
        (1, 708, 900, "Second name", text(700)),
        (1, 3, 5, "Stored", text(3)),
        (1, 799, 5, "Text id", text("799")),
        (9, 700, 5, "Zero​width", text(-5)),
    ]
    return [
        {
            "capture_id": index,
            "run_id": run_id,
            "url": pages.url(match_id),
            "captured_at": START_TIME
            + timedelta(hours=run_id % 7, seconds=delay_seconds),
            "title": title,
            "html": html,
        }
        for index, (run_id, match_id, delay_seconds, title, html) in enumerate(captures)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    aliases = {
        "brumavia": "Brumavia",
        "Brumavia": "Émile",
        "7": "7",
        "A/B=C%20": "",
        "Old": "Mid",
        "New": "Mid",
    }
    return {
        "match_events": _generate_match_events(rng),
        "wide_events": _generate_wide_events(rng),
        "match_headers": _generate_match_headers(rng),
        "raw_events": _generate_raw_events(rng),
        "match_files": _generate_match_files(),
        "calendar_pages": _generate_calendar_pages(),
        "page_captures": _generate_page_captures(),
        "team_aliases": [
            {"site_name": alias, "canonical_name": name}
            for alias, name in aliases.items()
        ],
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_TABLES[table_name])))
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty, and missing columns are null."""
    for name in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), to_ddl(INPUT_TABLES[table_name])
    )


def create_events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a match_events DataFrame with sequential ids in row order and a default match_id of 1."""
    return create_input_df(
        spark,
        "match_events",
        [
            {"id": event_id, "match_id": 1, **row}
            for event_id, row in enumerate(rows, 1)
        ],
    )
