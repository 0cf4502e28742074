"""Pure-Python reference implementation for parsing match pages and calendars, one page at a time."""

import json
import math
import re
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from html.parser import HTMLParser
from itertools import count

# The page format is defined independently of the library so that tests catch mistakes in the library's constants.
UNQUOTED_KEYS = (
    "matchId",
    "matchCentreData",
    "matchCentreEventTypeJson",
    "formationIdNameMappings",
)
HEADER_KEYS = (
    "startDate",
    "events",
    "playerIdNameDictionary",
    "home.teamId",
    "home.name",
    "away.teamId",
    "away.name",
)
RESERVED_NAMES = ("matchId", "match_date", "player_name", "team_name")
LENGTH_LIMITS = {"player_name": 100, "team_name": 100, "event_type": 50, "outcome": 50}
# Column name -> (JSON path within an event, data type, overriding qualifier, whether it is required).
FIELDS = {
    "player_id": ("playerId", "double", "Player ID", False),
    "event_type": ("type.displayName", "string", "Event Type", True),
    "event_value": ("type.value", "int", "Event Value", True),
    "outcome": ("outcomeType.displayName", "string", "Outcome", True),
    "minuto": ("minute", "int", "Minuto", True),
    "secondo": ("second", "double", "Secondo", False),
    "team_id": ("teamId", "bigint", "Team ID", True),
    "start_x": ("x", "double", "Start X", True),
    "start_y": ("y", "double", "Start Y", True),
    "end_x": ("endX", "double", "End X", False),
    "end_y": ("endY", "double", "End Y", False),
}
EVENT_PATHS = {column: field[0].split(".") for column, field in FIELDS.items()}
EVENT_COLUMNS = {column: field[1] for column, field in FIELDS.items()}
OVERRIDE_NAMES = {column: field[2] for column, field in FIELDS.items()}
REQUIRED_COLUMNS = [column for column, field in FIELDS.items() if field[3]]
NUMERIC_COLUMNS = [
    column for column, data_type in EVENT_COLUMNS.items() if data_type != "string"
]

MISSING = object()


def get_nested(value, *path, default=MISSING):
    for key in path:
        if not isinstance(value, dict) or key not in value:
            return default
        value = value[key]
    return value


def list_or_empty(value) -> list:
    return value if isinstance(value, list) else []


def readable(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant={"NaN": math.nan}.__getitem__)
    except (ValueError, KeyError):
        return None
    return value if isinstance(value, dict) else None


def _is_missing(value) -> bool:
    return value is None or value is MISSING or value != value


def _is_number_or_missing(value) -> bool:
    return _is_missing(value) or type(value) in (int, float)


def _is_plain_number(text: str) -> bool:
    return bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text))


def _typed(value, data_type: str):
    if _is_missing(value):
        return None
    if data_type == "string":
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if data_type == "double":
        return float(value)
    return int(float(value)) if float(value).is_integer() else None


def free_keys(names: list[str]) -> list[str]:
    keys: list[str] = []
    for name in names:
        keys.append(
            next(
                key
                for suffix in count()
                if (key := f"{name}_{suffix}" if suffix else name) not in keys
            )
        )
    return keys


def _get_qualifier_names(event: dict) -> list[str]:
    return [
        name
        for entry in event.get("qualifiers", [])
        if (name := entry["type"]["displayName"]) is not None
    ]


def _extract_qualifiers(event: dict) -> dict:
    values = [
        entry.get("value")
        for entry in event.get("qualifiers", [])
        if entry["type"]["displayName"] is not None
    ]
    string_values = [
        "Yes" if value is None else _typed(value, "string") for value in values
    ]
    return dict(zip(free_keys(_get_qualifier_names(event)), string_values, strict=True))


@dataclass
class Page:
    content: bytes

    @cached_property
    def html(self) -> str | None:
        try:
            return self.content.decode()
        except UnicodeDecodeError:
            return None

    @cached_property
    def payload(self) -> str | None:
        assignment = re.search(
            re.escape('require.config.params["args"]') + "[^\r\n]=[^\r\n]",
            self.html or "",
        )
        body, semicolon, _ = (
            self.html[assignment.end() :].partition(";") if assignment else ("", "", "")
        )
        if not semicolon:
            return None
        body = re.sub("|".join(UNQUOTED_KEYS), r'"\g<0>"', re.sub("\r\n?", "\n", body))
        return body if body.endswith("}") else body + ";"

    @cached_property
    def data(self) -> dict | None:
        return readable(self.payload)

    def centre(self, *path):
        return get_nested(self.data, "matchCentreData", *path)

    @property
    def status(self) -> str:
        step_results = {
            "BAD_UTF8": self.html,
            "NO_ARGS": self.payload,
            "BAD_JSON": self.data,
        }
        return next(
            (status for status, result in step_results.items() if result is None), "OK"
        )

    @property
    def match_id(self) -> int | None:
        value = get_nested(self.data, "matchId")
        return value if type(value) is int else None

    @property
    def match_date(self) -> date | None:
        regex_match = re.match(
            r"([0-9]{4})-([0-9]{2})-([0-9]{2})", str(self.centre("startDate"))
        )
        try:
            return date(*map(int, regex_match.groups())) if regex_match else None
        except ValueError:
            return None

    @property
    def has_header(self) -> bool:
        header_values = [
            get_nested(self.data, "matchId"),
            *(self.centre(*key.split(".")) for key in HEADER_KEYS),
        ]
        has_valid_types = isinstance(self.centre("events"), list) and isinstance(
            self.centre("playerIdNameDictionary"), dict
        )
        return has_valid_types and MISSING not in header_values

    @property
    def qualifier_names(self) -> list[list[str]]:
        return [_get_qualifier_names(event) for event in self.centre("events")]

    @cached_property
    def events(self) -> list[dict]:
        return [
            self._row(event_seq, event)
            for event_seq, event in enumerate(self.centre("events"))
        ]

    def _row(self, event_seq: int, event: dict) -> dict:
        qualifiers = _extract_qualifiers(event)
        row = {
            column: _typed(
                qualifiers.pop(OVERRIDE_NAMES[column], get_nested(event, *path)),
                EVENT_COLUMNS[column],
            )
            for column, path in EVENT_PATHS.items()
        }
        player_key = (
            None if row["player_id"] is None else str(math.trunc(row["player_id"]))
        )
        matching_sides = [
            side
            for side in ("away", "home")
            if self.centre(side, "teamId") == row["team_id"] is not None
        ]
        return {
            "event_seq": event_seq,
            "match_id": self.match_id,
            "match_date": self.match_date,
            **row,
            "player_name": self.centre("playerIdNameDictionary").get(player_key),
            "team_name": (
                self.centre(matching_sides[0], "name") if matching_sides else None
            ),
            "qualifiers": {
                key: value for key, value in qualifiers.items() if value is not None
            },
        }

    def _breaks_constraint(self, wide: bool) -> bool:
        for event in self.centre("events"):
            for column in NUMERIC_COLUMNS:
                override = _extract_qualifiers(event).get(OVERRIDE_NAMES[column])
                if not _is_number_or_missing(get_nested(event, *EVENT_PATHS[column])):
                    return True
                if override is not None and not _is_plain_number(override):
                    return True
        too_long = any(
            len(row[name] or "") > limit
            for row in self.events
            for name, limit in LENGTH_LIMITS.items()
        )
        return self.match_id is None or (too_long and not wide)

    def reason(self, *, wide: bool = False) -> str | None:
        events = list_or_empty(self.centre("events"))
        qualifier_lists = [
            get_nested(event, "qualifiers", default=[]) for event in events
        ]
        entries = [
            entry
            for qualifiers in qualifier_lists
            for entry in list_or_empty(qualifiers)
        ]
        checks = {
            self.status: lambda: self.status != "OK",
            "MISSING_KEY": lambda: not self.has_header,
            "BAD_EVENT": lambda: any(
                get_nested(e, *EVENT_PATHS[c]) is MISSING
                for e in events
                for c in REQUIRED_COLUMNS
            ),
            "BAD_QUALIFIER": lambda: any(
                not isinstance(qualifiers, list) for qualifiers in qualifier_lists
            )
            or any(
                get_nested(entry, "type", "displayName") is MISSING for entry in entries
            ),
            "LIST_VALUE": lambda: not wide
            and any(len(list_or_empty(entry.get("value"))) > 1 for entry in entries),
            "EMPTY_EVENTS": lambda: not events,
            "RESERVED_NAME": lambda: any(
                entry["type"]["displayName"] in RESERVED_NAMES for entry in entries
            ),
            "BAD_DATE": lambda: self.match_date is None,
            "BAD_PLAYER_ID": lambda: not all(
                _is_number_or_missing(get_nested(event, "playerId")) for event in events
            ),
            "CONSTRAINT": lambda: self._breaks_constraint(wide),
        }
        return next(
            (reason for reason, predicate in checks.items() if predicate()), None
        )


class Calendar(HTMLParser):
    """Extract match links and fixtures from a calendar page using the standard library HTML parser."""

    def __init__(self, html: str | None):
        super().__init__()
        self.links: list[str] = []
        self._bodies: list[str] = []
        self._in_fixtures = False
        self.feed(html or "")
        self.data = (
            readable(self._bodies[0].strip().removeprefix("<!--").removesuffix("-->"))
            if self._bodies
            else None
        )

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        tag_signature = (
            tag,
            attributes.get("type"),
            attributes.get("data-hypernova-key"),
        )
        self._in_fixtures = tag_signature == (
            "script",
            "application/json",
            "tournamentfixtures",
        )
        if self._in_fixtures:
            self._bodies.append("")
        if (
            tag == "a"
            and attributes.get("id", "").startswith("scoresBtn-")
            and "/matches/" in attributes.get("href", "")
        ):
            self.links = list(
                dict.fromkeys(
                    [
                        *self.links,
                        re.sub("^/", "https://scores.example/", attributes["href"]),
                    ]
                )
            )

    def handle_endtag(self, tag):
        self._in_fixtures = False

    def handle_data(self, data):
        if self._in_fixtures:
            self._bodies[-1] += data

    @property
    def fixtures(self) -> list[dict]:
        column_to_key = {
            "match_id": "id",
            "home_name": "homeTeamName",
            "away_name": "awayTeamName",
            "home_score": "homeScore",
            "away_score": "awayScore",
        }
        return [
            {
                "tournament_pos": tournament_pos,
                "fixture_pos": fixture_pos,
                **{
                    column: get_nested(fixture, key, default=None)
                    for column, key in column_to_key.items()
                },
            }
            for tournament_pos, tournament in enumerate(
                list_or_empty(get_nested(self.data, "tournaments"))
            )
            for fixture_pos, fixture in enumerate(
                list_or_empty(get_nested(tournament, "matches"))
            )
        ]
