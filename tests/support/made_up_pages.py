"""Synthetic match pages and calendars for tests, including deliberately malformed cases."""

import json
import math
from pathlib import Path

ABSENT = object()


def _drop_absent(entries: dict) -> dict:
    return {key: value for key, value in entries.items() if value is not ABSENT}


def qualifier(name, value=ABSENT) -> dict:
    return _drop_absent({"type": {"value": 1, "displayName": name}, "value": value})


def event(*qualifiers: dict, kind="Pass", **fields) -> dict:
    defaults = {
        "type": {"value": 101, "displayName": kind},
        "outcomeType": {"displayName": "Successful"},
        "minute": 3,
        "second": 7,
        "teamId": 1,
        "playerId": 11,
        "x": 10.5,
        "y": 20,
        "qualifiers": list(qualifiers),
    }
    return _drop_absent({**defaults, **fields})


def page_text(match_id=500, events=None, **centre) -> str:
    defaults = {
        "startDate": "2025-03-09T15:00:00",
        "playerIdNameDictionary": {"11": "Åsa Test", "12": "Bo Sample", "13": None},
        "home": {"teamId": 1, "name": "Northé"},
        "away": {"teamId": 2, "name": "South"},
        "events": [event()] if events is None else events,
    }
    centre_json = json.dumps(_drop_absent({**defaults, **centre}))
    match_id_entry = "" if match_id is ABSENT else f"matchId: {json.dumps(match_id)},"
    return (
        '<html><script>require.config.params["site"] = {};\n'
        f'require.config.params["args"] = {{\n {match_id_entry}\n matchCentreData: {centre_json},\n'
        " matchCentreEventTypeJson: {},\n formationIdNameMappings: {}\n};\n</script></html>"
    )


def page(match_id=500, events=None, **centre) -> bytes:
    return page_text(match_id, events, **centre).encode()


def save_files(directory: Path, files: dict[str, bytes]) -> str:
    directory.mkdir(exist_ok=True)
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
    return str(directory)


def _make_page_with_event(*qualifiers: dict, **fields) -> bytes:
    return page(events=[event(), event(*qualifiers, **fields)])


def _make_edited_page(old: bytes, new: bytes) -> bytes:
    assert old in page()
    return page().replace(old, new)


# Case name -> (page content, expected rejection reason or None if the page is valid).
PAGE_CASES = {
    "plain": (page(), None),
    "crlf and byte order mark": (
        b"\xef\xbb\xbf" + _make_edited_page(b"\n", b"\r\n"),
        None,
    ),
    "lone carriage returns": (_make_edited_page(b",\n", b",\r"), None),
    "next-line sign around equals": (
        _make_edited_page(b'"] = {\n', '"]\x85=\x85{\n'.encode()),
        None,
    ),
    "second block is ignored": (
        page() + b'require.config.params["args"] = broken;',
        None,
    ),
    "null leaves": (
        _make_page_with_event(
            minute=None, teamId=None, x=None, kind=None, playerId=None
        ),
        None,
    ),
    "NaN leaves": (
        _make_page_with_event(
            qualifier("A", math.nan), qualifier("A", "NaN"), x=math.nan, minute=math.nan
        ),
        None,
    ),
    "optional keys absent": (
        _make_page_with_event(qualifiers=ABSENT, playerId=ABSENT, second=ABSENT),
        None,
    ),
    "whole floats": (
        _make_page_with_event(
            minute=5.0, playerId=12.9, teamId=2.0, endX=1e1, endY=-0.25
        ),
        None,
    ),
    "colliding suffixes": (
        _make_page_with_event(
            *map(qualifier, ["A", "A", "A_1", "a", None, "B_1", "B", "B"])
        ),
        None,
    ),
    "values that are no text": (
        _make_page_with_event(
            *(
                qualifier("V", value)
                for value in [
                    4,
                    4.0,
                    1.5,
                    False,
                    None,
                    "",
                    [],
                    ["x"],
                    "[1,2]",
                    {"k": 1},
                ]
            )
        ),
        None,
    ),
    "overrides": (
        _make_page_with_event(
            qualifier("Outcome"),
            qualifier("Outcome", "again"),
            qualifier("Team ID", "2"),
            qualifier("Player ID", 12),
            qualifier("Minuto", "4.5"),
            qualifier("End X", "-3.25"),
        ),
        None,
    ),
    "override hides a long type": (
        _make_page_with_event(qualifier("Event Type", "Goal"), kind="x" * 51),
        None,
    ),
    "unknown ids": (_make_page_with_event(teamId=9, playerId=99), None),
    "equal team ids": (page(away={"teamId": 1, "name": "Away wins"}), None),
    "long name that no event uses": (page(away={"teamId": 2, "name": "x" * 101}), None),
    "texts at the limit": (
        page(events=[event(kind="🥅" * 50)], home={"teamId": 1, "name": "é" * 100}),
        None,
    ),
    "infinity inside a text": (
        _make_page_with_event(qualifier("Note", 'say "Infinity" or INF\\')),
        None,
    ),
    "repeated event key": (
        _make_edited_page(b'"minute": 3', b'"minute": 1, "minute": 88'),
        None,
    ),
    "repeated player key": (
        _make_edited_page(b'"12": "Bo', b'"11": "Later Name", "12": "Bo'),
        None,
    ),
    "repeated key hides a text": (
        _make_edited_page(b'"minute": 3', b'"minute": "x", "minute": 4'),
        None,
    ),
    "repeated qualifier key": (
        _make_page_with_event(qualifier("A", 77), x=None).replace(
            b"77}", b'77, "value": 2}'
        ),
        None,
    ),
    "repeated key hides a misfit": (
        _make_edited_page(b'"home"', b'"home": "North", "h\\u006fme"'),
        None,
    ),
    "extreme decimals": (
        _make_page_with_event(
            *(qualifier("V", value) for value in [0.0005, -12345678.5, 2e7, "6.0E-4"])
        ),
        None,
    ),
    "fractional team and minute": (_make_page_with_event(teamId=1.5, minute=3.5), None),
    "odd qualifier names": (
        _make_page_with_event(
            *map(qualifier, ["zone", "Zone", "Off Ball", "a.b", "a`b", "é", ""])
        ),
        None,
    ),
    "bad bytes after the payload": (page() + b"\xff", "BAD_UTF8"),
    "encoded surrogate": (b"\xed\xa0\x80" + page(), "BAD_UTF8"),
    "empty": (b"", "NO_ARGS"),
    "cut off": (page()[:200], "NO_ARGS"),
    "line break around equals": (
        _make_edited_page(b'"] = {\n', b'"] =\r{\n'),
        "NO_ARGS",
    ),
    "nothing assigned": (b'require.config.params["args"] = ;', "BAD_JSON"),
    "list assigned": (b'require.config.params["args"] = [{}];', "BAD_JSON"),
    "semicolon in a text": (
        _make_page_with_event(qualifier("Note", "a;b")),
        "BAD_JSON",
    ),
    "space before the semicolon": (_make_edited_page(b"\n};", b"\n} ;"), "BAD_JSON"),
    "key name inside the data": (
        _make_page_with_event(qualifier("matchId")),
        "BAD_JSON",
    ),
    "single quotes": (_make_edited_page(b'"South"', b"'South'"), "BAD_JSON"),
    "trailing comma": (_make_edited_page(b"{}\n};", b"{},\n};"), "BAD_JSON"),
    "two objects": (_make_edited_page(b"\n};", b"\n}{};"), "BAD_JSON"),
    "two objects and a comma": (_make_edited_page(b"\n};", b"\n},{};"), "BAD_JSON"),
    "surplus brace": (_make_edited_page(b"\n};", b"\n}};"), "BAD_JSON"),
    "infinity": (_make_page_with_event(x=-math.inf), "BAD_JSON"),
    "leading zero": (_make_edited_page(b'"minute": 3', b'"minute": 03'), "BAD_JSON"),
    "tab in a text": (_make_edited_page(b"South", b"So\tuth"), "BAD_JSON"),
    "empty object": (b'require.config.params["args"] = {};', "MISSING_KEY"),
    "no match id": (page(ABSENT), "MISSING_KEY"),
    "no date": (page(startDate=ABSENT), "MISSING_KEY"),
    "home is a text": (page(home="North"), "MISSING_KEY"),
    "away has no name": (page(away={"teamId": 2}), "MISSING_KEY"),
    "events is an object": (page(events={}), "MISSING_KEY"),
    "dictionary is a list": (page(playerIdNameDictionary=[]), "MISSING_KEY"),
    "dictionary is null": (page(playerIdNameDictionary=None), "MISSING_KEY"),
    "no minute": (_make_page_with_event(minute=ABSENT), "BAD_EVENT"),
    "type is null": (_make_page_with_event(type=None), "BAD_EVENT"),
    "event is a number": (page(events=[event(), 7, event()]), "BAD_EVENT"),
    "repeated key and a bad event": (
        page(events=[event(), 7]).replace(b'"y"', b'"y": {"}": 1}, "y"'),
        "BAD_EVENT",
    ),
    "bad event before bad date": (page(events=[None], startDate="soon"), "BAD_EVENT"),
    "qualifiers is null": (_make_page_with_event(qualifiers=None), "BAD_QUALIFIER"),
    "null list and a repeated key": (
        _make_edited_page(b'"qualifiers": []', b'"y": 1, "qualifiers": null'),
        "BAD_QUALIFIER",
    ),
    "qualifiers is an object": (_make_page_with_event(qualifiers={}), "BAD_QUALIFIER"),
    "qualifier without a name": (
        _make_page_with_event({"type": {"value": 1}}),
        "BAD_QUALIFIER",
    ),
    "qualifier is a text": (
        _make_page_with_event(qualifier("A"), "B"),
        "BAD_QUALIFIER",
    ),
    "list value": (_make_page_with_event(qualifier("A", ["1", 2])), "LIST_VALUE"),
    "repeated key gives a list": (
        _make_page_with_event(qualifier("A", 77)).replace(
            b"77}", b'77, "value": [1, 2]}'
        ),
        "LIST_VALUE",
    ),
    "no events": (page(events=[]), "EMPTY_EVENTS"),
    "reserved name": (
        _make_page_with_event(qualifier("team_name", "x")),
        "RESERVED_NAME",
    ),
    "thirteenth month": (page(startDate="2025-13-01"), "BAD_DATE"),
    "thirtieth of February": (page(startDate="2024-02-30T12:00"), "BAD_DATE"),
    "short date": (page(startDate="2025-3-9"), "BAD_DATE"),
    "null date": (page(startDate=None), "BAD_DATE"),
    "player id is a text": (_make_page_with_event(playerId="11"), "BAD_PLAYER_ID"),
    "player id is true": (_make_page_with_event(playerId=True), "BAD_PLAYER_ID"),
    "null match id": (page(None), "CONSTRAINT"),
    "match id is a text": (page("500"), "CONSTRAINT"),
    "match id is a float": (page(500.0), "CONSTRAINT"),
    "coordinate is a text": (_make_page_with_event(x="10"), "CONSTRAINT"),
    "coordinate is the text NaN": (_make_page_with_event(x="NaN"), "CONSTRAINT"),
    "coordinate is the text -Infinity": (
        _make_page_with_event(endY="-Infinity"),
        "CONSTRAINT",
    ),
    "numeric override is a flag": (
        _make_page_with_event(qualifier("Minuto")),
        "CONSTRAINT",
    ),
    "long team name": (page(home={"teamId": 1, "name": "x" * 101}), "CONSTRAINT"),
    "long override": (
        _make_page_with_event(qualifier("Outcome", "x" * 51)),
        "CONSTRAINT",
    ),
}


def make_fixture(match_id, home_score=None, away_score=None) -> dict:
    team_names = {"homeTeamName": "North & Co", "awayTeamName": "Südwest"}
    return _drop_absent(
        {"id": match_id, **team_names, "homeScore": home_score, "awayScore": away_score}
    )


def link(match_id: int) -> str:
    return f'<a id="scoresBtn-{match_id}" href="/matches/{match_id}">result</a>'


def url(match_id: int) -> str:
    return f"https://scores.example/matches/{match_id}"


def make_fixtures_script(body: str) -> str:
    return f'<script type="application/json" data-hypernova-key="tournamentfixtures">{body}</script>'


def make_fixtures_json(*tournaments: list) -> str:
    return json.dumps(
        {"tournaments": [{"matches": matches} for matches in tournaments]}
    )


def calendar(*match_ids: int) -> str:
    """Build a weekly calendar page that lists the given matches as played."""
    played_fixtures = [make_fixture(match_id, 1, 0) for match_id in match_ids]
    return "".join(map(link, match_ids)) + make_fixtures_script(
        make_fixtures_json(played_fixtures)
    )


FUTURE_WEEK = make_fixtures_script(
    make_fixtures_json(
        [make_fixture(900), make_fixture(901, ABSENT, ABSENT)],
        [make_fixture(902, 1, 1)],
    )
)

CALENDAR_CASES = [
    None,
    "",
    FUTURE_WEEK,
    make_fixtures_script(
        f"\n  <!--{make_fixtures_json([make_fixture(903, 0, None), make_fixture(903, 2, 2)], [])} -->\n"
    ),
    make_fixtures_script(
        make_fixtures_json(
            [], [make_fixture(None, 1, 1), make_fixture(904, 3, 1), None]
        )
    ),
    make_fixtures_script(make_fixtures_json([make_fixture(905, 1, 1)])[:-5]),
    make_fixtures_script(make_fixtures_json([make_fixture(905, 1, 1)]) + " trailing"),
    make_fixtures_script("{}"),
    make_fixtures_script("[]"),
    make_fixtures_script('{"tournaments": [null, {"matches": "none"}]}'),
    make_fixtures_script(
        '{"tournaments": [], ' + make_fixtures_json([make_fixture(904)])[1:]
    ),
    f"<!-- {make_fixtures_script('{}')} -->"
    + make_fixtures_script(make_fixtures_json([make_fixture(906, 0, 0)]))
    + FUTURE_WEEK,
    "<SCRIPT DATA-HYPERNOVA-KEY = 'tournamentfixtures' defer TYPE=application/json>"
    + f"{make_fixtures_json([make_fixture(907)])}</SCRIPT >",
    '<script data-type="application/json" data-hypernova-key="tournamentfixtures">{}</script>',
    '<script type="application/json" data-hypernova-key="TournamentFixtures">{}</script>',
    f"<!-- {link(1)} --><script>write('{link(2)}')</script><p title='{link(3)}'>1 < 2 {link(4)}<!-- {link(5)}",
    "<A title=\"a > b, href='/matches/0'\" HREF='/matches/6?a=1&amp;b=2'\n ID = \"scoresBtn-6\">",
    '<a data-id="scoresBtn-7" href="/matches/7"><a id="scoresBtn-7" data-href="/matches/7" href="/teams/7">',
    '<area id="scoresBtn-8" href="/matches/8"><a id="scoresbtn-8" href="/matches/8"><a id="scoresBtn-8">',
    f'{link(9)}<a id=scoresBtn-10 href=relative/matches/10><a id="scoresBtn-9b" href="{url(9)}">{link(8)}',
    '<a id="scoresBtn-11" href="/matches/11" href="/matches/12"><a id="scoresBtn-13"href="/matches/it\'s"/>',
]
