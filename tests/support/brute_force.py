"""Helpers for brute-forcing expected results on small tables, for queries that plain SQL cannot express."""

import hashlib
import re
from collections import defaultdict
from statistics import mean


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return dict(groups)


def select_fields(row: dict, names: str) -> dict:
    return {name: row[name] for name in names.split()}


def drop_fields(row: dict, *names: str) -> dict:
    return {name: value for name, value in row.items() if name not in names}


def with_qualifier_text(event: dict) -> dict:
    pairs = (f"{key}={value}" for key, value in sorted(event["qualifiers"].items()))
    return {**drop_fields(event, "qualifiers"), "qualifier_text": "|".join(pairs)}
