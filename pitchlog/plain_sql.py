"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements in each package's ``sql`` folder favour clarity over scalability. They specify the
exact expected results, and the tests compare the Spark queries against them.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def load_sql(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql``, recursively expanding each ``{{package/name}}`` include as a subquery."""
    sql = (
        files(f"pitchlog.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return _INCLUDE_PATTERN.sub(
        lambda include: f"(\n{load_sql(*include.groups())})", sql
    )
