"""String helpers for numbers, dates and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TITLE_LENGTH = 180

# Characters that common file systems do not allow in file names.
_INVALID_FILE_NAME_CHARS = r'[\\/:"*?<>|]+'
# Unicode whitespace and the four ASCII information separators.
_WHITE_SPACE = r"(?U)[\s\x1c-\x1f]+"


def plain_number(text: Column, kind: str = "double") -> Column:
    """Parse ASCII digits with an optional minus sign and fractional part; return null for any other format.

    For ``int`` and ``bigint`` the number must also be whole and in range.
    """
    if kind == "double":
        return F.regexp_extract(text, r"\A(-?[0-9]+(?:\.[0-9]+)?)\z", 1).try_cast(kind)
    return F.regexp_extract(text, r"\A(-?[0-9]+)(?:\.0+)?\z", 1).try_cast(kind)


def leading_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd prefix as a date; return null if it is missing or invalid."""
    return F.regexp_extract(
        text, r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})", 1
    ).try_cast("date")


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def is_visible_page(path: Column) -> Column:
    """Check whether a relative path ends in ``.html`` and has no hidden (dot-prefixed) segments."""
    return path.endswith(".html") & ~path.startswith(".") & ~path.contains("/.")


def staged_file_name(match_id: Column, title: Column) -> Column:
    """Build a page's staging file name from its match ID and title, sanitized for any file system."""
    sanitized = F.regexp_replace(
        F.coalesce(title, F.lit("")), _INVALID_FILE_NAME_CHARS, " - "
    )
    normalized = F.trim(F.regexp_replace(sanitized, _WHITE_SPACE, " "))
    return F.concat(
        match_id.cast("string"),
        F.lit(" - "),
        F.substring(normalized, 1, MAX_TITLE_LENGTH),
        F.lit(".html"),
    )
