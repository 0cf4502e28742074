"""Extract links and script bodies from an HTML page.

A single left-to-right scan matches whole comments, scripts and tags, so markup quoted inside
them is never mistaken for an element.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT = rf"<script(?=[\s/>]){_ATTRIBUTES}>.*?(?=</script[\s/>]|\z)"
_ANCHOR = rf"<a(?=[\s/>]){_ATTRIBUTES}>"
_OTHER_TAG = rf"<[a-z]{_ATTRIBUTES}(?:>|\z)"
_MARKUP = f"(?is)(?=<)(?:{_COMMENT}|({_SCRIPT})|({_ANCHOR})|{_OTHER_TAG})"
_SCRIPT_GROUP, _ANCHOR_GROUP = 1, 2


def _extract_elements(html: Column, group: int) -> Column:
    return F.array_remove(F.regexp_extract_all(html, F.lit(_MARKUP), group), "")


def extract_anchors(html: Column) -> Column:
    """Return the opening tags of all ``a`` elements in document order."""
    return _extract_elements(html, _ANCHOR_GROUP)


def extract_attribute(element: Column, name: str) -> Column:
    """Return the value of the first attribute matching ``name`` (case-insensitive), or an empty string if missing."""
    preceding_attributes = (
        rf"(?:[\s/]*+(?!{name}[\s/=>])[^\s/=>]++(?:\s*+=\s*+{_VALUE})?+)*+"
    )
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return F.regexp_extract(
        element,
        rf"(?i)\A<[a-z]++{preceding_attributes}[\s/]*+{name}\s*+=\s*+{value_pattern}",
        1,
    )


def extract_script_body(html: Column, attributes: Mapping[str, str]) -> Column:
    """Return the body of the first ``script`` element with the given attribute values, or null."""

    def matches_attributes(script: Column) -> Column:
        return reduce(
            and_,
            (
                extract_attribute(script, name) == value
                for name, value in attributes.items()
            ),
        )

    script = F.get(
        F.filter(_extract_elements(html, _SCRIPT_GROUP), matches_attributes), 0
    )
    return F.regexp_extract(script, rf"(?s)\A<{_ATTRIBUTES}>(.*)", 1)
