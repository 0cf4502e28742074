"""Strict JSON parsing and typed accessors for the resulting ``variant`` leaf values.

A variant preserves distinctions that a typed column loses: a missing key is SQL null, a JSON null
is a variant null, and the string ``"5"`` differs from the number ``5``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlog.functions.reuse import bind

_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_SCIENTIFIC = r"\A(-?)([1-9])\.([0-9]+)E(-?[0-9]{1,3})\z"
# The value an unquoted NaN is parsed to when the schema expects a string.
_NAN_AS_TEXT = '"NaN"'


def _strict_options(*, allow_nan: bool = False) -> dict[str, str]:
    return {"allowSingleQuotes": "false", "allowNonNumericNumbers": str(allow_nan)}


def parse_strict_json(text: Column, schema: str, *, allow_nan: bool = False) -> Column:
    """Parse a string containing exactly one JSON value that matches ``schema``; otherwise return null.

    ``from_json`` ignores trailing content. To detect it, the input is wrapped as the first element of a
    two-element array, so trailing content either makes the array malformed or changes its length.
    """
    parsed = F.from_json(
        F.concat(F.lit('{"items":['), text, F.lit(",null]}")),
        f"items array<{schema}>, malformed string",
        {
            **_strict_options(allow_nan=allow_nan),
            "columnNameOfCorruptRecord": "malformed",
        },
    )
    return bind(
        parsed,
        lambda p: F.when(
            F.isnull(p["malformed"]) & (F.size(p["items"]) == 2), F.get(p["items"], 0)
        ),
    )


def parse_embedded_json(text: Column, schema: str) -> Column:
    """Parse JSON embedded in a page. Parsing is strict, except that unquoted NaN is allowed.

    Allowing NaN in Spark also allows infinities. These are the only tokens with a capital I, so they are rejected on that.
    """
    has_infinity = (text.contains("Inf") | text.contains("INF")) & F.regexp_replace(
        text, _STRING_LITERAL, ""
    ).contains("I")
    return F.when(~has_infinity, parse_strict_json(text, schema, allow_nan=True))


def _rename_duplicate_keys(text: Column) -> Column:
    """Rename all but the last occurrence of each key in an object to a unique placeholder. Expects valid JSON."""

    def rewrite_tokens(tokens: Column) -> Column:
        def scan_token(state: Column, index: Column) -> Column:
            """Scanning in reverse, track the keys seen per open object (innermost first) and the indices to rename."""
            token = F.get(tokens, index)
            key_stack = state["objects"]
            duplicates = state["hidden"]
            key = F.try_parse_json(F.regexp_replace(token, r":\z", "")).try_cast(
                "string"
            )
            inner = F.get(key_stack, 0)
            outer = F.slice(key_stack, 2, F.size(key_stack))
            return (
                F.when(
                    token == "}",
                    state.withField("objects", F.array_prepend(key_stack, F.array())),
                )
                .when(token == "{", state.withField("objects", outer))
                .when(~(token.startswith('"') & token.endswith(":")), state)
                .when(
                    F.array_contains(inner, key),
                    state.withField("hidden", F.array_append(duplicates, index)),
                )
                .otherwise(
                    state.withField(
                        "objects", F.array_prepend(outer, F.array_append(inner, key))
                    )
                )
            )

        initial_state = F.struct(F.array(), F.array()).cast(
            "struct<objects:array<array<string>>,hidden:array<int>>"
        )

        def rebuild_json(state: Column) -> Column:
            def rename_if_duplicate(token: Column, index: Column) -> Column:
                placeholder = F.format_string('"hidden %d":', index)
                return F.when(
                    F.array_contains(state["hidden"], index), placeholder
                ).otherwise(token)

            return F.array_join(F.transform(tokens, rename_if_duplicate), "")

        return F.aggregate(
            F.sequence(F.size(tokens) - 1, F.lit(0)),
            initial_state,
            scan_token,
            rebuild_json,
        )

    return bind(
        F.regexp_extract_all(
            text, F.lit(rf'{_STRING_LITERAL}(?:\s*+:)?|[{{}}]|[^"{{}}]++'), 0
        ),
        rewrite_tokens,
    )


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the embedded JSON object in ``text`` with a struct schema, or return null if it is malformed.

    Duplicate keys resolve to the last value. The fast path parses only the fields in the schema and fails
    on a type mismatch. The fallback parses the whole input as a variant and sets mismatched fields to null.
    """

    def parse_with_fallback(json: Column) -> Column:
        # Whether a variant accepts duplicate keys depends on the session config, so rename them first.
        deduplicated = F.when(
            F.isnotnull(parse_embedded_json(json, "struct<>")),
            _rename_duplicate_keys(json),
        )
        variant = bind(
            deduplicated, lambda x: parse_strict_json(x, "variant", allow_nan=True)
        )
        return F.coalesce(
            parse_embedded_json(json, schema), F.try_variant_get(variant, "$", schema)
        )

    return bind(text, parse_with_fallback)


def restore_decimal_notation(value: Column, source: Column) -> Column:
    """Undo scientific notation that Spark introduced when reading ``value`` as a string from the JSON ``source``.

    Spark's reader converts the numbers 0.0005 and 12345678.5 to the strings 5.0E-4 and 1.23456785E7.
    """

    def format_decimal(parts: Column) -> Column:
        sign = F.get(parts, 0)
        digits = F.rtrim(F.get(parts, 1), F.lit("0"))
        exponent = F.get(parts, 2).cast("int")
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
        large = F.overlay(
            F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0"),
            F.lit("."),
            exponent + 2,
            0,
        )
        return F.concat(sign, F.when(exponent < 0, small).otherwise(large))

    was_reformatted = (
        value.contains("E") & value.rlike(_SCIENTIFIC) & ~source.contains(value)
    )
    number_parts = F.split(F.regexp_replace(value, _SCIENTIFIC, "$1 $2$3 $4"), " ")
    return F.when(was_reformatted, bind(number_parts, format_decimal)).otherwise(value)


def parse_flat_object(text: Column) -> Column:
    """Parse a JSON object with a single closing brace and no ``null`` into a string map; otherwise return null.

    Such input cannot have trailing content, so the checks in ``parse_strict_json`` are unnecessary.
    """
    ends_at_first_brace = (
        F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1
    )
    is_flat = text.startswith("{") & ends_at_first_brace & ~text.contains("null")
    return F.when(is_flat, F.from_json(text, "map<string,string>", _strict_options()))


def has_duplicate_keys(mapping: Column) -> Column:
    return F.array_size(F.array_distinct(F.map_keys(mapping))) < F.size(mapping)


def last_entry_wins(mapping: Column) -> Column:
    """Deduplicate the keys of a map returned by ``from_json``, keeping the last value for each."""

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(F.map_keys(mapping), index + 2, F.size(mapping)), entry["key"]
        )

    deduplicated = F.map_from_entries(
        F.filter(F.map_entries(mapping), is_last_occurrence)
    )
    return F.when(has_duplicate_keys(mapping), deduplicated).otherwise(mapping)


def try_cast_leaf(leaf: Column, data_type: str) -> Column:
    """Cast a leaf parsed as ``string`` or ``double`` to ``data_type``; return null if it is NaN or not representable."""
    if data_type == "string":
        return F.nullif(leaf, F.lit(_NAN_AS_TEXT))
    if data_type == "double":
        return F.nanvl(leaf, F.lit(None))
    return F.when(leaf % 1 == 0, leaf.try_cast(data_type))


def is_missing_or_null(leaf: Column) -> Column:
    """Check whether a variant leaf is missing or a JSON null."""
    return F.isnull(leaf) | F.is_variant_null(leaf)


def is_no_number(leaf: Column) -> Column:
    """Check whether a variant leaf is anything other than a number, NaN or JSON null; return null if it is missing."""
    return ~F.substring(F.schema_of_variant(leaf), 1, 3).isin(
        "BIG", "DEC", "DOU", "VOI"
    )


def list_length(leaf: Column) -> Column:
    """Return the length of a variant array, or null if the leaf is not an array."""
    return F.array_size(F.try_variant_get(leaf, "$", "array<variant>"))


def as_integer(leaf: Column) -> Column:
    """Return a variant leaf as ``bigint`` if it is an integer literal (not ``5.0`` or ``"5"``), otherwise null."""
    return F.when(
        F.schema_of_variant(leaf) == "BIGINT", F.try_variant_get(leaf, "$", "bigint")
    )


def as_whole_number(leaf: Column, data_type: str) -> Column:
    """Cast a numeric variant leaf to ``int`` or ``bigint``; return null if it is fractional or out of range."""
    is_whole = ~is_no_number(leaf) & (F.try_variant_get(leaf, "$", "double") % 1 == 0)
    return F.when(is_whole, F.try_variant_get(leaf, "$", data_type))


def as_text(leaf: Column) -> Column:
    """Decode a variant string, or serialize other types as compact JSON; return null if missing, null or NaN."""
    text = F.try_variant_get(leaf, "$", "string")
    return F.when((text != "NaN") | (F.schema_of_variant(leaf) == "STRING"), text)
