"""Strict JSON parsing that accepts only complete objects and does not coerce types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

# Declare every leaf field with this type, then read it with json_number, json_integer or json_string.
ANY_JSON = StringType()

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_text"
_STRING_AND_DELIMITER = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"(?=\s*+([,}\]])?)'


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object. The result is never null.

    ``from_json`` ignores trailing content and can return partial results for truncated input.
    To detect both, the text is wrapped in an array, followed by a sentinel derived from its hash.
    The sentinel is parsed as the second element only if the text is a single value. The schema
    has no other fields, because the parser tolerates syntax errors in the fields it converts.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit("["),
        text,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        lit("}]"),
    )
    elements = from_json(
        wrapped_json, f"array<struct<{_SENTINEL_FIELD}: bigint>>", _STANDARD_JSON
    )
    return text.rlike(r"\A\s*\{") & get(elements, 1)[_SENTINEL_FIELD].eqNullSafe(
        sentinel
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one complete JSON object.

    Spark can read any JSON value as a string, but then cannot distinguish ``"4.25"`` from ``4.25``.
    Each string value is therefore prefixed with its trailing delimiter, a character that cannot
    start any other value. Keys are followed by a colon and are left unchanged.
    """
    prefixed_json = regexp_replace(text, _STRING_AND_DELIMITER, '"$2$1"')
    return when(is_object(text), from_json(prefixed_json, schema))


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for strings (even ``"4.25"``), booleans, arrays and objects."""
    # A number that overflows a double is parsed as a quoted Infinity.
    return btrim(value, lit('"')).try_cast("double")


def json_integer(value: Column) -> Column:
    """Like ``json_number``, but return a long with full 64-bit precision."""
    return value.try_cast("decimal(19,0)").try_cast("long")


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(substring(value, 1, 1).isin(",", "}", "]"), substr(value, lit(2)))
