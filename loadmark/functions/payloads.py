"""Typed access to JSON objects whose schema is not known in advance.

Spark's JSON readers ignore content after the first value and do not distinguish ``"1"`` from
``1``. To work around this, every JSON string is prefixed with a space marker before parsing.
The first character of a parsed value then identifies its type, and a payload cannot spoof the
unmarked sentinel appended to detect trailing content.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    inline,
    json_array_length,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    size,
    substr,
    substring,
    to_json,
    transform,
    when,
)

from loadmark.functions.text import is_full_match

_MARKER = " "
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_JSON_OBJECT_TYPE = "map<string,string>"


def to_json_string(value: Column) -> Column:
    """Serialize a struct, array or map to JSON, preserving null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def parse_json_object(payload: Column) -> Column:
    """Parse a payload into a map, or null unless it is exactly one strictly valid JSON object.

    Use the other functions in this module to read the result.
    """
    regex_marked = regexp_replace(payload, _STRING_TOKEN_PATTERN, f'"{_MARKER}$1')
    # A space after a closing quote is harmless, so the regex is only needed for escaped quotes.
    all_quotes_marked = replace(payload, lit('"'), lit(f'"{_MARKER}'))
    marked = when(payload.contains('\\"'), regex_marked).otherwise(all_quotes_marked)
    document = concat(lit('{"values":['), marked, lit(',{"end":0}]}'))
    parsed = from_json(
        document,
        f"values array<{_JSON_OBJECT_TYPE}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(result: Column) -> Column:
        values = result["values"]
        is_sentinel_next = map_contains_key(get(values, 1), "end")
        return when(result["unreadable"].isNull() & is_sentinel_next, get(values, 0))

    # Bind the result to a lambda variable so Spark parses once instead of once per reference.
    return get(transform(array(parsed), extract_single_object), 0)


def get_json_field(fields: Column, name: str) -> Column:
    """Return a field of a parsed object, using the first occurrence of a duplicate key."""
    return fields[_MARKER + name]


def explode_json_fields(fields: Column) -> Column:
    """Explode an object into ``key`` and ``value`` columns; decode the key with ``as_string``."""
    entries = map_entries(fields)
    keys = map_keys(fields)
    deduped = F.filter(
        entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return inline(when(has_duplicates, deduped).otherwise(entries))


def json_type(value: Column) -> Column:
    """Return the name of a field's JSON type."""
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == _MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return the unescaped value of a string field, or null for other types."""
    return when(value.startswith(_MARKER), _strip_marker(value))


def as_integer(value: Column, *, quoted_too: bool = False) -> Column:
    """Parse a 64-bit integer field. If ``quoted_too`` is set, also accept a string of digits."""
    digits = when(is_full_match(value, "-?[0-9]++"), value)
    if quoted_too:
        digits = digits.when(
            is_full_match(value, f"{_MARKER}[0-9]++"), _strip_marker(value)
        )
    return digits.try_cast("bigint")


def as_boolean(value: Column) -> Column:
    """Return the value of a boolean field, or null for other types."""
    return when(value.isin("true", "false"), value == "true")


def as_object(value: Column) -> Column:
    """Return the fields of a nested object as a map, or null for other types."""
    return when(value.startswith("{"), from_json(value, _JSON_OBJECT_TYPE))


def array_length(value: Column) -> Column:
    """Return the length of an array field, or null for other types."""
    return when(value.startswith("["), json_array_length(value))


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(_MARKER) + 1))
