"""Strict conversion of strings to integers, floats and dates.

Spark's casts are too lenient for ingestion: they accept ``2.5f`` and ``nan`` as floats and
``2025`` as a date, yet reject ``7.0`` as an integer. This module allows only lossless conversions.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.types import DataType, TimestampType

from loadmark.errors import SettingsError
from loadmark.functions.dates import midnight
from loadmark.functions.text import WHITESPACE, is_full_match

NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
FRACTION_PATTERN = r"(?:\.[0-9]{1,9})?"
TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:?[0-9]{2})"

# Regex for each supported date format field.
_DATE_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}
_PLAIN_INTEGER_PATTERN = r"-?[0-9]{1,18}"
_ZERO_PATTERN = rf"(?![^eE]*[1-9]){NUMBER_PATTERN}"


@dataclass(frozen=True)
class Conversion:
    """Result of parsing a string column. ``value`` is null for missing or invalid input."""

    value: Column
    has_content: Column

    @property
    def failed(self) -> Column:
        """True where the input is non-empty but cannot be converted."""
        return self.value.isNull() & self.has_content


def to_integer(text: Column, integer_type: str = "bigint") -> Conversion:
    """Parse any decimal representation of an integer, such as ``007``, ``7.0`` or ``7e0``.

    The value never passes through a float, so it is exact beyond 2^53.
    """
    # A number is an integer if rounding preserves its digits, ignoring leading and trailing zeros.
    digits = btrim(regexp_replace(text, r"[eE].*|[^0-9]", ""), lit("0"))
    rounded = text.try_cast("decimal(19,0)").cast("string")
    is_integer = btrim(rounded, lit("-0")) == digits
    # Check the magnitude first so that extreme exponents never reach the decimal cast.
    is_in_range = F.abs(text.try_cast("double")).between(1.0, 1e19)
    normalized = (
        when(is_full_match(text, _PLAIN_INTEGER_PATTERN), text)
        .when(is_full_match(text, _ZERO_PATTERN), "0")
        .when(
            is_full_match(text, NUMBER_PATTERN) & is_in_range, when(is_integer, rounded)
        )
    )
    return Conversion(normalized.try_cast(integer_type), has_content=text != "")


def to_float(text: Column) -> Conversion:
    """Parse a finite decimal number. Whitespace-only input is treated as missing."""
    number = text.try_cast("double")
    value = when(
        is_full_match(text, NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )
    return Conversion(value, has_content=btrim(text, lit(WHITESPACE)) != "")


def to_date(text: Column, formats: Sequence[str] = ()) -> Conversion:
    """Parse a valid yyyy-MM-dd date. A valid trailing time component is discarded.

    Args:
        formats: Fallback patterns of ``yyyy``, ``MM`` or ``M`` and ``dd`` or ``d``, tried in order.
    """
    date_part = substring(text, 1, 10).try_cast("date")
    iso_date = when(
        is_full_match(text, f"{DATE_PATTERN}(?:{TIME_PATTERN})?"), date_part
    )
    fallbacks = (_parse_date_with_format(text, pattern) for pattern in formats)
    return Conversion(coalesce(iso_date, *fallbacks), has_content=text != "")


def to_instant(text: Column, formats: Sequence[str] = ()) -> Conversion:
    """Parse an ISO 8601 date or timestamp, or a date in one of ``formats``, defaulting to UTC."""
    with_tz = (
        when(is_full_match(text, DATE_PATTERN), concat(text, lit("T00:00:00Z")))
        .when(
            is_full_match(text, DATE_PATTERN + TIME_PATTERN + FRACTION_PATTERN),
            concat(text, lit("Z")),
        )
        .when(
            is_full_match(
                text, DATE_PATTERN + TIME_PATTERN + FRACTION_PATTERN + TIMEZONE_PATTERN
            ),
            text,
        )
    )
    fallbacks = (
        midnight(_parse_date_with_format(text, pattern)) for pattern in formats
    )
    return Conversion(
        coalesce(with_tz.try_cast("timestamp"), *fallbacks), has_content=text != ""
    )


def coerce_to_timestamp(
    value: Column, data_type: DataType, formats: Sequence[str] = ()
) -> Conversion:
    """Pass timestamps through; parse dates, naive timestamps and strings with ``to_instant``."""
    if isinstance(data_type, TimestampType):
        return Conversion(value, has_content=lit(False))
    return to_instant(value.cast("string"), formats)


def _parse_date_with_format(text: Column, pattern: str) -> Column:
    """Parse a date with a regex, since Spark's date parser depends on the session configuration."""
    parts = re.split("(y+|M+|d+)", pattern)
    literals, fields = parts[::2], parts[1::2]
    letters = [name[0] for name in fields]
    if sorted(letters) != sorted("yMd") or not _DATE_FIELD_PATTERNS.keys() >= set(
        fields
    ):
        raise SettingsError(
            f"date format {pattern!r} must hold yyyy, MM or M, and dd or d"
        )
    groups = [*(f"({_DATE_FIELD_PATTERNS[name]})" for name in fields), r"\z"]
    regex = "".join(
        re.escape(literal) + group for literal, group in zip(literals, groups)
    )
    iso = "-".join(f"${letters.index(letter) + 1}" for letter in "yMd")
    return when(is_full_match(text, regex), regexp_replace(text, regex, iso)).try_cast(
        "date"
    )
