"""String cleaning functions. All functions propagate nulls."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    translate,
    when,
)

# Unicode whitespace and the four information separators, U+001C to U+001F.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that upstream tools write for a missing free-text value.
NULL_STRINGS = ("", "nan")


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(WHITESPACE)), lit(""))


def replace_backslashes(text: Column, replacement: str = "") -> Column:
    """Replace every backslash with ``replacement``."""
    return replace(text, lit("\\"), lit(replacement))


def escape_backslashes(text: Column) -> Column:
    """Escape backslashes by doubling them."""
    return replace_backslashes(text, "\\\\")


def sanitize(text: Column, placeholder: str = " ") -> Column:
    """Replace each run of CR, LF and tab with ``placeholder``; map ``NULL_STRINGS`` to null."""
    escaped_placeholder = placeholder.replace("\\", "\\\\").replace("$", "\\$")
    sanitized = regexp_replace(text, r"[\r\n\t]+", escaped_placeholder)
    for null_string in NULL_STRINGS:
        sanitized = nullif(sanitized, lit(null_string))
    return sanitized


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # translate() is slow, so skip it in the common case of already lowercase text.
    return when(lower(text) == text, text).otherwise(translated)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")
