"""Date and time arithmetic in UTC, independent of the session time zone."""

import re
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_format,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    explode,
    floor,
    format_string,
    lit,
    lpad,
    make_date,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from loadmark.errors import SettingsError
from loadmark.functions.integers import integer_divide

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Date-only strftime directives, mapped to their Spark datetime patterns.
_DATE_DIRECTIVES = {
    "%Y": "yyyy",
    "%y": "yy",
    "%m": "MM",
    "%b": "MMM",
    "%B": "MMMM",
    "%d": "dd",
    "%j": "DDD",
    "%a": "EEE",
    "%A": "EEEE",
}
# Time-of-day directives, mapped to (microseconds per unit, modulus, padded width).
_TIME_DIRECTIVES = {
    "%H": (3600 * MICROS_PER_SECOND, 24, 2),
    "%M": (60 * MICROS_PER_SECOND, 60, 2),
    "%S": (MICROS_PER_SECOND, 60, 2),
    "%f": (1, MICROS_PER_SECOND, 6),
}
_CONSTANT_DIRECTIVES = {"%z": "+0000", "%Z": "UTC", "%%": "%"}


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Build a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return utc(day.year, day.month, day.day)


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def as_utc(collected: datetime | None) -> datetime | None:
    """Convert a naive local timestamp collected from Spark to a timezone-aware UTC datetime."""
    return None if collected is None else collected.astimezone(UTC)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def today(now: datetime | None = None) -> Column:
    """Return the UTC date of ``now`` (default: the current time), constant within a query."""
    return utc_date(lit(now) if now else current_timestamp())


def yesterday(now: datetime | None = None) -> Column:
    """Return the UTC date one day before ``today``."""
    return date_sub(today(now), 1)


def midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(ts) / 3600) * 3600)


def truncate_to_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def add_days(ts: Column | str, days: Column | int) -> Column:
    """Add ``days`` to a timestamp, treating each day as exactly 24 hours."""
    return timestamp_micros(unix_micros(ts) + lit(days).cast("bigint") * MICROS_PER_DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer yyyyMMdd date key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def date_key_to_month(key: Column) -> Column:
    """Return the first day of the month for a yyyyMMdd date key."""
    year = integer_divide(key, 10_000)
    month = integer_divide(key, 100) % 100
    return make_date(year.cast("int"), month.cast("int"), lit(1))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))


def clock_duration(micros: Column) -> Column:
    """Format a duration as HH:MM:SS, truncated to whole seconds. Hours may exceed 24."""
    seconds = integer_divide(micros, MICROS_PER_SECOND)
    parts = (
        integer_divide(seconds, 3600),
        integer_divide(seconds, 60) % 60,
        seconds % 60,
    )
    return when(micros.isNotNull(), format_string("%02d:%02d:%02d", *parts))


def strftime(ts: Column, pattern: str) -> Column:
    """Format a timestamp in UTC using a pattern such as ``%Y-%m-%d %H:%M:%S``."""
    tokens = re.findall(r"%.?|[^%]+", pattern, flags=re.DOTALL)
    formatted = concat(*(_format_token(ts, token) for token in tokens))
    return when(ts.isNotNull(), formatted)


def _format_token(ts: Column, token: str) -> Column:
    if token in _DATE_DIRECTIVES:
        return date_format(utc_date(ts), _DATE_DIRECTIVES[token])
    if token in _TIME_DIRECTIVES:
        unit, modulus, width = _TIME_DIRECTIVES[token]
        time_of_day = pmod(unix_micros(ts), lit(MICROS_PER_DAY))
        return lpad(
            (integer_divide(time_of_day, unit) % modulus).cast("string"), width, "0"
        )
    if token.startswith("%") and token not in _CONSTANT_DIRECTIVES:
        raise SettingsError(f"unsupported directive {token!r} in a date pattern")
    return lit(_CONSTANT_DIRECTIVES.get(token, token))
