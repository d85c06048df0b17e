"""Exact addition and subtraction of monetary amounts. Overflow raises regardless of ANSI mode."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, concat, floor, lit, raise_error, when

AMOUNT_TYPE = "decimal(38,18)"
REVENUE_TYPE = "decimal(22,2)"
WIDE_REVENUE_TYPE = "decimal(38,2)"

_AMOUNT_SCALE = 18
_OVERFLOW_MESSAGE = "a sum of amounts is too large for its type"


def sum_or_zero(value: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum non-null values as an aggregate or over a window, returning 0 if there are none."""
    total, count = F.sum(value), F.count(value)
    if over is not None:
        total, count = total.over(over), count.over(over)
    return coalesce(total, when(count > 0, raise_error(_OVERFLOW_MESSAGE)).otherwise(0))


def add_amounts(left: Column, right: Column) -> Column:
    """Return ``left + right`` with full 38-digit precision, treating null as 0."""
    return _from_unscaled(_to_unscaled(left) + _to_unscaled(right))


def subtract_amounts(left: Column, right: Column) -> Column:
    """Return ``left - right`` with full 38-digit precision, treating null as 0."""
    return _from_unscaled(_to_unscaled(left) - _to_unscaled(right))


def _to_unscaled(amount: Column) -> Column:
    """Convert an amount to its unscaled integer value.

    Spark loses a decimal place when adding two 38-digit decimals unless their scale is 0.
    """
    amount = coalesce(amount.cast(AMOUNT_TYPE), lit(0))
    integer_part = when(amount < 0, ceil(amount)).otherwise(floor(amount))
    fractional_part = (amount % 1).cast(f"decimal({_AMOUNT_SCALE},{_AMOUNT_SCALE})")
    return integer_part * 10**_AMOUNT_SCALE + (
        fractional_part * 10**_AMOUNT_SCALE
    ).cast("bigint")


def _from_unscaled(unscaled: Column) -> Column:
    # Restore the scale by parsing scientific notation, since division would also lose precision.
    amount = concat(unscaled.cast("string"), lit(f"E-{_AMOUNT_SCALE}")).cast(
        AMOUNT_TYPE
    )
    return coalesce(amount, raise_error(_OVERFLOW_MESSAGE).cast(AMOUNT_TYPE))
