"""Integer arithmetic that SQL has and the Column class lacks."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Integer division, exact for all 64 bits and cut towards zero."""
    return call_function("div", dividend, lit(divisor))


def shift_right(number: Column, bits: Column) -> Column:
    """``number`` divided by two to the power of ``bits``, towards minus infinity."""
    return call_function("shiftright", number, bits)
