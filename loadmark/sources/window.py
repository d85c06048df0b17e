"""The time window that an incremental load extracts changes from."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructField, TimestampNTZType

from loadmark.functions.convert import coerce_to_timestamp


@dataclass(frozen=True)
class LoadWindow:
    """The range from ``start`` to ``end``, inclusive. It is empty if ``start`` is after ``end``."""

    start: datetime
    end: datetime

    def holds_any(self, df: DataFrame, timestamp_cols: Sequence[str]) -> Column:
        """Return whether any change timestamp of a row is in the window. Naive values are UTC."""
        conditions = (self._holds(df.schema[name]) for name in timestamp_cols)
        return reduce(operator.or_, conditions, lit(False))

    def clamp(
        self, min_ts: datetime | None, max_ts: datetime | None
    ) -> tuple[datetime, datetime]:
        """Return a batch's data dates: its min and max change timestamps, clamped to the window.

        A row is selected if either of its timestamps is in the window, so the other may be
        outside it. Clamping prevents a future timestamp from advancing the watermark past changes
        that were never extracted. For an empty batch, both dates are the window start.
        """
        if min_ts is None or max_ts is None:
            return self.start, self.start
        return max(min_ts, self.start), min(max_ts, self.end)

    def _holds(self, field: StructField) -> Column:
        column = col(field.name)
        bounds = (self.start, self.end)
        if isinstance(field.dataType, DateType | TimestampNTZType):
            # Cast the bounds rather than the column to allow predicate pushdown.
            utc_bounds = (
                f"{bound.astimezone(UTC):%Y-%m-%d %H:%M:%S.%f}" for bound in bounds
            )
            return column.between(
                *(lit(bound).cast("timestamp_ntz") for bound in utc_bounds)
            )
        return coerce_to_timestamp(column, field.dataType).value.between(*bounds)
