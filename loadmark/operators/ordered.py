"""Skew-tolerant window functions, such as running totals, lag and lead.

A window function sorts all rows of a key in one task. ``KeyOrder`` splits hot keys into
consecutive chunks, evaluates the window within each chunk, and then corrects the result with a
carry value from the key's other chunks. Without hot keys it uses a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    rand,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from loadmark.functions.amounts import sum_or_zero
from loadmark.operators.combine import join_on
from loadmark.operators.skew import (
    HOT_KEY_THRESHOLD,
    key_hash,
    max_chunks,
    rows_per_chunk,
)

_CHUNK_COLUMN = "_piece"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed so that it can be evaluated in chunks.

    Attributes:
        within: Computes the partial result from the rows of one chunk.
        summary: Given the sort key, aggregates a chunk into the state that other chunks need.
        carried: Computes a chunk's carry value from the summaries of its key's chunks.
        combine: Computes the final result from ``within`` and ``carried``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def total(
    value: Column, add: Callable[[Column, Column], Column] | None = None
) -> ChunkedWindowFunction:
    """Return the running sum through the current row, ignoring nulls."""
    return ChunkedWindowFunction(
        lambda rows: sum_or_zero(value, _through_current_row(rows)),
        lambda sort_key: sum_or_zero(value),
        lambda summary, chunks: sum_or_zero(summary, _preceding_rows(chunks)),
        add or (lambda partial, carry: partial + coalesce(carry, lit(0))),
    )


def position() -> ChunkedWindowFunction:
    """Return the 1-based row number within the key."""
    return total(lit(1))


def overall_total(value: Column) -> ChunkedWindowFunction:
    """Return the sum over all rows of the key."""
    return ChunkedWindowFunction(
        lambda rows: F.sum(value).over(_all_rows(rows)),
        lambda sort_key: F.sum(value),
        lambda summary, chunks: F.sum(summary).over(_all_rows(chunks)),
        lambda partial, carry: coalesce(carry, partial),
    )


def running_max(value: Column) -> ChunkedWindowFunction:
    """Return the maximum up to and including the current row."""
    return _running_extremum(value, F.max, greatest, _through_current_row)


def running_min(value: Column) -> ChunkedWindowFunction:
    """Return the minimum up to and including the current row."""
    return _running_extremum(value, F.min, least, _through_current_row)


def max_before(value: Column, *, skip_ties: bool = False) -> ChunkedWindowFunction:
    """Return the maximum over the preceding rows.

    With ``skip_ties``, the sort key must be a single integer column, and rows that tie with the
    current row are excluded.
    """
    if skip_ties:
        return _running_extremum(
            value,
            F.max,
            greatest,
            lambda rows: rows.rangeBetween(Window.unboundedPreceding, -1),
        )
    return _running_extremum(value, F.max, greatest, _preceding_rows)


def min_before(value: Column) -> ChunkedWindowFunction:
    """Return the minimum over the preceding rows."""
    return _running_extremum(value, F.min, least, _preceding_rows)


def forward_fill(value: Column) -> ChunkedWindowFunction:
    """Return the last non-null value up to and including the current row."""
    return ChunkedWindowFunction(
        lambda rows: last(value, ignorenulls=True).over(_through_current_row(rows)),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        lambda summary, chunks: last(summary, ignorenulls=True).over(
            _preceding_rows(chunks)
        ),
    )


def previous_value(value: Column) -> ChunkedWindowFunction:
    """Return the previous row's value. It must be non-null; wrap nullable values in a struct."""
    return ChunkedWindowFunction(
        lambda rows: lag(value).over(rows),
        lambda sort_key: max_by(value, sort_key),
        lambda summary, chunks: lag(summary).over(chunks),
    )


def next_value(value: Column) -> ChunkedWindowFunction:
    """Return the next row's value. It must be non-null; wrap nullable values in a struct."""
    return ChunkedWindowFunction(
        lambda rows: lead(value).over(rows),
        lambda sort_key: min_by(value, sort_key),
        lambda summary, chunks: lead(summary).over(chunks),
    )


def final_value(value: Column) -> ChunkedWindowFunction:
    """Return the key's last value. It must be non-null; wrap nullable values in a struct."""
    return ChunkedWindowFunction(
        lambda rows: last(value).over(_all_rows(rows)),
        lambda sort_key: max_by(value, sort_key),
        lambda summary, chunks: last(summary).over(_all_rows(chunks)),
        lambda partial, carry: coalesce(carry, partial),
    )


@dataclass(frozen=True)
class SplitPoints:
    """Ascending, JSON-encoded chunk boundaries of a single data type."""

    values: Sequence[str]
    data_type: DataType

    def number(self, rows: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Set ``output_col`` to the number of split points <= ``value``, or 0 if it is null.

        This is a binary search. Each step is a projection, so Spark compiles it with its stage.
        """
        search_df = rows.withColumns({"_sought": value, output_col: lit(0)})
        for bit in reversed(range(len(self.values).bit_length())):
            pivots_json = ",".join(self.values[2**bit - 1 :: 2 ** (bit + 1)])
            pivots = from_json(
                lit(f"[{pivots_json}]"),
                ArrayType(self.data_type),
                _LOSSLESS_JSON_OPTIONS,
            )
            upper_half = when(
                get(pivots, col(output_col)) <= col("_sought"), 1
            ).otherwise(0)
            search_df = search_df.withColumn(
                output_col, col(output_col) * 2 + upper_half
            )
        return search_df.drop("_sought")


class KeyOrder:
    """An ascending per-key window ordering, with split points for hot keys.

    The split points are sampled from ``rows`` and affect only load balancing, so a ``KeyOrder``
    can be reused for any DataFrame derived from ``rows``. Rows that tie on ``order_by`` stay in
    the same chunk.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._place = struct(key_hash(keys).alias("key_hash"), *order_by)
        self._busy, self._cuts = self._sample_cuts(rows)

    def extend(self, rows: DataFrame, **columns: ChunkedWindowFunction) -> DataFrame:
        """Add a column to ``rows`` for each named window function."""
        if not self._busy:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return rows.withColumns(
                {name: func.within(window) for name, func in columns.items()}
            )

        is_hot_key = key_hash(self._keys).isin(self._busy)
        rows = self._cuts.number(rows, when(is_hot_key, self._place), _CHUNK_COLUMN)
        window = Window.partitionBy(*self._keys, _CHUNK_COLUMN).orderBy(*self._order)
        partial_df = rows.withColumns(
            {f"_within_{name}": func.within(window) for name, func in columns.items()}
        )
        # Safe to broadcast: one row per chunk of a hot key, so about max_chunks rows in total.
        carry_df = broadcast(self._carries(rows.filter(is_hot_key), columns))
        joined_df = join_on(
            partial_df, carry_df, [*self._keys, _CHUNK_COLUMN], "left", null_is_key=True
        )
        result_cols = {
            name: func.combine(col(f"_within_{name}"), col(f"_carried_{name}"))
            for name, func in columns.items()
        }
        temp_cols = [
            f"_{prefix}_{name}" for prefix in ("within", "carried") for name in columns
        ]
        return joined_df.withColumns(result_cols).drop(_CHUNK_COLUMN, *temp_cols)

    def _carries(
        self, rows: DataFrame, columns: dict[str, ChunkedWindowFunction]
    ) -> DataFrame:
        sort_key = struct(*self._order)
        summaries_df = rows.groupBy(*self._keys, _CHUNK_COLUMN).agg(
            *(func.summary(sort_key).alias(name) for name, func in columns.items())
        )
        chunk_window = Window.partitionBy(*self._keys).orderBy(_CHUNK_COLUMN)
        carry_cols = [
            func.carried(col(name), chunk_window).alias(f"_carried_{name}")
            for name, func in columns.items()
        ]
        return summaries_df.select(*self._keys, _CHUNK_COLUMN, *carry_cols)

    def _sample_cuts(self, rows: DataFrame) -> tuple[list[int], SplitPoints]:
        # Hash-based sampling is a filter, so Spark can push it below an upstream aggregate.
        sample_hash = xxhash64(lit(1), *self._keys, *self._order)
        spark = rows.sparkSession
        sampled_df = rows.filter(pmod(sample_hash, lit(rows_per_chunk(spark))) == 0)
        candidates_df = sampled_df.select(self._place.alias("place")).distinct()
        # Both uses share one shuffle. Downsample in parallel so no task receives the whole sample.
        downsample_factor = (
            floor(candidates_df.agg(count("*")).scalar() / max_chunks(spark)) + 1
        )
        downsampled_df = candidates_df.filter(
            floor(rand(seed=1) * downsample_factor) == 0
        )
        points_json = transform(
            "cuts", lambda point: to_json(point, _LOSSLESS_JSON_OPTIONS)
        )
        hot_keys_df = (
            downsampled_df.groupBy("place.key_hash")
            .agg(array_sort(collect_set("place")).alias("cuts"))
            .filter(size("cuts") >= HOT_KEY_THRESHOLD)
            .select("key_hash", points_json)
        )
        points_by_hash = dict(sorted(hot_keys_df.collect()))
        split_points = [
            point for key_points in points_by_hash.values() for point in key_points
        ]
        return list(points_by_hash), SplitPoints(
            split_points, downsampled_df.schema["place"].dataType
        )


def _running_extremum(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    frame: Callable[[WindowSpec], WindowSpec],
) -> ChunkedWindowFunction:
    return ChunkedWindowFunction(
        lambda rows: aggregate(value).over(frame(rows)),
        lambda sort_key: aggregate(value),
        lambda summary, chunks: aggregate(summary).over(_preceding_rows(chunks)),
        combine,
    )


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _all_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
