"""Time interval operators that avoid range joins.

A range join compares every row with every interval. These operators instead sort the interval
boundaries and compute running aggregates over them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    unix_micros,
)
from pyspark.sql.types import LongType

from loadmark.functions.amounts import sum_or_zero
from loadmark.functions.dates import seconds_between
from loadmark.functions.integers import shift_right
from loadmark.operators.combine import union_all
from loadmark.operators.ordered import (
    SplitPoints,
    KeyOrder,
    running_max,
    max_before,
    running_min,
    total,
)
from loadmark.session import materialize

# Maximum number of window boundaries to send to tasks as a literal.
MAX_CONSTANT_BORDERS = 20_000


def find_gaps(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Return the gaps between intervals per key. Intervals may overlap, nest or be adjacent."""
    max_ends = spans.groupBy(key, start).agg(F.max(end).alias(end))
    gaps = KeyOrder(max_ends, [key], [start]).extend(
        max_ends, gap_start=max_before(col(end))
    )
    return gaps.filter(col("gap_start") < col(start)).select(
        key,
        "gap_start",
        col(start).alias("gap_end"),
        seconds_between("gap_start", start).alias("gap_seconds"),
    )


def rows_per_window(
    rows: DataFrame,
    time_cols: tuple[str, str],
    windows: DataFrame,
    name: str,
    start: str,
    end: str,
) -> DataFrame:
    """Count the ``rows`` that have either of their two timestamps inside each window.

    ``first`` and ``last`` are the minimum and maximum over both timestamps of those rows. Windows
    are inclusive at both ends and may overlap; empty windows are omitted. The input is scanned
    once and aggregated to counts per pair of buckets, where a bucket is the interval between two
    adjacent window boundaries.

    Args:
        name: The column that identifies a window.
    """
    ranges = materialize(
        windows.filter(col(start) <= col(end)).select(
            name, unix_micros(start).alias("low"), (unix_micros(end) + 1).alias("high")
        )
    )
    buckets = _Bucketizer(
        ranges.select(explode(array("low", "high")).alias("border")).distinct()
    )
    first = least(*time_cols)
    last = greatest(*time_cols)
    timestamps = rows.filter(first.isNotNull()).select(
        first.alias("first"),
        last.alias("last"),
        unix_micros(first).alias("low"),
        unix_micros(last).alias("high"),
    )
    bucket_pairs = materialize(
        buckets.locate(timestamps, "low", "high")
        .groupBy("low", "high")
        .agg(
            count("*").alias("rows"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )

    def term(low: str, high: str, sign: int) -> Column:
        signed_count = (col("rows") * sign).alias("rows")
        return struct(col(low).alias("low"), col(high).alias("high"), signed_count)

    # Inclusion-exclusion: rows with either timestamp inside = first inside + last inside - both.
    terms = array(
        term("low", "low", 1), term("high", "high", 1), term("low", "high", -1)
    )
    signed_counts = bucket_pairs.select(inline(terms), "first", "last")
    return _totals_per_range(
        signed_counts, buckets.locate(ranges, "low", "high"), name, buckets.count
    )


class _Bucketizer:
    """Assigns each value a bucket index: the number of boundaries less than or equal to it."""

    def __init__(self, boundaries: DataFrame):
        self._borders = boundaries
        splits = sorted(
            row.border for row in boundaries.limit(MAX_CONSTANT_BORDERS + 1).collect()
        )
        can_inline = len(splits) <= MAX_CONSTANT_BORDERS
        self._cuts = (
            SplitPoints([str(s) for s in splits], LongType()) if can_inline else None
        )
        self.count = 1 + (len(splits) if can_inline else boundaries.count())

    def locate(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the values in ``columns`` with their bucket indices."""
        for name in columns:
            if self._cuts:
                rows = self._cuts.number(rows, col(name), name)
            else:
                rows = self._locate_by_sorting(rows, name)
        return rows

    def _locate_by_sorting(self, rows: DataFrame, name: str) -> DataFrame:
        boundaries = self._borders.select(
            col("border").alias(name), lit(1).alias("_border")
        )
        indexed_df = rows.withColumn("_tie", monotonically_increasing_id())
        events = materialize(union_all([indexed_df, boundaries]))
        bucketed_df = KeyOrder(events, [], [name, "_tie"]).extend(
            events, _cell=total(col("_border"))
        )
        is_data_row = col("_border").isNull()
        return (
            bucketed_df.filter(is_data_row)
            .withColumn(name, col("_cell"))
            .select(*rows.columns)
        )


def _totals_per_range(
    df: DataFrame, ranges: DataFrame, range_id: str, num_buckets: int
) -> DataFrame:
    """For each range, aggregate the rows with ``low >= range.low`` and ``high < range.high``.

    The smaller of two integers has a 0 at the most significant bit where they differ. Grouping rows
    and ranges by bit position and higher-bit prefix therefore resolves the ``high`` condition.
    Within each group, a running total in descending order of ``low`` resolves the other.
    """

    def explode_bits(input_df: DataFrame, bit_value: int) -> DataFrame:
        bit_positions = explode(sequence(lit(0), lit(num_buckets.bit_length() - 1)))
        prefix = shift_right(col("high").cast("bigint"), col("bit"))
        return (
            input_df.withColumn("bit", bit_positions)
            .filter(prefix % 2 == bit_value)
            .withColumns({"above": shiftright(prefix, 1), "descending": -col("low")})
        )

    events = union_all([explode_bits(df, 0), explode_bits(ranges, 1)])
    running_totals = KeyOrder(
        events, ["bit", "above"], ["descending", range_id]
    ).extend(
        events,
        rows_inside=total(col("rows")),
        first_inside=running_min(col("first")),
        last_inside=running_max(col("last")),
    )
    return (
        running_totals.filter(col(range_id).isNotNull())
        .groupBy(range_id)
        .agg(
            sum_or_zero("rows_inside").alias("rows"),
            F.min("first_inside").alias("first"),
            F.max("last_inside").alias("last"),
        )
        .filter(col("rows") > 0)
    )
