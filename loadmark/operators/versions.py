"""Point-in-time lookup: find the version of each row's key that was valid at its timestamp.

A range join would pair every row with every version of its key. Instead, short histories are
joined as one array per key. Only for keys with long histories are rows and versions merged into
a timeline and resolved in a single ordered scan. No input row is dropped or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from loadmark.functions.integers import shift_right
from loadmark.operators.combine import union_all
from loadmark.operators.ordered import (
    KeyOrder,
    next_value,
    running_max,
    max_before,
    forward_fill,
    total,
)
from loadmark.operators.skew import lookup_join
from loadmark.session import materialize

# Sentinel end time for open-ended versions, in microseconds.
OPEN_END = 1 << 62
# Maximum number of versions per key to collect into an array.
SHORT_HISTORY_THRESHOLD = 64


class VersionLookup:
    """Reusable point-in-time lookup over versions with ``valid_from`` and ``valid_to``.

    Validity intervals may overlap, have gaps or be inverted.

    Args:
        value_columns: Columns to return in addition to ``version_key``.
    """

    def __init__(
        self,
        versions_df: DataFrame,
        key: str,
        version_key: str,
        value_columns: Sequence[str] = (),
    ):
        self._key, self._version_key = key, version_key
        # _start comes first so that these structs compare by start time.
        self._version = struct("_start", version_key, "_end", *value_columns)
        intervals_df = versions_df.select(
            key, version_key, *value_columns, *validity_range_micros()
        ).filter(col(key).isNotNull() & (col("_start") < col("_end")))
        counts_df = (
            intervals_df.groupBy(key)
            .count()
            .filter(col("count") > SHORT_HISTORY_THRESHOLD)
        )
        long_history_keys_df = materialize(
            counts_df.select(key, lit(True).alias("_is_long"))
        )
        self._long_timelines = None
        if not long_history_keys_df.isEmpty():
            long_history_df = materialize(
                lookup_join(intervals_df, long_history_keys_df, [key], "left_semi")
            )
            self._long_timelines = materialize(self._timeline(long_history_df))
            intervals_df = lookup_join(
                intervals_df, long_history_keys_df, [key], "left_anti"
            )
        histories_df = intervals_df.groupBy(key).agg(
            collect_list(self._version).alias("_history")
        )
        self._histories = materialize(union_all([histories_df, long_history_keys_df]))

    def attach(
        self,
        df: DataFrame,
        timestamp_column: str,
        row_id: str,
        *,
        sampled_from: DataFrame | None = None
    ) -> DataFrame:
        """Add the ``version`` struct valid at each row's timestamp, or null if none matches.

        If several match, the latest to start is used. ``fitting_versions`` holds the match count.

        Args:
            row_id: Tiebreaker column used to distribute rows with the same key and timestamp.
            sampled_from: DataFrame to sample for hot keys if ``df`` is expensive to recompute.
        """
        probe_df = df.withColumn("_at", unix_micros(timestamp_column))
        probe_df = lookup_join(
            probe_df, self._histories, [self._key], sampled_from=sampled_from
        )
        output_columns = *df.columns, "version", "fitting_versions"
        resolved_df = self._search_histories(
            probe_df.filter(col("_is_long").isNull())
        ).select(*output_columns)
        if self._long_timelines is None:
            return resolved_df
        unresolved_df = materialize(probe_df.filter("_is_long").drop("_history"))
        return resolved_df.union(
            self._pass_timeline(unresolved_df, row_id).select(*output_columns)
        )

    def _search_histories(self, probe_df: DataFrame) -> DataFrame:
        ts = col("_at")
        matches = F.filter("_history", lambda v: (v["_start"] <= ts) & (ts < v["_end"]))
        match_count = coalesce(array_size("_fitting"), lit(0)).cast("bigint")
        result_columns = {
            "version": array_max("_fitting"),
            "fitting_versions": match_count,
        }
        return probe_df.withColumn("_fitting", matches).withColumns(result_columns)

    def _timeline(self, intervals_df: DataFrame) -> DataFrame:
        """Build an event for each version start, version end and fallback to an older version."""

        def boundary_columns(timestamp_column: str, delta: int) -> list[Column]:
            tiebreaker = xxhash64(self._version_key).alias("_tie")
            return [
                col(self._key),
                col(timestamp_column).alias("_at"),
                tiebreaker,
                lit(delta).alias("_step"),
            ]

        starts_df = intervals_df.select(
            *boundary_columns("_start", 1), self._version.alias("_started")
        )
        ends_df = intervals_df.filter(col("_end") < OPEN_END).select(
            *boundary_columns("_end", -1)
        )
        return union_all([starts_df, ends_df, self._takeovers(intervals_df)])

    def _pass_timeline(self, probe_df: DataFrame, row_id: str) -> DataFrame:
        boundaries_df = self._long_timelines.withColumn("_is_row", lit(False))
        probe_df = probe_df.withColumns(
            {"_is_row": lit(True), "_tie": xxhash64(row_id)}
        )
        events_df = union_all([probe_df, boundaries_df])
        scanned_df = KeyOrder(
            events_df, [self._key], ["_at", "_is_row", "_tie"]
        ).extend(
            events_df,
            fitting_versions=total(col("_step")),
            _newest=running_max(col("_started")),
            _older=forward_fill(col("_took_over")),
        )

        def null_if_expired(name: str) -> Column:
            return when(col(name)["_end"] > col("_at"), col(name))

        version = coalesce(null_if_expired("_newest"), null_if_expired("_older"))
        return scanned_df.filter("_is_row").withColumn("version", version)

    def _takeovers(self, intervals_df: DataFrame) -> DataFrame:
        """Find the version in effect whenever a version ends within an older one's interval.

        Only versions that end after their successor are candidates; a well-formed history has none.
        Candidates are split into aligned blocks of 2^level microseconds, at most two per level,
        so each timestamp can be matched to the versions covering it with an equi-join on blocks.
        """
        key = self._key
        end = col("_end")
        level = col("_level")
        intervals_df = KeyOrder(
            intervals_df, [key], ["_start", self._version_key]
        ).extend(intervals_df, _next_end=next_value(end), _earlier_end=max_before(end))
        levels = explode(sequence(lit(0), lit(OPEN_END.bit_length() - 1)))
        first_block = shift_right(col("_start") - 1, level) + 1
        last_block = shift_right(end, level) - 1
        blocks_df = (
            intervals_df.filter(end > col("_next_end"))
            .withColumn("_level", levels)
            .filter(first_block <= last_block)
            .withColumn("_block", explode(array(first_block, last_block)))
            .groupBy(key, "_level", "_block")
            .agg(F.max(self._version).alias("_took_over"))
        )
        end_times_df = (
            intervals_df.filter(end < col("_earlier_end"))
            .select(key, end.alias("_at"))
            .distinct()
            .withColumn("_level", levels)
            .withColumn("_block", shift_right(col("_at"), level))
        )
        return (
            lookup_join(
                end_times_df, materialize(blocks_df), [key, "_level", "_block"], "inner"
            )
            .groupBy(key, "_at")
            .agg(F.max("_took_over").alias("_took_over"))
        )


def validity_range_micros() -> tuple[Column, Column]:
    """Return the validity interval in microseconds as ``_start`` and a non-null ``_end``."""
    end = coalesce(unix_micros("valid_to"), lit(OPEN_END))
    return unix_micros("valid_from").alias("_start"), end.alias("_end")
