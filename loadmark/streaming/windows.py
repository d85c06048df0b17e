"""Event-time windows and sessions, stored in tables that each batch updates incrementally.

A message's lateness is determined from its own event and arrival timestamps. No watermark is used,
since it would drop the data in a late file. As a result, the output does not depend on batch
boundaries or order, and the final windows of a stream need no later message to close them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    unix_micros,
    when,
    window,
)

from loadmark.functions.amounts import sum_or_zero
from loadmark.functions.dates import as_utc, micros_between
from loadmark.operators.merge import add_to_totals, replace_where
from loadmark.sources.table import BatchId, Table

EVENT_TIME = "event_time"
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class Timing:
    """A feed's message ID, event time and arrival time columns, and its allowed lateness."""

    message_id: str
    happened: str
    arrived: str
    lateness: timedelta = timedelta(hours=24)

    @property
    def delay(self) -> Column:
        """The delay between event time and arrival time, in microseconds."""
        return micros_between(self.happened, self.arrived)

    def is_later_than(self, max_delay: timedelta) -> Column:
        """Return whether the delay exceeds ``max_delay``, or null if a timestamp is missing."""
        return self.delay > max_delay // _MICROSECOND

    @property
    def is_timely(self) -> Column:
        """Whether the delay is non-negative and within the allowed lateness; never null."""
        return coalesce(
            (self.delay >= 0) & ~self.is_later_than(self.lateness), lit(False)
        )

    def with_event_time(self, messages_df: DataFrame) -> DataFrame:
        """Add ``EVENT_TIME``: the event time for on-time messages, otherwise the arrival time."""
        event_time = when(self.is_timely, col(self.happened)).otherwise(
            col(self.arrived)
        )
        return messages_df.withColumn(EVENT_TIME, event_time)


def add_to_windows(
    table: Table,
    messages_df: DataFrame,
    totals: Mapping[str, Column],
    batch_id: BatchId,
    duration: str,
    slide: str | None = None,
) -> None:
    """Add new messages to the ``totals`` per ``EVENT_TIME`` window and remaining key columns."""
    group_cols = [name for name in table.spec.key if name != "window_start"]
    agg_exprs = (total.alias(name) for name, total in totals.items())
    windowed_df = messages_df.groupBy(
        window(EVENT_TIME, duration, slide), *group_cols
    ).agg(*agg_exprs)
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    add_to_totals(
        table, windowed_df.withColumns(bounds), list(totals), batch_id=batch_id
    )


def extend_sessions(
    table: Table,
    batch_df: DataFrame,
    key: str,
    amount_col: str,
    gap: timedelta,
    batch_id: BatchId,
) -> None:
    """Sessionize new messages, extending or merging the stored sessions as needed.

    Messages in the same time slot of length ``gap`` always share a session, so they are
    pre-aggregated. This leaves one row per key and slot, even for a hot key.
    """
    event_micros = unix_micros(EVENT_TIME)
    gap_micros = gap // _MICROSECOND
    slots_df = batch_df.groupBy(
        key, (event_micros - pmod(event_micros, lit(gap_micros))).alias("slot")
    ).agg(
        F.min(EVENT_TIME).alias("session_start"),
        F.max(EVENT_TIME).alias("session_end"),
        count("*").alias("messages"),
        sum_or_zero(amount_col).alias("total_amount"),
    )
    min_ts, max_ts = map(
        as_utc, batch_df.agg(F.min(EVENT_TIME), F.max(EVENT_TIME)).first()
    )
    if min_ts is None:
        return
    is_in_range = (col("session_end") >= min_ts - gap) & (
        col("session_start") <= max_ts + gap
    )
    sessions_df = table.read().filter(is_in_range).unionByName(slots_df.drop("slot"))
    replace_where(
        table,
        is_in_range,
        _merge_sessions(sessions_df, key, gap_micros),
        batch_id=batch_id,
    )


def _merge_sessions(sessions_df: DataFrame, key: str, gap_micros: int) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sessions_df.withColumn(
            "is_after_pause", micros_between(prev_max_end, "session_start") > gap_micros
        )
        .withColumn("session_no", count_if("is_after_pause").over(running_window))
        .groupBy(key, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
            sum_or_zero("total_amount").alias("total_amount"),
        )
    )
