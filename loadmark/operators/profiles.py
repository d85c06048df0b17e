"""Data profiling: missing values, unparseable strings, date coverage and arrival delays."""

from collections.abc import Callable, Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from loadmark.errors import require_columns
from loadmark.functions.convert import Conversion
from loadmark.functions.dates import (
    MICROS_PER_SECOND,
    explode_date_range,
    micros_between,
    utc_date,
)
from loadmark.operators.checks import is_missing


def null_profile(df: DataFrame, required_cols: Collection[str] = ()) -> DataFrame:
    """Count missing values per top-level column in one pass; required columns must have none."""
    require_columns(df, required_cols, "the null profile")
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(is_missing(col(f"`{field.name}`"), field.dataType)).alias(
                "null_rows"
            ),
        )
        for field in df.schema
    ]
    is_required = col("column_name").isin(*required_cols)
    return (
        df.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .withColumns(
            {
                "null_share": try_divide("null_rows", "total_rows"),
                "is_required": is_required,
                "passed": ~is_required | (col("null_rows") == 0),
            }
        )
    )


def find_unparseable_values(
    df: DataFrame,
    conversions: Mapping[str, Callable[[Column], Conversion]],
    id_col: str,
) -> DataFrame:
    """Return each value that fails its column's conversion, with its row count and lowest row ID."""
    require_columns(df, [*conversions, id_col], "the conversion check")
    failures = [
        when(
            convert(col(name)).failed,
            struct(lit(name).alias("column_name"), col(name).alias("raw_value")),
        )
        for name, convert in conversions.items()
    ]
    return (
        df.select(id_col, explode(array(*failures)).alias("failure"))
        .filter(col("failure").isNotNull())
        .groupBy("failure.column_name", "failure.raw_value")
        .agg(count("*").alias("row_count"), F.min(id_col).alias("first_id"))
    )


def day_coverage(
    df: DataFrame, date_col: str, timestamp_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return the row count and coverage status of every expected or observed date."""
    observed_df = df.groupBy(utc_date(date_col).alias("source_date")).agg(
        count("*").alias("row_count"), F.max(timestamp_col).alias("last_stamp")
    )
    expected_df = df.sparkSession.range(1).select(
        explode_date_range(start_date, end_date).alias("source_date")
    )
    source_date = col("source_date")
    status = (
        when(source_date.isNull(), "undated")
        .when(source_date < start_date, "too_old")
        .when(source_date > end_date, "future")
        .when(col("row_count").isNull(), "missing")
        .otherwise("ok")
    )
    coverage_df = observed_df.join(expected_df, "source_date", "full")
    return coverage_df.withColumn("finding", status).fillna({"row_count": 0})


def is_up_to_date(coverage_df: DataFrame, end_date: date) -> bool:
    """Return whether the result of ``day_coverage`` shows rows for the last expected date."""
    return not coverage_df.filter(
        (col("source_date") == end_date) & (col("row_count") > 0)
    ).isEmpty()


def find_missing_date_ranges(
    df: DataFrame, source_col: str, date_col: str, end_date: date
) -> DataFrame:
    """Return each source's date ranges with no rows, from its first date through ``end_date``."""
    dates_df = (
        df.filter(col(date_col) <= end_date).select(source_col, date_col).distinct()
    )
    # Each source has at most one row per date here, so the window stays small at any volume.
    next_date = lead(date_col).over(Window.partitionBy(source_col).orderBy(date_col))
    gaps_df = dates_df.select(
        source_col,
        date_add(date_col, 1).alias("gap_start"),
        coalesce(date_sub(next_date, 1), lit(end_date)).alias("gap_end"),
    )
    return gaps_df.filter(col("gap_start") <= col("gap_end")).withColumns(
        {
            "missing_days": datediff("gap_end", "gap_start") + 1,
            "is_ongoing": col("gap_end") == end_date,
        }
    )


def arrival_delays(
    df: DataFrame, event_time_col: str, arrival_time_col: str, allowed_delay: timedelta
) -> DataFrame:
    """Return record counts and arrival delay statistics per UTC event date."""
    delay_micros = micros_between(event_time_col, arrival_time_col)
    non_negative_delay = when(delay_micros >= 0, delay_micros)
    return (
        df.filter(col(event_time_col).isNotNull())
        .groupBy(utc_date(event_time_col).alias("day"))
        .agg(
            count("*").alias("records"),
            count_if(delay_micros < 0).alias("early"),
            count_if(delay_micros > allowed_delay // timedelta(microseconds=1)).alias(
                "late"
            ),
            count_if(utc_date(arrival_time_col) > utc_date(event_time_col)).alias(
                "next_day"
            ),
            (avg(non_negative_delay) / MICROS_PER_SECOND).alias("mean_delay_s"),
            (F.max(non_negative_delay) / MICROS_PER_SECOND).alias("max_delay_s"),
        )
        .withColumn("late_share", col("late") / col("records"))
    )
