"""Schema drift detection for source columns and JSON payloads.

A schema snapshot is the set of rows sharing a ``target_table`` and ``captured_at``, each with a
``column_name``, ``ordinal``, ``data_type`` and ``column_comment``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from loadmark.functions.payloads import (
    as_string,
    explode_json_fields,
    json_type,
    parse_json_object,
)
from loadmark.functions.text import ascii_lower
from loadmark.operators.ordered import KeyOrder, next_value, previous_value
from loadmark.operators.skew import lookup_join
from loadmark.session import create_small_df

SNAPSHOT_COLUMNS = """
    target_table string, captured_at timestamp, column_name string, ordinal int,
    data_type string, column_comment string
"""
_SNAPSHOT_KEY = ["target_table", "captured_at"]


def schema_snapshot(
    df: DataFrame, target_table: str, captured_at: datetime
) -> DataFrame:
    """Capture the current schema of ``df`` as a snapshot."""
    records = [
        {
            "target_table": target_table,
            "captured_at": captured_at,
            "column_name": field.name,
            "ordinal": ordinal,
            "data_type": field.dataType.simpleString(),
            "column_comment": field.metadata.get("comment"),
        }
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return create_small_df(df.sparkSession, records, SNAPSHOT_COLUMNS)


def schema_changes(snapshots: DataFrame) -> DataFrame:
    """Return the columns added, removed or retyped between consecutive snapshots of each table.

    Column name case and column order are ignored.
    """
    snapshot_keys = snapshots.select(*_SNAPSHOT_KEY).distinct()
    captured_at = col("captured_at")
    timeline = KeyOrder(snapshot_keys, ["target_table"], ["captured_at"]).extend(
        snapshot_keys,
        previous_at=previous_value(captured_at),
        next_at=next_value(captured_at),
    )
    joined_df = lookup_join(
        snapshots.drop("column_comment"), timeline, _SNAPSHOT_KEY, "inner"
    )

    # Each column is compared twice: with the previous snapshot and with the next.
    def tag(newer: str, older: str, is_new: bool) -> Column:
        return struct(
            col(newer).alias("newer"),
            col(older).alias("older"),
            lit(is_new).alias("is_new"),
        )

    tags = array(
        tag("captured_at", "previous_at", True), tag("next_at", "captured_at", False)
    )
    sides = joined_df.select(
        "target_table", "column_name", "ordinal", "data_type", inline(tags)
    )
    sort_key = struct("ordinal", "column_name")
    compared_df = (
        sides.dropna(subset=["newer", "older"])
        .groupBy(
            "newer",
            "target_table",
            ascii_lower(col("column_name")).alias("name"),
            "older",
        )
        .agg(
            min_by("data_type", when(~col("is_new"), sort_key)).alias("old_type"),
            min_by("data_type", when(col("is_new"), sort_key)).alias("new_type"),
        )
    )
    old, new = col("old_type"), col("new_type")
    drift = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("retyped")
    )
    return compared_df.filter(~old.eqNullSafe(new)).select(
        "target_table",
        col("newer").alias("captured_at"),
        col("name").alias("column_name"),
        col("older").alias("previous_at"),
        drift.alias("drift"),
        old,
        new,
    )


def current_columns(snapshots: DataFrame) -> DataFrame:
    """Return the columns of each table's latest snapshot, with their latest non-empty comments."""
    commented_at = when(col("column_comment") != "", col("captured_at"))
    columns = snapshots.groupBy("target_table", "column_name").agg(
        max_by("ordinal", "captured_at").alias("ordinal"),
        max_by("data_type", "captured_at").alias("data_type"),
        F.min("captured_at").alias("first_seen"),
        max_by("column_comment", commented_at).alias("column_comment"),
        F.max(commented_at).alias("commented_at"),
        F.max("captured_at").alias("captured_at"),
    )
    latest_df = snapshots.groupBy("target_table").agg(
        F.max("captured_at").alias("captured_at")
    )
    current_df = lookup_join(
        columns, latest_df, _SNAPSHOT_KEY, "left_semi", sampled_from=snapshots
    )
    return current_df.drop("captured_at")


def payload_fields(
    messages: DataFrame, payload_col: str, arrival_col: str
) -> DataFrame:
    """Profile top-level JSON fields by type, with message counts and first and last seen times."""
    parsed_df = messages.select(
        arrival_col, parse_json_object(col(payload_col)).alias("members")
    )
    field_name = as_string(col("key"))
    field_stats = (
        parsed_df.select(arrival_col, explode_json_fields(col("members")))
        .groupBy(
            field_name.alias("field_name"), json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("messages"),
            F.min(arrival_col).alias("first_seen"),
            F.max(arrival_col).alias("last_seen"),
        )
    )
    has_type = col("json_type") != "null"
    # JSON has six types, so each window partition has at most six rows.
    type_count = count_if(has_type).over(Window.partitionBy("field_name"))
    return field_stats.withColumn("type_conflict", has_type & (type_count > 1))
