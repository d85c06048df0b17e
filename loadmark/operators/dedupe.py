"""Deduplication by key and profiling of duplicate keys.

These operators use aggregates rather than ranking windows, so each task reduces its input to
one row per key before the shuffle and a skewed key costs no more than any other.
"""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from loadmark.errors import require_columns
from loadmark.operators.bitmaps import flag_keys
from loadmark.operators.combine import union_all
from loadmark.operators.skew import is_broadcastable, key_hash, lookup_join
from loadmark.session import materialize


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key by ``order_by``, with an optional row count as ``count_as``.

    Null is a valid key, and nulls sort first. The remaining columns break ties, so task retries
    are deterministic unless those columns contain maps, which are not orderable.
    """
    return _one_per_key(df, keys, order_by, F.max, max_by, count_as)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``. See ``last_per_key`` for details."""
    return _one_per_key(df, keys, order_by, F.min, min_by, count_as)


def key_uniqueness(
    df: DataFrame, candidate_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute uniqueness statistics for each named candidate key. Nulls compare equal."""
    profiles = []
    for name, columns in candidate_keys.items():
        require_columns(df, columns, f"key {name}")
        group_size = col("count")
        profile = (
            df.groupBy(*columns)
            .count()
            .agg(
                count("*").alias("distinct_keys"),
                count_if(group_size > 1).alias("repeated_keys"),
                coalesce(F.sum(group_size - 1), lit(0)).alias("excess_rows"),
                coalesce(F.max(group_size), lit(0)).alias("largest_group"),
            )
        )
        profiles.append(profile.select(lit(name).alias("key_name"), "*"))
    return union_all(profiles).withColumn("is_unique", col("excess_rows") == 0)


def flag_duplicate_keys(
    df: DataFrame, keys: Sequence[str], flag: str, staging_dir: str | None = None
) -> DataFrame:
    """Add a boolean ``flag`` column marking all rows with duplicate keys; false positives are rare.

    Only key hashes are counted, so the full rows are not shuffled regardless of how many keys are
    duplicated. Expensive per-group processing can then be limited to the flagged rows.

    Args:
        staging_dir: Where to materialize the duplicate hashes. Defaults to the shared directory.
    """
    hashed_df = df.withColumn("_key_hash", key_hash(keys))
    dup_hashes = (
        hashed_df.groupBy("_key_hash").agg((count("*") > 1).alias(flag)).filter(flag)
    )
    dup_hashes = materialize(dup_hashes, staging_dir)
    if not is_broadcastable(dup_hashes):
        return flag_keys(hashed_df, dup_hashes, ["_key_hash"], flag).drop("_key_hash")
    flagged_df = lookup_join(hashed_df, dup_hashes, ["_key_hash"])
    return flagged_df.select(*df.columns, col(flag).isNotNull().alias(flag))


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], row_id: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return every row with a duplicate key, along with its group's counts and classification.

    ``kind`` is ``copy`` if the whole group shares one ``row_id``, ``conflict`` if its rows differ
    in ``compare_columns``, and ``reimport`` if only their IDs differ.
    """
    candidates = materialize(flag_duplicate_keys(df, keys, "_shared").filter("_shared"))
    content = struct(*compare_columns)
    variant_counts = candidates.groupBy(*keys, row_id, *compare_columns).count()
    groups = (
        variant_counts.groupBy(*keys)
        .agg(
            F.sum("count").alias("group_rows"),
            count_distinct(row_id).alias("group_ids"),
            (F.min(content) != F.max(content)).alias("differs"),
        )
        .filter(col("group_rows") > 1)
    )
    kind = when(col("group_ids") == 1, "copy").when(col("differs"), "conflict")
    groups = groups.withColumn("kind", kind.otherwise("reimport")).drop("differs")
    duplicates = lookup_join(candidates, groups, keys, "inner", null_is_key=True)
    return duplicates.select(*df.columns, "group_rows", "group_ids", "kind")


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    agg_by_fn: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    require_columns(df, [*keys, *order_by], "choosing one row per key")
    row = struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )
    is_orderable = not re.search(r"\b(map<|variant\b)", df.schema.simpleString())
    selected_row = agg_fn(row) if is_orderable else agg_by_fn(row, struct(*order_by))
    deduped_df = df.groupBy(*keys).agg(
        selected_row.alias("_chosen"), count("*").alias("_rows")
    )
    columns = [name if name in keys else f"_chosen.{name}" for name in df.columns]
    return deduped_df.select(
        *columns, *([col("_rows").alias(count_as)] if count_as else [])
    )
