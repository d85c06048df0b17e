"""Atomic merges of batches into stored tables.

A merge rewrites only the partitions with changed rows and appends new rows to their partitions.
If a key cannot move between partitions, only the batch's partitions are read. Otherwise all
partitions are scanned for matches, reading only the few narrow columns required.

Shuffle size scales with the batch rather than the table. Replaced rows are filtered out by their
position in the file, and the file's remaining rows are copied by the task that reads them.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    floor,
    lit,
    percentile_approx,
    struct,
)

from loadmark.functions.amounts import sum_or_zero
from loadmark.operators.bitmaps import BITS_PER_BITMAP, flag_keys, flag_numbers
from loadmark.operators.checks import require_key
from loadmark.operators.combine import join_on
from loadmark.operators.dedupe import last_per_key
from loadmark.operators.keys import assign_surrogate_keys, max_surrogate_key
from loadmark.operators.skew import is_broadcastable, lookup_join
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import HIGHEST_KEY, BatchId, Table

# A merge compacts small files instead of copying them one by one, so they do not accumulate.
# A file is small below this many bytes, or below this fraction of a typical partition's largest file.
SMALL_FILE_BYTES, SMALL_FILE_SHARE = 1 << 18, 0.25


@dataclass(frozen=True)
class MergeCounts:
    """Counts of the batch rows that updated a stored row or were inserted.

    Attributes:
        moves: Row counts by (old partition, new partition). The old partition is None for inserts.
    """

    matched: int = 0
    inserted: int = 0
    moves: Mapping[tuple[str | None, str], int] = field(
        default_factory=dict, compare=False
    )


def upsert(
    table: Table,
    batch: DataFrame,
    *,
    keep: Sequence[str] = (),
    checked_rows: int | None = None,
    rank: Column | None = None,
    batch_id: BatchId | None = None,
) -> MergeCounts:
    """Update the rows that match the batch on the natural key and insert unmatched batch rows.

    A matched row takes all batch values, including nulls, but keeps its surrogate key. A column
    missing from the batch keeps its stored value, or gets its default on insert. Nothing is
    deleted. The batch is read more than once, so it should be backed by files.

    Args:
        keep: Additional columns to preserve on update.
        checked_rows: The batch's row count, if the caller has already validated its keys.
        rank: Precedence expression. A stored row that ranks higher than its batch row is kept.
        batch_id: Idempotency key used to detect and skip a retried batch.

    Raises:
        QualityError: The batch has a null or duplicate key. Nothing has been written.
    """
    if table.has_batch(batch_id):
        return MergeCounts()
    if checked_rows is None:
        require_key(batch, table.spec.key, f"the batch for {table.spec.name}")
    with WorkFolder(table.spark, "matches") as work_dir:
        return _merge(table, batch, work_dir, keep, rank, batch_id)


def keep_newest(
    table: Table,
    batch: DataFrame,
    order_by: Sequence[str],
    *,
    batch_id: BatchId | None = None,
) -> None:
    """Upsert the batch, keeping the latest stored or batch row per natural key by ``order_by``.

    The batch may contain duplicate keys, and batches can be merged in any order.
    """
    if not table.has_batch(batch_id):
        with WorkFolder(table.spark, "newest") as work_dir:
            latest_df = work_dir.keep(last_per_key(batch, table.spec.key, order_by))
            _merge(table, latest_df, work_dir, (), struct(*order_by), batch_id)


def replace_groups(
    table: Table,
    groups_df: DataFrame,
    new_df: DataFrame,
    *,
    batch_id: BatchId | None = None,
) -> None:
    """Delete all stored rows of the given groups and insert ``new_df`` instead.

    Args:
        groups_df: One row per group, with only its key columns. Keys are compared null-safely.
    """
    if table.has_batch(batch_id):
        return
    base, keys = table.version(), groups_df.columns
    has_unique_keys = table.spec.key and set(keys) >= set(table.spec.key)
    join = join_on if has_unique_keys else lookup_join
    affected_df = groups_df
    if base.layout.column not in (None, *keys):
        affected_df = join(
            table.read(base), groups_df, keys, "left_semi", null_is_key=True
        )
    partitions = base.layout.partitions_of(affected_df)
    retained_df = join(
        table.read(base, partitions), groups_df, keys, "left_anti", null_is_key=True
    )
    table.publish(
        table.draft(
            _union_aligned(retained_df, new_df),
            base=base,
            dropping=partitions,
            batch=batch_id,
        )
    )


def replace_where(
    table: Table,
    condition: Column,
    new_df: DataFrame,
    *,
    batch_id: BatchId | None = None,
) -> None:
    """Delete the stored rows that match ``condition`` and insert ``new_df`` instead."""
    if table.has_batch(batch_id):
        return
    base = table.version()
    partitions = base.layout.partitions_of(table.read(base).filter(condition))
    retained_df = table.read(base, partitions).filter(~coalesce(condition, lit(False)))
    table.publish(
        table.draft(
            _union_aligned(retained_df, new_df),
            base=base,
            dropping=partitions,
            batch=batch_id,
        )
    )


def add_to_totals(
    table: Table,
    deltas_df: DataFrame,
    sum_cols: Sequence[str],
    *,
    batch_id: BatchId | None = None,
) -> None:
    """Add the ``sum_cols`` of ``deltas_df`` to the stored totals, grouping by all other columns."""
    if table.has_batch(batch_id):
        return
    base = table.version()
    partitions = base.layout.partitions_of(deltas_df)
    combined_df = _union_aligned(table.read(base, partitions), deltas_df)
    sums = (sum_or_zero(name).alias(name) for name in sum_cols)
    totals_df = combined_df.groupBy(*combined_df.drop(*sum_cols).columns).agg(*sums)
    table.publish(
        table.draft(totals_df, base=base, dropping=partitions, batch=batch_id)
    )


def _merge(
    table: Table,
    batch: DataFrame,
    work_dir: WorkFolder,
    keep: Sequence[str],
    rank: Column | None,
    batch_id: BatchId | None,
) -> MergeCounts:
    base = table.version()
    keys = list(table.spec.key)
    surrogate_key = table.spec.surrogate_key
    defaults = base.fillers(batch.drop(surrogate_key) if surrogate_key else batch)
    preserved_cols = sorted({*keep, *defaults})
    rank = lit(0) if rank is None else rank
    source_df = batch.withColumns(defaults).select(*base.schema.names)

    has_stable_partition = base.layout.fixed or base.layout.column in keys
    scan_partitions = (
        base.layout.partitions_of(source_df)
        if has_stable_partition and base.has_data
        else None
    )
    partition = base.layout.partition.alias("_partition")
    stored_struct = struct(partition, rank.alias("_rank"), "_place", *preserved_cols)
    stored_df = table.read(base, scan_partitions, place_as="_place").select(
        *keys, stored_struct.alias("_stored")
    )

    stored = col("_stored")
    should_apply = stored.isNull() | (stored["_rank"] <= rank)
    joined_df = source_df.join(
        _likely_matches(stored_df, source_df, keys).hint("merge"), keys, "left"
    )
    if base.has_data:
        # Stored rows with a duplicate key are replaced together.
        should_apply_key = bool_or(should_apply).over(Window.partitionBy(*keys))
        joined_df = work_dir.keep(
            joined_df.withColumn("_wins", should_apply_key).filter("_wins")
        )
    changes_df = joined_df.filter(should_apply)
    partition_counts = (
        changes_df.groupBy(stored["_partition"], base.layout.partition)
        .count()
        .collect()
    )
    moves = Counter({(old, new): count for old, new, count in partition_counts})
    rewrite_partitions = {old for old, _ in moves if old is not None}
    insert_count = sum(count for (old, _), count in moves.items() if old is None)

    output_df, copied_df = table.read(base, ()), None
    if rewrite_partitions:
        replaced_df = joined_df.filter(stored.isNotNull()).select(
            "_stored._partition", "_stored._place"
        )
        output_df, copied_df = _retained_rows(
            table.read(base, rewrite_partitions, place_as="_place"), replaced_df
        )
        updates_df = changes_df.filter(stored.isNotNull()).withColumns(
            {name: stored[name] for name in preserved_cols}
        )
        output_df = _union_aligned(output_df, updates_df)
    inserts_df = changes_df.filter(stored.isNull())
    max_key = base.properties.get(HIGHEST_KEY)
    if insert_count and surrogate_key:
        # The stored keys only need to be scanned after a write other than a merge.
        key_offset = (
            max_surrogate_key(table.read(base), surrogate_key)
            if max_key is None
            else max_key
        )
        inserts_df = assign_surrogate_keys(inserts_df, surrogate_key, keys, key_offset)
    if insert_count:
        output_df = _union_aligned(output_df, inserts_df)

    draft = table.draft(
        output_df,
        base=base,
        dropping=rewrite_partitions,
        batch=batch_id,
        copied=copied_df,
    )
    if insert_count and surrogate_key:
        insert_folders = {
            new: draft.folders[new][-1:] for old, new in moves if old is None
        }
        max_key = max_surrogate_key(
            table.read(replace(draft, folders=insert_folders, inherited=None)),
            surrogate_key,
        )
    table.publish(replace(draft, properties=draft.properties | {HIGHEST_KEY: max_key}))
    return MergeCounts(moves.total() - insert_count, insert_count, moves)


def _likely_matches(
    stored_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large ``stored_df`` to the keys in ``source_df``, allowing false positives."""
    stored_types, source_types = (
        [dtype for _, dtype in df.select(*keys).dtypes] for df in (stored_df, source_df)
    )
    # Equal keys may hash differently if their types differ, or if a collation makes them equal.
    if (
        stored_types != source_types
        or any("collate" in dtype for dtype in stored_types)
        or is_broadcastable(stored_df)
    ):
        return stored_df
    return (
        flag_keys(stored_df, source_df, keys, "_is_likely")
        .filter("_is_likely")
        .drop("_is_likely")
    )


def _retained_rows(
    stored_df: DataFrame, replaced_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop replaced rows by ``_place`` and return the rest as (small-file rows, large-file rows)."""
    file, row_index, size = (
        col("_place")[name] for name in ("file", "number", "bytes")
    )
    # Weight partitions equally, or a skewed one would make the files of all others look small.
    partition_stats_df = replaced_df.groupBy("_partition").agg(
        count_distinct(file, floor(row_index / BITS_PER_BITMAP)).alias("bitmaps"),
        F.max(size).alias("bytes"),
    )
    bitmap_count, median_bytes = partition_stats_df.agg(
        F.sum("bitmaps"), percentile_approx("bytes", 0.5, 100)
    ).first()
    flagged_df = flag_numbers(
        stored_df, replaced_df, file, row_index, "_is_replaced", bitmap_count
    )
    retained_df = flagged_df.filter("NOT _is_replaced").drop("_is_replaced")
    is_small = size < max(SMALL_FILE_BYTES, int(median_bytes * SMALL_FILE_SHARE))
    return retained_df.filter(is_small).drop("_place"), retained_df.filter(
        ~is_small
    ).drop("_place")


def _union_aligned(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return stored_df.union(new_df.select(*stored_df.columns))
