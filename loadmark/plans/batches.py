"""Stage extracted rows as a batch, in strict or lenient mode.

A strict load stages a batch only if every row is valid. A lenient load stages the valid rows and
writes the rest to a quarantine table, where they can be fixed and reprocessed. Both modes read
and clean the source once; all later steps use the staged data.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from loadmark.functions.amounts import sum_or_zero
from loadmark.functions.convert import coerce_to_timestamp
from loadmark.functions.dates import as_utc
from loadmark.operators.combine import union_all
from loadmark.operators.dedupe import flag_duplicate_keys, last_per_key
from loadmark.operators.transform import FAULT, describe_faults
from loadmark.plans.settings import LoadSettings
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import BatchId, TableSpec
from loadmark.sources.warehouse import Warehouse

# Quarantine reasons for valid rows removed by deduplication.
SUPERSEDED, REPEATED = "superseded", "repeated"

_RAW, _IS_SHARED = "_raw", "_is_shared"


@dataclass(frozen=True)
class Batch:
    """The data extracted by a run. Defaults to an empty batch.

    Attributes:
        first: Earliest change timestamp.
        last: Latest change timestamp.
        staged: Cleaned rows, one per key, or ``None`` if the batch is empty or has ``problems``.
    """

    records: int = 0
    first: datetime | None = None
    last: datetime | None = None
    staged: DataFrame | None = None
    problems: tuple[str, ...] = ()


def key_profile(cleaned_df: DataFrame, settings: LoadSettings) -> DataFrame:
    """Count ``rows`` and find the ``first`` and ``last`` change timestamp per key and error."""
    grouped = cleaned_df.groupBy(FAULT, *settings.target.key)
    return grouped.agg(
        count("*").alias("rows"), *_timestamp_range(cleaned_df, settings)
    )


def quarantine_name(settings: LoadSettings) -> str:
    """Return the name of the quarantine table used by lenient loads."""
    return f"{settings.target.name}_quarantine"


def stage_all(
    source_df: DataFrame, settings: LoadSettings, staging_dir: WorkFolder
) -> Batch:
    """Stage the extract, rejecting the whole batch if it has invalid rows or duplicate keys."""
    key = settings.target.key
    cleaned_df = settings.transform.deduplicate(
        staging_dir.keep(settings.clean(source_df))
    )
    stats_df = (
        key_profile(cleaned_df, settings)
        .groupBy(FAULT)
        .agg(
            F.sum("rows").alias("rows"),
            count_if(col("rows") > 1).alias("repeated"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    stats_by_error = {row[FAULT]: row for row in stats_df.collect()}
    row_count = sum(row.rows for row in stats_by_error.values())
    valid_stats = stats_by_error.get(None)
    errors = describe_faults({error: row.rows for error, row in stats_by_error.items()})
    if valid_stats and valid_stats.repeated:
        errors.append(f"{valid_stats.repeated} value(s) of {', '.join(key)} repeat")
    if errors or not row_count:
        return Batch(row_count, problems=tuple(errors))
    return Batch(
        row_count,
        as_utc(valid_stats.first),
        as_utc(valid_stats.last),
        cleaned_df.drop(FAULT),
    )


def stage_valid(
    source_df: DataFrame,
    settings: LoadSettings,
    staging_dir: WorkFolder,
    warehouse: Warehouse,
    run_key: int,
    batch_id: BatchId | None = None,
) -> Batch:
    """Stage the latest valid row per key and append all other rows to ``<target>_quarantine``.

    Quarantined rows include the ``etl_runs_key``, a ``reason`` and their ``raw`` values. Identical
    rows are stored once, with their count in ``copies``.
    """
    key = settings.target.key
    landed_df = _land_extract(source_df, settings, staging_dir)
    flagged_df = flag_duplicate_keys(landed_df, key, _IS_SHARED, staging_dir.path)
    is_reject_candidate = col(_IS_SHARED) | col(FAULT).isNotNull()
    reject_candidates_df = flagged_df.filter(is_reject_candidate)
    duplicates_df = reject_candidates_df.filter(col(FAULT).isNull())
    latest_df = staging_dir.keep(last_per_key(duplicates_df, key, settings.newest_by))
    valid_df = (
        flagged_df.filter(~is_reject_candidate)
        .unionByName(latest_df)
        .drop(FAULT, _RAW, _IS_SHARED)
    )
    valid_df = settings.transform.deduplicate(valid_df)

    rejected_df = _rejected_rows(reject_candidates_df, latest_df, run_key)
    spec = TableSpec(quarantine_name(settings), rejected_df.schema.toNullable())
    quarantine = warehouse.create(spec)
    is_retry = quarantine.has_batch(batch_id)
    draft = (
        None if is_retry else quarantine.draft(rejected_df, dropping=(), batch=batch_id)
    )
    reconciliation_dfs = [
        valid_df.select(
            lit(1).alias("copies"), lit(1).alias("kept"), *settings.loaded_stamps
        ),
        quarantine.read(draft).filter(col("etl_runs_key") == run_key).select("copies"),
        landed_df.select(lit(-1).alias("copies")),
    ]
    aggregates = (
        sum_or_zero("copies"),
        count("kept"),
        *_timestamp_range(valid_df, settings),
    )
    count_diff, row_count, min_ts, max_ts = (
        union_all(reconciliation_dfs).agg(*aggregates).first()
    )
    if count_diff:
        error = f"kept and quarantined rows differ from the extract by {count_diff}"
        return Batch(row_count, problems=(error,))
    if draft:
        quarantine.publish(draft)
    return (
        Batch(row_count, as_utc(min_ts), as_utc(max_ts), valid_df)
        if row_count
        else Batch()
    )


def _land_extract(
    source_df: DataFrame, settings: LoadSettings, staging_dir: WorkFolder
) -> DataFrame:
    """Stage the cleaned rows with their raw values, writing unchanged columns only once."""
    unchanged = settings.transform.unchanged_columns(source_df)
    staged_names = {
        old: unchanged.get(old, f"{_RAW}_{i}")
        for i, old in enumerate(source_df.columns)
    }
    raw_columns = {
        new: col(_RAW)[old] for old, new in staged_names.items() if old not in unchanged
    }
    staged_df = staging_dir.keep(
        settings.clean(source_df, raw_as=_RAW).withColumns(raw_columns).drop(_RAW)
    )
    raw_struct = struct(
        *(col(f"`{new}`").alias(old) for old, new in staged_names.items())
    )
    return staged_df.withColumn(_RAW, raw_struct).drop(*raw_columns)


def _rejected_rows(
    reject_candidates_df: DataFrame, latest_df: DataFrame, run_key: int
) -> DataFrame:
    """Build quarantine records from the candidates, minus one copy of each row in ``latest_df``."""
    signed_dfs = [
        df.select(col(_RAW).alias("raw"), FAULT, lit(sign).alias("sign"))
        for df, sign in ((reject_candidates_df, 1), (latest_df, -1))
    ]
    reason = coalesce(FAULT, when(F.min("sign") < 0, REPEATED).otherwise(SUPERSEDED))
    return (
        union_all(signed_dfs)
        .groupBy("raw", FAULT)
        .agg(reason.alias("reason"), F.sum("sign").alias("copies"))
        .filter(col("copies") > 0)
        .select(
            lit(run_key).cast("bigint").alias("etl_runs_key"), "reason", "copies", "raw"
        )
    )


def _timestamp_range(df: DataFrame, settings: LoadSettings) -> tuple[Column, Column]:
    columns = (df.schema[name] for name in settings.loaded_stamps)
    timestamps = [
        coerce_to_timestamp(col(column.name), column.dataType).value
        for column in columns
    ]
    # Pad with nulls because least and greatest require at least two arguments.
    timestamps += [lit(None), lit(None).cast("timestamp")]
    return F.min(least(*timestamps)).alias("first"), F.max(greatest(*timestamps)).alias(
        "last"
    )
