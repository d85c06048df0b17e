"""Detect hard deletes in the source, which leave no change timestamp."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from loadmark.plans.load import LoadJob
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import DEFAULTS, Version


def flag_deleted_rows(job: LoadJob) -> None:
    """Soft-delete rows whose key is not in the source by setting ``is_deleted`` and ``deleted_at``.

    The comparison uses raw source keys, including those of invalid rows. The flag is cleared if a
    key reappears. Only partitions with changed rows are rewritten, except on the first run, which
    adds the two columns and rewrites every partition. The run is logged in the ledger with the
    number of newly flagged rows and does not advance the watermark.
    """
    settings = job.settings
    job.ledger.run_beside_mark(
        settings.target.name, [settings.source.name], partial(_update_delete_flags, job)
    )


def _update_delete_flags(job: LoadJob, run_key: int) -> int:
    target = job.target
    join_keys = list(job.settings.target.key)
    current_version = target.version()
    base_version = _with_flag_columns(current_version)
    with WorkFolder(target.spark, "deletes") as work_dir:
        changes_df = work_dir.keep(_find_stale_flags(job, base_version))
        delete_counts = dict(
            changes_df.groupBy("_partition").agg(count_if("_is_gone")).collect()
        )
        if delete_counts or base_version is not current_version:
            changed_partitions = (
                set(delete_counts) if base_version is current_version else None
            )
            now = lit(job.ledger.clock())
            is_deleted = col("_is_gone")
            updates = {
                "is_deleted": is_deleted,
                "deleted_at": when(is_deleted, now),
                "modified_at": now,
                "etl_runs_key": lit(run_key),
            }
            df = target.read(base_version, changed_partitions).join(
                changes_df.drop("_partition"), join_keys, "left"
            )
            df = df.withColumns(
                {
                    name: when(is_deleted.isNull(), col(name)).otherwise(updates[name])
                    for name in updates
                }
            )
            df = df.fillna({"is_deleted": False})
            target.publish(
                target.draft(df, base=base_version, dropping=changed_partitions)
            )
    return sum(delete_counts.values())


def _find_stale_flags(job: LoadJob, base_version: Version) -> DataFrame:
    """Return the key, partition and new flag (``_is_gone``) of rows with a stale delete flag."""
    join_keys = list(job.settings.target.key)
    source_df = job.settings.source.read(job.warehouse.spark)
    renamed_df = source_df.toDF(
        *map(job.settings.transform.new_name, source_df.columns)
    )
    source_keys_df = (
        renamed_df.select(*join_keys).distinct().withColumn("_is_present", lit(True))
    )
    is_deleted = col("_is_present").isNull()
    return (
        job.target.read(base_version)
        .select(
            *join_keys, "is_deleted", base_version.layout.partition.alias("_partition")
        )
        .join(source_keys_df, join_keys, "left")
        .filter(is_deleted != coalesce("is_deleted", lit(False)))
        .select(*join_keys, "_partition", is_deleted.alias("_is_gone"))
    )


def _with_flag_columns(version: Version) -> Version:
    if "is_deleted" in version.schema.names:
        return version
    schema = version.schema.add("is_deleted", "boolean").add("deleted_at", "timestamp")
    defaults = version.properties.get(DEFAULTS, {}) | {"is_deleted": False}
    properties = version.properties | {DEFAULTS: defaults}
    return replace(version, columns=schema.jsonValue(), properties=properties)
