"""Run a project's load, including its transform, from a stream instead of time windows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from loadmark.errors import QualityError, SettingsError
from loadmark.operators.keys import max_surrogate_key
from loadmark.operators.merge import upsert
from loadmark.plans.batches import stage_valid
from loadmark.plans.load import LoadJob
from loadmark.sources.storage import WorkFolder, literal_path
from loadmark.sources.table import BatchId
from loadmark.sources.window import LoadWindow
from loadmark.streaming.feed import Feed, file_feed

_LAST_RUN_BEFORE = "last run before the feed"


def load_continuously(job: LoadJob, *, until_loaded: bool = False) -> None:
    """Upsert rows from the project's feed as they arrive, logging each micro-batch in the ledger.

    The latest row per key by ``newest_by`` is kept, regardless of arrival order. Rows that predate
    the feed are compared on the first of those columns only. Invalid and superseded rows are
    quarantined without failing the stream. The watermark for windowed loads is not advanced.

    Args:
        until_loaded: Stop once all available rows are loaded instead of continuing at the feed's
            trigger interval. The next run picks up any rows that have arrived since.
    """
    settings, ledger = job.settings, job.ledger
    if not (settings.feed and settings.newest_by) or settings.database:
        raise SettingsError(
            "a continuous load needs a feed, newest_by and a warehouse table"
        )
    target_name, (order_column, *tiebreakers) = settings.target.name, settings.newest_by
    is_from_feed = coalesce(col("etl_runs_key") > _last_run_before(job), lit(False))
    rank = struct(order_column, is_from_feed, *tiebreakers)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        run_key = ledger.batch_key(target_name, batch_id)
        now = ledger.clock()
        with WorkFolder(job.warehouse.spark, f"stage-{run_key}") as staging_dir:
            source_df = settings.prepared(batch_df, now)
            batch = stage_valid(
                source_df, settings, staging_dir, job.warehouse, run_key, batch_id
            )
            if batch.problems:
                raise QualityError("; ".join(batch.problems))
            if batch.records:
                job.run_checks(batch)
                job.report_unreadable(batch, run_key, batch_id)
                upsert(
                    job.target,
                    job.stamped(batch.staged, run_key),
                    keep=["created_at"],
                    checked_rows=batch.records,
                    rank=rank,
                    batch_id=batch_id,
                )
        window = LoadWindow(batch.first or now, batch.last or now)
        sources = [settings.source.name]
        ledger.log_batch(
            target_name, sources, batch_id, window, batch.records, moves_mark=False
        )

    feed = _get_feed(job)
    replace(feed, every=None if until_loaded else feed.every).run(
        job.warehouse, target_name, process_batch
    )


def _get_feed(job: LoadJob) -> Feed:
    spark = job.warehouse.spark
    config = job.settings.feed
    columns = job.settings.source.columns
    schema = config.schema or spark.read.parquet(literal_path(config.location)).schema
    feed = file_feed(
        spark, config.location, schema, config.files_per_batch, config.every
    )
    return replace(feed, rows=feed.rows.select(*columns)) if columns else feed


def _last_run_before(job: LoadJob) -> int:
    """Return the target's highest run key from before the feed started, saving it on first use."""
    version = job.target.version()
    if _LAST_RUN_BEFORE not in version.properties:
        max_run_key = max_surrogate_key(job.target.read(version), "etl_runs_key")
        job.ledger.skip_keys_through(max_run_key)
        job.target.publish(version := version.next(**{_LAST_RUN_BEFORE: max_run_key}))
    return version.properties[_LAST_RUN_BEFORE]
