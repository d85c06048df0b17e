"""Retention policies that prune run history while preserving each target's watermark."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, row_number, when

from loadmark.errors import SettingsError
from loadmark.ledger.store import Ledger, is_successful, get_run_states

BY_COUNT, BY_AGE = "N", "R"


def select_retained_runs(
    runs: DataFrame, mode: str, limit: int, now: datetime
) -> DataFrame:
    """Return the runs to retain, with the reason in ``kept_for``.

    The reason is ``rule`` if the run matches the policy, or ``mark`` if it is retained only to
    preserve its target's watermark.

    Args:
        mode: ``N`` retains each target's latest ``limit`` runs; ``R`` retains runs from the last
            ``limit`` days.
    """
    if mode == BY_COUNT:
        # Spark pushes the row_number limit down to each task before the shuffle.
        recency_window = Window.partitionBy("target_table").orderBy(
            desc("modified_at"), desc("etl_runs_key")
        )
        policy_runs = runs.withColumn(
            "_place", row_number().over(recency_window)
        ).filter(col("_place") <= limit)
    elif mode == BY_AGE:
        policy_runs = runs.filter(col("modified_at") >= now - timedelta(days=limit))
    else:
        raise SettingsError(
            f"unknown retention mode {mode!r}; known: {BY_COUNT}, {BY_AGE}"
        )

    watermark_runs = (
        runs.filter(is_successful()).groupBy("target_table").agg(F.max("etl_runs_key"))
    )
    retained_keys = (
        policy_runs.select("etl_runs_key", lit(True).alias("by_rule"))
        .union(watermark_runs.select(watermark_runs.columns[1], lit(False)))
        .groupBy("etl_runs_key")
        .agg(when(bool_or("by_rule"), "rule").otherwise("mark").alias("kept_for"))
    )
    return runs.join(retained_keys, "etl_runs_key")


def apply_retention(ledger: Ledger, mode: str, limit: int) -> None:
    """Compact the ledger to the latest event of each retained run.

    The run with the highest key is always retained, and keys are never reused.
    """

    def prune_events(events: DataFrame) -> DataFrame:
        runs = get_run_states(events)
        retained = select_retained_runs(runs, mode, limit, ledger.clock()).drop(
            "kept_for"
        )
        return retained.unionByName(
            runs.orderBy(desc("etl_runs_key")).limit(1)
        ).distinct()

    ledger.rewrite(prune_events)
