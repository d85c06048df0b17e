"""Jobs for source schema drift detection and target schema evolution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadmark.jobs.inputs import AS_OF, read_distinct_messages, input_path, read_input
from loadmark.jobs.projects import TRANSACTIONS
from loadmark.operators import drift
from loadmark.plans.evolution import (
    AddColumn,
    ChangeType,
    DropColumn,
    MoveToSchema,
    RenameColumn,
    RenameTable,
    SetDefault,
    evolve,
)
from loadmark.sources.warehouse import Warehouse

# Schema migrations for the transactions table, oldest first. This list is append-only.
TRANSACTION_SCHEMA_CHANGES = (
    AddColumn("is_active", "boolean"),
    SetDefault("is_active", True),
    RenameColumn("tax_hash", "tx_hash"),
    ChangeType("ethereum_amount", "decimal(24,2)"),
    DropColumn("dirty_text"),
    RenameTable("transactions"),
    MoveToSchema("core"),
)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's added, dropped and retyped columns between consecutive snapshots."""
    return drift.schema_changes(read_input(spark, data_dir, "source_columns"))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current columns of every source, each with its latest known comment."""
    return drift.current_columns(read_input(spark, data_dir, "source_columns"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types in the feed's payloads, with first-seen and last-seen times."""
    messages = read_distinct_messages(spark, data_dir, "received_at", "payload")
    return drift.payload_fields(messages, "payload", "received_at")


def evolve_target_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Migrate the target to the latest schema, then insert the hashes found only in the feed."""
    warehouse = warehouse or Warehouse(spark)
    warehouse.create(TRANSACTIONS, input_path(data_dir, "tx_target"))
    table = evolve(warehouse, TRANSACTIONS.name, TRANSACTION_SCHEMA_CHANGES, now)
    feed_hashes = (
        read_input(spark, data_dir, "tx_feed").select("tx_hash").dropna().distinct()
    )
    table.insert(
        feed_hashes.join(table.read().select("tx_hash"), "tx_hash", "left_anti")
    )
    return table.read().select(
        "tx_hash",
        "tx_key",
        "ethereum_amount",
        "event_date",
        "sender_address",
        "is_active",
    )
