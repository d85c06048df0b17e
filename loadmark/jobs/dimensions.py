"""Staging, load, repair and lookup jobs for the account and transaction dimensions."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from loadmark.errors import QualityError
from loadmark.functions.text import strip
from loadmark.jobs.inputs import (
    AS_OF,
    MESSAGE_COLUMNS,
    read_distinct_messages,
    read_distinct_trades,
    input_path,
    read_input,
)
from loadmark.ledger.store import Ledger
from loadmark.operators import checks, scd
from loadmark.operators.checks import ForeignKey, NotNull, RowCount, any_null
from loadmark.operators.dedupe import last_per_key
from loadmark.operators.keys import assign_surrogate_keys, max_surrogate_key
from loadmark.operators.scd import UNKNOWN_MEMBER, Dimension
from loadmark.operators.versions import VersionLookup
from loadmark.plans.refresh import (
    Stage,
    read_non_empty,
    overwrite_validated,
    run_stages,
)
from loadmark.sources.table import Table, TableSpec
from loadmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ACCOUNTS = Dimension(
    "account_id",
    "account_key",
    tracked=("tier", "country"),
    overwritten=("holder_name", "wallet_address"),
)
TRANSACTION_STATUS = Dimension(
    "tx_hash", "dim_key", tracked=("status",), overwritten=("sender_address", "amount")
)

_ATTRIBUTE_COLUMNS = (
    "holder_name string, wallet_address string, tier string, country string"
)
_VALIDITY_COLUMNS = "valid_from timestamp, valid_to timestamp, is_current boolean"
ACCOUNT_STAGING = TableSpec(
    "staging.accounts",
    f"""
    account_id bigint, change_id bigint, changed_at timestamp, {_ATTRIBUTE_COLUMNS},
    num_changes bigint, has_missing_data boolean
    """,
    key=("account_id",),
)
ACCOUNT_DIM = TableSpec(
    "warehouse.account_dim",
    f"account_key bigint, account_id bigint, {_ATTRIBUTE_COLUMNS}, {_VALIDITY_COLUMNS}",
    key=("account_key",),
)
ACCOUNT_HISTORY = TableSpec(
    "warehouse.account_history",
    f"account_key bigint, account_id bigint, tier string, country string, {_VALIDITY_COLUMNS}",
    key=("account_id", "valid_from"),
)
MESSAGE_STAGING = TableSpec("staging.tx_messages", MESSAGE_COLUMNS, key=("message_id",))
TRANSACTION_DIM = TableSpec(
    "warehouse.transaction_dim",
    f"""
    dim_key bigint, tx_hash string, version_no int, status string, sender_address string,
    amount decimal(38,18), {_VALIDITY_COLUMNS}
    """,
    key=("tx_hash", "version_no"),
)


def get_or_create_account_dimension(warehouse: Warehouse, data_dir: str) -> Table:
    """Return the account dimension table, seeding it from the ``account_dim`` input if missing."""
    return warehouse.create(ACCOUNT_DIM, input_path(data_dir, "account_dim"))


def build_account_stages(warehouse: Warehouse, data_dir: str) -> list[Stage]:
    """Build the stages that load account changes into staging and then into the dimension."""
    changes = read_input(warehouse.spark, data_dir, "account_changes")
    staging = warehouse.table(ACCOUNT_STAGING)
    dimension = get_or_create_account_dimension(warehouse, data_dir)
    stage_fn = partial(stage_accounts, warehouse, changes)
    load_fn = partial(load_accounts, staging, dimension)
    return [
        Stage(ACCOUNT_STAGING.name, ("origin.account_changes",), stage_fn),
        Stage(ACCOUNT_DIM.name, (ACCOUNT_STAGING.name,), load_fn),
    ]


def stage_accounts(warehouse: Warehouse, changes: DataFrame) -> int:
    """Overwrite the staging table with the latest record per account and return its row count.

    Changes with a null ``account_id`` or ``changed_at`` go to ``staging.account_rejects``.
    """
    changes = changes.drop("received_at").distinct()
    is_rejected = any_null(["account_id", "changed_at"])
    warehouse.store("staging.account_rejects", changes.filter(is_rejected))

    order_by = ["changed_at", "change_id"]
    latest_df = (
        last_per_key(
            changes.filter(~is_rejected),
            ["account_id"],
            order_by,
            count_as="num_changes",
        )
        .withColumn("holder_name", strip(col("holder_name")))
        .withColumn(
            "has_missing_data", any_null([*ACCOUNTS.overwritten, *ACCOUNTS.tracked])
        )
    )
    staging = warehouse.create(ACCOUNT_STAGING)
    row_count = overwrite_validated(
        staging, latest_df, [RowCount("not empty", at_least=1)]
    )
    incomplete_count = staging.read().filter("has_missing_data").count()
    log.info(
        "%d of %d staged account(s) have missing data", incomplete_count, row_count
    )
    return row_count


def load_accounts(staging: Table, dimension: Table) -> int:
    """Atomically merge the staged accounts into the dimension and return its row count."""
    base_version = dimension.version()
    dim_df = dimension.read(base_version)
    max_key = max_surrogate_key(dim_df, ACCOUNTS.surrogate_key)
    merged_df = scd.apply_change_images(
        dim_df, read_non_empty(staging), ACCOUNTS, "changed_at", max_key
    )
    draft = dimension.draft(merged_df, base=base_version)

    is_invalid = (F.max("account_key") > max_key) & (count_if("is_current") != 1)
    row_count, invalid_count = (
        dimension.read(draft)
        .groupBy("account_id")
        .agg(count("*").alias("versions"), is_invalid.alias("is_broken"))
        .agg(F.sum("versions"), count_if("is_broken"))
        .first()
    )
    if invalid_count:
        raise QualityError(
            f"{invalid_count} changed account(s) do not have exactly one current version"
        )
    dimension.publish(draft)
    return row_count


def build_account_lookup(dim_df: DataFrame, *attributes: str) -> VersionLookup:
    """Build a point-in-time lookup for the account surrogate key and ``attributes``."""
    return VersionLookup(dim_df, ACCOUNTS.key, ACCOUNTS.surrogate_key, attributes)


def with_account_key(df: DataFrame) -> DataFrame:
    """Add ``account_key`` from the version matched by a lookup, or the unknown member's key."""
    account_key = coalesce("version.account_key", lit(UNKNOWN_MEMBER))
    return df.withColumn("account_key", account_key)


def stage_account_dim(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the account dimension's staging table if the new data passes validation."""
    warehouse = warehouse or Warehouse(spark)
    stage_accounts(warehouse, read_input(spark, data_dir, "account_changes"))
    return warehouse.read(ACCOUNT_STAGING)


def load_account_dim(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Stage and merge account changes: SCD1 for name and wallet, SCD2 for tier and country."""
    warehouse = warehouse or Warehouse(spark)
    run_stages(
        Ledger(warehouse, clock=lambda: now),
        build_account_stages(warehouse, data_dir),
        now,
    )
    return warehouse.read(ACCOUNT_DIM)


def load_transaction_dim(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build each transaction's status history from the feed messages.

    Messages with a null ``tx_hash`` or ``changed_at`` go to ``staging.tx_message_rejects``.
    """
    warehouse = warehouse or Warehouse(spark)
    messages_df = read_distinct_messages(
        spark, data_dir, *MESSAGE_STAGING.schema.names[1:]
    )
    required_cols = ["tx_hash", "changed_at"]
    staging = warehouse.create(MESSAGE_STAGING)
    dimension = warehouse.create(TRANSACTION_DIM)
    warehouse.store(
        "staging.tx_message_rejects", messages_df.filter(any_null(required_cols))
    )
    overwrite_validated(
        staging,
        messages_df.dropna(subset=required_cols),
        [NotNull("no hash or time", required_cols)],
    )

    valid_df = staging.read().drop("received_at")
    dim_df = scd.versions_from_changes(
        valid_df, TRANSACTION_STATUS, "changed_at", ["message_id"]
    )
    dimension.replace(
        assign_surrogate_keys(dim_df, "dim_key", TRANSACTION_DIM.key, above=0)
    )
    return dimension.read()


def scd2_late_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the SCD2 account history, applying late-arriving changes at their event time.

    ``warehouse.retired_account_keys`` lists the versions that no longer exist; facts that
    reference them must be reloaded.
    """
    warehouse = warehouse or Warehouse(spark)
    dim_df = get_or_create_account_dimension(warehouse, data_dir).read()
    changes = read_input(spark, data_dir, "account_changes")
    max_key = max_surrogate_key(dim_df, ACCOUNTS.surrogate_key)
    rebuilt_df = scd.rebuild_history(
        dim_df, changes, ACCOUNTS, "changed_at", "change_id", max_key
    )
    history = warehouse.create(ACCOUNT_HISTORY)
    history.replace(rebuilt_df)
    retired_df = dim_df.select("account_key", "account_id", "valid_from").join(
        history.read().select("account_key"), "account_key", "left_anti"
    )
    warehouse.store("warehouse.retired_account_keys", retired_df)
    return history.read()


def scd2_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account versions with overlaps, gaps, inverted ranges or incorrect current flags."""
    return scd.find_range_defects(read_input(spark, data_dir, "account_dim"), ACCOUNTS)


def repair_account_ranges(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fix validity range gaps, overlaps and incorrect current flags in the account dimension.

    Every version keeps its surrogate key and ``valid_from``, so no facts are orphaned.
    """
    dimension = get_or_create_account_dimension(warehouse or Warehouse(spark), data_dir)
    base_version = dimension.version()
    repaired_df = scd.rechain_validity_ranges(dimension.read(base_version), ACCOUNTS)
    dimension.publish(dimension.draft(repaired_df, base=base_version))
    return dimension.read()


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with its account's tier and country as of the trade time."""
    lookup = build_account_lookup(
        read_input(spark, data_dir, "account_dim"), *ACCOUNTS.tracked
    )
    trade_cols = "trade_id", "account_id", "traded_at"
    raw_df = read_input(spark, data_dir, "share_trades").select(*trade_cols)
    trades_df = lookup.attach(
        raw_df.distinct(), "traded_at", "trade_id", sampled_from=raw_df
    )
    return with_account_key(trades_df).select(
        *trade_cols,
        "account_key",
        "version.tier",
        "version.country",
        "fitting_versions",
    )


def infer_late_members(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert and return inferred members for late-arriving accounts that already have trades."""
    warehouse = warehouse or Warehouse(spark)
    dimension = get_or_create_account_dimension(warehouse, data_dir)
    base_version = dimension.version()
    dim_df = dimension.read(base_version)
    trades_df = read_distinct_trades(spark, data_dir, "account_id", "traded_at")
    changes = read_input(spark, data_dir, "account_changes")
    inferred_df = scd.inferred_members(
        trades_df, "traded_at", dim_df, changes, ACCOUNTS, "changed_at", "change_id"
    )
    max_key = max_surrogate_key(dim_df, ACCOUNTS.surrogate_key)
    keyed_df = assign_surrogate_keys(
        inferred_df, ACCOUNTS.surrogate_key, [ACCOUNTS.key], max_key
    )
    new_members_df = warehouse.store("warehouse.inferred_accounts", keyed_df)

    draft = dimension.draft(new_members_df, base=base_version, dropping=())
    dated_trades_df = read_input(spark, data_dir, "share_trades").dropna(
        subset="traded_at"
    )
    fk_check = ForeignKey("traded accounts", "account_id", "accounts", "account_id")
    results = checks.run_checks(
        dated_trades_df, [fk_check], {"accounts": dimension.read(draft)}
    )
    checks.require_passed(results, ACCOUNT_DIM.name)
    dimension.publish(draft)
    waiting_trades = col("waiting_facts").alias("waiting_trades")
    return new_members_df.select(
        "account_key",
        "account_id",
        "valid_from",
        *ACCOUNTS.tracked,
        "is_placeholder",
        waiting_trades,
    )
