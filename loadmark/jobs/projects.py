"""Load job settings. To add a project, register its settings function in ``PROJECTS``."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from loadmark.errors import SettingsError
from loadmark.functions.dates import today, utc_date, yesterday
from loadmark.jobs.inputs import TRADE_COLUMNS, input_path
from loadmark.ledger.store import FULL
from loadmark.operators.transform import Transform
from loadmark.plans.settings import AUDIT_COLUMNS, FeedSettings, LoadSettings
from loadmark.plans.windows import WindowRules
from loadmark.sources.files import FileSource
from loadmark.sources.layout import Layout
from loadmark.sources.table import TableSpec

# Columns extracted from the operational transactions table.
TRANSACTION_SOURCE_COLUMNS = (
    "id",
    "blck_nbr_raw_val",
    "tx_hash",
    "eth_amt_001",
    "source_created_at",
    "source_updated_at",
    "transaction_index",
    "gas_limit",
    "sender_address",
    "contract_addr_x",
    "input_data",
    "metadata",
    "event_date",
    "confirmed_at",
    "f_is_vld_bool",
    "raw_id_str",
    "raw_value_float",
    "dirty_text",
    "unique_key_test",
    "required_field",
)
CHANGE_TIMESTAMP_COLUMNS = ("source_created_at", "source_updated_at")
# A lenient load deduplicates a transaction's valid rows, keeping the highest by these columns.
DEDUP_ORDER_COLUMNS = ("source_updated_at", "id")

# Source-to-target column mapping and per-column cleaning rules.
TRANSACTION_TRANSFORM = Transform(
    rename={
        "tx_hash": "tax_hash",
        "blck_nbr_raw_val": "raw_number_value",
        "eth_amt_001": "ethereum_amount",
        "contract_addr_x": "contract_address",
        "f_is_vld_bool": "is_valid",
    },
    strip=["sender_address"],
    replace_backslashes=["input_data"],
    sanitize=["dirty_text"],
    dates=["event_date"],
    integers={
        "raw_number_value": "bigint",
        "transaction_index": "int",
        "raw_id_str": "bigint",
    },
    floats=["raw_value_float"],
    json=["metadata"],
)

# Schema of a cleaned transaction, in target column order.
CLEAN_TRANSACTION_COLUMNS = """
    id string, raw_number_value bigint, tax_hash string, ethereum_amount decimal(38,18),
    transaction_index int, gas_limit decimal(38,18), sender_address string,
    contract_address string, input_data string, metadata string, event_date date,
    is_valid boolean, raw_id_str bigint, raw_value_float double, dirty_text string,
    unique_key_test string, required_field string, confirmed_at timestamp,
    source_created_at timestamp, source_updated_at timestamp
"""
TRANSACTIONS = TableSpec(
    "datastore.tx_target",
    f"""
    tx_key bigint COMMENT 'Surrogate key, given when the row is inserted and never changed.',
    etl_runs_key bigint COMMENT 'The run in the ledger that last wrote the row.',
    {CLEAN_TRANSACTION_COLUMNS}, created_at timestamp, modified_at timestamp
    """,
    key=("tax_hash",),
    surrogate_key="tx_key",
    partition_by=Layout("source_created_at", days=1),
    comment="Chain transactions in their latest known state, one row per hash.",
)
CONFIRMED_TRANSACTIONS = replace(
    TRANSACTIONS,
    name="datastore.tx_by_confirmation",
    columns=f"{TRANSACTIONS.columns}, confirmed_date date",
    partition_by="confirmed_date",
)
RECENT_TRANSACTIONS = TableSpec(
    "datastore.recent_transactions",
    f"""
    id string, tx_hash string, eth_amt_001 decimal(38,18), event_date date,
    source_created_at timestamp, source_updated_at timestamp, recency string, {AUDIT_COLUMNS}
    """,
    key=("id",),
    partition_by=Layout("source_created_at", days=7, fixed=True),
    comment="Source rows with how recently they had changed when they were loaded.",
)
TRADES = TableSpec(
    "datastore.share_trades",
    f"{TRADE_COLUMNS}, {AUDIT_COLUMNS}",
    key=("trade_id",),
    partition_by=Layout("received_at", days=7, fixed=True),
    comment="Executed share trades, one row per trade.",
)


def transactions(data_dir: str) -> LoadSettings:
    """Return settings for blockchain transactions, which are mutable and need cleaning."""
    source_path = input_path(data_dir, "tx_source")
    source = FileSource(
        "origin.tx_source", source_path, columns=TRANSACTION_SOURCE_COLUMNS
    )
    return LoadSettings(
        source, TRANSACTIONS, CHANGE_TIMESTAMP_COLUMNS, TRANSACTION_TRANSFORM
    )


def live_transactions(data_dir: str) -> LoadSettings:
    """Return transaction settings that quarantine invalid rows and use the source directory as a feed."""
    feed = FeedSettings(input_path(data_dir, "tx_source"))
    return replace(transactions(data_dir), newest_by=DEDUP_ORDER_COLUMNS, feed=feed)


def confirmed_transactions(data_dir: str) -> LoadSettings:
    """Return settings for transactions partitioned by confirmation date, which an update may change."""
    settings = replace(
        transactions(data_dir),
        target=CONFIRMED_TRANSACTIONS,
        newest_by=DEDUP_ORDER_COLUMNS,
    )
    return replace(settings, prepare=lambda rows, now: with_confirmed_date(rows))


def with_confirmed_date(rows: DataFrame) -> DataFrame:
    """Add ``confirmed_date``, the UTC date of ``confirmed_at``."""
    return rows.withColumn("confirmed_date", utc_date("confirmed_at"))


def recent_transactions(data_dir: str) -> LoadSettings:
    """Return settings for a full load in one-year windows, with recency labels and lenient date parsing."""
    columns = "id", "tx_hash", "eth_amt_001", "event_date", *CHANGE_TIMESTAMP_COLUMNS
    date_transform = Transform(
        dates=["event_date"],
        date_formats=["MM/dd/yyyy", "dd/MM/yyyy"],
        null_if_unreadable=["event_date"],
    )
    return LoadSettings(
        FileSource(
            "origin.tx_source", input_path(data_dir, "tx_source"), columns=columns
        ),
        RECENT_TRANSACTIONS,
        CHANGE_TIMESTAMP_COLUMNS,
        date_transform,
        prepare=label_recency,
        windows=WindowRules(365, load_type=FULL),
    )


def label_recency(rows: DataFrame, now: datetime) -> DataFrame:
    """Drop duplicates and rows with a null change timestamp, then label recency by last update date."""
    updated_date = utc_date("source_updated_at")
    recency = (
        when(updated_date < yesterday(now), "earlier")
        .when(updated_date == yesterday(now), "yesterday")
        .when(updated_date == today(now), "today")
        .otherwise("later")
    )
    return (
        rows.dropna(subset=CHANGE_TIMESTAMP_COLUMNS)
        .distinct()
        .withColumn("recency", recency)
    )


def trades(data_dir: str) -> LoadSettings:
    """Return settings for share trades, which are immutable but may be delivered twice."""
    source = FileSource("origin.share_trades", input_path(data_dir, "share_trades"))
    return LoadSettings(source, TRADES, ("received_at",), drop_copies=True)


PROJECTS: dict[str, Callable[[str], LoadSettings]] = {
    "transactions": transactions,
    "live_transactions": live_transactions,
    "confirmed_transactions": confirmed_transactions,
    "recent_transactions": recent_transactions,
    "trades": trades,
}


def get_project_settings(project: str | None, data_dir: str) -> LoadSettings:
    """Return the settings for the named project, defaulting to ``transactions``."""
    if project is None:
        return transactions(data_dir)
    if project not in PROJECTS:
        raise SettingsError(
            f"unknown project {project!r}; known: {', '.join(PROJECTS)}"
        )
    return PROJECTS[project](data_dir)
