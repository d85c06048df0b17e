"""Input table readers and the reporting period shared by the jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadmark.functions.dates import utc
from loadmark.operators.dedupe import last_per_key
from loadmark.sources.storage import Storage

# The date range covered by the inputs and the default as-of timestamp for jobs.
FIRST_DAY = date(2025, 7, 1)
LAST_DAY = date(2025, 12, 31)
AS_OF = utc(2026, 1, 1)

TRADE_COLUMNS = """
    trade_id bigint, account_id bigint, symbol string, side string, quantity int,
    price decimal(12,4), commission decimal(12,2), slippage_bps double, traded_at timestamp,
    received_at timestamp
"""
MESSAGE_COLUMNS = """
    message_id bigint, received_at timestamp, changed_at timestamp, tx_hash string,
    sender_address string, amount decimal(38,18), status string
"""


def input_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def find_input_path(spark: SparkSession, data_dir: str, table_name: str) -> str | None:
    """Return the path of an input table, or ``None`` if it does not exist."""
    path = input_path(data_dir, table_name)
    return path if Storage(spark, path).exists(path) else None


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw input table."""
    return spark.read.parquet(input_path(data_dir, table_name))


def read_distinct_trades(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``trade_id`` and the given columns from the trades, dropping duplicates."""
    return (
        read_input(spark, data_dir, "share_trades")
        .select("trade_id", *columns)
        .distinct()
    )


def read_distinct_messages(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``message_id`` and the given columns from the feed, dropping duplicates."""
    return (
        read_input(spark, data_dir, "tx_feed").select("message_id", *columns).distinct()
    )


def read_latest_source_rows(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``tx_hash`` and the given columns from the row with the highest ``id`` per hash."""
    source_df = read_input(spark, data_dir, "tx_source").select(
        "tx_hash", "id", *columns
    )
    return last_per_key(source_df.dropna(subset="tx_hash"), ["tx_hash"], ["id"]).drop(
        "id"
    )
