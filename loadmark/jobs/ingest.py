"""Jobs that ingest files and payloads into tables and export batches to files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnan, lit, when
from pyspark.sql.types import StructType

from loadmark.functions import payloads
from loadmark.functions.amounts import sum_or_zero
from loadmark.functions.dates import utc_date
from loadmark.jobs.inputs import read_distinct_messages, read_input
from loadmark.operators.combine import union_all
from loadmark.operators.transform import Transform
from loadmark.session import scratch_folder
from loadmark.sources import partner_files
from loadmark.sources.files import FileSource
from loadmark.sources.stage_file import read_stage_files, write_stage_files
from loadmark.sources.warehouse import Warehouse

# Account export settings, as they would appear in a JSON or YAML config file.
ACCOUNT_EXPORT_SETTINGS = {
    "rename": {
        "change_id": "Change_Key",
        "holder_name": "Holder",
        "changed_at": "Changed",
    },
    "lowercase": True,
    "strip": ["holder", "account_id"],
    "replace_backslashes": [],
    "escape_backslashes": ["holder"],
    "sanitize": ["holder"],
    "placeholder": "_",
    "format_dates": {"changed": "%Y-%m-%d %H:%M:%S", "received_at": "%d/%m/%Y"},
    "required": ["change_key"],
    "unique": ["change_key"],
    "on_duplicates": "drop",
}
STAGED_COLUMNS = """
    id string, tx_hash string, eth_amt_001 decimal(38,18), source_updated_at timestamp,
    sender_address string, input_data string, f_is_vld_bool boolean, raw_id_str string,
    dirty_text string
"""


def configured_transform(
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, object] = ACCOUNT_EXPORT_SETTINGS,
) -> DataFrame:
    """Apply a config-driven transform to the account changes."""
    return Transform.from_settings(settings).apply(
        read_input(spark, data_dir, "account_changes")
    )


def partner_file_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the latest partner file for each day and return the stored entries.

    Malformed lines are written to ``datastore.partner_revenue_rejects`` with a rejection reason.
    """
    warehouse = warehouse or Warehouse(spark)
    partner_files.load_partner_files(
        warehouse, read_input(spark, data_dir, "revenue_files")
    )
    return warehouse.read(partner_files.ENTRIES)


def parse_feed_payloads(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse the feed's JSON payloads into typed columns and store the result.

    Payloads that are not a single JSON object are stored raw in ``datastore.malformed_payloads``.
    """
    warehouse = warehouse or Warehouse(spark)
    messages = read_distinct_messages(spark, data_dir, "tx_hash", "payload")
    fields = col("members")
    is_malformed = fields.isNull()

    def get_field(name: str) -> Column:
        return payloads.get_json_field(fields, name)

    boosted = payloads.get_json_field(
        payloads.as_object(get_field("priority")), "boosted"
    )
    typed = messages.withColumn(
        "members", payloads.parse_json_object(col("payload"))
    ).select(
        "message_id",
        "tx_hash",
        is_malformed.alias("is_malformed"),
        payloads.as_integer(get_field("block")).alias("block_number"),
        payloads.as_integer(get_field("gas_used"), quoted_too=True).alias("gas_used"),
        payloads.as_string(get_field("network")).alias("network"),
        payloads.array_length(get_field("tags")).alias("tag_count"),
        payloads.as_boolean(boosted).alias("is_boosted"),
        when(is_malformed, col("payload")).alias("malformed_payload"),
    )
    parsed = warehouse.store("datastore.feed_payloads", typed)
    malformed = parsed.filter("is_malformed").select(
        "message_id", col("malformed_payload").alias("payload")
    )
    warehouse.store("datastore.malformed_payloads", malformed)
    return parsed.drop("malformed_payload")


def stage_file_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the source to stage files in a new ``folder`` and read them back."""
    folder = folder or scratch_folder(spark, "stage-files")
    columns = StructType.fromDDL(STAGED_COLUMNS).names
    written = write_stage_files(
        read_input(spark, data_dir, "tx_source").select(*columns), folder
    )
    return read_stage_files(spark, folder, STAGED_COLUMNS, written)


def trade_file_totals(spark: SparkSession, sources: Sequence[FileSource]) -> DataFrame:
    """Compute control totals by file format and trade date to reconcile extracts of one table."""
    trade_dfs = [
        source.read(spark).withColumn("source_format", lit(source.format))
        for source in sources
    ]
    return (
        union_all(trade_dfs)
        .groupBy("source_format", utc_date("traded_at").alias("trade_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbols"),
            sum_or_zero("commission").alias("revenue"),
            count_if(isnan("slippage_bps")).alias("nan_rows"),
            count_if(col("slippage_bps").isNull()).alias("null_rows"),
            F.max("received_at").alias("last_received"),
        )
    )
