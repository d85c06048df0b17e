"""Load daily partner revenue files from raw lines tagged with file name, date and delivery time.

Column order and spelling vary by partner, so each file is parsed using its own header.
Fields are semicolon-delimited and unquoted, and a backslash escapes the next character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    get,
    least,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from loadmark.functions.text import ascii_lower, is_full_match
from loadmark.operators.dedupe import last_per_key
from loadmark.operators.merge import replace_groups
from loadmark.operators.skew import lookup_join
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import TableSpec
from loadmark.sources.warehouse import Warehouse

AMOUNT_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"

_LINE_COLUMNS = "file_name string, line_no int, partner string, file_date date"
ENTRIES = TableSpec(
    "datastore.partner_revenue",
    f"{_LINE_COLUMNS}, entry_id string, amount decimal(18,2), memo string",
    key=("file_name", "line_no"),
)
REJECTS = TableSpec(
    "datastore.partner_revenue_rejects",
    f"{_LINE_COLUMNS}, line string, reason string",
    key=("file_name", "line_no"),
)
DELIVERIES = TableSpec(
    "datastore.partner_deliveries",
    "partner string, file_date date, file_name string, delivered_at timestamp",
    key=("partner", "file_date"),
)

_PARTNER_DAY_KEY = ["partner", "file_date"]
_DELIVERY_ORDER = ["delivered_at", "file_name"]
_READ_FIELDS = ("entry_id", "amount", "memo")
_FIELD_PATTERN = r"(?s);((?:[^;\\]++|\\.?)*+)"


def get_latest_files(lines_df: DataFrame) -> DataFrame:
    """Return the latest delivered file per partner and day, with its ``header`` line, if any."""
    files_df = lines_df.groupBy(*_PARTNER_DAY_KEY, "file_name").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.max(when(col("line_no") == 1, col("line"))).alias("header"),
    )
    return last_per_key(files_df, _PARTNER_DAY_KEY, _DELIVERY_ORDER)


def parse_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Parse the data lines of the files in ``files_df`` into revenue entries.

    Invalid entries have a null ``amount`` and a rejection ``reason``.
    """
    header_names = transform(
        _split_fields(col("header")), lambda name: ascii_lower(_unescape(name))
    )
    field_indexes = [
        (array_position("names", name) - 1).cast("int").alias(f"{name}_at")
        for name in _READ_FIELDS
    ]
    layouts_df = files_df.withColumn("names", header_names).select(
        *_PARTNER_DAY_KEY,
        "file_name",
        array_size("names").alias("width"),
        *field_indexes,
    )

    def extract_field(name: str) -> Column:
        return nullif(_unescape(get("fields", col(f"{name}_at"))), lit(""))

    data_lines_df = lines_df.filter(col("line_no") > 1).drop("delivered_at")
    entries_df = (
        lookup_join(
            data_lines_df, layouts_df, [*_PARTNER_DAY_KEY, "file_name"], "inner"
        )
        .withColumn("fields", _split_fields(col("line")))
        .withColumns({name: extract_field(name) for name in _READ_FIELDS})
    )
    reject_reason = (
        when(col("width").isNull(), "no header")
        .when(least("entry_id_at", "amount_at") < 0, "header lacks entry_id or amount")
        .when(size("fields") != col("width"), "wrong number of fields")
        .when(col("entry_id").isNull(), "empty entry_id")
        .when(~is_full_match(col("amount"), AMOUNT_PATTERN), "unreadable amount")
    )
    amount = when(col("reason").isNull(), col("amount").try_cast("decimal(18,2)"))
    return entries_df.withColumn("reason", reject_reason).select(
        "file_name",
        "line_no",
        *_PARTNER_DAY_KEY,
        "entry_id",
        amount.alias("amount"),
        "memo",
        "line",
        "reason",
    )


def load_partner_files(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Load the latest file per partner and day, replacing data from any older delivery.

    Deliveries are recorded last, so an interrupted load is reprocessed on the next run.
    """
    entries, rejects, deliveries = map(warehouse.create, (ENTRIES, REJECTS, DELIVERIES))
    rank = struct(*_DELIVERY_ORDER)
    loaded_rank = col("loaded_rank")
    loaded_df = deliveries.read().select(*_PARTNER_DAY_KEY, rank.alias("loaded_rank"))
    is_newer = loaded_rank.isNull() | (rank > loaded_rank)
    with WorkFolder(warehouse.spark, "partner-files") as work_dir:
        files_df = work_dir.keep(
            get_latest_files(lines_df)
            .join(loaded_df, _PARTNER_DAY_KEY, "left")
            .filter(is_newer)
        )
        parsed_df = work_dir.keep(parse_lines(lines_df, files_df))
        partner_days_df = files_df.select(*_PARTNER_DAY_KEY)
        replace_groups(
            entries, partner_days_df, parsed_df.filter(col("reason").isNull())
        )
        replace_groups(
            rejects, partner_days_df, parsed_df.filter(col("reason").isNotNull())
        )
        replace_groups(deliveries, partner_days_df, files_df)


def _split_fields(line: Column) -> Column:
    escaped_fields = regexp_extract_all(concat(lit(";"), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains("\\"), escaped_fields).otherwise(split(line, ";"))


def _unescape(field: Column) -> Column:
    unescaped = regexp_replace(field, r"(?s)\\(.?)", "$1")
    return when(field.contains("\\"), unescaped).otherwise(field)
