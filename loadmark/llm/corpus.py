"""DataFrame transformations shared by the corpus operators.

When these operators join on a skewed key, where one value may cover a third of all rows, the other
side is a table written to storage with one row per key. Both sides then read directly from a
shuffle, which adaptive query execution (AQE) requires to split the skewed key across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    max_by,
    shiftright,
    spark_partition_id,
    struct,
)

from loadmark.session import materialize, shuffle_partitions

# Row limit for applying a broadcast hint to a table with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", by: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``by`` values for each id.

    Ties go to the row with the greatest string representation, so reruns are deterministic.
    Duplicate ids are found first from the id column alone, so only their full rows are shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    duplicate_ids = rows.groupBy(key).count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = materialize(duplicate_ids.select(key))
    max_row = max_by(struct("*"), struct(*by, struct("*").cast("string")))
    deduped = (
        filter_by_ids(rows, duplicate_ids, key)
        .groupBy(key)
        .agg(max_row.alias("row"))
        .select("row.*")
    )
    return exclude_ids(rows, duplicate_ids, key).union(deduped)


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, keeping one row per id with ``deduplicate_by_id``."""
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))


def broadcast_if_small(numbers: DataFrame, num_entries: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small enough; otherwise joins shuffle it.

    Args:
        num_entries: Size to use instead of the row count, for tables with array columns.
    """
    count = numbers.count() if num_entries is None else num_entries
    return broadcast(numbers) if count <= MAX_BROADCAST_ROWS else numbers


def filter_by_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the documents whose integer ``key`` is in ``ids``. Null ids never match.

    Each block of 64 consecutive ids is packed into a bitmap. If the bitmaps fit the broadcast
    limit, as for any subset of 64 million consecutively numbered documents, no text is shuffled.
    """
    return _join_on_ids(docs, ids, key, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the documents whose ``key`` is not in ``ids``: the complement of ``filter_by_ids``."""
    return _join_on_ids(docs, ids, key, "left_anti")


def _join_on_ids(docs: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    docs = docs.alias("docs")
    doc_id = col(f"docs.{key}")
    block, mask = _block_and_bit(col(key))
    bitmaps = ids.groupBy(block.alias("block")).agg(bit_or(mask).alias("bits"))
    if bitmaps.count() > MAX_BROADCAST_ROWS:
        return docs.join(ids.alias("listed"), doc_id == col(f"listed.{key}"), how)
    block, mask = _block_and_bit(doc_id)
    join_condition = (block == col("listed.block")) & (
        mask.bitwiseAND(col("listed.bits")) != 0
    )
    return docs.join(broadcast(bitmaps).alias("listed"), join_condition, how)


def _block_and_bit(doc_id: Column) -> tuple[Column, Column]:
    """Return an id's block index and its single-bit mask within that block's bitmap."""
    long_id = doc_id.cast("long")
    mask = call_function(
        "shiftleft", lit(1).cast("long"), long_id.bitwiseAND(63).cast("int")
    )
    return shiftright(long_id, 6), mask


def estimate_text_partitions(docs: DataFrame) -> int:
    """Estimate a partition count that keeps text shuffle tasks no larger than scan tasks."""
    max_partition_id = (
        docs.select(spark_partition_id().alias("task")).agg(F.max("task")).first()[0]
    )
    return max(shuffle_partitions(docs.sparkSession), (max_partition_id or 0) + 1)


def with_prefix_sum(
    rows: DataFrame, name: str, amount: Column, order_by: Column
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` without moving all rows to a single partition.

    Rows are range-partitioned on ``order_by`` and summed within each partition. Only the totals,
    one per shuffle partition, pass through a single task and are broadcast.
    """
    partitioned = rows.repartitionByRange(order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = partitioned.groupBy("_range").agg(F.sum(amount).alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("_range")) - col("total")
    offsets = broadcast(totals.select("_range", partition_offset.alias("_earlier")))
    window = (
        Window.partitionBy("_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_earlier") + F.sum(amount).over(window) - amount
    return partitioned.join(offsets, "_range").select(
        *rows.columns, prefix_sum.alias(name)
    )
