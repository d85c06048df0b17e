"""Hot key detection, and joins that avoid sending a hot key to a single task.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
The lookup side is nearly always an aggregate, so that optimization does not apply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from loadmark.operators.combine import join_on, union_all
from loadmark.session import shuffle_partitions

ROWS_PER_CHUNK_SETTING = "spark.loadmark.rowsPerPiece"
DEFAULT_ROWS_PER_CHUNK = 5_000

# On large inputs, a chunk is instead 1 / CHUNKS_PER_TASK of an average shuffle partition. This
# bounds collected and broadcast data by the parallelism, regardless of the row count.
CHUNKS_PER_TASK = 16
# A key is hot once its rows fill this many chunks.
HOT_KEY_THRESHOLD = 4


def rows_per_chunk(spark: SparkSession) -> int:
    """Return the minimum chunk size for a hot key, which is also the inverse sampling rate.

    Sampling affects only how the work is distributed, never the results.
    """
    return int(spark.conf.get(ROWS_PER_CHUNK_SETTING, str(DEFAULT_ROWS_PER_CHUNK)))


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Collisions are harmless: those keys just get the same skew handling."""
    return xxhash64(lit(0), *keys)


def max_chunks(spark: SparkSession) -> int:
    """Return the approximate number of chunks that a large input is split into."""
    return CHUNKS_PER_TASK * shuffle_partitions(spark)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, sampling only the key columns of ``rows`` in one pass."""
    spark = rows.sparkSession
    sample_df = rows.select(key_hash(keys).alias("key_hash")).sample(
        1 / rows_per_chunk(spark), seed=1
    )
    counts_df = sample_df.groupBy("key_hash").count()
    samples_per_chunk = greatest(
        counts_df.agg(F.sum("count")).scalar() / max_chunks(spark), lit(1)
    )
    return [
        row.key_hash
        for row in counts_df.filter(
            col("count") >= HOT_KEY_THRESHOLD * samples_per_chunk
        ).collect()
    ]


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the broadcast threshold."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= broadcast_threshold(rows.sparkSession)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_is_key: bool = False,
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has at most one row per key.

    Spark broadcasts a small lookup, so skew does not matter. With a larger one, rows with hot
    keys avoid the shuffle through a broadcast of just their lookup rows: one per hot key, so at
    most ``max_chunks / HOT_KEY_THRESHOLD``. All other rows use a shuffle join.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_is_key: Whether to use null-safe equality on the join keys.
        sampled_from: The DataFrame to sample for hot keys, if ``rows`` is expensive to recompute.
    """
    sample_source_df = rows if sampled_from is None else sampled_from
    hot_key_hashes = (
        [] if is_broadcastable(lookup) else find_hot_keys(sample_source_df, keys)
    )
    if not hot_key_hashes:
        return join_on(rows, lookup, keys, how, null_is_key=null_is_key)
    # Align the key types, since equal values of different types may hash differently.
    key_types = {key: rows.schema[key].dataType for key in keys}
    lookup = lookup.withColumns({key: col(key).cast(key_types[key]) for key in keys})
    is_hot_key = key_hash(keys).isin(hot_key_hashes)
    join_pairs = [
        (rows.filter(~is_hot_key), lookup),
        (rows.filter(is_hot_key), broadcast(lookup.filter(is_hot_key))),
    ]
    return union_all(
        [join_on(*pair, keys, how, null_is_key=null_is_key) for pair in join_pairs]
    )


def salted_join(
    rows: DataFrame, right_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join with salting for hot keys; ``right_df`` may have any number of rows per key.

    Hot keys in ``rows`` are salted with a hash of ``spread_by`` to distribute them across tasks,
    and the matching rows of ``right_df`` are replicated for every salt value.
    """
    hot_key_hashes = [] if is_broadcastable(right_df) else find_hot_keys(rows, [key])
    if not hot_key_hashes:
        return rows.join(right_df, key)
    salt_count = when(
        key_hash([key]).isin(hot_key_hashes), shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), salt_count))
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")
