"""Surrogate key generation for new rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, row_number, xxhash64

# New rows are hashed into this many buckets. Bucket n gets every KEY_BUCKETS-th key from offset n.
KEY_BUCKETS = 65_536


def max_surrogate_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum surrogate key in use, or 0 if none is positive."""
    return max(df.agg(F.max(key_col)).first()[0] or 0, 0)


def assign_surrogate_keys(
    df: DataFrame, key_col: str, natural_key: Sequence[str], above: Column | int
) -> DataFrame:
    """Assign unique surrogate keys greater than ``above`` where ``key_col`` is null or missing.

    Keys depend only on the natural keys of the new rows, so task retries and reruns are
    deterministic. Tasks do not need each other's row counts; the trade-off is gaps in the keys,
    as in any database sequence.
    """
    if key_col not in df.columns:
        df = df.withColumn(key_col, lit(None).cast("bigint"))
    bucket = pmod(xxhash64(*natural_key), lit(KEY_BUCKETS))
    new_rows_first = Window.partitionBy("_lane").orderBy(
        col(key_col).isNotNull(), *natural_key
    )
    row_index = row_number().over(new_rows_first).cast("bigint") - 1
    new_key = lit(above) + row_index * KEY_BUCKETS + col("_lane") + 1
    return (
        df.withColumn("_lane", bucket)
        .withColumn(key_col, coalesce(key_col, new_key))
        .drop("_lane")
    )
