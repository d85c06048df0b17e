"""Set membership tests using bitmaps that are compact enough to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    getbit,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    transform,
)

from loadmark.operators.skew import key_hash

# Number of bits in a Spark bitmap.
BITS_PER_BITMAP = 1 << 15
# Maximum number of bitmaps to broadcast at once (64 MB in total).
MOST_BITMAPS = 1 << 14
# The false positive rate is about 1 / BITS_PER_KEY.
BITS_PER_KEY = 32


def flag_numbers(
    rows: DataFrame,
    lookup_df: DataFrame,
    group: Column,
    number: Column,
    flag_col: str,
    num_bitmaps: int,
) -> DataFrame:
    """Add ``flag_col``, true where ``lookup_df`` has a row with the same ``group`` and ``number``.

    Args:
        number: A non-negative integer.
        num_bitmaps: Upper bound on the number of ``BITS_PER_BITMAP``-sized blocks in ``lookup_df``,
            across all groups. Up to ``MOST_BITMAPS``, the bitmaps are broadcast; beyond that,
            ``rows`` is shuffled.
    """
    block_keys = {"_group": group, "_block": floor(number / BITS_PER_BITMAP)}
    bit = pmod(number, lit(BITS_PER_BITMAP)).cast("int")
    words = _as_words(bitmap_construct_agg(bit))
    bitmaps = (
        lookup_df.withColumns(block_keys).groupBy(*block_keys).agg(words.alias("_set"))
    )
    bitmaps = broadcast(bitmaps) if num_bitmaps <= MOST_BITMAPS else bitmaps
    # Words are big-endian, so XOR with 56 reverses the byte order of the bit offset.
    word = col("_set")[shiftright(bit, 6)]
    bit_offset = (bit % 64).bitwiseXOR(56)
    is_member = getbit(word, bit_offset).eqNullSafe(1)
    joined = rows.withColumns(block_keys).join(bitmaps, list(block_keys), "left")
    return joined.withColumn(flag_col, is_member).drop(*block_keys, "_set")


def flag_keys(
    rows: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for every row whose key is in ``lookup_df`` and a few false positives.

    ``rows`` is never shuffled. The false positive rate rises beyond about 16 million lookup keys.

    Args:
        lookup_df: Evaluated twice. Its ``key_cols`` must have the same types as those in ``rows``.
    """
    num_bitmaps = min(
        lookup_df.count() * BITS_PER_KEY // BITS_PER_BITMAP + 1, MOST_BITMAPS
    )
    bit_index = pmod(key_hash(key_cols), lit(num_bitmaps * BITS_PER_BITMAP))
    return flag_numbers(rows, lookup_df, lit(0), bit_index, flag_col, num_bitmaps)


def _as_words(bitmap: Column) -> Column:
    """Convert a bitmap to an array of 64-bit integers.

    Spark reads arrays in place, whereas it copies a binary value for every row.
    """
    hex_words = regexp_extract_all(F.hex(bitmap), lit(".{16}"), 0)
    return transform(hex_words, lambda word: conv(word, 16, -10).cast("bigint"))
